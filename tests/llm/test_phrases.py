"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from botsieve.llm import filters, phrases


def brute_force(rows, max_words, min_count, percent, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        totals[lang] += 0
        lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, max_words + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, own in counts.items():
        found = {x: a for x, a in own.items() if len(x) > 1 and a >= min_count}
        inside = Counter()
        for x, a in found.items():
            for k in range(2, len(x)):
                for i in range(len(x) - k + 1):
                    inside[x[i : i + k]] = max(inside[x[i : i + k]], a)
        scored = []
        for x, a in found.items():
            score, k = min((int(Fraction(2_000_000 * a, own[x[:k]] + own[x[k:]])), k) for k in range(1, len(x)))
            if 100 * inside[x] < percent * a:
                scored.append((-score, -a, " ".join(x).encode(), own[x[:k]], own[x[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_rows():
    pick = random.Random(5)
    words = ["the", "The", "of", "new", "york", "San", "é", "ß", "中文", "a\xa0b", "x"] + [f"w{k}" for k in range(20)]
    fixed = ["New York City hall", "of the", "san\tfrancisco  bay", "a b a b a b"]
    rows = [(None, "en"), ("", None), (" .,; \n", "en"), ("x " * 9000, "de"), ("alone", "fr")]
    for _ in range(400):
        own = [pick.choice(words) if pick.random() < 0.7 else pick.choice(fixed) for _ in range(pick.randint(1, 60))]
        rows.append((pick.choice([" ", "  "]).join(own).replace(" w1 ", ", ").replace(" w2 ", "\n"), pick.choice(["en", "en", "de", None, "und"])))
    return rows + rows[-20:]


@pytest.mark.parametrize(("held", "bits", "limits"), [(phrases.HELD_PHRASES, filters.MAX_FILTER_BITS, (4, 30, 80, 2000)), (500, 1 << 10, (3, 7, 60, 25))])
def test_collocations_match_a_plain_count(spark, monkeypatch, held, bits, limits):
    monkeypatch.setattr(phrases, "HELD_PHRASES", held)
    monkeypatch.setattr(filters, "MAX_FILTER_BITS", bits)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*x, 1, "p", 2) for x in rows], "text string, lang string, words int, phrase string, many int").repartition(7)
    found = phrases.collocations(docs, *limits).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, *limits)
    assert len(found) > 30


def test_few_texts_write_out_a_phrase_that_all_tasks_have(spark, monkeypatch):
    stored = {}

    def saved(df, name, save=phrases.saved):
        stored[name] = save(df, name)
        return stored[name]

    monkeypatch.setattr(phrases, "saved", saved)
    common = " ".join(f"w{k}" for k in range(50))
    docs = spark.createDataFrame([(f"{common}. text{n}", "en") for n in range(600)], "text string, lang string").repartition(40)
    counted = phrases.count_phrases(docs).where("words > 0").collect()
    assert sorted(x.phrase for x in counted if x.words == 4) == sorted(" ".join(common.split()[k : k + 4]) for k in range(47))
    assert {x.many for x in counted} == {600}
    assert stored["written_phrases"].where("words > 0").count() < 10 * len(counted)  # not once for each of 40 tasks


def test_counts_beyond_a_byte_are_exact(spark):
    docs = spark.createDataFrame([("a b. " * n, "en") for n in (254, 255, 256, 510, 511)], "text string, lang string").coalesce(1)
    counted = {x.phrase: x.many for x in phrases.count_phrases(docs).where("words > 0").collect()}
    assert counted == dict.fromkeys(("a", "b", "a b"), 254 + 255 + 256 + 510 + 511)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0

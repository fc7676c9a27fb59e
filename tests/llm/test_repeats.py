"""Periodic runs against a search of every stretch."""

import random

from botsieve.llm import repeats
from tests.llm.samples import documents


def brute_force(words):
    """All stretches of at least six words and four smallest periods that no neighbouring word continues."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                stretch = words[start:end]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                    found.append((start, end - start, period))
            start = end - period + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def collapsed(words, found):
    repeated = {k for start, length, period in found for k in range(start + period, start + length)}
    return " ".join(x for k, x in enumerate(words) if k not in repeated)


def made_up_texts():
    pick = random.Random(2)
    texts = [None, "", "  \n ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "a b " * 30000, "no\x1fcut x" * 9]
    for letters in ("ab", "abc", "abé中"):
        texts += [" ".join(pick.choices(letters, k=pick.randint(1, 40))) for _ in range(250)]
    for _ in range(150):
        parts = []
        for _ in range(pick.randint(1, 4)):
            unit = pick.choices("abcdefgh", k=pick.randint(1, 14))
            parts += (unit * pick.randint(1, 7))[: pick.randint(1, 90)]
        texts.append(pick.choice([" ", "\n", " \t "]).join(parts))
    return texts


def test_runs_match_every_stretch(spark):
    texts = made_up_texts()
    found = {x["doc_id"]: x for x in repeats.periodic_runs(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    several = 0
    for k, text in enumerate(texts):
        words = [x.decode() for x in (text or "").encode().split()]
        want = [(0, 60000, 2)] if len(words) == 60000 else brute_force(words)
        assert list(map(tuple, found[k]["runs"])) == want, text
        assert found[k]["collapsed"] == collapsed(words, want)
        several += len(want) > 1
    assert several > 20


def test_digests_name_the_most_repetitive_run(spark):
    rows = [(1, "a a a a a a b c b c b c b c b c b c b c"), (2, None), (2, "x"), (None, "q q q q q q z z z z z z")]
    found = repeats.run_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(x)[:6] for x in found] == [
        (1, 2, 6, 14, 2, 7000), (2, 0, None, None, None, None), (2, 0, None, None, None, None), (None, 2, 0, 6, 1, 6000),
    ]
    assert repeats.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Archives, benchmark passages, classifiers and the language model."""

import hashlib
import math
import re
import zlib
from base64 import b32encode
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from botsieve.llm import decontamination, language_model, packing, quality, toxicity, warc
from botsieve.llm import exact_dedup, ngram_join
from botsieve.llm.tokens import vocabulary_path
from tests.llm.samples import documents, texts


def test_archives_round_trip(spark, tmp_path):
    html = [None, "", "<p>é</p>", "a\r\n\r\nWARC/1.1\r\nb", "<p>é</p>", "long " * 20_000, "<p>é</p>"]
    rows = [(k, None if k == 1 else f"http://x/{k}\r\nWARC-Type: warcinfo", x, "digest") for k, x in enumerate(html)]
    pages = spark.createDataFrame([*rows, (None, "u", "<p>é</p>", "d")], "page_id long, url string, html string, digest string")
    warc.write_archives(pages, str(tmp_path / "warc"))
    found = {r["page_id"]: tuple(r)[1:] for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    for k, x in enumerate(html):
        payload = (x or "").encode()
        first = min(j for j, y in enumerate(html) if (y or "") == (x or ""))
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[k] == (len(payload), digest, "response" if first == k else "revisit", None if first == k else first)
    assert found[None][2] == "response" and len(found) == len(html) + 1


@pytest.mark.parametrize("limit", [decontamination.MAX_BENCHMARK_BYTES, 500])
def test_benchmark_passages(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", limit)
    source = [x for x in texts() if x and 200 < len(x) < 1000]
    items = [(k, " ".join(x.split()[5:30]).encode().upper().decode()) for k, x in enumerate(source[:12])] + [(90, "a b c"), (91, None), (92, "..."), (93, "One")]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    windows = {}
    for k, text in items:
        words = split.findall((text or "").translate(lower))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(str(k))
    got = decontamination.judge_contamination(
        decontamination.find_passages(documents(spark), spark.createDataFrame(items, "item_id long, text string"))
    )
    got = {r["doc_id"]: r for r in got.collect()}
    some = 0
    for k, text in enumerate(texts()):
        words, hit, names = split.findall((text or "").translate(lower)), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    names |= found
                    hit.update(range(i, i + size))
        assert (got[k]["n_words"], got[k]["n_hit"], sorted(got[k]["items"])) == (len(words), len(hit), sorted(names))
        some += bool(hit)
    assert some > 10


@pytest.mark.parametrize("limit", [decontamination.MAX_BENCHMARK_BYTES, 60])
def test_repeated_items_and_documents(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", limit)
    one, two = (" ".join(f"{name}{k}" for k in range(14)) for name in "ab")
    docs = spark.createDataFrame([(1, one), (1, two), (None, one), (None, "z"), (2, f"{one} {two}"), (2, f"{one} {two}")], "doc_id long, text string")
    items = spark.createDataFrame([("i", one), ("i", two), ("j", two), ("j", two), (None, one)], "item_id string, text string")
    got = decontamination.judge_contamination(decontamination.find_passages(docs, items)).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"], sorted(r["items"])) for r in got) == [
        (0, 1, 0, []), (0, 14, 14, ["", "i"]), (1, 14, 14, ["", "i"]), (1, 14, 14, ["i", "j"]),
        (2, 28, 28, ["", "i", "j"]), (2, 28, 28, ["", "i", "j"]),
    ]


@pytest.mark.parametrize("listed", [language_model.MAX_LISTED_WORDS, 50])
def test_base_scores_and_model(spark, monkeypatch, listed):
    monkeypatch.setattr(language_model.list_words, "__defaults__", (listed,))
    docs = documents(spark)
    training = docs.where(~language_model.held_out(docs["doc_id"]))
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, training).collect()}
    tokens = [[*(x or "").encode().lower().split(), None] for x in texts()]
    counts = Counter(w for k, x in enumerate(tokens) if zlib.crc32(str(k).encode()) % 7 != 2 for w in x)
    total = sum(counts.values())
    for k, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (got[k]["n_tokens"], got[k]["n_known"], got[k]["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert got[k]["base_score"] == pytest.approx(base) and got[k]["score"] < 0


def test_model_predicts_unseen_texts_better(spark, mid_dir):
    held = language_model.text_scores(spark, mid_dir).where("held_out").groupBy().sum("score", "base_score").first()
    assert held["sum(score)"] > held["sum(base_score)"]


def test_every_document_trains_once(spark):
    docs = spark.range(1000).selectExpr("nullif(id, 7) AS doc_id", "'x' AS text")
    shares = [language_model.training_share(docs, k) for k in range(language_model.ROUNDS)]
    used = [r["doc_id"] for x in shares for r in x.collect()]
    assert len(used) == 1000 and set(used) == {None, *range(1000)} - {7}
    assert min(x.count() for x in shares) > 400


@pytest.mark.parametrize(("module", "label", "least"), [(quality.quality_scores, "quality", 0.9), (toxicity.toxicity_scores, "toxic", 0.9)])
def test_classifiers_on_held_out_labels(spark, mid_dir, module, label, least):
    scores = module(spark, mid_dir)
    assert scores.count() == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    held = scores.where("held_out AND score BETWEEN 0 AND 1").join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id")
    right = held.selectExpr(f"avg(int(predicted = {label})) AS right").first()["right"]
    assert right >= least


def test_toxic_documents_with_few_insults_are_found(spark):
    # All texts and insults are made up for the test. Labelled toxic texts have two insults, many texts without a label all twelve.
    insults = ["zorb", "quaff", "mivel", "drask", "plonk", "vexil", "grumf", "snarp", "blick", "trone", "wozzle", "yegg"]
    rows = []
    for k in range(1500):
        own = [insults[k % 12], insults[k // 12 % 12]] if k % 10 == 0 else []
        rows.append((k, " ".join([f"w{k * j % 997}" for j in range(1, 30)] + own), int(k % 10 == 0)))
    rows += [(k, f"w{k} " + " ".join(insults), None) for k in range(1500, 4500)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(data.drop("toxic"), data.drop("text")).where("held_out").join(data.where("toxic IS NOT NULL"), "doc_id")
    right = {r["toxic"]: r["right"] for r in found.groupBy("toxic").agg(F.expr("avg(int(predicted = toxic)) AS right")).collect()}
    assert right[1] >= 0.95 and right[0] >= 0.99


def test_operators_on_empty_tables(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        exact_dedup.exact_duplicates(docs), exact_dedup.drop_exact_duplicates(docs), ngram_join.near_duplicates(docs),
        decontamination.find_passages(docs, items), packing.pack_documents(docs, vocabulary_path("word_bpe_49k.json")),
        language_model.score_texts(docs, docs), quality.score_quality(docs, labels), toxicity.score_toxicity(docs, labels),
    ]
    assert [x.count() for x in results] == [0] * len(results)
    some = documents(spark)
    assert decontamination.find_passages(some, items).where("size(spans) > 0").count() == 0
    assert quality.score_quality(some, labels).where("score <> 0.5").count() == 0
    assert toxicity.score_toxicity(some, labels).count() == len(texts())


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    names = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns and kept.exceptAll(docs).isEmpty() and kept.count() > 0.8 * docs.count()
        names.append(name)
    assert len(names) == 4

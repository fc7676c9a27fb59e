"""Scoring texts with a hashed maximum-entropy language model.

The probability of a word is that of its class, given the words before it, times that
of the word within its class. The most frequent words are a class each; others share a
class with words that begin alike. Classes are predicted by a softmax over hashed
features (the last word, the one before it, and both together), trained by gradient steps
in all tasks at once, whose weights are averaged. Within a class a word counts by its
smoothed frequency.

Counts cover every training document. Frequent words are looked up in a short list
that every task gets. The others are sent, packed, to where their counts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.common import saved, table
from botsieve.llm.words import BLANK_SEPARATED, hash_words, mix, text_slices

MAX_LISTED_WORDS = 400_000  # frequent words that are sent to every task, 13 bytes each
WORD_CLASSES = SHARED_CLASSES = 16
CLASSES = WORD_CLASSES + SHARED_CLASSES
FEATURES = 1 << 12  # for each of the three kinds
STEP_WORDS = 1 << 15
RATE = 0.2
ROUNDS = 2  # each trains on another half of the training documents, from the average of the round before
END = np.uint64(1)  # stands for the end of a document
SLICES_PER_ROW_SET = 16

PACKED = {"part": pa.int32(), "a": pa.binary(), "b": pa.binary(), "c": pa.binary()}
PACKED_SCHEMA = "part int, a binary, b binary, c binary"


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a seventh of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def token_sequence(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of some texts, words and ends: their hashes, their shared classes, and the text of each."""
    words, first, beginnings = hash_words(data, offsets, BLANK_SEPARATED, (2,))
    texts = len(offsets) - 1
    doc = np.repeat(np.arange(texts), np.diff(first))
    at = np.arange(len(words)) + doc
    tokens, shared, owner = np.full(len(words) + texts, END), np.zeros(len(words) + texts, np.uint8), np.empty(len(words) + texts, np.int64)
    tokens[at], shared[at], owner[at] = words, beginnings % np.uint64(SHARED_CLASSES), doc
    owner[first[1:] + np.arange(texts)] = np.arange(texts)
    return tokens, shared, owner


def pack(part: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, which holds the values of up to three columns as bytes."""
    order = np.argsort(part.astype(np.uint32), kind="stable")
    part, columns = part[order], [x[order] for x in columns]
    begins = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))[: len(part)])
    ends = [*begins[1:].tolist(), len(part)]
    packed = [[x[a:b].tobytes() for a, b in zip(begins.tolist(), ends, strict=False)] for x in columns]
    packed += [[None] * len(begins)] * (3 - len(packed))
    arrays = [pa.array(x, kind) for x, kind in zip([part[begins].astype(np.int32), *packed], PACKED.values(), strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=list(PACKED))


def unpack(group: pa.Table, *kinds: type) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(group.column(name).to_pylist()), kind) for name, kind in zip("abc", kinds, strict=False)]


def count_words(docs: DataFrame, parts: int) -> DataFrame:
    """How often each token occurs in ``docs``, packed by hash: tokens (``a``), counts (``b``), shared classes (``c``)."""

    def merged(tokens: np.ndarray, counts: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
        tokens, first, number = np.unique(tokens, return_index=True, return_inverse=True)
        return pack(tokens % np.uint64(parts), tokens, np.bincount(number, counts).astype(np.int64), shared[first])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                tokens, shared, _ = token_sequence(data, offsets)
                tokens, first, counts = np.unique(tokens, return_index=True, return_counts=True)
                kept.append((tokens, counts, shared[first]))
                if len(kept) == SLICES_PER_ROW_SET:
                    yield merged(*(np.concatenate(x) for x in zip(*kept, strict=True)))
                    kept = []
        if kept:
            yield merged(*(np.concatenate(x) for x in zip(*kept, strict=True)))

    counts = docs.select("text").mapInArrow(counted, PACKED_SCHEMA).groupBy("part").applyInArrow(
        lambda group: pa.Table.from_batches([merged(*unpack(group, np.uint64, np.int64, np.uint8))]), PACKED_SCHEMA
    )
    return saved(counts, "word_counts")


@dataclass
class Vocabulary:
    """Frequent words with their counts, and what all words sum up to."""

    tokens: np.ndarray
    counts: np.ndarray
    own: np.ndarray  # the words that are a class each
    total: int
    distinct: int
    masses: np.ndarray  # occurrences plus different words plus 1, by class

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Counts of listed words, 0 for others."""
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return np.where(self.tokens[at] == tokens, self.counts[at], 0)

    def classes(self, tokens: np.ndarray, shared: np.ndarray) -> np.ndarray:
        out = shared.astype(np.int64) + WORD_CLASSES
        if len(self.own):
            at = np.minimum(np.searchsorted(self.own, tokens), len(self.own) - 1)
            out = np.where(self.own[at] == tokens, at, out)
        return out


def list_words(counts: DataFrame, most: int = MAX_LISTED_WORDS) -> Vocabulary:
    """The most frequent words, as many as ``most`` allows, and the sums over all words."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, often, shared = unpack(pa.Table.from_batches([batch]), np.uint64, np.int64, np.uint8)
            key = np.floor(4 * np.log2(often)).astype(np.int64) * SHARED_CLASSES + shared
            total, distinct = np.bincount(key, often), np.bincount(key)
            at = np.flatnonzero(distinct)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at].astype(np.int64)), pa.array(distinct[at])], names=["key", "total", "n"])

    rows = counts.mapInArrow(sums, "key long, total long, n long").groupBy("key").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
    by_level: dict[int, int] = {}
    for r in rows:
        by_level[r["key"] // SHARED_CLASSES] = by_level.get(r["key"] // SHARED_CLASSES, 0) + r["n"]
    least, listed = np.inf, 0
    for level in sorted(by_level, reverse=True):
        listed += by_level[level]
        if listed > most:
            break
        least = level

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, often, shared = unpack(pa.Table.from_batches([batch]), np.uint64, np.int64, np.uint8)
            some = np.floor(4 * np.log2(often)) >= least
            yield pack(np.zeros(some.sum(), np.int64), tokens[some], often[some], shared[some])

    found = pa.Table.from_pylist([r.asDict() for r in counts.mapInArrow(frequent, PACKED_SCHEMA).collect()], pa.schema(PACKED))
    tokens, often, shared = unpack(found, np.uint64, np.int64, np.uint8)
    order = np.argsort(tokens)
    tokens, often, shared = tokens[order], often[order], shared[order]
    top = np.sort(np.argsort(-often, kind="stable")[:WORD_CLASSES])
    masses = np.ones(CLASSES)
    for r in rows:
        masses[WORD_CLASSES + r["key"] % SHARED_CLASSES] += r["total"] + r["n"]
    np.subtract.at(masses, WORD_CLASSES + shared[top].astype(int), often[top] + 1)
    masses[: len(top)] = often[top] + 1  # nothing else is in such a class, so nothing is kept for the unseen
    return Vocabulary(tokens, often, tokens[top], sum(r["total"] for r in rows), sum(r["n"] for r in rows), masses)


def features(tokens: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each token the numbers of its three features, from the two tokens before it in its text."""
    before = [np.zeros(len(tokens), np.uint64) for _ in range(2)]
    for k, x in enumerate(before):
        x[k + 1 :] = np.where(owner[k + 1 :] == owner[: -k - 1], tokens[: -k - 1], np.uint64(0))
    kinds = (before[0], before[1], mix(before[0] + np.uint64(3) * before[1]))
    return np.stack([(x % np.uint64(FEATURES)).astype(np.int64) + k * FEATURES for k, x in enumerate(kinds)])


def class_logs(weights: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Natural logarithms of all classes' probabilities, a row for each token. The last row of ``weights`` always counts."""
    scores = weights[found[0]] + weights[found[1]]
    scores += weights[found[2]]
    scores += weights[-1]
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def training_share(docs: DataFrame, number: int) -> DataFrame:
    """The documents that a round of the training uses. Each document is in one round."""
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == number)


def train(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights of the class model. They begin with the classes' frequencies and are averaged over tasks after each round."""
    weights = np.zeros((3 * FEATURES + 1, CLASSES), np.float32)
    weights[-1] = np.log(vocabulary.masses)
    for number in range(ROUNDS):

        def steps(batches: Iterator[pa.RecordBatch], begin: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            own, squares, seen = begin.copy(), np.full(begin.shape, 1e-6, np.float32), 0
            for batch in batches:
                for _, _, data, offsets in text_slices(batch.column(0)):
                    tokens, shared, owner = token_sequence(data, offsets)
                    classes, found = vocabulary.classes(tokens, shared), features(tokens, owner)
                    for at in range(0, len(tokens), STEP_WORDS):
                        these, right = found[:, at : at + STEP_WORDS], classes[at : at + STEP_WORDS]
                        slope = np.exp(class_logs(own, these))
                        slope[np.arange(len(right)), right] -= 1
                        for kind in these:
                            order = np.argsort(kind.astype(np.uint16), kind="stable")
                            ordered = kind[order]
                            starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
                            rows, change = ordered[starts], np.add.reduceat(slope[order], starts)
                            squares[rows] += change**2
                            own[rows] -= RATE * change / np.sqrt(squares[rows])
                    seen += len(tokens)
            if seen:
                blocks = np.array_split((own - begin) * np.float32(seen), 16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(16), pa.int32()), pa.array([x.tobytes() for x in blocks]), pa.array([np.int64(seen).tobytes()] * 16), pa.array([None] * 16, pa.binary())],
                    names=list(PACKED),
                )

        def average(group: pa.Table) -> pa.Table:
            seen = sum(int.from_bytes(x, "little") for x in group.column("b").to_pylist())
            total = np.zeros(len(group.column("a")[0].as_py()) // 4)
            for x in group.column("a"):
                total += np.frombuffer(x.as_py(), np.float32)
            return pa.table([group.column("part")[:1], pa.array([(total / seen).astype(np.float32).tobytes()]), pa.array([None], pa.binary()), pa.array([None], pa.binary())], names=list(PACKED))

        rows = training_share(docs, number).select("text").mapInArrow(steps, PACKED_SCHEMA).groupBy("part").applyInArrow(average, PACKED_SCHEMA).collect()
        if rows:
            change = b"".join(r["a"] for r in sorted(rows, key=lambda r: r["part"]))
            weights = weights + np.frombuffer(change, np.float32).reshape(weights.shape)
    return weights


SCORED_SCHEMA = "row long, doc_id long, n_tokens long, n_known long, counts double, classes double, " + PACKED_SCHEMA


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts in ``docs`` (``doc_id``, ``text``), learned from those in ``training``.

    ``score`` is the model's; ``base_score`` counts every token by its smoothed frequency
    alone. Null and empty texts consist of their end. Words are told apart by 64-bit hashes.
    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = count_words(training, parts)
    vocabulary = list_words(counts)
    weights = train(training, vocabulary)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        masses = np.log10(vocabulary.masses)
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(1)):
                tokens, shared, owner = token_sequence(data, offsets)
                often, classes = vocabulary.find(tokens), vocabulary.classes(tokens, shared)
                found, logs = features(tokens, owner), np.empty(len(tokens))
                for at in range(0, len(tokens), STEP_WORDS):
                    right = classes[at : at + STEP_WORDS]
                    logs[at : at + STEP_WORDS] = class_logs(weights, found[:, at : at + STEP_WORDS])[np.arange(len(right)), right]
                texts, rest = j - i, often == 0
                packed = pack(tokens[rest] % np.uint64(parts), tokens[rest], row + owner[rest])
                documents = [
                    pa.array(np.arange(row, row + texts)), batch.column(0).slice(i, texts).cast(pa.int64()),
                    pa.array(np.bincount(owner, minlength=texts)), pa.array(np.bincount(owner[~rest], minlength=texts)),
                    pa.array(np.bincount(owner, np.log10(often + 1), texts)), pa.array(np.bincount(owner, logs / np.log(10) - masses[classes], texts)),
                ]
                names = [x.split()[0] for x in SCORED_SCHEMA.split(", ")]
                kinds = [x.type for x in documents]
                yield pa.RecordBatch.from_arrays([*documents, *(pa.nulls(texts, x) for x in PACKED.values())], names=names)
                yield pa.RecordBatch.from_arrays([*(pa.nulls(len(packed), x) for x in kinds), *packed.columns], names=names)
                row += texts

    def look_up(rare: pa.Table, counted: pa.Table) -> pa.Table:
        """Counts of the words that aren't listed, summed by document and packed for the documents' parts."""
        tokens, rows = unpack(rare, np.uint64, np.int64)
        known, often, _ = unpack(counted, np.uint64, np.int64, np.uint8)
        if not len(tokens) or not len(known):
            return pa.Table.from_batches([], pa.schema(PACKED))
        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
        there = known[at] == tokens
        rows, number = np.unique(rows[there], return_inverse=True)
        logs = np.bincount(number, np.log10(often[at[there]] + 1), len(rows))
        return pa.Table.from_batches([pack(mix(rows) % np.uint64(parts), rows, logs, np.bincount(number, minlength=len(rows)))])

    def summed(group: pa.Table) -> pa.Table:
        rows, logs, known = unpack(group, np.int64, np.float64, np.int64)
        rows, number = np.unique(rows, return_inverse=True)
        return pa.table([rows, np.bincount(number, logs), np.bincount(number, known).astype(np.int64)], names=["row", "more", "more_known"])

    found = saved(docs.select("doc_id", "text").mapInArrow(scored, SCORED_SCHEMA), "scored_texts")
    rare = found.where("part IS NOT NULL").select(*PACKED)
    more = rare.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(look_up, PACKED_SCHEMA)
    more = saved(more.groupBy("part").applyInArrow(summed, "row long, more double, more_known long"), "rare_words")
    whole = found.where("row IS NOT NULL").select("row", "doc_id", "n_tokens", "n_known", "counts", "classes").join(more, "row", "left")
    logs = F.col("counts") + F.coalesce("more", F.lit(0.0))
    return whole.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.lit(float(np.log10(vocabulary.total + vocabulary.distinct + 1)))).alias("base_score"),
        (logs + F.col("classes")).alias("score"),
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all ``documents``, learned from six sevenths of them."""
    docs = table(spark, tables_dir, "documents")
    scored = score_texts(docs, docs.where(~held_out(F.col("doc_id"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scored.columns[1:])

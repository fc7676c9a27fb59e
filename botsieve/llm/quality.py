"""Text quality from document statistics, by gradient-boosted trees on histograms.

The statistics say how a text is made, not what it is about: which kinds of
characters follow each other, how long words are, and how much repeats. Trees are
fitted on a bounded sample of labelled documents and flattened into arrays, which
score many documents at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from botsieve.llm.common import table
from botsieve.llm.labels import labelled_sample, score_documents
from botsieve.llm.words import BLANK_SEPARATED, letter_values, hash_runs, hash_words

GOOD_FROM = 0.3
BINS = 64


def _kinds() -> np.ndarray:
    """The kind of every byte: blank, line feed, lower case, upper case, digit, sentence mark, other symbol, beyond ASCII."""
    kinds = np.full(256, 6, np.uint8)
    kinds[[*b" \t\r\v\f"]] = 0
    kinds[10] = 1
    kinds[97:123], kinds[65:91], kinds[48:58] = 2, 3, 4
    kinds[[*b".,;:!?'\"()-"]] = 5
    kinds[128:] = 7
    return kinds


KINDS = _kinds()
LINES = letter_values(lambda b: b == 10)


def _repeats(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text: the share of its items that are different, and the share of the most frequent one."""
    counts = np.diff(first)
    texts = len(counts)
    doc = np.repeat(np.arange(texts, dtype=np.uint64), counts)
    keys = np.sort((doc << np.uint64(48)) | (hashes >> np.uint64(16)))
    begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)])
    owner = (keys[begins] >> np.uint64(48)).astype(np.int64)
    most = np.zeros(texts)
    np.maximum.at(most, owner, np.diff(np.append(begins, len(keys))))
    return np.bincount(owner, minlength=texts) / np.maximum(counts, 1), most / np.maximum(counts, 1)


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of statistics for each text; all shares of an empty text are 0."""
    texts, size = len(offsets) - 1, np.diff(offsets)
    doc = np.repeat(np.arange(texts), size)
    kinds = KINDS[data].astype(np.int64)
    pairs = doc * 64 + kinds * 8
    pairs[:-1] += kinds[1:]
    shares = np.bincount(pairs, minlength=64 * texts).reshape(texts, 64) / np.maximum(size, 1)[:, None]
    words, first = hash_words(data, offsets, BLANK_SEPARATED)
    lines, first_line = hash_words(data, offsets, LINES)
    counts = np.diff(first)
    triples = np.maximum(counts - 2, 0)
    first_triple = np.concatenate(([0], np.cumsum(triples)))
    at = np.arange(first_triple[-1]) + np.repeat(first[:-1] - first_triple[:-1], triples)
    same = np.concatenate(([0], np.cumsum(np.concatenate(([False], words[1:] == words[:-1]))[: len(words)])))
    return np.column_stack((
        np.log1p(size), np.log1p(counts), size / np.maximum(counts, 1), counts / np.maximum(np.diff(first_line), 1),
        (same[first[1:]] - same[first[:-1]]) / np.maximum(counts, 1),
        *_repeats(words, first), *_repeats(hash_runs(words, 3)[at], first_triple), *_repeats(lines, first_line), shares,
    )).astype(np.float32)


@dataclass
class Trees:
    """Complete binary trees of one depth, side by side in arrays."""

    prior: float
    features: np.ndarray  # tree, inner node
    limits: np.ndarray  # larger values go right
    values: np.ndarray  # tree, leaf

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row, walking down all trees at once."""
        trees, inner = self.features.shape
        total = np.full(len(rows), self.prior)
        if trees:
            node, tree, row = np.zeros((len(rows), trees), np.int64), np.arange(trees), np.arange(len(rows))[:, None]
            while node[0, 0] < inner if len(rows) else False:
                node = 2 * node + 1 + (rows[row, self.features[tree, node]] > self.limits[tree, node])
            total += self.values[tree, node - inner].sum(1)
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 100, depth: int = 4, rate: float = 0.15) -> Trees:
    """Boosted trees for the logistic loss. Without rows of both labels, only their share is learned (a half without any)."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    prior, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if len(np.unique(labels)) < 2:
        trees = 0
    features, limits = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32)
    values = np.zeros((trees, inner + 1))
    if not trees:
        return Trees(prior, features, limits, values)
    n, width = rows.shape
    borders = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0).astype(np.float32)
    binned = np.column_stack([np.searchsorted(borders[:, k], rows[:, k]) for k in range(width)])
    flat = binned + np.arange(width) * BINS
    total = np.full(n, prior)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            nodes = 2**level
            at = ((node[:, None] * (width * BINS)) + flat).ravel()
            sums = [
                np.bincount(at, np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2) for x in (slope, bend)
            ]
            (left, left_bend), (whole, whole_bend) = sums, [x[:, :, -1:] for x in sums]
            gain = left**2 / (left_bend + 1) + (whole - left) ** 2 / (whole_bend - left_bend + 1)
            gain[(left_bend < 1) | (whole_bend - left_bend < 1)] = -1
            best = gain.reshape(nodes, -1).argmax(1)
            feature, cut = np.divmod(best, BINS)
            splits = (gain.reshape(nodes, -1)[np.arange(nodes), best] > whole[:, 0, 0] ** 2 / (whole_bend[:, 0, 0] + 1) + 1e-6) & (cut < BINS - 1)
            cut = np.where(splits, cut, BINS)
            features[tree, nodes - 1 : 2 * nodes - 1] = feature
            limits[tree, nodes - 1 : 2 * nodes - 1] = np.where(splits, borders[np.minimum(cut, BINS - 2), feature], np.inf)
            node = 2 * node + (binned[np.arange(n), feature[node]] > cut[node])
        slopes, bends = (np.bincount(node, x, inner + 1) for x in (slope, bend))
        values[tree] = rate * slopes / (bends + 1)
        total += values[tree, node]
    return Trees(prior, features, limits, values)


def fit_quality(docs: DataFrame, labels: DataFrame) -> Trees:
    """Trees for ``labels.quality``, from a bounded sample of the labels that training may see."""
    width = document_statistics(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]

    def statistics(batches):
        import pyarrow as pa

        from botsieve.llm.words import text_slices

        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(0)):
                rows = document_statistics(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes() for x in rows]), batch.column(1).slice(i, j - i)], names=["row", "label"]
                )

    sample = labelled_sample(docs, labels, "quality").mapInArrow(statistics, "row binary, label int").collect()
    rows = np.frombuffer(b"".join(x["row"] for x in sample), np.float32).reshape(-1, width)
    return fit_trees(rows, np.array([x["label"] for x in sample], float))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document (``doc_id``, ``text``), learned from ``labels`` (``doc_id``, ``quality``).

    Scores depend on the whole text and on nothing else of a row. Null and empty
    texts have a score too, and equal texts have equal ones. Without labels
    every score is a half.
    """
    trees = fit_quality(docs, labels)
    return score_documents(docs, lambda data, offsets: trees.score(document_statistics(data, offsets)), GOOD_FROM)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents``."""
    return score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))

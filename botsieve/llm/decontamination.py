"""Finding benchmark passages in training documents with a full-text index of each training shard.

A shard is a slice of documents within a task. Words that occur in no benchmark
item end every possible occurrence, so the index covers the runs of benchmark
words only. It is an FM-index: the Burrows-Wheeler transform of the runs, ranks
of symbols from a wavelet matrix, and the positions of every eighth suffix and of the
runs' beginnings. All
benchmark windows are searched backwards at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.common import saved, table, union_all, without_ids
from botsieve.llm.words import LETTERS_AND_DIGITS, hash_words, text_slices

WINDOW_WORDS = 13
SAMPLE_EVERY = 8
MAX_BENCHMARK_BYTES = 32 << 20  # a larger benchmark is searched in blocks of this size

FOUND_SCHEMA = "row long, doc_id long, n_words long, spans array<struct<first:bigint,last:bigint>>, items array<string>"


class WordIndex:
    """FM-index of a sequence of small positive integers; 0 separates runs and is never searched."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        rank, step, distinct = np.unique(text, return_inverse=True)[1] + 1, 1, 0
        while distinct < n:  # sort by 2, 4, 8, ... symbols until all suffixes differ
            key = rank * (n + 2)
            key[: max(n - step, 0)] += rank[step:]
            order = np.argsort(key, kind="stable")
            rank[order] = np.cumsum(np.concatenate(([True], np.diff(key[order]) != 0)))
            distinct, step = rank[order[-1]], step * 2
        self.n = n
        self.first = np.searchsorted(text[order], np.arange(int(text.max()) + 2))
        bwt = text[order - 1]
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (bwt >> bit) & 1
            counts = np.concatenate(([0], np.cumsum(ones)))
            self.levels.append((bit, counts, n - int(counts[-1])))
            bwt = np.concatenate((bwt[ones == 0], bwt[ones == 1]))
        self.bwt = text[order - 1]
        # Steps backwards end where a run begins: there is no way past a separator.
        self.positions = np.where((order % SAMPLE_EVERY == 0) | (self.bwt == 0), order, -1)

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        start = np.zeros_like(rows)
        for bit, ones, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            rows = np.where(one, zeros + ones[rows], rows - ones[rows])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return rows - start

    def search(self, words: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the patterns ``words[end - length:end]``: the patterns' numbers and text positions."""
        alive = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.n)
        found = []
        for k in range(int(lengths.max(initial=0)) + 1):
            done = lengths[alive] == k
            found.append((alive[done], low[done], high[done]))
            alive, low, high = alive[~done], low[~done], high[~done]
            if not len(alive):
                break
            symbol = words[ends[alive] - 1 - k]
            there = symbol < len(self.first) - 1
            symbol = np.where(there, symbol, 0)
            low, high = (self.first[symbol] + self.rank(symbol, x) for x in (low, high))
            there &= low < high
            alive, low, high = alive[there], low[there], high[there]
        patterns, low, high = (np.concatenate(x) for x in zip(*found, strict=True))
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(patterns, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: steps backwards through the text to the next sampled one."""
        at, steps = self.positions[rows], np.zeros(len(rows), np.int64)
        while (left := np.flatnonzero(at < 0)).size:
            symbol = self.bwt[rows[left]]
            rows[left] = self.first[symbol] + self.rank(symbol, rows[left])
            steps[left] += 1
            at[left] = self.positions[rows[left]]
        return at + steps


class Benchmark:
    """Windows of all benchmark items, as numbers of the benchmark's words."""

    def __init__(self, item_ids: list[str], texts: list[str], window: int):
        column = pa.array(texts, pa.large_string())
        parts = [hash_words(data, offsets, LETTERS_AND_DIGITS) for _, _, data, offsets in text_slices(column)]
        hashes = np.concatenate([np.zeros(0, np.uint64), *[x for x, _ in parts]])
        counts = np.concatenate([np.zeros(0, np.int64), *[np.diff(x) for _, x in parts]])
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        self.words = numbers.astype(np.int64) + 1
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.vocabulary & np.uint64(0xFFFF)] = True
        length = np.minimum(counts, window)
        windows = np.where(counts > 0, counts - length + 1, 0)
        self.items = np.array(item_ids, object)
        self.item = np.repeat(np.arange(len(counts)), windows)
        within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        self.lengths = length[self.item]
        self.ends = (np.cumsum(counts) - counts)[self.item] + within + self.lengths
        self.shortest = int(self.lengths.min(initial=window))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words, 0 for those outside the benchmark."""
        out = np.zeros(len(hashes), np.int64)
        some = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[some]), len(self.vocabulary) - 1)
        out[some] = np.where(self.vocabulary[at] == hashes[some], at + 1, 0)
        return out

    def occurrences(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the windows found in texts, and the words at which they begin. ``first``: each text's first word."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.ends) or not len(hashes):
            return none
        numbers = self.numbers(hashes)
        inside = np.concatenate(([0], numbers > 0, [0]))
        change = np.flatnonzero(np.diff(inside))
        borders = np.unique(np.concatenate((change, first[(first > 0) & (first < len(hashes))])))
        starts, stops = borders[:-1], borders[1:]
        keep = (numbers[starts] > 0) & (stops - starts >= self.shortest)
        starts, lengths = starts[keep], (stops - starts)[keep]
        if not len(starts):
            return none
        # Runs of benchmark words side by side, each with a separator behind it.
        offsets = np.cumsum(lengths + 1) - lengths - 1
        text = np.zeros(int((lengths + 1).sum()), np.int64)
        run = np.repeat(np.arange(len(starts)), lengths)
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        text[offsets[run] + within] = numbers[starts[run] + within]
        windows, at = WordIndex(text).search(self.words, self.ends, self.lengths)
        run = np.searchsorted(offsets, at, "right") - 1
        return windows, starts[run] + at - offsets[run]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Benchmark passages in all documents (``doc_id``, ``text``).

    A window is ``window`` consecutive words of an item (``item_id``, ``text``); a
    shorter item is one window. Returns per document its number of words, the
    merged spans of words inside any occurrence (first, last) and the ids of
    items that occur. Case of ASCII letters and punctuation don't count. A null
    text has no words; an item without words is never found; an item without an
    id is named by an empty string. Every row of ``docs`` gives one row, also if ids
    repeat or are null; items that share an id are named once.

    A benchmark over ``MAX_BENCHMARK_BYTES`` is searched in blocks, with the same result.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text") + F.octet_length("item"))).first()[0] or 0
    blocks = size // MAX_BENCHMARK_BYTES + 1
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    if blocks > 1:  # all blocks must see the same numbers
        rows = saved(rows, "numbered_documents")
    parts = [
        _find(rows, items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k), window) for k in range(blocks)
    ]
    if blocks == 1:
        return parts[0].drop("row")
    merged = union_all(parts).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    last = "element_at(done, -1)"
    joined = f"""aggregate(spans, cast(array() as array<struct<first:bigint,last:bigint>>), (done, x) ->
        if(size(done) > 0 and {last}.last + 1 >= x.first,
           concat(slice(done, 1, size(done) - 1), array(named_struct('first', {last}.first, 'last', greatest({last}.last, x.last)))),
           concat(done, array(x))))"""
    return merged.withColumn("spans", F.expr(joined)).drop("row")


def _find(numbered: DataFrame, items: DataFrame, window: int) -> DataFrame:
    rows = items.collect()  # at most MAX_BENCHMARK_BYTES
    sought = Benchmark([r["item"] for r in rows], [r["text"] for r in rows], window)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(2)):
                hashes, first = hash_words(data, offsets, LETTERS_AND_DIGITS)
                windows, at = sought.occurrences(hashes, first)
                change = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + sought.lengths[windows], -1)
                hit = np.concatenate(([0], np.cumsum(change[:-1]) > 0, [0]))
                starts, stops = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
                # A span that reaches over a border between texts belongs to both.
                cuts = first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(hashes))]
                cuts = np.unique(cuts[(hit[cuts] == 1) & (hit[cuts + 1] == 1)])
                starts, stops = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((stops, cuts)))
                spans: list[list] = [[] for _ in range(j - i)]
                found: list[set[str]] = [set() for _ in range(j - i)]
                for doc, a, b in zip((np.searchsorted(first, starts, "right") - 1).tolist(), starts.tolist(), stops.tolist(), strict=True):
                    spans[doc].append({"first": a - int(first[doc]), "last": b - int(first[doc]) - 1})
                pairs = np.unique(np.stack((np.searchsorted(first, at, "right") - 1, sought.item[windows])), axis=1)
                for doc, item in pairs.T.tolist():
                    found[doc].add(sought.items[item])
                span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i).cast(pa.int64()), pa.array(np.diff(first), pa.int64()),
                        pa.array(spans, span), pa.array([sorted(x) for x in found], pa.list_(pa.string())),
                    ],
                    names=["row", "doc_id", "n_words", "spans", "items"],
                )

    return numbered.mapInArrow(search, FOUND_SCHEMA)


def judge_contamination(found: DataFrame) -> DataFrame:
    """Adds ``n_hit``, the words inside passages, and ``contaminated``: passages make up a twentieth of the words or more."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["last"] - x["first"] + 1)
    return found.withColumn("n_hit", hit).withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that benchmark passages contaminate, columns unchanged."""
    return without_ids(docs, judge_contamination(find_passages(docs, benchmark)).where("contaminated"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in all ``documents``."""
    found = judge_contamination(find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated",
    )

"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Linear grouping: large pieces are sorted, dealt into groups of equal
cardinality, and rounded up to the largest length of their group. For these
few lengths the best mix of sequence layouts is a small linear program. The
actual pieces then take the places of the rounded ones, and the small pieces
go best-fit into what is left free.

A piece matters to the plan only by its length, so planning works on counts
per length: its cost does not depend on the number of documents. Spark numbers
the pieces of each length and gives every piece its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.llm.common import join_counted, saved, table
from botsieve.llm.tokens import CACHED_PARTS, END_OF_DOCUMENT, encoder, vocabulary_path
from botsieve.llm.words import text_slices

SEQUENCE_TOKENS = 2048
GROUPS = 64
SMALL_PART = 8  # pieces of at most an eighth of a sequence are small

PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank_in_task long"
)


def best_layouts(sizes: list[int], wanted: list[int], capacity: int) -> list[tuple[np.ndarray, float]]:
    """Layouts (how many pieces of each size) and how often to use each, for the fewest sequences that hold all.

    Solves the linear program by the revised simplex method. Only layouts that
    improve the plan are made: each is the most valuable filling of one
    sequence at the current worth of each size.
    """
    k = len(sizes)
    layouts = np.diag([capacity // s for s in sizes]).astype(float)
    inverse = np.diag(1 / np.diag(layouts))
    amounts = inverse @ np.array(wanted, float)
    for _ in range(40 * k):
        worth = np.ones(k) @ inverse
        value = np.zeros(capacity + 1)
        last = np.full(capacity + 1, -1)
        for i, size in enumerate(sizes):  # unbounded knapsack, one size after the other
            if worth[i] <= 0:
                continue
            for start in range(size, capacity + 1, size):
                stop = min(start + size, capacity + 1)
                with_it = value[start - size : stop - size] + worth[i]
                better = with_it > value[start:stop] + 1e-12
                value[start:stop][better] = with_it[better]
                last[start:stop][better] = i
        if value[capacity] <= 1 + 1e-7:
            break
        new, room = np.zeros(k), capacity
        while last[room] >= 0:
            new[last[room]] += 1
            room -= sizes[last[room]]
        change = inverse @ new
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratios))
        amounts = amounts - ratios[out] * change
        amounts[out] = ratios[out]
        layouts[:, out] = new
        inverse[out] /= change[out]
        others = np.arange(k) != out
        inverse[others] -= np.outer(change[others], inverse[out])
    return [(layouts[:, i].astype(int), float(amounts[i])) for i in range(k) if amounts[i] > 1e-9]


class _Plan:
    """Places for pieces, given out for runs of pieces of one length in runs of sequences filled alike."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left, self.given = capacity, dict(counts), defaultdict(int)
        self.places: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.sequences = 0
        self.gaps: list[int] = []  # sizes of free room, ascending
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: first sequence, how many

    def put(self, length: int, first: int, many: int, offset: int) -> None:
        self.places.append((length, self.given[length], first, offset))
        self.given[length] += many
        self.left[length] -= many

    def keep_open(self, first: int, many: int, used: int) -> None:
        room = self.capacity - used
        if room and many:
            if not self.open[room]:
                insort(self.gaps, room)
            self.open[room].append((first, many))

    def use_layout(self, groups: list[list[int]], layout: np.ndarray, times: int) -> None:
        """Fill ``times`` new sequences with actual pieces of the groups that the layout asks for."""
        runs = [(self.sequences, times, 0)]
        self.sequences += times
        for group in np.repeat(np.arange(len(groups)), layout):
            lengths, filled = groups[group], []
            for first, many, used in runs:
                while many:
                    while lengths and not self.left[lengths[0]]:
                        lengths.pop(0)
                    if not lengths:
                        filled.append((first, many, used))
                        break
                    take = min(many, self.left[lengths[0]])
                    self.put(lengths[0], first, take, used)
                    filled.append((first, take, used + lengths[0]))
                    first, many = first + take, many - take
            runs = filled
        for run in runs:
            self.keep_open(*run)

    def best_fit(self, length: int) -> None:
        """Put all pieces of this length that are left where the least room stays free."""
        while many := self.left[length]:
            k = bisect_left(self.gaps, length)
            if k == len(self.gaps):
                each = self.capacity // length
                new = -(-many // each)
                self.keep_open(self.sequences, new, 0)
                self.sequences += new
                continue
            room = self.gaps[k]
            first, there = self.open[room].pop()
            if not self.open[room]:
                self.gaps.pop(k)
            take = min(many, there)
            self.put(length, first, take, self.capacity - room)
            self.keep_open(first + take, there - take, self.capacity - room)
            self.keep_open(first, take, self.capacity - room + length)


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> pd.DataFrame:
    """Where pieces go, from the number of pieces of each length.

    A row (``length``, ``rank``, ``sequence``, ``offset``) says that the piece of
    this length with this rank goes to this sequence and offset, and those
    that follow it, up to the next row of that length, to the following sequences.
    """
    plan = _Plan(counts, capacity)
    large = sorted((x for x in counts if counts[x] and x * SMALL_PART > capacity), reverse=True)
    total = sum(counts[x] for x in large)
    if large:
        dealt: list[list[int]] = []
        seen = 0
        for length in large:
            if not dealt or seen * groups >= total * len(dealt):
                dealt.append([])
            dealt[-1].append(length)
            seen += counts[length]
        layouts = best_layouts([x[0] for x in dealt], [sum(counts[y] for y in x) for x in dealt], capacity)
        for layout, times in layouts:
            if int(times):
                plan.use_layout(dealt, layout, int(times))
    for length in sorted(counts, reverse=True):
        plan.best_fit(length)
    return pd.DataFrame(plan.places, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, cached_parts: int = CACHED_PARTS) -> DataFrame:
    """Token pieces of all documents: each document's ids and an end id, cut every ``capacity`` tokens."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        encode = encoder(vocabulary, False, cached_parts).encode
        for batch in batches:
            for i, j, _, _ in text_slices(batch.column(1)):
                ids = batch.column(0).slice(i, j - i).to_pylist()
                rows = []
                for doc_id, tokens in zip(ids, encode([x or "" for x in batch.column(1).slice(i, j - i).to_pylist()]), strict=True):
                    tokens += END_OF_DOCUMENT
                    for k, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        piece = tokens[at : at + 4 * capacity]
                        length = len(piece) // 4
                        rows.append((doc_id, k, at // 4, length, zlib.crc32(piece), task, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int32() if k == 1 else pa.int64()) for k, x in enumerate(zip(*rows, strict=True))],
                    names=[x.split()[0] for x in PIECE_SCHEMA.split(", ")],
                )

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, cached_parts: int = CACHED_PARTS) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into as few sequences of at most ``capacity`` tokens as it can.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (the document's
    tokens before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    Only documents longer than a sequence are cut. A null or empty text has
    the end id only; repeated rows are packed as often as they occur; without
    documents there are no rows. ``cached_parts`` is how many encoded words each Python worker keeps:
    fewer take less memory and more time.
    """
    pieces = saved(cut_documents(docs, vocabulary, capacity, cached_parts), "pieces")
    by_task = saved(pieces.groupBy("task", "length").agg(F.count("*").alias("many")), "piece_counts")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = saved(
        by_task.select("task", "length", F.coalesce(F.sum("many").over(before), F.lit(0)).alias("before")), "piece_ranks"
    )
    counts = {r["length"]: r["many"] for r in by_task.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    plan = plan_packing(counts, capacity)
    # Lengths and ranks in one ascending number, so that one search finds a piece's row of the plan.
    reach = max(counts.values(), default=0) + 1
    keys = plan["length"].to_numpy(np.int64) * reach + plan["rank"].to_numpy(np.int64)
    sequences, ranks, offsets = (plan[x].to_numpy(np.int64) for x in ("sequence", "rank", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * reach + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - ranks[at], "offset": offsets[at]})

    ranked = join_counted(pieces, first, ["task", "length"], "inner")
    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("rank_in_task")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` in sequences of 2048 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), vocabulary_path("word_bpe_49k.json"))

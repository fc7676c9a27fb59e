"""Near-duplicate documents by minimum hashes of their word n-gram sets.

Every n-gram is hashed once and falls into one of some bins, of which each keeps its smallest
hash. An empty bin borrows from another one, chosen by a hash of its own number, so that the signatures of
similar sets agree in as many bins as the sets have in common, small sets too. Bins are banded: documents that
agree in a whole band meet in a bucket.

A bucket's members are compared with one of them, its hub, so the number of pairs grows with the
members. Only those that aren't similar to the hub are compared with the others, as their links would be lost
otherwise. All comparisons use the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.common import components, join_counted, saved, table
from botsieve.llm.filters import bit_filter, passes
from botsieve.llm.ngram_join import TOKEN_BITS, set_classes, shingle_sets
from botsieve.llm.words import mix

SHINGLE_WORDS = 2
SIMILAR_PERCENT = 80
BANDS, BINS_PER_BAND = 36, 6  # misses one in 50,000 pairs of 80 % similarity
GROUP_SETS, GROUP_TOKENS = 2000, 2_000_000  # larger groups are compared in blocks of this size
NO_ID = (1 << 63) - 1  # in place of a missing id

_EMPTY = np.uint64((1 << 64) - 1)


def signatures(tokens: np.ndarray, sizes: np.ndarray, bins: int) -> np.ndarray:
    """A row of ``bins`` minimum hashes for each of the sets, which lie side by side in ``tokens``; none may be empty."""
    hashes = mix(tokens + np.uint64(0x5851F42D4C957F2D))
    cell = np.repeat(np.arange(len(sizes), dtype=np.uint64) * np.uint64(bins), sizes) + (hashes >> np.uint64(40)) % np.uint64(bins)
    ordered = np.sort((cell << np.uint64(40)) | (hashes & np.uint64((1 << 40) - 1)))
    cell = ordered >> np.uint64(40)
    least = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1]))[: len(cell)])
    own = np.full(len(sizes) * bins, _EMPTY)
    own[cell[least].astype(np.int64)] = ordered[least]
    own[own != _EMPTY] &= np.uint64((1 << 40) - 1)
    full, attempt = own.copy(), 0
    empty = np.flatnonzero(own == _EMPTY)
    while len(empty):
        attempt += 1
        number = empty % bins
        lender = mix(number.astype(np.uint64) + np.uint64(attempt * bins)) % np.uint64(bins)
        full[empty] = own[empty - number + lender.astype(np.int64)]
        empty = empty[full[empty] == _EMPTY]
    return full.reshape(len(sizes), bins)


def band_hashes(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of ``BANDS`` bucket numbers for each set."""
    signature = signatures(tokens, sizes, BANDS * BINS_PER_BAND).reshape(len(sizes), BANDS, BINS_PER_BAND)
    buckets = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sizes), BANDS))
    for k in range(BINS_PER_BAND):
        buckets = mix(buckets * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, k])
    return buckets.view(np.int64)


def _described(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, the size of its set, its class (equal for equal sets) and its buckets, both null for an empty set."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, tokens, sizes in shingle_sets(batch.column(1), words):
                full = sizes > 0
                ends = np.cumsum(full) * BANDS
                buckets = pa.ListArray.from_arrays(
                    pa.array(np.append(0, ends).astype(np.int32)), pa.array(band_hashes(tokens, sizes[full]).ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i).cast(pa.int64()), pa.array(sizes), pa.array(set_classes(tokens, sizes), mask=~full), buckets],
                    names=["doc_id", "n", "class", "buckets"],
                )

    return docs.select("doc_id", "text").mapInArrow(described, "doc_id long, n long, class long, buckets array<bigint>")


def _sets_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The n-gram sets of one document (``doc_id``) of each ``class`` that is wanted, and a few more."""
    kept = docs.sparkSession.sparkContext.broadcast(bit_filter(wanted.select(F.col("class").bitwiseXOR(F.col("doc_id")).alias("hash"))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, tokens, sizes in shingle_sets(batch.column(1), words):
                ids = batch.column(0).slice(i, j - i).to_numpy(zero_copy_only=False)
                classes, ends = set_classes(tokens, sizes), np.cumsum(sizes)
                chosen = np.flatnonzero((sizes > 0) & passes(kept.value, (classes ^ ids).view(np.uint64)))
                packed = [tokens[ends[k] - sizes[k] : ends[k]].tobytes() for k in chosen.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[chosen]), pa.array(classes[chosen]), pa.array(packed, pa.binary())], names=["doc_id", "class", "tokens"]
                )

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "text").mapInArrow(sets, "doc_id long, class long, tokens binary")


def similar_sets(tokens: np.ndarray, sizes: np.ndarray, queries: list[int], percent: int, onward: bool) -> tuple[list[tuple[int, int]], list[int]]:
    """Links that connect the ``queries`` with every set that similarity connects them with, and the sets unlike the first query.

    With ``onward``, those sets are queries too.
    """
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    group = np.arange(len(sizes))
    links, unlike = [], []
    waiting = list(queries)
    for turn, k in enumerate(waiting):
        others = (group != group[k]) & (100 * np.minimum(sizes, sizes[k]) >= percent * np.maximum(sizes, sizes[k]))
        if others.any():
            own = tokens[ends[k] - sizes[k] : ends[k]]
            which = others[owner]
            found, whose = tokens[which], owner[which]
            common = np.bincount(whose[own[np.minimum(np.searchsorted(own, found), len(own) - 1)] == found], minlength=len(sizes))
            alike = np.flatnonzero(others & (100 * common >= percent * (sizes + sizes[k] - common)))
            for name, at in zip(*np.unique(group[alike], return_index=True), strict=True):
                links.append((k, int(alike[at])))
                group[group == name] = group[k]
        if turn == 0:
            unlike = np.flatnonzero(group != group[k]).tolist()
            if onward:
                waiting += unlike
    return links, unlike


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows sorted by their first ``keys`` columns, one group after the other."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in range(keys)]
        cuts = np.flatnonzero(np.any([x[1:] != x[:-1] for x in columns], axis=0)) + 1
        first = tuple(x[0] for x in columns)
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        edges = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:], strict=False):
            held.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
        last = tuple(x[-1] for x in columns)
    if held:
        yield pa.Table.from_batches(held)


GROUPED = ["hub", "block", "turn", "query", "class", "blocks", "tokens"]


def _links(docs: DataFrame, wanted: DataFrame, words: int, percent: int, onward: bool) -> DataFrame:
    """Links (``a``, ``b``) within the groups of ``wanted``.

    With ``onward``, a group that is one of several blocks also gives the classes ``b`` that
    aren't similar to its hub ``a``, marked as ``unlike``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for group in _whole_groups(batches, 3):
            packed = group.column("tokens").to_pylist()
            classes = group.column("class").to_pylist()
            sizes = np.array([len(x) // 8 for x in packed])
            queries = np.flatnonzero(group.column("query").to_numpy()).tolist()
            links, unlike = similar_sets(np.frombuffer(b"".join(packed), np.uint64), sizes, queries, percent, onward)
            rows += [(classes[a], classes[b], False) for a, b in links]
            if onward and group.column("blocks")[0].as_py() > 1:
                rows += [(classes[queries[0]], classes[k], True) for k in unlike]
            if len(rows) > 10_000:
                yield batch_of(rows)
                rows = []
        yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        a, b, unlike = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(unlike, pa.bool_())], names=["a", "b", "unlike"])

    sets = join_counted(_sets_of(docs, wanted, words), wanted, ["class", "doc_id"], "inner").select(*GROUPED)
    ordered = sets.repartition("hub", "block", "turn").sortWithinPartitions("hub", "block", "turn", F.desc("query"))
    return ordered.mapInArrow(compare, "a long, b long, unlike boolean")


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Groups of documents (``doc_id``, ``text``) that links of similar word n-gram sets connect.

    Two documents link when their sets' intersection is at least ``percent`` % of
    their union and they share a bucket, as nearly all such pairs do. Returns per row ``doc_id``, ``n_shingles`` (the size of the set),
    ``component_id`` (the smallest id that links reach) and ``kept`` (whether that is the row's own). Texts without words, null ones among them, link
    with nothing. A missing id names a component only if all of its rows lack one; repeated rows are one another's copies.
    """
    described = saved(_described(docs, words), "signatures")
    bucketed = described.where("n > 0").select("class", F.explode("buckets").alias("bucket"))
    hubs = saved(
        bucketed.groupBy("bucket").agg(F.min("class").alias("hub"), F.max("class").alias("last")).where("hub <> last").drop("last"), "buckets"
    )
    members = saved(join_counted(bucketed, hubs, ["bucket"], "inner").select("hub", "class").distinct(), "bucket_members")
    chosen = described.where("n > 0").groupBy("class").agg(F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("doc_id"), F.max("n").alias("n"))
    members = saved(members.join(chosen, "class"), "chosen_members")
    sizes = members.groupBy("hub").agg(F.ceil(F.greatest(F.count("*") / GROUP_SETS, F.sum("n") / GROUP_TOKENS)).cast("int").alias("blocks"))
    placed = members.join(sizes, "hub").withColumn("query", F.expr("class = hub"))
    all_blocks = F.expr("sequence(0, blocks - 1)")
    own_block = F.pmod(F.xxhash64("class"), "blocks").cast("int")
    columns = ["hub", "class", "doc_id", "blocks", "query", "block", "turn"]
    wanted = placed.withColumn("block", F.explode(F.when(F.col("query"), all_blocks).otherwise(F.array(own_block))))
    wanted = saved(wanted.withColumn("turn", F.lit(0)).select(columns), "wanted_sets")
    links = saved(_links(docs, wanted, words, percent, onward=True), "links")

    # Members of other blocks that may be similar to those that aren't similar to the hub.
    unlike = links.where("unlike").select(F.col("a").alias("hub"), F.col("b").alias("class")).distinct()
    if not unlike.isEmpty():
        turns = saved(unlike.groupBy("hub").agg(F.ceil(F.count("*") / GROUP_SETS).cast("int").alias("turns")), "turns")
        rest = wanted.where("NOT query").join(turns, "hub")
        asked = rest.join(unlike, ["hub", "class"], "left_semi").withColumns({"query": F.lit(True), "turn": F.pmod(F.xxhash64("class", F.lit(1)), "turns").cast("int")})
        asked = asked.withColumn("block", F.explode(all_blocks))
        others = rest.withColumn("turn", F.explode(F.expr("sequence(0, turns - 1)")))
        wanted = saved(asked.select(columns).union(others.select(columns)), "wanted_sets")
        links = links.union(_links(docs, wanted, words, percent, onward=False))

    linked = components(links.where("NOT unlike").select("a", "b")).withColumnsRenamed({"node": "class"})
    named = saved(
        described.join(linked, "class", "left").select("doc_id", "n", F.coalesce("component", "class").alias("component")), "linked_documents"
    )
    names = saved(named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")), "component_names")
    found = named.join(names, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among ``documents``."""
    return near_copies(table(spark, tables_dir, "documents"))

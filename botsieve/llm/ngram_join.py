"""Near-duplicate documents by an exact Jaccard join of their word n-gram sets.

The n-grams of all documents have one global order, rare ones first. Two similar
documents must share one of the first n-grams of both, so a document whose first
n-grams occur nowhere else is done. The others meet in candidate groups. There an
index of first n-grams tells which sets can be similar, and only the overlaps of
these are counted, so a large group of different families costs little more than
the families on their own.

Sets travel as packed numbers, never as a row per n-gram, and documents with equal
sets are one class from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.common import components, saved, table, without_ids
from botsieve.llm.words import BLANK_SEPARATED, hash_runs, hash_words, mix, text_slices

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85
TOKEN_BITS = 48  # of an n-gram's hash; above them stands how many classes have it, which makes the global order
SLICES_PER_ROW_SET = 8
GROUP_SETS, GROUP_TOKENS = 2000, 2_000_000  # larger candidate groups are joined in pairs of blocks of this size


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct word n-grams of texts, slice by slice: first and last row, all sets side by side, and their sizes.

    A text with fewer words has one n-gram, all its words; without words the set is empty.
    """
    for i, j, data, offsets in text_slices(column):
        hashes, first = hash_words(data, offsets, BLANK_SEPARATED)
        counts = np.diff(first)
        full = np.maximum(counts - words + 1, 0)
        doc = np.repeat(np.arange(j - i), full)
        runs = hash_runs(hashes, words)[np.arange(full.sum()) + np.repeat(first[:-1] - np.cumsum(full) + full, full)]
        for k in range(1, words):
            short = np.flatnonzero(counts == k)
            if len(short):
                whole = np.full(len(short), k, np.uint64)
                for word in range(k):
                    whole = mix(whole + hashes[first[short] + word])
                doc, runs = np.concatenate((doc, short)), np.concatenate((runs, whole))
        tokens = np.unique((doc.astype(np.uint64) << np.uint64(TOKEN_BITS)) | (runs >> np.uint64(64 - TOKEN_BITS)))
        sizes = np.bincount((tokens >> np.uint64(TOKEN_BITS)).astype(np.int64), minlength=j - i)
        yield i, j, tokens & np.uint64((1 << TOKEN_BITS) - 1), sizes


def set_classes(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each set, equal for equal sets."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(tokens + np.uint64(1)))))
    ends = np.cumsum(sizes)
    return mix((sums[ends] - sums[ends - sizes]) + sizes.astype(np.uint64)).view(np.int64)


def _classes(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, the size of its set and its class (null for an empty set)."""

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, tokens, sizes in shingle_sets(batch.column(1), words):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i).cast(pa.int64()), pa.array(sizes), pa.array(set_classes(tokens, sizes), mask=sizes == 0)],
                    names=["doc_id", "n", "class"],
                )

    return docs.select("doc_id", "text").mapInArrow(classes, "doc_id long, n long, class long")


PACKED = "part int, classes binary, sizes binary, counts binary, low binary, high binary"


def _packed(docs: DataFrame, words: int, parts: int) -> DataFrame:
    """All sets, cut by n-gram into ``parts`` parts and packed: classes, set sizes, how many n-grams follow of each, n-grams."""

    def pack(kept: list[tuple]) -> pa.RecordBatch:
        tokens, classes, sizes = (np.concatenate(x) for x in zip(*kept, strict=True))
        part = tokens % np.uint64(parts)
        order = np.argsort(part.astype(np.uint16 if parts <= 1 << 16 else np.uint32), kind="stable")
        doc = np.repeat(np.arange(len(sizes)), sizes)[order]
        tokens, part = tokens[order], part[order]
        starts = np.flatnonzero(np.concatenate(([True], (np.diff(doc) != 0) | (np.diff(part) != 0))))
        counts = np.diff(np.concatenate((starts, [len(tokens)])))
        own = np.unique(part[starts], return_index=True)
        cuts = np.concatenate((own[1], [len(starts)]))
        edges = np.concatenate((starts, [len(tokens)]))
        rows = []
        for k, number in enumerate(own[0].tolist()):
            a, b = cuts[k], cuts[k + 1]
            these = tokens[edges[a] : edges[b]]
            rows.append((
                number, classes[doc[starts[a:b]]].tobytes(), sizes[doc[starts[a:b]]].astype(np.uint32).tobytes(),
                counts[a:b].astype(np.uint32).tobytes(), these.astype(np.uint32).tobytes(), (these >> np.uint64(32)).astype(np.uint16).tobytes(),
            ))
        return _batch(rows, PACKED)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        for batch in batches:
            for _, _, tokens, sizes in shingle_sets(batch.column(0), words):
                if len(tokens):
                    kept.append((tokens, set_classes(tokens, sizes), sizes))
                if len(kept) == SLICES_PER_ROW_SET:
                    yield pack(kept)
                    kept = []
        if kept:
            yield pack(kept)

    return docs.select("text").mapInArrow(packed, PACKED)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    fields = [x.split() for x in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[] for _ in fields]
    return pa.RecordBatch.from_arrays(
        [pa.array(x, kinds[kind]) for x, (_, kind) in zip(columns, fields, strict=True)], names=[x for x, _ in fields]
    )


SHARED = "part int, classes binary, sizes binary, counts binary, tokens binary"
ORDERED = "class long, n long, tokens binary, first array<bigint>"


def _arrays(group: pa.Table, *kinds: type) -> list[np.ndarray]:
    """The packed columns after the first, each as one array."""
    return [np.frombuffer(b"".join(group.column(k + 1).to_pylist()), kind) for k, kind in enumerate(kinds)]


def _begins(values: np.ndarray) -> np.ndarray:
    """Where a new value begins, in sorted values."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[: len(values)])


def _shared_tokens(group: pa.Table, parts: int) -> pa.Table:
    """Of one part: the n-grams that several classes have, with their number of classes on top.

    They are packed again, now by class, into a row for each of ``parts`` parts of the classes.
    """
    classes, sizes, counts, low, high = _arrays(group, np.int64, np.uint32, np.uint32, np.uint32, np.uint16)
    tokens = low.astype(np.uint64) | (high.astype(np.uint64) << np.uint64(32))
    known, where = np.unique(classes, return_index=True)
    target = known % parts
    by_target = np.argsort(target, kind="stable")
    place = np.empty(len(known), np.int64)
    place[by_target] = np.arange(len(known))
    owner = np.repeat(place[np.searchsorted(known, classes)], counts)
    known, sizes, target = known[by_target], sizes[where[by_target]], target[by_target]

    order = np.argsort(tokens)
    tokens, owner = tokens[order], owner[order]
    same = np.concatenate(([False], tokens[1:] == tokens[:-1], [False]))
    several = same[1:] | same[:-1]
    tokens, owner = tokens[several], owner[several]
    order = np.lexsort((owner, tokens))
    tokens, owner = tokens[order], owner[order]
    new = np.concatenate(([True], (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])))[: len(tokens)]
    tokens, owner = tokens[new], owner[new]
    often = np.diff(np.append(_begins(tokens), len(tokens)))
    often = np.repeat(often, often)
    tokens = tokens | (np.minimum(often, 0xFFFF).astype(np.uint64) << np.uint64(TOKEN_BITS))
    tokens, owner = tokens[often > 1], owner[often > 1]

    order = np.argsort(owner, kind="stable")
    tokens, owner = tokens[order], owner[order]
    starts = _begins(owner)
    edges, found = np.append(starts, len(owner)), owner[starts]
    cuts = _begins(target[found])
    rows = [
        (
            int(target[found[a]]), known[found[a:b]].tobytes(), sizes[found[a:b]].tobytes(),
            np.diff(edges[a : b + 1]).astype(np.uint32).tobytes(), tokens[edges[a] : edges[b]].tobytes(),
        )
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(found)], strict=False)
    ]
    return pa.Table.from_batches([_batch(rows, SHARED)])


def _ordered_sets(group: pa.Table, percent: int) -> pa.Table:
    """Of one part of the classes: the sets that can have a similar one, and those first n-grams of theirs that are shared."""
    classes, sizes, counts, tokens = _arrays(group, np.int64, np.uint32, np.uint32, np.uint64)
    owner = np.repeat(classes, counts)
    order = np.lexsort((tokens, owner))
    tokens, owner = tokens[order], owner[order]
    size = dict(zip(classes.tolist(), sizes.tolist(), strict=True))
    starts = _begins(owner)
    rows = []
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(owner)], strict=False):
        number = int(owner[a])
        n = size[number]
        if 100 * (b - a) >= percent * n:
            first = max(0, prefix_length(n, percent) - (n - (b - a)))  # those that nobody shares come before
            rows.append((number, n, tokens[a:b].tobytes(), tokens[a : a + first].view(np.int64).tolist()))
    return pa.Table.from_batches([_batch(rows, ORDERED)])


def prefix_length(n: int, percent: int) -> int:
    """Two similar sets share one of the first so many n-grams of either."""
    return n - -(-percent * n // 100) + 1


def linked_sets(sets: list[np.ndarray], sizes: list[int], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect whatever similarity connects.

    ``sets`` hold shared n-grams only, in the global order; ``sizes`` count all.
    Sets in the largest component wait instead of searching the index. Which one is
    largest can change, so in the end one component is kept, and the waiting sets
    outside of it search too: of every link between two components, one end has searched.
    """
    if not sets:
        return []
    n, held = np.array(sizes, np.int64), np.array([len(x) for x in sets])
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    edges = np.concatenate(([0], np.cumsum(held)))
    own = [tokens[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
    first = [x[: max(0, prefix_length(size, percent) - (size - len(x)))] for x, size in zip(own, sizes, strict=True)]
    holder = np.repeat(np.arange(len(sets)), [len(x) for x in first])
    begins = np.concatenate(first)
    order = np.argsort(begins, kind="stable")
    holder = holder[order]
    places = np.searchsorted(begins[order], np.arange(tokens.max(initial=-1) + 2))

    component, members = np.arange(len(sets)), [[k] for k in range(len(sets))]
    mine = np.zeros(len(places), bool)
    links, largest = [], 0

    def search(k: int) -> None:
        nonlocal largest
        near = np.zeros(len(sets), bool)
        for a, b in zip(places[first[k]].tolist(), places[first[k] + 1].tolist(), strict=True):
            near[holder[a:b]] = True
        near &= (component != component[k]) & (100 * np.minimum(n, n[k]) >= percent * np.maximum(n, n[k]))
        others = np.flatnonzero(near)
        if not len(others):
            return
        mine[own[k]] = True
        overlap = np.array([np.count_nonzero(mine[own[other]]) for other in others.tolist()])
        mine[own[k]] = False
        # A set of size n is similar if overlap * (100 + percent) >= percent * (own size + n).
        for other in others[overlap * (100 + percent) >= percent * (n[k] + n[others])].tolist():
            a, b = int(component[k]), int(component[other])
            if a != b:
                links.append((k, other))
                a, b = (a, b) if len(members[a]) >= len(members[b]) else (b, a)
                component[members[b]] = a
                members[a] += members[b]
                if len(members[a]) > len(members[largest]) or b == largest:
                    largest = a

    waiting = []
    for k in range(len(sets)):
        if k and component[k] == largest:
            waiting.append(k)
        else:
            search(k)
    kept = members[largest][0]
    for k in waiting:
        if component[k] != component[kept]:
            search(k)
    return links


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Groups of documents (``doc_id``, ``text``) that links of similar word n-gram sets connect.

    Two documents link when their sets' intersection is at least ``percent`` % of
    their union. Returns per row ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that links reach. Texts without words, null ones among them, link
    with nothing. A missing id is never a component's name unless the document is alone.
    """
    spark = docs.sparkSession
    classes = saved(_classes(docs, words), "set_classes")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = _packed(docs, words, parts).groupBy("part").applyInArrow(lambda x: _shared_tokens(x, parts), SHARED)
    ordered = saved(shared.groupBy("part").applyInArrow(lambda x: _ordered_sets(x, percent), ORDERED), "ordered_sets")
    firsts = ordered.select("class", F.explode("first").alias("token"))
    hubs = saved(
        firsts.groupBy("token").agg(F.min("class").alias("hub"), F.max("class").alias("last")).where("hub <> last").drop("last"),
        "first_tokens",
    )
    groups = components(firsts.join(hubs, "token").select(F.col("class").alias("a"), F.col("hub").alias("b")))
    groups = saved(groups.withColumnsRenamed({"node": "class", "component": "group"}), "candidate_groups")

    grouped = saved(ordered.drop("first").join(groups, "class"), "grouped_sets")
    blocks = saved(
        grouped.groupBy("group").agg(
            F.ceil(F.greatest(F.count("*") / GROUP_SETS, F.sum(F.octet_length("tokens") / 8) / GROUP_TOKENS)).cast("int").alias("blocks")
        ),
        "group_sizes",
    )
    spread = grouped.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
    spread = spread.withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)")))

    def join_sets(group: pa.Table) -> pa.Table:
        numbers, sizes = group.column("class").to_pylist(), group.column("n").to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in group.column("tokens").to_pylist()]
        return pa.Table.from_batches([_batch([(numbers[a], numbers[b]) for a, b in linked_sets(sets, sizes, percent)], "a long, b long")])

    links = spread.groupBy("group", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other")).applyInArrow(
        join_sets, "a long, b long"
    )
    linked = components(links).withColumnsRenamed({"node": "class"})
    named = saved(
        classes.join(linked, "class", "left").select("doc_id", "n", F.coalesce("component", "class").alias("component")), "linked_documents"
    )
    names = saved(named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")), "component_names")
    return named.join(names, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with the document of the smallest id of each group of near duplicates, columns unchanged."""
    return without_ids(docs, near_duplicates(docs, words, percent).where("doc_id <> component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among ``documents``."""
    return near_duplicates(table(spark, tables_dir, "documents"))

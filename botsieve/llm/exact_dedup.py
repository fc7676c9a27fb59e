"""Exact de-duplication: a Bloom filter finds texts that may repeat, and only their rows are shuffled and compared.

Uses DataFrame functions only. Texts are read once and reduced to digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.common import join_counted, saved, table, without_ids

CELLS_PER_ROW = 8
MAX_FILTER_CELLS = 1 << 27  # the filter is broadcast as 64-cell words, so at most 2 million rows of 16 bytes


def normalised(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return; empty for null."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def _cells(size: int) -> list[Column]:
    """The two filter cells of a digest."""
    return [F.pmod(F.xxhash64("digest", F.lit(seed)), F.lit(size)) for seed in (1, 2)]


def _maybe_repeated(digests: DataFrame, size: int) -> DataFrame:
    """Adds ``repeated``: false only if no other row has the same digest.

    The first pass counts how often each cell is filled and keeps the cells
    filled twice or more, 64 of them to a word. The second pass looks the
    cells of every row up; the words are broadcast, so rows stay where they are.
    """
    filled = digests.select(F.explode(F.array(*_cells(size))).alias("cell")).groupBy("cell").count().where("count > 1")
    words = saved(
        filled.groupBy(F.expr("cell div 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(cell % 64))")).alias("bits")),
        "repeat_filter",
    )
    looked_up = digests
    for k, cell in enumerate(_cells(size)):
        looked_up = looked_up.withColumn(f"cell{k}", cell).join(
            F.broadcast(words.select(F.col("word").alias(f"word{k}"), F.col("bits").alias(f"bits{k}"))),
            F.expr(f"cell{k} div 64 = word{k}"),
            "left",
        )
    hit = F.expr("coalesce(getbit(bits0, int(cell0 % 64)) + getbit(bits1, int(cell1 % 64)) = 2, false)")
    return looked_up.select(*digests.columns, hit.alias("repeated"))


def exact_duplicates(docs: DataFrame, max_filter_cells: int = MAX_FILTER_CELLS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): which row of its group of equal texts stays.

    Texts are equal when they are the same after white space is deleted; a null
    text is empty. The row with the most characters stays, then the one
    with the smallest id; among repeated rows with one id, exactly one stays. A
    missing id comes after all others. Columns: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256``.

    A filter takes ``max_filter_cells`` cells at most. Larger inputs are split
    by digest into slices, each with a filter of its own.
    """
    digests = saved(
        docs.select(
            "doc_id",
            F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
            F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "digests",
    )
    rows = digests.count()
    slices = max(1, -(-rows * CELLS_PER_ROW // max_filter_cells))
    size = max(64, min(max_filter_cells, 1 << (rows * CELLS_PER_ROW // slices).bit_length()))
    marked = None
    for k in range(slices):
        part = digests.where(F.pmod(F.xxhash64("digest"), F.lit(slices)) == k) if slices > 1 else digests
        part = _maybe_repeated(part, size)
        marked = part if marked is None else marked.union(part)
    marked = saved(marked, "marked_digests")

    order = F.struct("chars", F.col("doc_id").isNotNull(), -F.col("doc_id"), -F.col("row"))
    groups = saved(
        marked.where("repeated").groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.max_by(F.struct("doc_id", "row"), order).alias("best")),
        "text_groups",
    )
    shuffled = marked.where("repeated").join(groups, "digest").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("best.row") == F.col("row")).alias("kept"), "digest",
    )
    passed = marked.where("NOT repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest",
    )
    return passed.union(shuffled).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    found = saved(exact_duplicates(docs), "exact_duplicates")
    # An id of which some rows go and one stays: repeated rows, told apart by their text only.
    mixed = saved(found.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("kept").alias("kept")).where("n > 1"), "repeated_ids")
    rest = without_ids(docs, found.where("NOT kept").join(mixed, found.doc_id.eqNullSafe(mixed.doc_id), "left_anti"))
    if mixed.isEmpty():
        return rest
    alike = F.sha2(normalised(F.col("text")), 256)
    repeated = docs.join(mixed.select(F.col("doc_id").alias("_id")), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    stays = found.where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    one = repeated.withColumn("_alike", alike).dropDuplicates(["doc_id", "_alike"]).join(
        stays, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_alike") == F.col("_digest")), "left_semi"
    )
    single = rest.join(mixed.select(F.col("doc_id").alias("_id")), F.col("doc_id").eqNullSafe(F.col("_id")), "left_anti")
    return single.union(one.select(*docs.columns))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among ``documents``."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER w = 1 AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id NULLS LAST)
"""

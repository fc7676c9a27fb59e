"""Bot registry rows: conversion from verdicts, latest row per address, merges.

The registry keeps one row per detection. Its columns name the flags plainly
(ratio, tot_requests, tot_categories) and the metrics ``*_amount``, and
``register_date`` is the epoch milliseconds of the write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.schemas import REGISTRY_COLUMNS

# Order that decides which of an address's rows is its latest: newest write
# first, then larger amounts, then true before false in each flag.
LATEST_ORDER = [
    "register_date",
    "tot_requests_amount",
    "tot_categories_amount",
    "ratio_amount",
    "ratio",
    "tot_requests",
    "tot_categories",
]


def verdicts_to_registry(verdicts: DataFrame, register_date: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Registry rows for verdicts, after the columns ``keep``; a null address is stored as the text ``null``."""
    return verdicts.select(
        *keep,
        F.coalesce(F.col("ip"), F.lit("null")).alias("ip"),
        F.col("high_click_ratio").alias("ratio"),
        F.col("too_many_requests").alias("tot_requests"),
        F.col("too_many_categories").alias("tot_categories"),
        register_date.cast("long").alias("register_date"),
        F.col("click_view_ratio").alias("ratio_amount"),
        F.col("request_count").alias("tot_requests_amount"),
        F.col("category_count").alias("tot_categories_amount"),
    )


def _latest_of(rows: DataFrame, order: list[str], key: str = "ip") -> DataFrame:
    # max over a struct compares field by field, and max of booleans prefers
    # true. As an ordinary aggregate it combines map-side, so an address with
    # millions of rows is reduced in every task before the shuffle.
    picked = rows.groupBy(key).agg(F.max(F.struct(*order)).alias("_latest"))
    return picked.select(key, *[F.col(f"_latest.{c}").alias(c) for c in order])


def latest_verdicts(registry: DataFrame) -> DataFrame:
    """The latest row of each address (see ``LATEST_ORDER``), copied unchanged."""
    return _latest_of(registry.select(*REGISTRY_COLUMNS), LATEST_ORDER).select(*REGISTRY_COLUMNS)


def merge_registry(registry: DataFrame, new_rows: DataFrame) -> DataFrame:
    """One current row per address: this run's verdict where there is one, else the latest kept row.

    Both inputs go through a single aggregation: new rows win by a leading
    priority field, so no join and only one shuffle on the address.
    """
    tagged = registry.select(*REGISTRY_COLUMNS).withColumn("_new", F.lit(0)).unionByName(
        new_rows.select(*REGISTRY_COLUMNS).withColumn("_new", F.lit(1))
    )
    return _latest_of(tagged, ["_new", *LATEST_ORDER]).select(*REGISTRY_COLUMNS)


def verdict_changes(registry: DataFrame) -> DataFrame:
    """Each address's latest registry row next to its previous one, and what changed.

    change is ``first`` when the address has a single distinct row,
    ``rules_changed`` when the three flags of the latest row differ from the
    previous row's, else ``same_rules``. Rows are ordered as in
    :data:`LATEST_ORDER`; exact repeats count once. The previous row is the
    greatest row below the latest, found with a second combining aggregate
    after joining each row to its address's latest (one row per address), so
    no address's rows are ever sorted or collected in one task.
    """
    order = LATEST_ORDER
    rows = registry.select(*REGISTRY_COLUMNS).withColumn("_row", F.struct(*order))
    latest = rows.groupBy("ip").agg(F.max("_row").alias("_top"))
    below = rows.join(latest, "ip").where(F.col("_row") < F.col("_top"))
    previous = below.groupBy("ip").agg(F.max("_row").alias("_prev"))
    both = latest.join(previous, "ip", "left")
    flags = ["ratio", "tot_requests", "tot_categories"]
    same = None
    for f in flags:
        term = F.col(f"_top.{f}") == F.col(f"_prev.{f}")
        same = term if same is None else same & term
    change = F.when(F.col("_prev").isNull(), F.lit("first")).when(same, F.lit("same_rules")).otherwise(
        F.lit("rules_changed")
    )
    return both.select(
        "ip",
        change.alias("change"),
        F.col("_top.register_date").alias("register_date"),
        *[F.col(f"_top.{f}").alias(f) for f in flags],
        F.col("_prev.register_date").alias("prev_register_date"),
        *[F.col(f"_prev.{f}").alias(f"prev_{f}") for f in flags],
    )

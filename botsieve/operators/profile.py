"""Per-address traffic profiles.

A profile holds, per grouping key (the address, optionally with a window or a
batch), the request count, the number of distinct categories (a null category
counts as one value), and the exact-``click`` and exact-``view`` counts.

The aggregate runs in two levels: first per (key, category), then per key.
Both levels combine map-side, so one address holding a third of all rows is
reduced to one row per category in each task before any shuffle, and the
first exchange spreads that address over (key, category) hash partitions. The
distinct category count is then a plain row count of the second level, with
the null category as one of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.ratio import floored_ratio

PROFILE_COLUMNS = ["request_count", "category_count", "clicks", "views", "click_view_ratio"]
VERDICT_COLUMNS = [
    "ip",
    "high_click_ratio",
    "too_many_requests",
    "too_many_categories",
    "click_view_ratio",
    "request_count",
    "category_count",
]


def _keys(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def count_categories(
    interactions: DataFrame, keys: Sequence[str | Column] = ("ip",), time_bounds: bool = False
) -> DataFrame:
    """First level: ``requests``, ``clicks`` and ``views`` of every group in every category.

    With ``time_bounds``, also the first and last event times (``first_event``, ``last_event``).
    """
    counts = [
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("interaction_type") == "click").alias("clicks"),
        F.count_if(F.col("interaction_type") == "view").alias("views"),
    ]
    if time_bounds:
        counts += [F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")]
    return interactions.groupBy(*_keys(keys), F.col("category_id")).agg(*counts)


def sum_categories(counts: DataFrame, keys: Sequence[str] = ("ip",), time_bounds: bool = False) -> DataFrame:
    """Second level: profiles from rows of :func:`count_categories`, one per group and category."""
    sums = [
        F.sum("requests").alias("request_count"),
        F.count(F.lit(1)).alias("category_count"),
        F.sum("clicks").alias("clicks"),
        F.sum("views").alias("views"),
    ]
    if time_bounds:
        sums += [F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event")]
    return counts.groupBy(*keys).agg(*sums).withColumn(
        "click_view_ratio", floored_ratio(F.col("clicks"), F.col("views"))
    )


def profile_addresses(
    interactions: DataFrame, keys: Sequence[str | Column] = ("ip",), time_bounds: bool = False
) -> DataFrame:
    """Profile every group of ``keys``; input rows need category_id and interaction_type.

    Rows are counted as they come: repeats count, and no time filter is applied
    here (see :func:`botsieve.sources.interactions.with_event_time`). With
    ``time_bounds`` the first and last event times are added as
    ``first_event`` and ``last_event``.
    """
    names = [interactions.select(k).columns[0] for k in _keys(keys)]
    return sum_categories(count_categories(interactions, keys, time_bounds), names, time_bounds)

"""Bot detection plans over typed interactions.

Every plan here is lazy: it returns a DataFrame whose physical plan is a
Parquet scan (columns pruned, filters pushed), two map-side-combined
aggregations and a projection. Nothing is collected to the Spark driver. Only
:func:`windowed_profile` counts its rows first, to choose a number of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.config import DEFAULT_THRESHOLDS, Thresholds
from botsieve.operators.profile import VERDICT_COLUMNS, profile_addresses
from botsieve.operators.rules import FLAG_COLUMNS, METRIC_COLUMNS, apply_rules, only_bots
from botsieve.operators.windows import tumbling_window
from botsieve.sources.interactions import with_event_time


def profile_ips(interactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Verdict row for every address with a timed event, flagged or not."""
    profiles = profile_addresses(with_event_time(interactions), ["ip"])
    return apply_rules(profiles, thresholds).select(*VERDICT_COLUMNS)


def detect_bots(interactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Addresses that break at least one rule: the flagship batch detector.

    Rows without an event time are dropped; all others count, repeats
    included. The null address is one group.
    """
    return only_bots(profile_ips(interactions, thresholds))


# Rows that a task profiles by short window and address; most are a group of their own, of about 400 bytes of memory.
TASK_ROWS = 1_000_000


def windowed_profile(interactions: DataFrame, duration: str = "60 seconds", long_windows: bool = False) -> DataFrame:
    """Metrics per tumbling event-time window and address, before any rule.

    In a short window an address has few rows of each category, so combining
    them first saves little: the rows are shuffled once, by window and address,
    for both levels of the profile, in as many tasks as it takes for each to have about ``TASK_ROWS``. Set ``long_windows`` where an address may have
    more rows in one window than a task should read; they are then combined
    before a shuffle by category, and shuffled twice.
    """
    timed = with_event_time(interactions).withColumn("_w", tumbling_window(F.col("event_time"), duration))
    if not long_windows:
        tasks = max(-(-with_event_time(interactions).count() // TASK_ROWS), interactions.sparkSession.sparkContext.defaultParallelism)
        timed = timed.select("_w", "ip", "category_id", "interaction_type").repartition(tasks, "_w", "ip")
    profiles = profile_addresses(timed, ["_w", "ip"])
    return profiles.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "ip",
        F.col("request_count").cast("long").alias("request_count"),
        F.col("category_count").cast("long").alias("category_count"),
        F.col("clicks").cast("long").alias("clicks"),
        F.col("views").cast("long").alias("views"),
        "click_view_ratio",
    )


WINDOWED_VERDICT_COLUMNS = ["window_start", "window_end", "ip", *FLAG_COLUMNS, *METRIC_COLUMNS]


def windowed_bots(
    interactions: DataFrame,
    duration: str = "60 seconds",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    long_windows: bool = False,
) -> DataFrame:
    """Bots per tumbling event-time window and address; no row is late in a bounded input."""
    profiles = windowed_profile(interactions, duration, long_windows)
    verdicts = apply_rules(profiles, thresholds, keys=("window_start", "window_end", "ip"))
    return only_bots(verdicts).select(*WINDOWED_VERDICT_COLUMNS)


def batch_bots(
    interactions: DataFrame,
    batch: F.Column,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Each batch scored alone: bots per (batch, address), nothing carried across batches."""
    timed = with_event_time(interactions).withColumn("batch", batch.cast("long"))
    verdicts = apply_rules(profile_addresses(timed, ["batch", "ip"]), thresholds, keys=("batch", "ip"))
    return only_bots(verdicts).select("batch", *VERDICT_COLUMNS)

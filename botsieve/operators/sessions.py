"""Activity sessions: bursts of one address's events separated by quiet gaps.

A new session starts when at least ``gap`` has passed since the address's
previous event. Sorting every address's events in one task would put a
third of the traffic in one task for a hot address, so sessions are found on
time buckets as wide as the gap instead:

* events in one bucket are less than ``gap`` apart, so a bucket never splits;
* per (address, bucket) only the first and last event times are kept, an
  aggregate that combines map-side;
* a bucket starts a new session when its first event is at least ``gap``
  after the previous non-empty bucket's last event; ordering buckets per
  address touches at most (time span / gap) rows per address, however busy;
* counts per (address, bucket, category), never single rows, then join their
  bucket's session and are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.operators.profile import count_categories, sum_categories
from botsieve.sources.interactions import with_event_time

SESSION_COLUMNS = [
    "ip",
    "session_start",
    "session_end",
    "request_count",
    "category_count",
    "clicks",
    "views",
    "click_view_ratio",
]


def session_profiles(interactions: DataFrame, gap_seconds: float = 1800, key: str = "ip") -> DataFrame:
    """Per address and session: first and last event, requests, categories, clicks, views, ratio."""
    width = F.lit(round(gap_seconds * 1_000_000))
    micros = F.unix_micros(F.col("event_time"))
    timed = with_event_time(interactions).withColumn("_bucket", ((micros - F.pmod(micros, width)) / width).cast("long"))
    buckets = timed.groupBy(key, "_bucket").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last")
    )
    order = Window.partitionBy(key).orderBy("_bucket")
    starts = buckets.withColumn("_prev_last", F.lag("_last").over(order)).withColumn(
        "_starts",
        F.when(
            F.col("_prev_last").isNull()
            | (F.unix_micros(F.col("_first")) - F.unix_micros(F.col("_prev_last")) >= width),
            1,
        ).otherwise(0),
    )
    sessions = starts.select(
        F.col(key).alias("_key"),
        F.col("_bucket").alias("_b"),
        F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("session"),
    )
    counts = count_categories(timed, [key, "_bucket"], time_bounds=True).join(
        sessions, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_bucket") == F.col("_b"))
    )
    per_category = counts.groupBy(key, "session", "category_id").agg(
        *[F.sum(c).alias(c) for c in ("requests", "clicks", "views")],
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )
    profiles = sum_categories(per_category, [key, "session"], time_bounds=True)
    return profiles.select(
        F.col(key).alias("ip"),
        F.col("first_event").alias("session_start"),
        F.col("last_event").alias("session_end"),
        F.col("request_count").cast("long").alias("request_count"),
        F.col("category_count").cast("long").alias("category_count"),
        F.col("clicks").cast("long").alias("clicks"),
        F.col("views").cast("long").alias("views"),
        "click_view_ratio",
    )

"""An archive of interactions for lookups by address and time, and the traffic behind registered verdicts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators.profile import count_categories, sum_categories
from botsieve.schemas import INTERACTION_SCHEMA

ROWS_PER_FILE = 5_000_000
_HOUR = 3_600_000_000
_COUNTS = ["requests", "clicks", "views"]


def write_archive(interactions: DataFrame, path: str, files: int | None = None) -> None:
    """Write all interactions in order of address and time, a missing address as the text ``null``.

    Each file holds a range of them, so the files' own statistics tell which few a lookup
    must read. A busy address takes several files, split by time.
    """
    files = files or interactions.count() // ROWS_PER_FILE + 1
    named = interactions.withColumn("ip", F.coalesce("ip", F.lit("null")))
    named.repartitionByRange(files, "ip", "event_time").sortWithinPartitions("ip", "event_time").write.parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INTERACTION_SCHEMA).parquet(path)


def look_up(archive: DataFrame, ip: str, after: datetime, until: datetime) -> DataFrame:
    """One address's interactions later than ``after`` and not later than ``until``."""
    return archive.where((F.col("ip") == ip) & (F.col("event_time") > F.lit(after)) & (F.col("event_time") <= F.lit(until)))


def evidence(registry: DataFrame, archive: DataFrame, hours: int = 24) -> DataFrame:
    """Metrics of each registered address over the ``hours`` up to each of its registrations (``ip``, ``register_date``).

    Whole hours are counted once, however many registrations they belong to; single
    rows are only compared with registrations in the hours where a time span begins or ends.
    """
    pairs = registry.select("ip", "register_date").distinct()
    spans = pairs.withColumn("_end", F.col("register_date") * 1000).withColumn("_start", F.col("_end") - hours * _HOUR)
    first, last = F.floor(F.col("_start") / _HOUR), F.floor((F.col("_end") + 1) / _HOUR)
    rows = archive.where("event_time IS NOT NULL").withColumn("_at", F.unix_micros("event_time")).withColumn("_hour", F.floor(F.col("_at") / _HOUR))

    whole = spans.withColumn("_hour", F.explode(F.sequence(first + 1, last - 1)))
    whole = whole.join(count_categories(rows, ["ip", "_hour"], time_bounds=True), ["ip", "_hour"])
    edges = spans.withColumn("_hour", F.explode(F.array(first, last))).join(rows, ["ip", "_hour"]).where("_at > _start AND _at <= _end")
    columns = ["ip", "register_date", "category_id", *_COUNTS, "first_event", "last_event"]
    counted = whole.select(columns).union(count_categories(edges, ["ip", "register_date"], time_bounds=True).select(columns))
    merged = counted.groupBy("ip", "register_date", "category_id").agg(
        *[F.sum(x).alias(x) for x in _COUNTS], F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event")
    )
    found = sum_categories(merged, ["ip", "register_date"], time_bounds=True)
    return pairs.join(found, ["ip", "register_date"], "left").select(
        "ip", "register_date", "first_event", "last_event",
        *[F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("request_count", "category_count")],
        F.coalesce("click_view_ratio", F.lit(0.0)).alias("click_view_ratio"),
    )

"""Stateful stream detectors: per event-time window under a watermark, and running totals.

Both use Spark's built-in streaming aggregation, so state lives in the state
store, is checkpointed, and is partitioned by the grouping key across tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from botsieve.config import DEFAULT_THRESHOLDS, Thresholds
from botsieve.operators.profile import VERDICT_COLUMNS, count_categories, sum_categories
from botsieve.operators.rules import apply_rules, only_bots
from botsieve.plans.detection import WINDOWED_VERDICT_COLUMNS
from botsieve.schemas import CATEGORY_COUNT_SCHEMA, WINDOWED_VERDICT_SCHEMA, with_batch_id
from botsieve.sources.interactions import with_event_time, with_ip
from botsieve.streaming.batches import replace_batch


def windowed_detection(
    interactions: DataFrame,
    window: str = "60 seconds",
    delay: str = "10 minutes",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Bots per address and tumbling event-time window, under a watermark.

    In append mode a window is emitted once, after the watermark passes its
    end, and its state is then evicted. Rows that arrive for a window already
    closed are dropped as late. Rows without an address are left out.
    """
    # The watermark must see every timed row, with or without an address.
    # Catalyst pushes filters that do not mention the event-time column below
    # the watermark, so the address filter also tests the (here never null)
    # event time, which keeps it above the watermark.
    watermarked = with_event_time(interactions).withWatermark("event_time", delay)
    timed = watermarked.where(F.col("ip").isNotNull() | F.col("event_time").isNull())
    # State is a row of counters per category, and per address once a window has closed; never a set that grows.
    per_category = count_categories(timed, [F.window("event_time", window).alias("_w"), "ip"])
    profiles = sum_categories(per_category, ["_w", "ip"])
    profiles = profiles.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "ip",
        "request_count", "category_count", "clicks", "views",
    )
    verdicts = apply_rules(profiles, thresholds, keys=("window_start", "window_end", "ip"))
    return only_bots(verdicts).select(*WINDOWED_VERDICT_COLUMNS)


def running_counts(interactions: DataFrame) -> DataFrame:
    """Requests, clicks and views of every address in every category, over everything read so far.

    State is one row of counters per address and category, so an address that
    invents categories adds small rows, spread over all tasks. Run it in
    complete mode (:func:`start_running_sink`) or, at scale, in update mode
    (:func:`start_running_updates`); the rules are applied when reading.
    """
    return count_categories(with_ip(with_event_time(interactions)))


def _bots(counts: DataFrame, thresholds: Thresholds) -> DataFrame:
    return only_bots(apply_rules(sum_categories(counts), thresholds)).select(*VERDICT_COLUMNS)


def read_windowed(spark, path: str) -> DataFrame:
    """Closed-window detections written by :func:`start_windowed_sink`."""
    return spark.read.schema(WINDOWED_VERDICT_SCHEMA).parquet(path)


def start_windowed_sink(
    detections: DataFrame, path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append closed-window detections to a Parquet folder (exactly once with the checkpoint)."""
    writer = (
        detections.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint_path)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_running_sink(counts: DataFrame, path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Write all counters after every micro-batch (complete mode).

    ``counts`` is :func:`running_counts`. Each batch's full table goes to its own
    ``batch_id=N`` folder (replaced if Spark re-runs the batch), so nothing
    earlier is deleted; :func:`read_current_bots` reads the newest one.
    """
    return _start(counts, "complete", path, checkpoint_path, trigger)


def start_running_updates(
    counts: DataFrame, path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the counters that changed in each micro-batch (update mode).

    Complete mode writes every address on every trigger; update mode writes a
    volume proportional to the batch's own traffic. The newest row of an address
    and category counts (:func:`read_current_bots_from_updates`).
    """
    return _start(counts, "update", path, checkpoint_path, trigger)


def _start(counts: DataFrame, mode: str, path: str, checkpoint_path: str, trigger: dict | None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_batch(batch, batch_id, path)

    writer = counts.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint_path)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_current_bots(spark, path: str, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The bots by the counters that the newest micro-batch of a complete-mode detector wrote."""
    written = spark.read.schema(with_batch_id(CATEGORY_COUNT_SCHEMA)).parquet(path)
    newest = written.agg(F.max("batch_id").alias("batch_id"))
    return _bots(written.join(newest, "batch_id"), thresholds)


_COUNTERS = ("requests", "clicks", "views")


def _newest_counters(spark, path: str, compacted: str | None, before: int | None = None) -> DataFrame:
    """The newest counters of each address and category. Counters only grow, so the greatest values are the newest."""
    updates = spark.read.schema(with_batch_id(CATEGORY_COUNT_SCHEMA)).parquet(path)
    if before is not None:
        updates = updates.where(F.col("batch_id") < before)
    if compacted:
        tables = spark.read.schema(T.StructType([*CATEGORY_COUNT_SCHEMA, T.StructField("next_batch", T.LongType())])).parquet(compacted)
        done = tables.agg(F.max("next_batch")).first()[0]
        if done is not None:
            columns = ["ip", "category_id", *_COUNTERS]
            updates = updates.where(F.col("batch_id") >= done).select(columns).union(tables.where(F.col("next_batch") == done).select(columns))
    return updates.groupBy("ip", "category_id").agg(*[F.max(c).alias(c) for c in _COUNTERS])


def compact_updates(spark, path: str, compacted: str) -> int | None:
    """Sum up the update log at ``path`` in a new table below ``compacted``, from the last such table and the batches since.

    The newest batch may still be written or redone, so it is left to the next time. The log's
    older batches are no longer read by readers that know ``compacted``, and can be archived. Returns the first batch
    that isn't in the table, or nothing if there was nothing to sum up.
    """
    newest = spark.read.schema(with_batch_id(CATEGORY_COUNT_SCHEMA)).parquet(path).agg(F.max("batch_id")).first()[0]
    if not newest:
        return None
    try:
        counters = _newest_counters(spark, path, compacted, before=newest)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        counters = _newest_counters(spark, path, None, before=newest)  # the first time
    counters.withColumn("next_batch", F.lit(newest)).write.mode("append").partitionBy("next_batch").parquet(compacted)
    return newest


def read_current_bots_from_updates(
    spark, path: str, thresholds: Thresholds = DEFAULT_THRESHOLDS, compacted: str | None = None
) -> DataFrame:
    """The bots by the newest counters in an update log, of which :func:`compact_updates` may have summed up the beginning."""
    return _bots(_newest_counters(spark, path, compacted), thresholds)

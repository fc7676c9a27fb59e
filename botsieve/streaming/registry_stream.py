"""The main detector: score each micro-batch of the event topic and append its bots.

Each micro-batch is scored on its own; nothing carries over between batches.
The sink is idempotent: a batch's registry rows live in their own
``batch_id=N`` partition, which is replaced as a whole, so a batch
that Spark re-runs after a crash (its offsets logged, its commit missing)
replaces whatever part of its output was written before the crash. With the
checkpoint this gives exactly one set of rows per batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botsieve.config import DEFAULT_THRESHOLDS, Thresholds
from botsieve.functions.timeconv import utc_wall_clock
from botsieve.operators.registry import verdicts_to_registry
from botsieve.plans import detection
from botsieve.schemas import REGISTRY_COLUMNS, REGISTRY_SCHEMA, with_batch_id
from botsieve.sources import topic
from botsieve.streaming.batches import replace_batch

REGISTRY_STREAM_COLUMNS = ["batch_id", *REGISTRY_COLUMNS]
COMMIT_SCHEMA = "batch_id long, committed_at timestamp"


def score_messages(
    messages: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, deduplicate: bool = True, recorded: bool = False
) -> DataFrame:
    """Bots among a bounded set of topic records (one micro-batch, or a whole dump).

    With ``deduplicate``, a record delivered twice (same topic, partition and
    offset, as in replays of overlapping exports) counts once. Records are
    decoded first and the small decoded rows de-duplicated, so raw payloads are
    never hashed or shuffled. A Kafka subscription never delivers an offset
    twice within a query, so a live stream may turn it off and save a shuffle.
    With ``recorded``, the records are of several recorded micro-batches, which their
    ``batch_id`` names: each is scored on its own, and its bots have its ``batch_id``.
    """
    landed, _ = topic.split_decoded(messages, [*topic.RECORD_KEY, "batch_id"] if recorded else None)
    landed = landed.distinct() if deduplicate else landed
    if recorded:
        return detection.batch_bots(landed, F.col("batch_id"), thresholds).withColumnRenamed("batch", "batch_id")
    return detection.detect_bots(landed, thresholds)


def registry_batch_writer(
    registry_path: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    clock: Callable[[], int] | None = None,
    deduplicate: bool = True,
    fmt: str = "parquet",
    options: dict | None = None,
    recorded: bool = False,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing one micro-batch's registry rows.

    ``clock`` returns the epoch milliseconds stamped on the batch's rows (the
    wall clock by default); it is read once per batch on the Spark driver. With a
    format other than Parquet (``org.apache.spark.sql.cassandra`` with keyspace
    and table options, for instance) the rows are appended through that data
    source, with the batch id as a column; a re-run batch then relies on the
    store's keys to replace its rows. ``recorded`` is that of :func:`score_messages`.
    """
    clock = clock or (lambda: int(time.time() * 1000))

    def write(batch: DataFrame, batch_id: int) -> None:
        bots = score_messages(batch, thresholds, deduplicate, recorded)
        rows = verdicts_to_registry(bots, F.lit(clock()), ["batch_id"] if recorded else [])
        if fmt != "parquet":
            named = rows if recorded else rows.withColumn("batch_id", F.lit(int(batch_id)))
            named.write.mode("append").format(fmt).options(**(options or {})).save()
            return
        replace_batch(rows, batch_id, registry_path)

    return write


def start_registry_stream(
    messages: DataFrame,
    registry_path: str,
    checkpoint_path: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    trigger: dict | None = None,
    writer: Callable[[DataFrame, int], None] | None = None,
    recorded: bool = False,
) -> StreamingQuery:
    """Start the registry stream over a streaming DataFrame of topic records.

    ``messages`` is typically :func:`botsieve.sources.topic.read_topic_stream`.
    The checkpoint is required: without it a restart would skip or repeat
    batches. ``trigger`` takes the keyword arguments of
    ``DataStreamWriter.trigger`` (default: run batches back to back). With
    ``recorded``, a topic is read anew in the micro-batches that its records' ``batch_id``
    names, and a trigger may hold several of them.
    """
    query = (
        messages.select(*topic.RECORD_KEY, "value", *(["batch_id"] if recorded else []))
        .writeStream.foreachBatch(writer or registry_batch_writer(registry_path, thresholds, recorded=recorded))
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    if trigger:
        query = query.trigger(**trigger)
    return query.start()


def resume_registry(
    messages: DataFrame,
    offsets: DataFrame,
    registry_path: str,
    commits_path: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> list[int]:
    """Redo the micro-batches that a stopped stream planned but never committed; return their ids.

    ``offsets`` is the stream's offset log (batch_id, topic, partition,
    start_offset, end_offset, committed_at). Only records in the ranges of
    uncommitted batches are decoded. What a batch wrote before the stop is
    replaced, and its commit is then recorded at ``commits_path``, so that
    running this again finds nothing left to do.
    """
    spark = messages.sparkSession
    spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").parquet(commits_path)
    planned = offsets.where(F.col("committed_at").isNull()).dropDuplicates(["batch_id", "topic", "partition"])
    pending = planned.join(spark.read.schema(COMMIT_SCHEMA).parquet(commits_path), "batch_id", "left_anti")
    # Spark plans a batch only after the one before it is committed, so these are few.
    redone = [r[0] for r in pending.select("batch_id").distinct().orderBy("batch_id").collect()]
    write = registry_batch_writer(registry_path, thresholds)
    for batch_id in redone:
        ranges = planned.where(F.col("batch_id") == batch_id)
        write(topic.assign_batches(messages.select(*topic.RECORD_KEY, "value"), ranges), batch_id)
        done = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.current_timestamp().alias("committed_at"))
        done.write.mode("append").parquet(commits_path)
    return redone


def read_stream_registry(spark: SparkSession, registry_path: str) -> DataFrame:
    """The registry written by the stream, with its batch ids (empty before any bot)."""
    return spark.read.schema(with_batch_id(REGISTRY_SCHEMA)).parquet(registry_path).select(*REGISTRY_STREAM_COLUMNS)


def compact_stream_registry(spark: SparkSession, registry_path: str, out_path: str, tasks: int = 200) -> DataFrame:
    """Rewrite a stream registry (one partition per micro-batch) into one partition per UTC day.

    A stream triggered every 30 seconds adds thousands of small partitions a
    day; readers then list and open thousands of files. Run this on the
    batches of closed days and point readers at ``out_path``. Rows are
    unchanged, batch id included. Rows are spread over ``tasks`` writers by
    day and batch, so a busy day is written by many tasks, never one.
    """
    rows = read_stream_registry(spark, registry_path).withColumn(
        "register_day", F.to_date(utc_wall_clock(F.timestamp_millis(F.col("register_date"))))
    )
    rows.repartition(tasks, "register_day", "batch_id").write.partitionBy("register_day").parquet(out_path)
    return spark.read.parquet(out_path)

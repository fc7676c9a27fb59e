"""Check live traffic against the bot registry: mark interactions of addresses that were known bots on arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botsieve.config import run_dir
from botsieve.operators.known_bots import last_registrations, mark_known_bots, registrations_by_day
from botsieve.schemas import MARKED_SCHEMA, with_batch_id
from botsieve.sources import topic
from botsieve.streaming.batches import replace_batch


def start_marking(
    messages: DataFrame, registry: DataFrame, path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write every interaction of the topic with ``known_bot`` and ``registered_at`` to ``path``.

    The registry is taken as it stands at the start and summed up once; restart
    the query to take in later registrations. ``timestamp`` of a record is its
    arrival. A batch that Spark re-runs replaces its own output, so each record
    is marked once.
    """
    spark = registry.sparkSession
    lookup = run_dir(spark, "registrations")
    registrations_by_day(registry).write.parquet(f"{lookup}/by_day")
    by_day = spark.read.parquet(f"{lookup}/by_day")
    last_registrations(by_day).write.parquet(f"{lookup}/last")
    last = spark.read.parquet(f"{lookup}/last")

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = topic.decode_messages(batch, keep=[*topic.RECORD_KEY, "timestamp"])
        timed = decoded.where(F.col("event_time").isNotNull()).distinct()
        marked = mark_known_bots(timed, by_day, last, F.unix_millis("timestamp"))
        replace_batch(marked.drop("timestamp"), batch_id, path)

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_marked(spark: SparkSession, path: str) -> DataFrame:
    """The interactions that :func:`start_marking` wrote."""
    return spark.read.schema(with_batch_id(MARKED_SCHEMA)).parquet(path).drop("batch_id")

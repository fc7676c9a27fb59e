"""Live gate: block addresses that act like bots, and pass on only the traffic of the others.

Each micro-batch is split by the blocks in force, then the passed-on rows are scored, and
who is flagged is blocked from the next batch on. Every batch writes the list of blocks that
outlast it, and the next one reads only that list, so ended blocks are forgotten and the
state stays as small as the number of blocked addresses. All of a batch's outputs lie in
folders of its own. A batch that is run again after a crash starts from the list of the batch before and replaces them.

When a topic is read anew, a trigger may hold several recorded micro-batches. An address is flagged
by its own rows of one micro-batch alone, and these are either all passed on or all held back. So all
are scored at once, and then each address's flags are gone through in order: one during a block doesn't count.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from botsieve.config import DEFAULT_THRESHOLDS, Thresholds
from botsieve.plans import detection
from botsieve.schemas import LANDED_SCHEMA, with_batch_id
from botsieve.sources import topic
from botsieve.streaming.batches import replace_batch

BLOCK_TIME = dt.timedelta(days=3)
BLOCK_SCHEMA = "ip string, flagged_in long, blocked_from timestamp, blocked_until timestamp, set_in long"


def gate_batch_writer(
    path: str,
    block_time: dt.timedelta = BLOCK_TIME,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    clock: Callable[[int], int] | None = None,
    planned: DataFrame | None = None,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that writes ``passed``, ``held`` and ``blocks`` below ``path``.

    ``clock`` gives the time of a batch, by its id, in microseconds since 1970 (the wall clock by
    default). Rows without an event time are dropped; those without an address count as one address.
    With ``planned`` (``batch_id``, ``planned_at``), the records are of recorded micro-batches, which their
    ``batch_id`` names, and have the times planned for these.
    """
    clock = clock or (lambda batch_id: time.time_ns() // 1000)
    length = F.expr(f"INTERVAL {block_time // dt.timedelta(microseconds=1)} MICROSECONDS")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if planned is None:
            batch = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            times = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.timestamp_micros(F.lit(clock(batch_id))).alias("now"))
        else:
            times = planned.select("batch_id", F.col("planned_at").alias("now"))
        timed = topic.decode_messages(batch, [*topic.RECORD_KEY, "batch_id"]).where("event_time IS NOT NULL").distinct()
        timed = timed.join(F.broadcast(times), "batch_id").persist()
        if batch_id:
            before = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks/batch_id={batch_id - 1}")
        else:
            before = spark.createDataFrame([], BLOCK_SCHEMA)
        bots = detection.batch_bots(timed, F.col("batch_id"), thresholds).join(F.broadcast(times), F.col("batch") == F.col("batch_id"))
        flags = bots.select(
            "ip", F.col("batch").alias("flagged_in"), F.col("now").alias("blocked_from"), (F.col("now") + length).alias("blocked_until"),
            F.lit(batch_id).cast("long").alias("set_in"),
        )
        blocks = _without_flags_in_blocks(before.unionByName(flags)).persist()
        try:
            rows = timed.join(blocks, F.col("ip").eqNullSafe(F.col("_ip")), "left").withColumn("flagged_in", _blocked_by())
            columns = [*topic.RECORD_KEY, *topic.INTERACTION_FIELDS, *(["batch_id"] if planned is not None else [])]
            replace_batch(rows.where("flagged_in IS NULL").select(columns), batch_id, f"{path}/passed")
            replace_batch(rows.where("flagged_in IS NOT NULL").select(*columns, "flagged_in"), batch_id, f"{path}/held")
            latest = clock(batch_id) if planned is None else timed.agg(F.max(F.unix_micros("now"))).first()[0]
            lasts = F.lit(True) if latest is None else F.col("blocked_until") > F.timestamp_micros(F.lit(latest))
            replace_batch(blocks.select(F.inline("_blocks")).where((F.col("set_in") == batch_id) | lasts), batch_id, f"{path}/blocks")
        finally:
            blocks.unpersist()
            timed.unpersist()

    return write


def _without_flags_in_blocks(flags: DataFrame) -> DataFrame:
    """Each address (``_ip``) with its blocks in order (``_blocks``): those flags that no earlier block of it covers."""

    def add(blocks: Column, flag: Column) -> Column:
        free = F.coalesce(flag["blocked_from"] >= F.try_element_at(blocks, F.lit(-1))["blocked_until"], F.lit(True))
        return F.when(free, F.concat(blocks, F.array(flag))).otherwise(blocks)

    row = F.struct("flagged_in", "ip", "blocked_from", "blocked_until", "set_in")
    own = flags.groupBy(F.col("ip").alias("_ip")).agg(F.sort_array(F.collect_list(row)).alias("_flags"))
    return own.select("_ip", F.aggregate("_flags", F.slice("_flags", 1, 0), add).alias("_blocks"))


def _blocked_by() -> Column:
    """The batch whose flag holds a row back, if one does."""
    holding = F.filter("_blocks", lambda block: (block["flagged_in"] < F.col("batch_id")) & (F.col("now") < block["blocked_until"]))
    return F.try_element_at(holding, F.lit(-1))["flagged_in"]


def start_gate(
    messages: DataFrame,
    path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    writer: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the gate over a stream of topic records (``writer``: default :func:`gate_batch_writer`).

    A new checkpoint needs a new ``path``: batches are numbered from 0 again.
    """
    columns = [c for c in messages.columns if c in (*topic.RECORD_KEY, "value", "batch_id")]
    stream = messages.select(columns).writeStream.foreachBatch(writer or gate_batch_writer(path))
    stream = stream.option("checkpointLocation", checkpoint_path)
    if trigger:
        stream = stream.trigger(**trigger)
    return stream.start()


def read_passed(spark: SparkSession, path: str) -> DataFrame:
    """The interactions that the gate let through."""
    return spark.read.schema(with_batch_id(LANDED_SCHEMA)).parquet(f"{path}/passed")


def read_held(spark: SparkSession, path: str) -> DataFrame:
    """The interactions that were held back, each with the batch whose flag blocked its address."""
    schema = T.StructType([*LANDED_SCHEMA.fields, T.StructField("flagged_in", T.LongType(), True)])
    return spark.read.schema(with_batch_id(schema)).parquet(f"{path}/held")


def report_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Every block ever set: the batch that flagged the address, its time span, and how many rows it held back."""
    lists = spark.read.schema(f"{BLOCK_SCHEMA}, batch_id long").parquet(f"{path}/blocks")
    blocks = lists.where("batch_id = coalesce(set_in, flagged_in)").drop("batch_id")
    held = read_held(spark, path).groupBy(F.col("ip").alias("_ip"), F.col("flagged_in").alias("_in")).count()
    found = blocks.join(held, (F.col("flagged_in") == F.col("_in")) & F.col("ip").eqNullSafe(F.col("_ip")), "left")
    return found.select(F.col("flagged_in").alias("batch_id"), "ip", "blocked_from", "blocked_until", F.coalesce("count", F.lit(0)).alias("held_rows"))

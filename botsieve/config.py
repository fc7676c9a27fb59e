"""Detection thresholds and session-level settings shared by every job."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Thresholds:
    """Bot rule limits. A rule fires when a metric is strictly above its limit."""

    max_requests: int = 1000
    max_categories: int = 5
    max_ratio: float = 3.0


DEFAULT_THRESHOLDS = Thresholds()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event times are instants; windows are epoch aligned whatever the zone, but
    text rendering and calendar-day grouping are defined in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Streaming checkpoints, landed tables and written registries go below it,
    so they survive the loss of any executor. It must be set by whoever
    configures the cluster (``spark.checkpoint.dir``).
    """
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that write state or tables"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/botsieve/{name}/{uuid.uuid4().hex}"


def cluster_settings(
    input_bytes: int,
    partition_bytes: int = 128 * 1024 * 1024,
    shuffle_fraction: float = 0.3,
    max_shuffle_partitions: int = 100_000,
) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``.

    Scan splits are ``partition_bytes``. Shuffles in these jobs carry combined
    or decoded rows, a fraction (``shuffle_fraction``) of the input, so the
    initial shuffle partition count aims at ``partition_bytes`` per partition
    of that volume; adaptive execution then coalesces small partitions and
    splits skewed ones at run time. Streaming state (counters per address and
    category, per-window profiles) lives in RocksDB instead of executor
    heap, with changelog checkpointing so each micro-batch uploads only what
    changed. Apply the result with ``SparkSession.builder.config(map=...)``.
    """
    wanted = int(input_bytes * shuffle_fraction) // max(partition_bytes, 1)
    partitions = max(200, min(max_shuffle_partitions, wanted))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

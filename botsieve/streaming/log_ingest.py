"""Stream new traffic-log files onto the event topic as keyless messages.

The file source remembers which files it has read in the checkpoint, and each
file is read whole within one micro-batch, so lines can be numbered per file
inside the batch. Messages go to Kafka (``fmt="kafka"``) or to a folder with
the message columns; the folder is partitioned by batch, so a re-run batch
replaces its own output and every line is published exactly once across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from botsieve.schemas import PUBLISHED_MESSAGE_SCHEMA, with_batch_id
from botsieve.sources.logs import lines_as_messages, number_lines
from botsieve.streaming.batches import replace_batch

MESSAGE_COLUMNS = ["file", "line_no", "key", "value"]


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``path`` as a stream of text lines (line feed ends a line)."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def ingest_batch_writer(
    out_path: str, name_pattern: str = r"([^/]+)$", fmt: str = "parquet", options: dict | None = None
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function publishing one micro-batch of log lines.

    Rows that carry their ``file`` and ``line_no`` already are published under
    them; plain text lines are numbered by the file they come from.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        messages = lines_as_messages(batch if "line_no" in batch.columns else number_lines(batch, name_pattern))
        if fmt == "kafka":
            messages.select("key", "value").write.format("kafka").options(**(options or {})).save()
            return
        replace_batch(messages, batch_id, out_path)

    return write


def start_log_ingest(
    lines: DataFrame,
    out_path: str,
    checkpoint_path: str,
    name_pattern: str = r"([^/]+)$",
    trigger: dict | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> StreamingQuery:
    """Start publishing the lines of new log files (see the module description)."""
    writer = (
        lines.writeStream.foreachBatch(ingest_batch_writer(out_path, name_pattern, fmt, options))
        .option("checkpointLocation", checkpoint_path)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_published(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(with_batch_id(PUBLISHED_MESSAGE_SCHEMA)).parquet(out_path).select(*MESSAGE_COLUMNS)

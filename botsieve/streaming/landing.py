"""Land the event topic as a typed interactions table, with a quarantine beside it.

One streaming query decodes each micro-batch once and writes both outputs
from ``foreachBatch``: records with an event time to the landed table, the
others (raw value and reason) to the quarantine. Both tables are partitioned
by ``batch_id``, and a batch's partition is replaced as a whole, so a batch
re-run after a crash replaces its own partial output; with the checkpoint,
every record lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from botsieve.schemas import LANDED_SCHEMA, QUARANTINE_SCHEMA, with_batch_id
from botsieve.sources import topic
from botsieve.streaming.batches import replace_batch

LANDED_COLUMNS = [*topic.RECORD_KEY, *topic.INTERACTION_FIELDS]
QUARANTINE_COLUMNS = [*topic.RECORD_KEY, "value", "reason"]


def landing_batch_writer(landed_path: str, quarantine_path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function landing one micro-batch of topic records."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Decode once and keep both outputs of this batch for the two writes;
        # repeats of a record (replayed exports) collapse on the decoded rows.
        decoded = topic.decoded_with_status(batch.select(*topic.RECORD_KEY, "value")).distinct().persist()
        try:
            replace_batch(topic.landed_part(decoded), batch_id, landed_path)
            replace_batch(topic.quarantine_part(decoded), batch_id, quarantine_path)
        finally:
            decoded.unpersist()

    return write


def start_landing(
    messages: DataFrame,
    landed_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    writer: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start landing a stream of topic records (see the module description).

    ``writer`` replaces the batch function (default
    :func:`landing_batch_writer`), for instance to add auditing around it.
    """
    batch_writer = writer or landing_batch_writer(landed_path, quarantine_path)
    writer = (
        messages.select(*topic.RECORD_KEY, "value")
        .writeStream.foreachBatch(batch_writer)
        .option("checkpointLocation", checkpoint_path)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_landed(spark: SparkSession, landed_path: str) -> DataFrame:
    return spark.read.schema(with_batch_id(LANDED_SCHEMA)).parquet(landed_path).select(*LANDED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.schema(with_batch_id(QUARANTINE_SCHEMA)).parquet(quarantine_path).select(*QUARANTINE_COLUMNS)

"""The event topic: subscription options, topic dumps and payload decoding.

A record is identified by (topic, partition, offset). Decoding follows the
consumer's fixed payload schema: ``unix_time`` in epoch milliseconds,
``category_id``, ``ip`` and ``interactionType``. Payloads never fail a job:
anything that is not a JSON object decodes to four nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.payloads import (
    consumer_payload,
    has_key,
    payload_text,
    with_json_fields,
    with_json_object,
)
from botsieve.functions.timeconv import epoch_millis_to_time, epoch_seconds_to_time
from botsieve.schemas import CONSUMER_KEYS, LOGGER_KEYS

RECORD_KEY = ["topic", "partition", "offset"]
DEFAULT_TOPIC = "eventbot"
INTERACTION_FIELDS = ["event_time", "category_id", "ip", "interaction_type"]


def kafka_options(bootstrap_servers: str, topic: str = DEFAULT_TOPIC, starting_offsets: str = "latest") -> dict:
    """Options for ``spark.readStream.format("kafka")`` subscribing to the event topic.

    Lost offsets (retention ran out) are skipped instead of failing the query.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
    }


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC, **extra) -> DataFrame:
    """Subscribe to the event topic with Spark's Kafka source (needs the Kafka connector jar)."""
    reader = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic))
    return reader.options(**extra).load()


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) with its value, raw.

    An overlapping export repeats records whole, and a record's value is fixed
    by its offset, so dropping exact repeats of (key, value) leaves one row per
    record. This is a hash aggregate with no buffer that combines map-side, so
    even a record copied a million times reaches the shuffle once per task
    (``dropDuplicates`` on the key would sort to take the first binary value).
    A producer retry re-sends a payload at a new offset; that is a second
    record and is kept. Jobs that decode should rather decode first and
    de-duplicate the smaller decoded rows.
    """
    return messages.select(*RECORD_KEY, "value").distinct()


def with_interaction_fields(df: DataFrame, obj: str, keys: dict, time_unit: str) -> DataFrame:
    """Add the four interaction columns read from the parsed payload column ``obj``."""
    df = with_json_fields(
        df,
        obj,
        {
            "_unix_time": (keys["time"], "bigint"),
            "category_id": (keys["category"], "bigint"),
            "ip": (keys["ip"], "string"),
            "interaction_type": (keys["type"], "string"),
        },
    )
    to_time = epoch_millis_to_time if time_unit == "millis" else epoch_seconds_to_time
    return df.withColumn("event_time", to_time(F.col("_unix_time"))).drop("_unix_time")


def with_payload_object(messages: DataFrame, out: str = "_obj") -> DataFrame:
    """Add the parsed consumer payload object (null when the payload holds none)."""
    return with_json_object(messages, payload_text(F.col("value")), out, unwrap_string=True)


def decoded(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep``, the raw value, ``_no_object`` and the four decoded fields.

    The decoded fields come out of a one-row ``inline`` generator. Filters on
    them (such as "has an event time") then stay above the generator instead
    of being pushed down into the parse, where Catalyst would substitute the
    parse once per use and decode every payload several times.
    """
    df = with_payload_object(messages.select(*keep, "value"))
    df = with_interaction_fields(df, "_obj", CONSUMER_KEYS, "millis")
    row = F.struct(F.col("_obj").isNull().alias("_no_object"), *[F.col(c) for c in INTERACTION_FIELDS])
    return df.select(*keep, "value", F.inline(F.array(row)))


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records to typed interactions, keeping each record's position.

    Decoding follows the consumer's fixed payload schema. Works on bounded and
    streaming DataFrames alike; it is a projection only.
    """
    keep = RECORD_KEY if keep is None else keep
    return decoded(messages, keep).select(*keep, *INTERACTION_FIELDS)


LANDED = "landed"


def decoded_with_status(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every record decoded once, with a status: ``landed`` when it has an event time,
    else the reason it has none (null_value, not_object or no_event_time).

    The raw value is kept only for records that are not landed, so the result
    can be written as one table partitioned by status: landed interactions and
    the quarantine side by side, from a single pass over the payloads.
    """
    keep = RECORD_KEY if keep is None else keep
    df = decoded(messages, keep)
    status = (
        F.when(F.col("event_time").isNotNull(), F.lit(LANDED))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_no_object"), F.lit("not_object"))
        .otherwise(F.lit("no_event_time"))
    )
    return df.select(*keep, "value", *INTERACTION_FIELDS, status.alias("status")).withColumn(
        "value", F.when(F.col("status") != LANDED, F.col("value"))
    )


def landed_part(decoded_records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = RECORD_KEY if keep is None else keep
    return decoded_records.where(F.col("status") == LANDED).select(*keep, *INTERACTION_FIELDS)


def quarantine_part(decoded_records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = RECORD_KEY if keep is None else keep
    return decoded_records.where(F.col("status") != LANDED).select(*keep, "value", F.col("status").alias("reason"))


def split_decoded(messages: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode once and split into (landed, quarantined).

    landed: ``keep`` columns and the four fields, for records with an event
    time. quarantined: ``keep`` columns, the raw value and a reason
    (null_value, not_object or no_event_time) for the others.
    """
    df = decoded_with_status(messages, keep)
    return landed_part(df, keep), quarantine_part(df, keep)


def _is_log_event(obj: Column) -> Column:
    return has_key(obj, "type") & ~has_key(obj, "interactionType")


def with_payload_dialect(messages: DataFrame, out: str = "dialect") -> DataFrame:
    """Add which wire format each payload uses: null, quoted, log, consumer or damaged.

    * quoted: a JSON string whose content is a JSON object (double encoding).
    * log: an object with key ``type`` and without ``interactionType``
      (the traffic logger's dialect, with epoch seconds).
    * consumer: any other JSON object.
    * damaged: invalid UTF-8, empty text, arrays, bare literals, truncation.
    """
    df = with_payload_object(messages, "_obj")
    direct = F.col("_obj_inner").isNull()
    dialect = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(F.col("_obj").isNull(), F.lit("damaged"))
        .when(~direct, F.lit("quoted"))
        .when(_is_log_event(F.col("_obj")), F.lit("log"))
        .otherwise(F.lit("consumer"))
    )
    return df.withColumn(out, dialect).drop("_obj", "_obj_text", "_obj_inner")


REPAIRED = "repaired"


def repair_messages(messages: DataFrame) -> DataFrame:
    """Every record as a keyless message in the consumer's dialect, whichever dialect it came in.

    Events in the traffic logger's dialect get their seconds turned into
    milliseconds and their type key renamed. Wrapping, trailing commas and
    unknown keys go; fields of a wrong JSON type become null. ``status`` is
    ``repaired``, or why a record holds no event and keeps its value
    (``null_value``, ``not_object``).
    """
    df = with_payload_object(messages.select(*RECORD_KEY, "value"))
    df = with_json_fields(
        df.withColumn("_log", _is_log_event(F.col("_obj"))),
        "_obj",
        {
            "_time": ("unix_time", "bigint"),
            "category_id": ("category_id", "bigint"),
            "ip": ("ip", "string"),
            "_log_type": (LOGGER_KEYS["type"], "string"),
            "_consumer_type": (CONSUMER_KEYS["type"], "string"),
        },
    )
    event = consumer_payload(
        F.when(F.col("_log"), F.try_multiply(F.col("_time"), F.lit(1000).cast("long"))).otherwise(F.col("_time")),
        F.col("category_id"),
        F.col("ip"),
        F.when(F.col("_log"), F.col("_log_type")).otherwise(F.col("_consumer_type")),
    )
    status = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_obj").isNull(), F.lit("not_object"))
        .otherwise(F.lit(REPAIRED))
    )
    return df.select(
        *RECORD_KEY,
        F.lit(None).cast("binary").alias("key"),
        F.when(F.col("_obj").isNull(), F.col("value")).otherwise(event).alias("value"),
        status.alias("status"),
    )


def decode_logger_lines(df: DataFrame, obj: str) -> DataFrame:
    """Add the four interaction columns from a traffic-logger object (seconds, key ``type``)."""
    return with_interaction_fields(df, obj, LOGGER_KEYS, "seconds")


# Above this many (range, bucket) rows the offset ranges are joined by
# shuffle instead of broadcast (about 50 bytes per row).
MAX_BROADCAST_RANGES = 2_000_000


def assign_batches(records: DataFrame, offsets: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Tag topic records with the micro-batch whose recorded offset range holds them.

    ``offsets`` is a streaming checkpoint's offset log as rows (batch_id,
    topic, partition, start_offset, end_offset; end exclusive). This is a
    range join, made an equi-join by cutting offsets into buckets of
    ``bucket_width``: each range is listed once per bucket it touches (about
    one row per range plus one per ``bucket_width`` offsets), and records join
    on (topic, partition, bucket) with the range as a residual condition. A
    hot partition is spread over many buckets instead of landing in one task,
    and no record is compared with more than the ranges of its own bucket.
    Ranges of one partition do not overlap, so each record gets at most one
    batch; records outside every range are dropped. The listed ranges are
    counted first (a job over the offset log only): up to
    ``MAX_BROADCAST_RANGES`` they are broadcast, beyond that both sides are
    shuffled on the join key, whatever the planner would estimate.
    """
    width = F.lit(int(bucket_width))
    ranges = offsets.where(F.col("end_offset") > F.col("start_offset")).select(
        F.col("batch_id").cast("long").alias("batch_id"),
        F.col("topic").alias("_topic"),
        F.col("partition").alias("_partition"),
        "start_offset",
        "end_offset",
        F.explode(
            F.sequence(
                F.floor(F.col("start_offset") / width).cast("long"),
                F.floor((F.col("end_offset") - 1) / width).cast("long"),
            )
        ).alias("_bucket"),
    )
    tagged = records.withColumn("_bucket", F.floor(F.col("offset") / width).cast("long"))
    side = F.broadcast(ranges) if ranges.count() <= MAX_BROADCAST_RANGES else ranges.hint("shuffle_hash")
    joined = tagged.join(
        side,
        (tagged["topic"] == side["_topic"])
        & (tagged["partition"] == side["_partition"])
        & (tagged["_bucket"] == side["_bucket"])
        & (tagged["offset"] >= side["start_offset"])
        & (tagged["offset"] < side["end_offset"]),
    )
    return joined.select(*records.columns, "batch_id")

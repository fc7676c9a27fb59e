"""Jobs over a stored dump of the event topic (``wire_messages``).

A dump can repeat records whole (same topic, partition and offset), so every
job keeps one copy per record, dropping repeats after decoding; a producer
retry at a new offset stays a separate event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.config import run_dir, use_utc
from botsieve.operators.profile import profile_addresses
from botsieve.operators.rules import apply_rules, is_bot
from botsieve.operators.windows import tumbling_window
from botsieve.plans import detection
from botsieve.plans.interaction_jobs import verdict_sql
from botsieve.schemas import DECODED_RECORD_SCHEMA
from botsieve.sources import topic
from botsieve.sources.tables import read_table, spread_for_cpu


def load_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump's records (position and payload), spread for decoding.

    Repeats are dropped after decoding: a record decodes the same way every
    time, and the decoded fields are far smaller than raw payloads (which can
    carry long user-agent and referrer text), so the dedupe shuffle is cheaper.
    """
    use_utc(spark)
    messages = read_table(spark, tables_dir, "wire_messages").select(*topic.RECORD_KEY, "value")
    return spread_for_cpu(messages)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record decoded with the consumer's fixed payload schema."""
    return topic.decode_messages(load_messages(spark, tables_dir)).distinct()


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records that decode to no event time, with the raw value and the reason."""
    _, quarantined = topic.split_decoded(load_messages(spark, tables_dir))
    return quarantined.distinct()


def classify_payload_dialects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records counted by payload dialect."""
    tagged = topic.with_payload_dialect(load_messages(spark, tables_dir)).select(*topic.RECORD_KEY, "dialect")
    return tagged.distinct().groupBy("dialect").agg(F.count(F.lit(1)).alias("records"))


def land_dump(spark: SparkSession, tables_dir: str) -> str:
    """Decode the dump once into a table partitioned by status; return its path.

    The ``status=landed`` partition holds the typed interactions, the others
    the quarantine (raw value and reason), so undecodable records are set aside
    in the same pass that decodes the rest.
    """
    path = run_dir(spark, "landed_dump")
    decoded = topic.decoded_with_status(load_messages(spark, tables_dir)).distinct()
    decoded.write.partitionBy("status").parquet(path)
    return path


def detect_bots_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship detection over a whole topic dump, decoded in the consumer dialect.

    The dump is landed first (interactions plus quarantine, one decoding pass);
    detection then reads only the landed partition.
    """
    landed = topic.landed_part(spark.read.schema(DECODED_RECORD_SCHEMA).parquet(land_dump(spark, tables_dir)))
    return detection.detect_bots(landed)


# SQL statement of decoding, shared by the oracles below. DuckDB's json_valid
# is strict, so "exactly one JSON value" needs no extra check there.
DECODED_RECORDS_SQL = r"""
WITH rec AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value FROM wire_messages
), txt AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 ELSE trim(regexp_replace(trim(try(decode(value)), e' \t\n\r'), ',$', ''), e' \t\n\r') END AS t
  FROM rec
), obj AS (
  SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t
                 WHEN json_valid(t) AND json_type(t) = 'VARCHAR'
                      AND json_valid(trim(t::JSON ->> '$', e' \t\n\r'))
                      AND json_type(trim(t::JSON ->> '$', e' \t\n\r')) = 'OBJECT'
                 THEN trim(t::JSON ->> '$', e' \t\n\r') END AS o
  FROM txt
), dec AS (
  SELECT *,
    CASE WHEN json_type(o, '$.unix_time') IN ('UBIGINT', 'BIGINT')
              AND CAST(json_extract(o, '$.unix_time') AS HUGEINT) BETWEEN -62135596800000 AND 253402300799999
         THEN make_timestamp(CAST(json_extract(o, '$.unix_time') AS BIGINT) * 1000) END AS event_time,
    CASE WHEN json_type(o, '$.category_id') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract(o, '$.category_id') AS BIGINT) END AS category_id,
    CASE WHEN json_type(o, '$.ip') = 'VARCHAR' THEN o ->> '$.ip' END AS ip,
    CASE WHEN json_type(o, '$.interactionType') = 'VARCHAR' THEN o ->> '$.interactionType' END AS interaction_type
  FROM obj
)
"""

DECODE_MESSAGES_SQL = DECODED_RECORDS_SQL + """
SELECT topic, partition, "offset", event_time, category_id, ip, interaction_type FROM dec
"""

QUARANTINE_BAD_MESSAGES_SQL = DECODED_RECORDS_SQL + """
SELECT topic, partition, "offset", value,
       CASE WHEN value IS NULL THEN 'null_value' WHEN o IS NULL THEN 'not_object' ELSE 'no_event_time' END AS reason
FROM dec WHERE event_time IS NULL
"""

CLASSIFY_PAYLOAD_DIALECTS_SQL = DECODED_RECORDS_SQL + """
SELECT CASE WHEN value IS NULL THEN 'null'
            WHEN json_valid(t) AND json_type(t) = 'VARCHAR' AND o IS NOT NULL THEN 'quoted'
            WHEN json_valid(t) AND json_type(t) = 'OBJECT' AND json_exists(t, '$.type')
                 AND NOT json_exists(t, '$.interactionType') THEN 'log'
            WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN 'consumer'
            ELSE 'damaged' END AS dialect,
       count(*) AS records
FROM dec GROUP BY 1
"""

DETECT_BOTS_FROM_MESSAGES_SQL = DECODED_RECORDS_SQL + verdict_sql("dec")


def event_lateness(spark: SparkSession, tables_dir: str, delay_minutes: int = 10, max_lag_days: int = 30) -> DataFrame:
    """How late events reach each topic partition, to choose the watermark delay.

    Per topic partition, over distinct records with an event time: records,
    misdated_records (appended more than ``max_lag_days`` after their event
    time, which is then taken for wrong), and of the others late_records
    (appended more than ``delay_minutes`` after the event, so a watermark of that
    delay may drop them) and the lag in whole seconds that half, 90%, 99% and
    all of them stay within.
    """
    use_utc(spark)
    messages = spread_for_cpu(
        read_table(spark, tables_dir, "wire_messages").select(*topic.RECORD_KEY, "timestamp", "value")
    )
    decoded = topic.decode_messages(messages, keep=[*topic.RECORD_KEY, "timestamp"])
    timed = decoded.where(F.col("event_time").isNotNull()).select(*topic.RECORD_KEY, "timestamp", "event_time")
    return lateness(timed.distinct(), delay_minutes, max_lag_days)


def lateness(timed: DataFrame, delay_minutes: int = 10, max_lag_days: int = 30) -> DataFrame:
    """Lag figures of distinct records by topic partition, as :func:`event_lateness` describes them."""
    lag_ms = F.unix_millis("timestamp") - F.unix_millis("event_time")
    misdated = lag_ms > F.lit(max_lag_days * 24 * 3600 * 1000)
    # Whole seconds below a limit: a percentile keeps a count for each, not the records.
    lagged = timed.select("topic", "partition", misdated.alias("misdated"), F.when(~misdated, lag_ms).alias("lag_ms")).withColumn(
        "lag", F.floor(F.col("lag_ms") / 1000)
    )
    return lagged.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("misdated").alias("misdated_records"),
        F.count_if(F.col("lag_ms") > F.lit(delay_minutes * 60 * 1000)).alias("late_records"),
        *[
            F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY lag)").cast("long").alias(f"{name}_lag_seconds")
            for name, share in (("median", 0.5), ("p90", 0.9), ("p99", 0.99))
        ],
        F.max("lag").cast("long").alias("max_lag_seconds"),
    )


# The same with the time at which the topic received the record.
STAMPED_RECORDS_SQL = DECODED_RECORDS_SQL.replace(
    'SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value FROM wire_messages',
    'SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", "timestamp", value FROM wire_messages',
)

EVENT_LATENESS_SQL = STAMPED_RECORDS_SQL + """
, lags AS (
  SELECT topic, partition, epoch_ms("timestamp") - epoch_ms(event_time) AS ms FROM dec WHERE event_time IS NOT NULL
)
, dated AS (SELECT *, floor(ms / 1000)::BIGINT AS lag FROM lags WHERE ms <= 2592000000)
SELECT a.*, late_records, median_lag_seconds, p90_lag_seconds, p99_lag_seconds, max_lag_seconds
FROM (SELECT topic, partition, count(*) AS records, count(*) FILTER (WHERE ms > 2592000000) AS misdated_records
      FROM lags GROUP BY ALL) a
LEFT JOIN (SELECT topic, partition, count(*) FILTER (WHERE ms > 600000) AS late_records,
                  quantile_disc(lag, 0.5) AS median_lag_seconds, quantile_disc(lag, 0.9) AS p90_lag_seconds,
                  quantile_disc(lag, 0.99) AS p99_lag_seconds, max(lag) AS max_lag_seconds
           FROM dated GROUP BY ALL) b USING (topic, partition)
"""


# Above this many recorded micro-batches the per-batch watermarks are joined
# by shuffle instead of broadcast (a few dozen bytes per batch).
MAX_BROADCAST_BATCHES = 2_000_000


def late_rows_by_batch(spark: SparkSession, tables_dir: str, window: str = "60 seconds",
                       delay_minutes: int = 10) -> DataFrame:
    """Per recorded micro-batch, the rows the windowed detector drops as late.

    Distinct records with an event time are assigned to the micro-batch that
    ``batch_offsets`` records for them. The watermark in effect when batch b
    runs is the latest event time of batches before b minus the delay (none
    for the first batch); a row with an address is late when its window ends
    at or before it. Output per batch: rows, late_rows and the
    watermark. The per-batch table has one row per micro-batch, so ordering it
    in one task and broadcasting it back are bounded by the batch count, not
    by traffic.
    """
    decoded = topic.decode_messages(load_messages(spark, tables_dir))
    timed = decoded.where(F.col("event_time").isNotNull()).distinct()
    offsets = read_table(spark, tables_dir, "batch_offsets").dropDuplicates(["batch_id", "topic", "partition"])
    # One pass over the records leaves a small table, which then serves both the watermarks and the counts.
    end = tumbling_window(F.col("event_time"), window).getField("end")
    windows = topic.assign_batches(timed, offsets).groupBy(
        "batch_id", end.alias("_end"), F.col("ip").isNotNull().alias("_addressed")
    ).agg(F.count(F.lit(1)).alias("_rows"), F.max("event_time").alias("_latest"))
    path = run_dir(spark, "batch_windows")
    windows.write.parquet(path)
    windows = spark.read.schema(windows.schema).parquet(path)
    # Every timed row moves the watermark, with or without an address.
    per_batch = offsets.select("batch_id").distinct().join(
        windows.groupBy("batch_id").agg(F.max("_latest").alias("_latest")), "batch_id", "left"
    )
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    delay = F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
    marks = per_batch.select("batch_id", (F.max("_latest").over(before) - delay).alias("watermark"))
    # One row per recorded batch: broadcast it when the offset log is small
    # enough (counted on the offset log, not on the traffic), else join by shuffle.
    batch_count = offsets.select("batch_id").distinct().count()
    marks_side = F.broadcast(marks) if batch_count <= MAX_BROADCAST_BATCHES else marks
    counts = windows.where("_addressed").join(marks_side, "batch_id").groupBy("batch_id").agg(
        F.sum("_rows").alias("rows"), F.sum(F.when(F.col("_end") <= F.col("watermark"), F.col("_rows"))).alias("late_rows")
    )
    return marks.join(counts, "batch_id", "left").select(
        "batch_id",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
        "watermark",
    )


LATE_ROWS_BY_BATCH_SQL = DECODED_RECORDS_SQL + """
, ranges AS (SELECT DISTINCT batch_id, topic, partition, start_offset, end_offset FROM batch_offsets)
, batched AS (
  SELECT d.*, r.batch_id FROM dec d JOIN ranges r
    ON d.topic = r.topic AND d.partition = r.partition AND d."offset" >= r.start_offset AND d."offset" < r.end_offset
  WHERE d.event_time IS NOT NULL
)
, batch_max AS (SELECT batch_id, max(event_time) AS mx FROM batched GROUP BY batch_id)
, marks AS (
  SELECT b.batch_id, (SELECT max(mx) FROM batch_max p WHERE p.batch_id < b.batch_id) - INTERVAL 10 MINUTE AS watermark
  FROM (SELECT DISTINCT batch_id FROM ranges) b
)
SELECT m.batch_id, count(x.batch_id) AS rows,
       count(*) FILTER (WHERE to_timestamp(floor(epoch_us(x.event_time) / 60000000) * 60) + INTERVAL 60 SECOND
                              <= m.watermark) AS late_rows,
       m.watermark
FROM marks m LEFT JOIN (SELECT * FROM batched WHERE ip IS NOT NULL) x ON x.batch_id = m.batch_id
GROUP BY m.batch_id, m.watermark
"""


def audit_stream_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which bots the stream's batch boundaries hide or invent.

    The registry stream scores every micro-batch alone. Per address that is a bot
    over the whole topic or in at least one recorded batch: whether it is one
    overall, how many batches flag it, and how many hold a row of it.
    """
    landed = topic.landed_part(spark.read.schema(DECODED_RECORD_SCHEMA).parquet(land_dump(spark, tables_dir)))
    offsets = read_table(spark, tables_dir, "batch_offsets").dropDuplicates(["batch_id", "topic", "partition"])
    batched = topic.assign_batches(landed, offsets)
    per_batch = apply_rules(profile_addresses(batched, ["batch_id", "ip"]), keys=("batch_id", "ip"))
    verdicts = detection.profile_ips(landed).select(
        "ip", is_bot().alias("overall"), F.lit(0).alias("flagged"), F.lit(0).alias("present")
    ).unionByName(
        per_batch.select("ip", F.lit(False).alias("overall"), is_bot().cast("int").alias("flagged"), F.lit(1).alias("present"))
    )
    return verdicts.groupBy("ip").agg(
        F.max("overall").alias("flagged_overall"),
        F.sum("flagged").alias("flagged_batches"),
        F.sum("present").alias("batches"),
    ).where("flagged_overall OR flagged_batches > 0")


AUDIT_STREAM_VERDICTS_SQL = DECODED_RECORDS_SQL + f"""
, batched AS (
  SELECT d.*, r.batch_id
  FROM dec d JOIN (SELECT DISTINCT batch_id, topic, partition, start_offset, end_offset FROM batch_offsets) r
    ON d.topic = r.topic AND d.partition = r.partition AND d."offset" >= r.start_offset AND d."offset" < r.end_offset
  WHERE d.event_time IS NOT NULL
)
SELECT ip, bool_or(o) AS flagged_overall, sum(f)::BIGINT AS flagged_batches, sum(b)::BIGINT AS batches
FROM (
  SELECT ip, true AS o, 0 AS f, 0 AS b FROM ({verdict_sql("dec")})
  UNION ALL SELECT ip, false, 1, 0 FROM ({verdict_sql("batched", keys="batch_id, ip")})
  UNION ALL SELECT ip, false, 0, 1 FROM (SELECT DISTINCT batch_id, ip FROM batched)
) GROUP BY ip HAVING bool_or(o) OR sum(f) > 0
"""


def repair_topic_messages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Rewrite a topic dump so that every event in it is in the consumer's dialect.

    Messages go to ``path`` (a new folder), partitioned by status: the repaired
    ones beside those that hold no JSON object. Returns the fields of the repaired ones.
    """
    path = path or run_dir(spark, "repaired_messages")
    topic.repair_messages(load_messages(spark, tables_dir)).distinct().write.partitionBy("status").parquet(path)
    written = spark.read.schema(
        "topic string, partition int, offset long, key binary, value binary, status string"
    ).parquet(path)
    event = F.from_json(F.col("value").cast("string"), "unix_time long, category_id long, ip string, interactionType string")
    return written.where(F.col("status") == topic.REPAIRED).select(*topic.RECORD_KEY, event.alias("e")).select(
        *topic.RECORD_KEY, "e.unix_time", "e.category_id", "e.ip", F.col("e.interactionType").alias("interaction_type")
    )


REPAIR_TOPIC_MESSAGES_SQL = DECODED_RECORDS_SQL + """
, told AS (
  SELECT *, json_exists(o, '$.type') AND NOT json_exists(o, '$.interactionType') AS log,
         CASE WHEN json_type(o, '$.unix_time') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(o, '$.unix_time') AS HUGEINT) END AS stamp
  FROM dec WHERE o IS NOT NULL
)
SELECT topic, partition, "offset", TRY_CAST(CASE WHEN log THEN stamp * 1000 ELSE stamp END AS BIGINT) AS unix_time, category_id, ip,
       CASE WHEN NOT log THEN interaction_type WHEN json_type(o, '$.type') = 'VARCHAR' THEN o ->> '$.type' END AS interaction_type
FROM told
"""

"""Jobs over stored traffic-logger lines (``log_lines``: file, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import run_dir, use_utc
from botsieve.functions.payloads import encode_logger_line
from botsieve.operators import categories
from botsieve.plans import detection
from botsieve.plans.interaction_jobs import load_interactions, verdict_sql
from botsieve.schemas import PARSED_LINE_SCHEMA
from botsieve.sources import logs
from botsieve.sources.tables import read_table, spread_for_cpu


def load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "log_lines")


def load_lines_for_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_for_cpu(load_lines(spark, tables_dir))


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line holding one JSON object, decoded in the logger's dialect.

    All lines are decoded once into a table partitioned by status: the parsed
    lines, and the skipped ones with file, line number, text and reason.
    """
    path = run_dir(spark, "parsed_log_lines")
    logs.lines_with_status(load_lines_for_parsing(spark, tables_dir)).write.partitionBy("status").parquet(path)
    return logs.parsed_part(spark.read.schema(PARSED_LINE_SCHEMA).parquet(path))


def skipped_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that were skipped, with file, line number and reason."""
    return logs.skipped_log_lines(load_lines(spark, tables_dir))


def detect_bots_from_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship detection over the logger's files; a repeated line counts twice."""
    return detection.detect_bots(logs.parse_log_lines(load_lines_for_parsing(spark, tables_dir)))


def check_category_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses seen in more than five categories in the logs, with their categories.

    No time filter; lines without an address are left out.
    """
    parsed = logs.parse_log_lines(load_lines_for_parsing(spark, tables_dir)).where(F.col("ip").isNotNull())
    return categories.category_sets(parsed, "ip", min_members=6)


def export_json_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write interactions as logger-dialect JSON lines to ``path`` (a new folder); return the lines written."""
    out = path or run_dir(spark, "export_json_lines")
    write_json_lines(load_interactions(spark, tables_dir), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def write_json_lines(interactions: DataFrame, path: str) -> None:
    """One JSON object per line in the logger's dialect (seconds, key ``type``, nulls kept)."""
    lines = interactions.select(
        encode_logger_line(F.col("event_time"), F.col("category_id"), F.col("ip"), F.col("interaction_type")).alias(
            "value"
        )
    )
    lines.write.option("compression", "gzip").text(path)


def replay_log_to_topic(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish every stored line as a keyless message, here into a message folder (``path``, a new one)."""
    out = path or run_dir(spark, "replay_log_to_topic")
    write_messages(logs.lines_as_messages(load_lines(spark, tables_dir)), out)
    return spark.read.parquet(out)


def write_messages(messages: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write message rows to a folder (Parquet by default) or, with ``fmt="kafka"``, to a topic.

    With Kafka, ``options`` carries ``kafka.bootstrap.servers`` and ``topic``;
    only the key and value columns are published.
    """
    if fmt == "kafka":
        messages.select("key", "value").write.format("kafka").options(**(options or {})).save()
    else:
        messages.write.format(fmt).options(**(options or {})).save(path)


# Decoding of log lines in SQL: white space and one trailing comma dropped,
# then only lines that are exactly one JSON object.
PARSED_LINES_SQL = r"""
WITH txt AS (
  SELECT file, line_no, trim(regexp_replace(trim(line, e' \t\n\r'), ',$', ''), e' \t\n\r') AS t FROM log_lines
), obj AS (
  SELECT file, line_no, t AS o FROM txt WHERE json_valid(t) AND json_type(t) = 'OBJECT'
), parsed AS (
  SELECT file, line_no,
    CASE WHEN json_type(o, '$.unix_time') IN ('UBIGINT', 'BIGINT')
              AND CAST(json_extract(o, '$.unix_time') AS HUGEINT) BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(CAST(json_extract(o, '$.unix_time') AS BIGINT) * 1000000) END AS event_time,
    CASE WHEN json_type(o, '$.category_id') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract(o, '$.category_id') AS BIGINT) END AS category_id,
    CASE WHEN json_type(o, '$.ip') = 'VARCHAR' THEN o ->> '$.ip' END AS ip,
    CASE WHEN json_type(o, '$.type') = 'VARCHAR' THEN o ->> '$.type' END AS interaction_type
  FROM obj
)
"""

PARSE_LOG_LINES_SQL = PARSED_LINES_SQL + "SELECT * FROM parsed"

DETECT_BOTS_FROM_LOG_LINES_SQL = PARSED_LINES_SQL + verdict_sql("parsed")

CHECK_CATEGORY_SETS_SQL = PARSED_LINES_SQL + """
, pairs AS (SELECT DISTINCT ip, category_id FROM parsed WHERE ip IS NOT NULL)
SELECT ip, list(category_id ORDER BY category_id ASC NULLS FIRST) AS categories, count(*) AS category_count
FROM pairs GROUP BY ip HAVING count(*) > 5
"""

EXPORT_JSON_LINES_SQL = """
SELECT json_object('unix_time', CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT),
                   'category_id', category_id, 'ip', ip, 'type', interaction_type)::VARCHAR AS line
FROM interactions
"""

REPLAY_LOG_TO_TOPIC_SQL = """
SELECT file, line_no, CAST(NULL AS BLOB) AS key, encode(line) AS value FROM log_lines
"""

SKIPPED_LOG_LINES_SQL = r"""
WITH txt AS (
  SELECT file, line_no, line, trim(regexp_replace(trim(line, e' \t\n\r'), ',$', ''), e' \t\n\r') AS t FROM log_lines
)
SELECT file, line_no, line,
       CASE WHEN t = '' THEN 'blank' WHEN t IN ('[', ']') THEN 'framing' ELSE 'damaged' END AS reason
FROM txt WHERE NOT coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false)
"""

"""Jobs over a stored ``interactions`` table.

Each job takes the Spark session and the folder holding the tables, and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over tables registered under their names; the test suite runs them
with DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import DEFAULT_THRESHOLDS, use_utc
from botsieve.functions.timeconv import parse_utc_text, utc_text
from botsieve.operators import categories
from botsieve.operators.sessions import session_profiles
from botsieve.operators.windows import tag_windows as _tag_windows
from botsieve.plans import detection
from botsieve.sources.interactions import as_interactions, with_event_time
from botsieve.sources.tables import read_table


def load_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return as_interactions(read_table(spark, tables_dir, "interactions"))


# Shared SQL for the per-address profile; {where} and {keys} are filled per job.
_PROFILE_SQL = """
WITH p AS (
  SELECT {keys},
         count(*) AS request_count,
         count(DISTINCT category_id) + max(CASE WHEN category_id IS NULL THEN 1 ELSE 0 END) AS category_count,
         count(*) FILTER (WHERE interaction_type = 'click') AS clicks,
         count(*) FILTER (WHERE interaction_type = 'view') AS views
  FROM {source} {where}
  GROUP BY {keys}
), r AS (
  SELECT *, CASE WHEN views = 0 THEN 0.0
                 ELSE CAST((clicks * 100) // views AS DOUBLE) / 100 END AS click_view_ratio
  FROM p
)
SELECT {keys},
       views > 0 AND click_view_ratio > {max_ratio} AS high_click_ratio,
       request_count > {max_requests} AS too_many_requests,
       category_count > {max_categories} AS too_many_categories,
       click_view_ratio, request_count, category_count
FROM r
"""


def verdict_sql(source: str, keys: str = "ip", where: str = "WHERE event_time IS NOT NULL",
                thresholds=DEFAULT_THRESHOLDS, bots_only: bool = True) -> str:
    """SQL of the verdicts over ``source``; used by the ``*_SQL`` constants."""
    body = _PROFILE_SQL.format(
        keys=keys, source=source, where=where, max_ratio=float(thresholds.max_ratio),
        max_requests=int(thresholds.max_requests), max_categories=int(thresholds.max_categories),
    )
    if not bots_only:
        return body
    return f"SELECT * FROM ({body}) v WHERE high_click_ratio OR too_many_requests OR too_many_categories"


def detect_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: bots among all timed interactions, default thresholds."""
    return detection.detect_bots(load_interactions(spark, tables_dir))


DETECT_BOTS_SQL = verdict_sql("interactions")


def profile_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for every address with a timed interaction."""
    return detection.profile_ips(load_interactions(spark, tables_dir))


PROFILE_IPS_SQL = verdict_sql("interactions", bots_only=False)


def type_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed interactions per address and exact type."""
    return categories.type_histogram(with_event_time(load_interactions(spark, tables_dir)))


TYPE_HISTOGRAM_SQL = """
SELECT ip, interaction_type, count(*) AS events
FROM interactions
WHERE event_time IS NOT NULL AND interaction_type IS NOT NULL
GROUP BY ip, interaction_type
"""


def distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null categories per address, over every row."""
    return categories.distinct_categories(load_interactions(spark, tables_dir))


DISTINCT_CATEGORIES_SQL = """
SELECT ip, count(DISTINCT category_id) AS category_count FROM interactions GROUP BY ip
"""


def category_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category sets of addresses in more than five categories (null is a category)."""
    return categories.category_sets(load_interactions(spark, tables_dir), "ip", min_members=6)


CATEGORY_SETS_SQL = """
WITH pairs AS (SELECT DISTINCT ip, category_id FROM interactions)
SELECT ip,
       list(category_id ORDER BY category_id ASC NULLS FIRST) AS categories,
       count(*) AS category_count
FROM pairs GROUP BY ip HAVING count(*) > 5
"""


def approx_category_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct categories per address, with the exact count."""
    return categories.approx_category_count(with_event_time(load_interactions(spark, tables_dir)))


def windowed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per 60-second window and address."""
    return detection.windowed_profile(load_interactions(spark, tables_dir), "60 seconds")


_WINDOW_60 = """(SELECT *, to_timestamp(floor(epoch_us(event_time) / 60000000) * 60) AS window_start
   FROM interactions WHERE event_time IS NOT NULL)"""

WINDOWED_PROFILE_SQL = f"""
WITH p AS (
  SELECT window_start, ip, count(*) AS request_count,
         count(DISTINCT category_id) + max(CASE WHEN category_id IS NULL THEN 1 ELSE 0 END) AS category_count,
         count(*) FILTER (WHERE interaction_type = 'click') AS clicks,
         count(*) FILTER (WHERE interaction_type = 'view') AS views
  FROM {_WINDOW_60} GROUP BY window_start, ip)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, ip, request_count, category_count,
       clicks, views,
       CASE WHEN views = 0 THEN 0.0 ELSE CAST((clicks * 100) // views AS DOUBLE) / 100 END AS click_view_ratio
FROM p
"""


def windowed_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bots per 60-second window and address, default thresholds."""
    return detection.windowed_bots(load_interactions(spark, tables_dir), "60 seconds")


WINDOWED_BOTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, v.* EXCLUDE (window_start)
FROM ({verdict_sql(_WINDOW_60, keys="window_start, ip", where="")}) v
"""


def tag_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timed interaction with its 10-second window."""
    return _tag_windows(load_interactions(spark, tables_dir), "10 seconds")


TAG_WINDOWS_SQL = """
SELECT event_time, category_id, ip, interaction_type,
       to_timestamp(floor(epoch_us(event_time) / 10000000) * 10) AS window_start,
       to_timestamp(floor(epoch_us(event_time) / 10000000) * 10 + 10) AS window_end
FROM interactions WHERE event_time IS NOT NULL
"""


def parse_text_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of event times through ``yyyy-MM-dd HH:mm:ss`` UTC text."""
    timed = with_event_time(load_interactions(spark, tables_dir)).select("event_time")
    texted = timed.withColumn("time_text", utc_text(F.col("event_time")))
    return texted.withColumn("parsed_time", parse_utc_text(F.col("time_text")))


PARSE_TEXT_EVENT_TIMES_SQL = """
SELECT event_time, strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS time_text,
       date_trunc('second', event_time) AS parsed_time
FROM interactions WHERE event_time IS NOT NULL
"""


def detection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many addresses each combination of rules flags, for tuning thresholds.

    One row per combination of the three flags that occurs among flagged
    addresses, with the number of addresses and their requests.
    """
    bots = detection.detect_bots(load_interactions(spark, tables_dir))
    return bots.groupBy("high_click_ratio", "too_many_requests", "too_many_categories").agg(
        F.count(F.lit(1)).alias("addresses"), F.sum("request_count").alias("requests")
    )


DETECTION_SUMMARY_SQL = f"""
SELECT high_click_ratio, too_many_requests, too_many_categories, count(*) AS addresses,
       sum(request_count)::BIGINT AS requests
FROM ({DETECT_BOTS_SQL}) b
GROUP BY ALL
"""


def bot_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Activity sessions per address (30 minutes of quiet ends a session), with their metrics."""
    return session_profiles(load_interactions(spark, tables_dir), gap_seconds)


BOT_SESSIONS_SQL = """
WITH t AS (SELECT * FROM interactions WHERE event_time IS NOT NULL),
l AS (SELECT *, lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS prev FROM t),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) >= 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY ip ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM l
),
p AS (
  SELECT ip, sid, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS request_count,
         count(DISTINCT category_id) + max(CASE WHEN category_id IS NULL THEN 1 ELSE 0 END) AS category_count,
         count(*) FILTER (WHERE interaction_type = 'click') AS clicks,
         count(*) FILTER (WHERE interaction_type = 'view') AS views
  FROM s GROUP BY ip, sid
)
SELECT ip, session_start, session_end, request_count, category_count, clicks, views,
       CASE WHEN views = 0 THEN 0.0 ELSE CAST((clicks * 100) // views AS DOUBLE) / 100 END AS click_view_ratio
FROM p
"""

"""What bots do to the traffic figures, and traffic without them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from botsieve.config import run_dir
from botsieve.functions.ratio import floored_ratio
from botsieve.operators.sessions import session_profiles
from botsieve.plans import detection
from botsieve.plans.interaction_jobs import DETECT_BOTS_SQL, load_interactions

# Up to this many flagged addresses (under 100 bytes each) are broadcast, more are joined by shuffle.
MAX_BROADCAST_BOTS = 500_000


def mark_bots(rows: DataFrame, interactions: DataFrame) -> DataFrame:
    """Adds ``is_bot``: whether the row's address is a bot by all of ``interactions``. The null address is one like any other."""
    path = run_dir(rows.sparkSession, "flagged_addresses")
    detection.detect_bots(interactions).select(F.col("ip").alias("_bot")).write.parquet(path)
    bots = rows.sparkSession.read.schema("_bot string").parquet(path).withColumn("_found", F.lit(True))
    side = F.broadcast(bots) if bots.count() <= MAX_BROADCAST_BOTS else bots.hint("merge")
    marked = rows.join(side, F.col("ip").eqNullSafe(F.col("_bot")), "left")
    return marked.withColumn("is_bot", F.coalesce("_found", F.lit(False))).drop("_bot", "_found")


def split_bot_traffic(interactions: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the interactions of people and of bots to ``path``, apart from each other, and read both back."""
    mark_bots(interactions, interactions).write.partitionBy("is_bot").parquet(path)
    schema = StructType([*interactions.schema, StructField("is_bot", BooleanType())])
    stored = interactions.sparkSession.read.schema(schema).parquet(path)
    return stored.where("NOT is_bot").drop("is_bot"), stored.where("is_bot").drop("is_bot")


def remove_bot_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All interactions whose address is not a bot; those of bots are kept in a partition of their own beside them."""
    return split_bot_traffic(load_interactions(spark, tables_dir), run_dir(spark, "traffic"))[0]


REMOVE_BOT_TRAFFIC_SQL = f"""
WITH b AS ({DETECT_BOTS_SQL})
SELECT event_time, category_id, ip, interaction_type FROM interactions i
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.ip IS NOT DISTINCT FROM i.ip)
"""


def category_clicks_without_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, views and their ratio of every category, with and without the traffic of bots.

    Rows are counted by address and category before they meet the bots.
    """
    interactions = load_interactions(spark, tables_dir)
    counted = interactions.groupBy("ip", "category_id").agg(
        *[F.count_if(F.col("interaction_type") == kind).alias(f"{kind}s") for kind in ("click", "view")]
    )
    marked = mark_bots(counted, interactions)
    sums = marked.groupBy("category_id").agg(
        *[F.sum(name).alias(name) for name in ("clicks", "views")],
        *[F.sum(F.when(F.col("is_bot"), 0).otherwise(F.col(name))).alias(f"clean_{name}") for name in ("clicks", "views")],
    )
    return sums.select(
        "category_id", "clicks", "views", floored_ratio(F.col("clicks"), F.col("views")).alias("click_view_ratio"),
        "clean_clicks", "clean_views",
        floored_ratio(F.col("clean_clicks"), F.col("clean_views")).alias("clean_click_view_ratio"),
    )


CATEGORY_CLICKS_WITHOUT_BOTS_SQL = f"""
WITH b AS ({DETECT_BOTS_SQL})
, m AS (SELECT category_id, interaction_type, EXISTS (SELECT 1 FROM b WHERE b.ip IS NOT DISTINCT FROM i.ip) AS bot FROM interactions i)
, c AS (
  SELECT category_id, count(*) FILTER (WHERE interaction_type = 'click') AS clicks,
         count(*) FILTER (WHERE interaction_type = 'view') AS views,
         count(*) FILTER (WHERE interaction_type = 'click' AND NOT bot) AS clean_clicks,
         count(*) FILTER (WHERE interaction_type = 'view' AND NOT bot) AS clean_views
  FROM m GROUP BY category_id
)
SELECT category_id, clicks, views, CASE WHEN views = 0 THEN 0.0 ELSE (100 * clicks // views) / 100.0 END AS click_view_ratio,
       clean_clicks, clean_views,
       CASE WHEN clean_views = 0 THEN 0.0 ELSE (100 * clean_clicks // clean_views) / 100.0 END AS clean_click_view_ratio
FROM c
"""


def session_bots(
    spark: SparkSession,
    tables_dir: str,
    gap_seconds: int = 1800,
    max_per_minute: float = 10,
    max_categories: int = 5,
    max_ratio: float = 3,
) -> DataFrame:
    """Sessions of activity that break a bot rule, with requests judged by their rate.

    A pause of more than ``gap_seconds`` ends a session, and one under a minute
    counts as a minute.
    """
    # One microsecond, the resolution of times, turns "at least the gap" into "more than the gap".
    sessions = session_profiles(load_interactions(spark, tables_dir), gap_seconds + 1e-6)
    minutes = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(60e6)
    judged = sessions.withColumn("requests_per_minute", F.col("request_count") / F.greatest(minutes, F.lit(1.0))).select(
        "ip", "session_start", "session_end",
        ((F.col("views") > 0) & (F.col("click_view_ratio") > max_ratio)).alias("high_click_ratio"),
        (F.col("requests_per_minute") > max_per_minute).alias("too_many_requests"),
        (F.col("category_count") > max_categories).alias("too_many_categories"),
        "click_view_ratio", "request_count", "category_count", "requests_per_minute",
    )
    return judged.where("high_click_ratio OR too_many_requests OR too_many_categories")


SESSION_BOTS_SQL = """
WITH t AS (SELECT *, lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS before FROM interactions WHERE event_time IS NOT NULL)
, s AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR event_time - before > INTERVAL 30 MINUTE)
            OVER (PARTITION BY ip ORDER BY event_time) AS session FROM t
)
, p AS (
  SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS request_count,
         count(DISTINCT category_id) + max(CASE WHEN category_id IS NULL THEN 1 ELSE 0 END) AS category_count,
         count(*) FILTER (WHERE interaction_type = 'click') AS clicks, count(*) FILTER (WHERE interaction_type = 'view') AS views
  FROM s GROUP BY ip, session
)
, r AS (
  SELECT *, CASE WHEN views = 0 THEN 0.0 ELSE (100 * clicks // views) / 100.0 END AS click_view_ratio,
         request_count / greatest((epoch_us(session_end) - epoch_us(session_start)) / 60e6, 1.0) AS requests_per_minute
  FROM p
)
SELECT ip, session_start, session_end, views > 0 AND click_view_ratio > 3 AS high_click_ratio,
       requests_per_minute > 10 AS too_many_requests, category_count > 5 AS too_many_categories,
       click_view_ratio, request_count, category_count, requests_per_minute
FROM r WHERE (views > 0 AND click_view_ratio > 3) OR requests_per_minute > 10 OR category_count > 5
"""

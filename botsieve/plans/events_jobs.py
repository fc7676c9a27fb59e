"""Detection on the generic click-stream table ``events``, adapted to interactions.

Thresholds are tuned to that table's scale so that each rule is the sole
cause for some addresses (the defaults would flag every address on
categories alone and nobody on the other two rules).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import Thresholds, use_utc
from botsieve.operators.windows import ten_day_batch, utc_day_window
from botsieve.operators.profile import profile_addresses
from botsieve.operators.rules import apply_rules, only_bots
from botsieve.plans import detection
from botsieve.plans.interaction_jobs import verdict_sql
from botsieve.sources.interactions import with_event_time
from botsieve.sources.shared_events import events_as_interactions
from botsieve.sources.tables import read_table, spread_for_cpu

EVENTS_THRESHOLDS = Thresholds(max_requests=75, max_categories=55, max_ratio=1.5)
DAILY_THRESHOLDS = Thresholds(max_requests=5, max_categories=4, max_ratio=1.5)
TEN_DAY_THRESHOLDS = Thresholds(max_requests=28, max_categories=24, max_ratio=3.0)


def load_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return events_as_interactions(spread_for_cpu(read_table(spark, tables_dir, "events")))


def detect_bots_shared_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship detection over the adapted events table."""
    return detection.detect_bots(load_events(spark, tables_dir), EVENTS_THRESHOLDS)


def windowed_bots_shared_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bots per UTC calendar day and address."""
    timed = with_event_time(load_events(spark, tables_dir)).withColumn("_w", utc_day_window(F.col("event_time")))
    timed = timed.withColumn("window_start", F.col("_w.start")).withColumn("window_end", F.col("_w.end"))
    keys = ("window_start", "window_end", "ip")
    verdicts = apply_rules(profile_addresses(timed, list(keys)), DAILY_THRESHOLDS, keys=keys)
    return only_bots(verdicts).select(*detection.WINDOWED_VERDICT_COLUMNS)


def batch_bots_shared_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bots per fixed ten-day batch and address, each batch scored alone."""
    events = load_events(spark, tables_dir)
    return detection.batch_bots(events, ten_day_batch(F.col("event_time")), TEN_DAY_THRESHOLDS)


ADAPTED_EVENTS_SQL = r"""
WITH adapted AS (
  SELECT CAST(ts AS TIMESTAMP) AS event_time,
         CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                   AND json_type(props, '$.k') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(props, '$.k') AS BIGINT) END AS category_id,
         CASE WHEN user_id IS NOT NULL
              THEN '172.10.' || CAST(user_id // 255 AS VARCHAR) || '.' || CAST(user_id % 255 AS VARCHAR) END AS ip,
         event_type AS interaction_type
  FROM events
)
"""

DETECT_BOTS_SHARED_EVENTS_SQL = ADAPTED_EVENTS_SQL + verdict_sql("adapted", thresholds=EVENTS_THRESHOLDS)

_DAILY = "(SELECT *, date_trunc('day', event_time) AS window_start FROM adapted WHERE event_time IS NOT NULL)"

WINDOWED_BOTS_SHARED_EVENTS_SQL = ADAPTED_EVENTS_SQL + f"""
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, v.* EXCLUDE (window_start)
FROM ({verdict_sql(_DAILY, keys="window_start, ip", where="", thresholds=DAILY_THRESHOLDS)}) v
"""

_TEN_DAY = "(SELECT *, CAST((day(event_time) - 1) // 10 AS BIGINT) AS batch FROM adapted WHERE event_time IS NOT NULL)"

BATCH_BOTS_SHARED_EVENTS_SQL = ADAPTED_EVENTS_SQL + verdict_sql(
    _TEN_DAY, keys="batch, ip", where="", thresholds=TEN_DAY_THRESHOLDS
)

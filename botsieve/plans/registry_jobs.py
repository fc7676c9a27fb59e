"""Bot registry jobs: append this run's verdicts, merge them, read the latest verdicts.

The registry is a table of verdict rows keyed by address. Appends keep every
detection; a merged registry keeps one current row per address.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import DEFAULT_THRESHOLDS, Thresholds, run_dir, use_utc
from botsieve.functions.timeconv import utc_wall_clock
from botsieve.operators.profile import profile_addresses
from botsieve.operators.registry import latest_verdicts, merge_registry, verdict_changes, verdicts_to_registry
from botsieve.operators.rules import apply_rules, only_bots
from botsieve.plans import detection
from botsieve.plans.interaction_jobs import load_interactions, verdict_sql
from botsieve.schemas import REGISTRY_COLUMNS, REGISTRY_SCHEMA
from botsieve.sources.interactions import with_event_time
from botsieve.sources.tables import read_table


def now_millis() -> int:
    return int(time.time() * 1000)


def append_to_registry(
    verdicts: DataFrame, registry_path: str, register_date: int | None = None, fmt: str = "parquet", options=None
) -> int:
    """Append one registry row per verdict, all stamped with this write's time.

    The stamp is taken once on the Spark driver and written as a literal, so a
    retried task writes the same value. Parquet registries are partitioned by
    the write stamp: each run's rows are one folder, found without a scan.
    With ``fmt="org.apache.spark.sql.cassandra"`` the rows go to a Cassandra
    table through the Spark Cassandra connector (``options``: keyspace, table).
    Returns the stamp.
    """
    stamp = now_millis() if register_date is None else int(register_date)
    rows = verdicts_to_registry(verdicts, F.lit(stamp))
    if fmt == "parquet":
        rows.write.mode("append").partitionBy("register_date").parquet(registry_path)
    else:
        rows.write.mode("append").format(fmt).options(**(options or {})).save()
    return stamp


def read_registry(spark: SparkSession, registry_path: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(registry_path).select(*REGISTRY_COLUMNS)


def write_bot_registry(
    spark: SparkSession, tables_dir: str, path: str | None = None, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score the interactions and append the bots to the registry at ``path``; return the rows appended.

    Runs with the same path accumulate there. Without one, a new registry is begun.
    """
    registry = path or run_dir(spark, "bot_registry")
    bots = detection.detect_bots(load_interactions(spark, tables_dir), thresholds)
    stamp = append_to_registry(bots, registry)
    return read_registry(spark, registry).where(F.col("register_date") == F.lit(stamp))


def latest_bot_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest row per address of a registry that keeps every detection."""
    use_utc(spark)
    return latest_verdicts(read_table(spark, tables_dir, "bot_registry"))


def upsert_registry(spark: SparkSession, registry: DataFrame, verdicts: DataFrame, out_path: str,
                    register_date: int | None = None) -> DataFrame:
    """Merge verdicts into a registry and write the merged table to ``out_path``.

    The merged table is written to a new location rather than over its own
    input, so a failed run leaves the previous version intact.
    """
    stamp = now_millis() if register_date is None else int(register_date)
    merged = merge_registry(registry, verdicts_to_registry(verdicts, F.lit(stamp)))
    merged.write.parquet(out_path)
    return read_registry(spark, out_path)


def upsert_bot_registry(spark: SparkSession, tables_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The registry after merging this run's bots: one current row per address."""
    bots = detection.detect_bots(load_interactions(spark, tables_dir), thresholds)
    registry = read_table(spark, tables_dir, "bot_registry")
    return upsert_registry(spark, registry, bots, run_dir(spark, "merged_registry"))


LATEST_BOT_VERDICTS_SQL = """
SELECT DISTINCT ON (ip) ip, ratio, tot_requests, tot_categories, register_date, ratio_amount,
       tot_requests_amount, tot_categories_amount
FROM bot_registry
ORDER BY ip, register_date DESC, tot_requests_amount DESC, tot_categories_amount DESC, ratio_amount DESC,
         ratio DESC, tot_requests DESC, tot_categories DESC
"""


def registry_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address, how its latest verdict differs from the previous one (first, same or changed rules)."""
    use_utc(spark)
    return verdict_changes(read_table(spark, tables_dir, "bot_registry"))


REGISTRY_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM bot_registry),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY register_date DESC, tot_requests_amount DESC,
         tot_categories_amount DESC, ratio_amount DESC, ratio DESC, tot_requests DESC, tot_categories DESC) AS rn
  FROM d
)
SELECT a.ip,
       CASE WHEN b.ip IS NULL THEN 'first'
            WHEN a.ratio = b.ratio AND a.tot_requests = b.tot_requests AND a.tot_categories = b.tot_categories
            THEN 'same_rules' ELSE 'rules_changed' END AS change,
       a.register_date, a.ratio, a.tot_requests, a.tot_categories,
       b.register_date AS prev_register_date, b.ratio AS prev_ratio, b.tot_requests AS prev_tot_requests,
       b.tot_categories AS prev_tot_categories
FROM r a LEFT JOIN r b ON a.ip = b.ip AND b.rn = 2
WHERE a.rn = 1
"""


# A daily registry is two tables: rows of all runs, and a log of finished runs. Only the rows of
# each day's newest finished run count, so repeating a day replaces it without deleting anything,
# and what a failed run left behind is never seen.
_RUN_COLUMNS = "run_day date, run_id string, finished_at long"


def _add_run(rows: DataFrame, days: DataFrame, path: str, stamp: int) -> None:
    run_id = F.lit(uuid.uuid4().hex)
    rows.withColumn("run_id", run_id).write.mode("append").partitionBy("run_day").parquet(f"{path}/rows")
    finished = days.select("run_day").distinct().withColumn("run_id", run_id).withColumn("finished_at", F.lit(stamp).cast("long"))
    finished.write.mode("append").parquet(f"{path}/runs")


def register_days(
    interactions: DataFrame,
    path: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    register_date: int | None = None,
    days: Iterable[date] = (),
) -> None:
    """Score each UTC day of ``interactions`` alone and make its bots that day's rows of the registry at ``path``.

    A scheduled run passes one day, a backfill many; a day that was registered
    before is replaced, also when it has no bots any more. Name the ``days`` that
    a run covers, so that a day whose corrected rows are all gone is replaced too.
    """
    stamp = now_millis() if register_date is None else int(register_date)
    timed = with_event_time(interactions).withColumn("run_day", F.to_date(utc_wall_clock(F.col("event_time"))))
    verdicts = only_bots(apply_rules(profile_addresses(timed, ["run_day", "ip"]), thresholds, keys=("run_day", "ip")))
    named = interactions.sparkSession.createDataFrame([(day,) for day in days], "run_day date")
    covered = timed.select("run_day").union(named)
    _add_run(verdicts_to_registry(verdicts, F.lit(stamp), keep=["run_day"]), covered, path, stamp)


def import_registry(registry: DataFrame, path: str) -> None:
    """Put rows of an older registry into a daily one, under no day. Importing again replaces them."""
    day = F.lit(None).cast("date").alias("run_day")
    _add_run(registry.select(day, *REGISTRY_COLUMNS), registry.sparkSession.range(1).select(day), path, now_millis())


def read_daily_registry(spark: SparkSession, path: str) -> DataFrame:
    """All rows that count in the daily registry at ``path``, with their day."""
    rows = spark.read.schema(
        REGISTRY_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ") + ", run_id string, run_day date"
    ).parquet(f"{path}/rows")
    runs = spark.read.schema(_RUN_COLUMNS).parquet(f"{path}/runs")
    newest = runs.groupBy("run_day").agg(F.max(F.struct("finished_at", "run_id")).alias("_run"))
    newest = newest.select(F.col("run_day").alias("_day"), F.col("_run.run_id").alias("run_id"))
    counted = rows.join(newest, (rows["run_id"] == newest["run_id"]) & rows["run_day"].eqNullSafe(newest["_day"]), "left_semi")
    return counted.select("run_day", *REGISTRY_COLUMNS)


def daily_bot_registry(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Scheduled detection: the registry at ``path`` with ``bot_registry`` and one run for each day of ``interactions``."""
    use_utc(spark)
    path = path or run_dir(spark, "daily_bot_registry")
    import_registry(read_table(spark, tables_dir, "bot_registry"), path)
    register_days(load_interactions(spark, tables_dir), path)
    return read_daily_registry(spark, path)


# Without register_date, which is the time of writing.
DAILY_BOT_REGISTRY_SQL = f"""
SELECT NULL::DATE AS run_day, ip, ratio, tot_requests, tot_categories, ratio_amount, tot_requests_amount,
       tot_categories_amount
FROM bot_registry
UNION ALL
SELECT run_day, coalesce(ip, 'null'), high_click_ratio, too_many_requests, too_many_categories, click_view_ratio,
       request_count, category_count
FROM ({verdict_sql("(SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS run_day FROM interactions)", keys="run_day, ip")})
"""

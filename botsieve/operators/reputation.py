"""Suspicion scores that fade: every day that flags an address adds 1, which halves each week.

The scores are a lasting table. Each update writes a new version of it, named for its latest day, from
the version before and the new days' verdicts alone. All scores of a version are worth what they are on its
day, so two parts of an address's history add up once the older one has been aged to the newer one's day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.config import DEFAULT_THRESHOLDS, Thresholds
from botsieve.functions.timeconv import utc_wall_clock
from botsieve.operators.profile import profile_addresses
from botsieve.operators.rules import apply_rules, only_bots
from botsieve.sources.interactions import with_event_time

HALF_LIFE_DAYS = 7
_COLUMNS = ["ip", "suspicion", "flagged_days", "last_flagged"]
_SCHEMA = "ip string, suspicion double, flagged_days long, last_flagged date, as_of date"


def _faded(day: Column, now: Column, half_life: float) -> Column:
    return F.pow(F.lit(0.5), F.datediff(now, day) / F.lit(float(half_life)))


def add_days(
    interactions: DataFrame, path: str, since: date | None = None, half_life: float = HALF_LIFE_DAYS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> date | None:
    """Score each UTC day of ``interactions`` from ``since`` on alone and bring the table at ``path`` up to the latest of them.

    Builds on the newest version from before ``since``, so a repeated update replaces its
    own version, and earlier days' interactions aren't read again. Without ``since`` the table starts anew. Returns the
    latest day, or nothing if there are no timed rows.
    """
    spark = interactions.sparkSession
    timed = with_event_time(interactions).withColumn("day", F.to_date(utc_wall_clock(F.col("event_time"))))
    if since:
        timed = timed.where(F.col("day") >= F.lit(since))
    today = timed.agg(F.max("day")).first()[0]
    if today is None:
        return None
    now = F.lit(today)
    flagged = only_bots(apply_rules(profile_addresses(timed, ["day", "ip"]), thresholds, keys=("day", "ip")))
    parts = flagged.select("ip", _faded(F.col("day"), now, half_life).alias("suspicion"), F.lit(1).cast("long").alias("flagged_days"), F.col("day").alias("last_flagged"))
    if since:
        earlier = spark.read.schema(_SCHEMA).parquet(path).where(F.col("as_of") < F.lit(since))
        before = earlier.agg(F.max("as_of")).first()[0]
        if before:
            aged = F.col("suspicion") * _faded(F.lit(before), now, half_life)
            parts = parts.union(earlier.where(F.col("as_of") == F.lit(before)).select("ip", aged, "flagged_days", "last_flagged"))
    merged = parts.groupBy("ip").agg(
        F.sum("suspicion").alias("suspicion"), F.sum("flagged_days").alias("flagged_days"), F.max("last_flagged").alias("last_flagged")
    )
    merged.write.mode("overwrite").parquet(f"{path.rstrip('/')}/as_of={today}")
    return today


def read_reputation(spark: SparkSession, path: str, day: date) -> DataFrame:
    """The scores as they were on ``day``, the latest day of an update."""
    return spark.read.schema(_SCHEMA).parquet(path).where(F.col("as_of") == F.lit(day)).select(*_COLUMNS)

"""Times between an address's events, and addresses that keep to one interval as timers do.

Histograms of intervals merge by addition. An address's events are never sorted in one task: they are
put in order within hours, and the interval that leads from one hour to a later one is taken from the
hours' first and last events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.sources.interactions import with_event_time

_HOUR = 3_600_000_000


def _seconds(later: Column, earlier: Column) -> Column:
    """Whole seconds between two times in microseconds, halves rounded up."""
    return F.floor((later - earlier + 500_000) / 1_000_000).cast("long")


def interval_histogram(interactions: DataFrame) -> DataFrame:
    """How often each time between neighbouring events occurs per address (``ip``, ``seconds``, ``times``).

    Events at the same time count as one. The null address is one like any other.
    """
    times = with_event_time(interactions).select("ip", F.unix_micros("event_time").alias("at")).distinct()
    times = times.withColumn("hour", F.floor(F.col("at") / _HOUR))
    before = F.lag("at").over(Window.partitionBy("ip", "hour").orderBy("at"))
    within = times.select("ip", _seconds(F.col("at"), before).alias("seconds"))
    hours = times.groupBy("ip", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    last = F.lag("last").over(Window.partitionBy("ip").orderBy("hour"))
    between = hours.select("ip", _seconds(F.col("first"), last).alias("seconds"))
    found = within.union(between).where("seconds IS NOT NULL")
    return found.groupBy("ip", "seconds").agg(F.count("*").alias("times"))


def merge_histograms(*histograms: DataFrame) -> DataFrame:
    """One histogram from those of several periods. The interval from one period to the next is in none of them."""
    stacked = histograms[0]
    for histogram in histograms[1:]:
        stacked = stacked.unionByName(histogram)
    return stacked.groupBy("ip", "seconds").agg(F.sum("times").alias("times"))


def regular_addresses(histogram: DataFrame, min_intervals: int = 10, min_share: float = 0.5) -> DataFrame:
    """The most frequent interval of every address with ``min_intervals`` intervals, and whether it acts like ``clockwork``.

    Of equally frequent intervals the smallest counts. An address is regular if that interval is not 0 and makes
    up ``min_share`` of all.
    """
    best = F.max(F.struct("times", (-F.col("seconds")).alias("negative")))
    found = histogram.groupBy("ip").agg(F.sum("times").alias("intervals"), best.alias("best")).where(F.col("intervals") >= min_intervals)
    share = F.col("best.times") / F.col("intervals")
    seconds = -F.col("best.negative")
    return found.select(
        "ip", "intervals", seconds.alias("interval_seconds"), share.alias("regular_share"),
        ((seconds > 0) & (share >= min_share)).alias("clockwork"),
    )

"""Rule thresholds learned from the traffic of the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.config import DEFAULT_THRESHOLDS, Thresholds

_METRICS = {"request_count": "max_requests", "category_count": "max_categories", "click_view_ratio": "max_ratio"}


def metric_histograms(profiles: DataFrame) -> DataFrame:
    """How many of each day's profiles have each value of each metric (``day``, ``metric``, ``value``, ``profiles``).

    Histograms of any split of the profiles add up to that of all, so thresholds learned from parts are exact.
    """
    values = F.explode(F.array(*[F.struct(F.lit(x).alias("metric"), F.col(x).cast("double").alias("value")) for x in _METRICS]))
    return profiles.select("day", values.alias("_v")).groupBy("day", "_v.metric", "_v.value").agg(F.count("*").alias("profiles"))


def learned_thresholds(
    histograms: DataFrame, days: DataFrame, past_days: int = 7, percent: int = 99, defaults: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Thresholds of each of ``days``: per metric, the smallest value that ``percent`` % of the past days' profiles don't exceed.

    A day without any profile in the ``past_days`` calendar days before it takes the ``defaults``.
    """
    later = histograms.withColumn("day", F.explode(F.expr(f"transform(sequence(1, {int(past_days)}), x -> date_add(day, x))")))
    merged = later.join(days, "day", "left_semi").groupBy("day", "metric", "value").agg(F.sum("profiles").alias("profiles"))
    group = Window.partitionBy("day", "metric")
    upward = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = merged.select(
        "day", "metric", "value", F.sum("profiles").over(upward).alias("so_far"), F.sum("profiles").over(group).alias("total")
    ).where(F.col("so_far") * 100 >= F.col("total") * percent)
    found = reached.groupBy("day").agg(*[F.min(F.when(F.col("metric") == x, F.col("value"))).alias(name) for x, name in _METRICS.items()])
    return days.join(found, "day", "left").select(
        "day",
        *[F.coalesce(F.col(x).cast("long"), F.lit(getattr(defaults, x)).cast("long")).alias(x) for x in ("max_requests", "max_categories")],
        F.coalesce("max_ratio", F.lit(float(defaults.max_ratio))).alias("max_ratio"),
    )

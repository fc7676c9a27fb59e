"""The three bot rules and the verdict projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.config import DEFAULT_THRESHOLDS, Thresholds
from botsieve.functions.ratio import floored_ratio

FLAG_COLUMNS = ["high_click_ratio", "too_many_requests", "too_many_categories"]
METRIC_COLUMNS = ["click_view_ratio", "request_count", "category_count"]


def apply_rules(profiles: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, keys=("ip",)) -> DataFrame:
    """Turn profiles into verdicts: ``keys``, three flags, three metrics.

    * too_many_requests: request_count above ``max_requests``.
    * too_many_categories: category_count above ``max_categories``.
    * high_click_ratio: some views, and the floored ratio above ``max_ratio``.
      An address that only clicks has ratio 0 and never trips this rule.
    """
    ratio = (
        F.col("click_view_ratio")
        if "click_view_ratio" in profiles.columns
        else floored_ratio(F.col("clicks"), F.col("views"))
    )
    return profiles.select(
        *[F.col(k) for k in keys],
        ((F.col("views") > 0) & (ratio > F.lit(float(thresholds.max_ratio)))).alias("high_click_ratio"),
        (F.col("request_count") > F.lit(int(thresholds.max_requests))).alias("too_many_requests"),
        (F.col("category_count") > F.lit(int(thresholds.max_categories))).alias("too_many_categories"),
        ratio.cast("double").alias("click_view_ratio"),
        F.col("request_count").cast("long").alias("request_count"),
        F.col("category_count").cast("long").alias("category_count"),
    )


def is_bot() -> Column:
    """Whether a verdict has at least one flag set."""
    return F.col("high_click_ratio") | F.col("too_many_requests") | F.col("too_many_categories")


def only_bots(verdicts: DataFrame) -> DataFrame:
    """Keep verdicts with at least one flag set."""
    return verdicts.where(is_bot())

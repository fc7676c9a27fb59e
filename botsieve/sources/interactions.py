"""Typed interactions: the input every detector reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.schemas import INTERACTION_COLUMNS


def as_interactions(df: DataFrame) -> DataFrame:
    """Project the four interaction columns with their canonical types."""
    return df.select(
        F.col("event_time").cast("timestamp").alias("event_time"),
        F.col("category_id").cast("long").alias("category_id"),
        F.col("ip").cast("string").alias("ip"),
        F.col("interaction_type").cast("string").alias("interaction_type"),
    )


def with_event_time(df: DataFrame) -> DataFrame:
    """Drop rows without an event time: they belong to no window and are not scored."""
    return df.where(F.col("event_time").isNotNull())


def with_ip(df: DataFrame) -> DataFrame:
    """Drop rows without an address, before stores keyed on the address."""
    return df.where(F.col("ip").isNotNull())


__all__ = ["as_interactions", "with_event_time", "with_ip", "INTERACTION_COLUMNS"]

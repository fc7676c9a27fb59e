"""Was an address already registered as a bot at a given moment?

An as-of lookup in a registry that keeps every detection. An address can have
a row for each run of the detector, so its rows are grouped by day: one array
holds the registrations of an address within a day, another the last one of
each day. Neither grows with the traffic, and a lookup takes two equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MILLIS = 24 * 3600 * 1000


def _day(millis: Column) -> Column:
    """First millisecond of the UTC day."""
    return millis - F.pmod(millis, F.lit(DAY_MILLIS))


def registrations_by_day(registry: DataFrame) -> DataFrame:
    """Per address and day (``known_ip``, ``day``): the times of its registrations (``within``)."""
    return registry.groupBy(F.col("ip").alias("known_ip"), _day(F.col("register_date")).alias("day")).agg(
        F.collect_set("register_date").alias("within")
    )


def last_registrations(by_day: DataFrame) -> DataFrame:
    """Per address (``known_ip``): its last registration of each day (``days``)."""
    return by_day.groupBy("known_ip").agg(F.collect_set(F.array_max("within")).alias("days"))


def mark_known_bots(rows: DataFrame, by_day: DataFrame, last: DataFrame, millis: Column) -> DataFrame:
    """Add ``known_bot`` and ``registered_at``, the latest registration of the row's ``ip`` up to ``millis``.

    Rows without an address are looked up as ``null``, the text under which the registry stores them.
    """
    asked = rows.withColumn("_ip", F.coalesce("ip", F.lit("null"))).withColumn("_at", millis).withColumn("_day", _day(F.col("_at")))
    today = by_day.select(F.col("known_ip").alias("_ip"), F.col("day").alias("_day"), "within")
    found = asked.join(last.withColumnRenamed("known_ip", "_ip"), "_ip", "left").join(today, ["_ip", "_day"], "left")
    registered = F.coalesce(
        F.array_max(F.filter("within", lambda x: x <= F.col("_at"))),
        F.array_max(F.filter("days", lambda x: x < F.col("_day"))),
    )
    return found.select(*rows.columns, registered.alias("registered_at")).select(
        *rows.columns, F.col("registered_at").isNotNull().alias("known_bot"), "registered_at"
    )

"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from botsieve.schemas import INTERACTION_SCHEMA


def at(hh: int, mm: int, ss: int = 0, day: int = 12) -> dt.datetime:
    return dt.datetime(2018, 1, day, hh, mm, ss)


def interactions(spark, rows):
    """rows: (time, category_id, ip, interaction_type)."""
    return spark.createDataFrame(rows, INTERACTION_SCHEMA)


def by_ip(df) -> dict:
    return {r["ip"]: r.asDict() for r in df.collect()}

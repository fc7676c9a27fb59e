"""Registry rows: conversion, append, latest row per address, merge."""

import datetime as dt

from pyspark.sql import functions as F

from botsieve.config import Thresholds
from botsieve.operators.registry import latest_verdicts, merge_registry, verdicts_to_registry
from botsieve.plans.registry_jobs import (
    append_to_registry,
    import_registry,
    read_daily_registry,
    read_registry,
    register_days,
    upsert_registry,
)
from botsieve.schemas import REGISTRY_SCHEMA, VERDICT_SCHEMA
from tests.helpers import at, interactions


def reg(spark, rows):
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)


def test_null_address_is_stored_as_text(spark):
    v = spark.createDataFrame([(None, True, False, False, 3.5, 9, 1)], VERDICT_SCHEMA)
    row = verdicts_to_registry(v, F.lit(5)).collect()[0]
    assert row["ip"] == "null" and row["register_date"] == 5 and row["ratio_amount"] == 3.5


def test_latest_row_and_ties(spark):
    rows = [
        ("a", False, False, True, 10, 0.5, 3, 6),
        ("a", False, False, True, 20, 0.5, 3, 6),
        ("a", True, False, True, 20, 0.5, 3, 6),
        ("a", False, False, True, 20, 0.5, 3, 6),
        ("null", False, True, False, 1, 0.0, 2000, 1),
        ("b", False, False, True, 7, 0.1, 4, 9),
        ("b", False, False, True, 7, 0.2, 4, 9),
    ]
    got = {r["ip"]: tuple(r) for r in latest_verdicts(reg(spark, rows)).collect()}
    assert got["a"] == ("a", True, False, True, 20, 0.5, 3, 6)
    assert got["b"][5] == 0.2 and got["null"][6] == 2000


def test_merge_prefers_new_verdicts(spark):
    old = reg(spark, [("a", False, False, True, 10, 0.5, 3, 6), ("b", False, False, True, 10, 0.5, 3, 6)])
    new = reg(spark, [("a", True, False, False, 99, 4.0, 5, 1)])
    got = {r["ip"]: r["register_date"] for r in merge_registry(old, new).collect()}
    assert got == {"a": 99, "b": 10}


def test_append_leaves_existing_rows(spark, scratch):
    path = scratch + "/registry"
    v = spark.createDataFrame([("x", True, False, False, 3.5, 9, 1)], VERDICT_SCHEMA)
    first = append_to_registry(v, path, register_date=1)
    second = append_to_registry(v, path, register_date=2)
    got = sorted((r["ip"], r["register_date"]) for r in read_registry(spark, path).collect())
    assert (first, second) == (1, 2) and got == [("x", 1), ("x", 2)]


def test_upsert_rerun_keeps_fixed_columns(spark, scratch):
    old = reg(spark, [("b", False, False, True, 10, 0.5, 3, 6)])
    v = spark.createDataFrame([("a", True, False, False, 3.5, 9, 1)], VERDICT_SCHEMA)
    once = upsert_registry(spark, old, v, scratch + "/m1", register_date=100)
    twice = upsert_registry(spark, once, v, scratch + "/m2", register_date=200)
    assert sorted(map(tuple, twice.drop("register_date").collect())) == sorted(map(tuple, once.drop("register_date").collect()))
    assert {r["ip"]: r["register_date"] for r in twice.collect()} == {"a": 200, "b": 10}


def test_registry_without_rows_reads_empty(spark, scratch):
    v = spark.createDataFrame([], VERDICT_SCHEMA)
    append_to_registry(v, scratch + "/registry", register_date=1)
    assert read_registry(spark, scratch + "/registry").count() == 0


def test_repeated_day_replaces_its_rows(spark, scratch):
    path = scratch + "/daily"
    limits = Thresholds(max_requests=1, max_categories=9, max_ratio=9.0)
    import_registry(reg(spark, [("old", False, False, True, 10, 0.5, 3, 6)] * 2), path)
    register_days(interactions(spark, [(at(12, 0), 1, "a", "view")] * 2 + [(at(1, 0, day=13), 1, None, "view")] * 2), path, limits, 1)

    def rows():
        return sorted((str(r["run_day"]), r["ip"], r["register_date"]) for r in read_daily_registry(spark, path).collect())

    assert rows() == [("2018-01-12", "a", 1), ("2018-01-13", "null", 1), ("None", "old", 10), ("None", "old", 10)]
    # The day again, now without a bot: its row goes, all others stay.
    register_days(interactions(spark, [(at(12, 0), 1, "a", "view")]), path, limits, 2)
    assert rows() == [("2018-01-13", "null", 1), ("None", "old", 10), ("None", "old", 10)]
    # A day whose corrected rows are all gone is named.
    register_days(interactions(spark, []), path, limits, 3, days=[dt.date(2018, 1, 13)])
    assert rows() == [("None", "old", 10), ("None", "old", 10)]

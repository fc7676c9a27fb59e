"""Behaviour over time and in groups: small made-up tables, SQL, and a comparison of all pairs."""

import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from botsieve.operators import evidence, intervals, reputation, thresholds
from botsieve.operators.early_signs import early_signs, learn_signs, ranking_quality, score_signs
from botsieve.plans.interaction_jobs import load_interactions
from botsieve.schemas import INTERACTION_SCHEMA

COLUMNS = "event_time string, category_id long, ip string, interaction_type string"


def interactions(spark, rows):
    df = spark.createDataFrame(rows, COLUMNS)
    return df.withColumn("event_time", df["event_time"].cast("timestamp"))


def test_timers_are_found_across_hours_and_days(spark):
    rows = [(f"2026-03-0{2 + k // 20} {k % 20:02d}:59:59.{k % 5 * 90:03d}", k, "hourly", "view") for k in range(11)]
    rows += [(f"2026-03-02 12:00:{k * k % 60:02d}", 1, "human", "view") for k in range(40)] * 2
    rows += [(f"2026-03-02 23:59:{50 + k}", 1, None, "click") for k in range(10)] + [("2026-03-03 00:00:00.500", 1, None, "view"), (None, 1, None, "view")]
    rows += [(f"2026-03-02 12:00:0{k}", 1, "short", "view") for k in range(9)]
    found = intervals.regular_addresses(intervals.interval_histogram(interactions(spark, rows))).collect()
    assert {tuple(x)[:3] + (x["clockwork"],) for x in found if x["ip"] != "human"} == {("hourly", 10, 3600, True), (None, 10, 1, True)}


def test_histograms_of_periods_add_up(spark):
    rows = [(f"2026-03-02 1{h}:00:{k:02d}", 1, "a", "view") for h in range(2) for k in range(20)]
    parts = [intervals.interval_histogram(interactions(spark, x)) for x in (rows[:20], rows[20:])]
    merged = {tuple(x) for x in intervals.merge_histograms(*parts).collect()}
    assert merged == {("a", 1, 38)}
    assert {tuple(x) for x in intervals.interval_histogram(interactions(spark, rows)).collect()} == merged | {("a", 3581, 1)}


def test_thresholds_of_a_split_week_equal_those_of_the_whole(spark):
    rows = [(date(2026, 3, 1 + k % 6), f"ip{k}", k % 37, k % 5, k % 11 / 4) for k in range(700)]
    columns = "day date, ip string, request_count long, category_count long, click_view_ratio double"
    days = spark.createDataFrame([(date(2026, 3, 7),), (date(2026, 3, 1),)], "day date")
    whole = thresholds.metric_histograms(spark.createDataFrame(rows, columns))
    parts = [thresholds.metric_histograms(spark.createDataFrame(rows[k::3], columns)) for k in range(3)]
    split = parts[0].union(parts[1]).union(parts[2])
    want = {(date(2026, 3, 7), 36, 4, 2.5), (date(2026, 3, 1), 1000, 5, 3.0)}
    assert {tuple(x) for x in thresholds.learned_thresholds(whole, days).collect()} == want
    assert {tuple(x) for x in thresholds.learned_thresholds(split, days).collect()} == want


def test_daily_updates_equal_one_pass(spark, scratch):
    rows = [(f"2026-03-{d:02d} 12:00:00", c, f"bot{d % 3}", "view") for d in (2, 3, 4, 9, 11) for c in range(6)]
    rows += [("1970-01-05 00:00:00", c, "old", "view") for c in range(6)] + [("2026-03-12 00:00:00", 1, "human", "view")]
    table = interactions(spark, rows)
    today = reputation.add_days(table, f"{scratch}/once")
    reputation.add_days(table.where("event_time < '2026-03-03'"), f"{scratch}/daily")
    for day in (3, 4, 9, 11, 11, 12):
        own = table.where(f"to_date(event_time) = '2026-03-{day:02d}'")
        assert reputation.add_days(own, f"{scratch}/daily", since=date(2026, 3, day)) == date(2026, 3, day)
    once, daily = ({x["ip"]: tuple(x)[1:] for x in reputation.read_reputation(spark, f"{scratch}/{y}", today).collect()} for y in ("once", "daily"))
    assert once.keys() == daily.keys() == {"bot0", "bot1", "bot2", "old"}
    for ip, x in once.items():
        assert daily[ip][1:] == x[1:] and daily[ip][0] == pytest.approx(x[0])
    assert once["bot2"][0] == pytest.approx(0.5 ** (10 / 7) + 0.5 ** (1 / 7))


def test_evidence_spans_end_inclusive_and_begin_exclusive(spark):
    times = ["2026-03-02 12:30:00", "2026-03-02 12:30:00.001", "2026-03-02 13:00:00", "2026-03-03 12:00:00", "2026-03-03 12:30:00", "2026-03-03 12:30:00.001"]
    archive = interactions(spark, [(x, k, "a", "view") for k, x in enumerate(times)])
    stamp = int(datetime.fromisoformat("2026-03-03T12:30:00+00:00").timestamp() * 1000)
    registry = spark.createDataFrame([("a", stamp, True), ("a", stamp, False), ("b", stamp, True), ("a", stamp - 1_800_000, True)], "ip string, register_date long, ratio boolean")
    found = {(x["ip"], x["register_date"] - stamp): (x["request_count"], x["category_count"]) for x in evidence.evidence(registry, archive).collect()}
    assert found == {("a", 0): (4, 4), ("b", 0): (0, 0), ("a", -1_800_000): (4, 4)}


def test_lookups_skip_most_of_the_archive(spark, scratch):
    rows = [(f"2026-03-02 {k % 24:02d}:{k % 60:02d}:00", k, "busy" if k % 3 else f"ip{k % 50:02d}", "view") for k in range(6000)]
    evidence.write_archive(interactions(spark, rows), scratch + "/archive", files=12)
    after, until = datetime(2026, 3, 2, 5), datetime(2026, 3, 2, 6)
    found = evidence.look_up(evidence.read_archive(spark, scratch + "/archive"), "busy", after, until)
    assert found.count() == sum(ip == "busy" and "2026-03-02 05:00:00" < x <= "2026-03-02 06:00:00" for x, _, ip, _ in rows)
    assert "EqualTo(ip,busy)" in found._jdf.queryExecution().toString()
    touched = 0
    for file in evidence.read_archive(spark, scratch + "/archive").inputFiles():
        part = pq.read_table(file.removeprefix("file://"), columns=["event_time", "ip"]).to_pydict()
        names, busy = part["ip"], [x.replace(tzinfo=None) for x, ip in zip(part["event_time"], part["ip"], strict=True) if ip == "busy"]
        touched += min(names) <= "busy" <= max(names) and bool(busy) and min(busy) <= until and max(busy) > after
    assert 1 <= touched <= 3


def test_first_interactions_tell_bots(spark):
    """Made-up traffic: bots act every few seconds, others every few hours; nobody's own verdict enters their score."""
    start = datetime(2018, 1, 12)
    rows = [
        (start + timedelta(seconds=k * (3 if n % 3 == 0 else 7200)), k % 3, f"ip{n}", "view")
        for n in range(60) for k in range(10 + n % 4)
    ]
    rows += [(start, 1, "few", "view")] * 9 + [(None, 1, "few", "view"), (start, 1, None, "view")]
    rows += [(start, None, "same", None)] * 10 + [(start + timedelta(days=9, seconds=k), k, "ip1", "click") for k in range(50)]
    signs = early_signs(spark.createDataFrame(rows, INTERACTION_SCHEMA))
    judged = signs.withColumn("is_bot", F.expr("coalesce(try_cast(substring(ip, 3) AS int) % 3 = 0, true)"))
    scored = score_signs(judged, learn_signs(judged))
    got = {r["ip"]: r["score"] for r in scored.collect()}
    assert set(got) == {"same", *(f"ip{n}" for n in range(60))}
    assert all(0 <= x <= 1 for x in got.values())
    assert min(got[f"ip{n}"] for n in range(0, 60, 3)) > 0.8 > 0.2 > max(got[f"ip{n}"] for n in range(60) if n % 3)
    assert ranking_quality(scored).first()["quality"] > 0.98

    changed = judged.withColumn("is_bot", F.when(F.col("ip") == "ip5", ~F.col("is_bot")).otherwise(F.col("is_bot")))
    again = {r["ip"]: r["score"] for r in score_signs(changed, learn_signs(changed)).collect()}
    assert again["ip5"] == pytest.approx(got["ip5"]) and any(again[x] != pytest.approx(got[x]) for x in got)

    new = score_signs(signs, learn_signs(judged), new=True)
    assert {r["ip"]: r["score"] > 0.5 for r in new.where("ip IN ('ip3', 'ip4')").collect()} == {"ip3": True, "ip4": False}
    nothing = learn_signs(judged.where("false"))
    assert {r["score"] for r in score_signs(judged, nothing).collect()} == {0.5}
    assert ranking_quality(judged.where("false").withColumn("score", F.lit(0.5))).first()["quality"] is None

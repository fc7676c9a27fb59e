"""Jobs over small made-up tables, with every expected row written out."""

import json

from botsieve.plans import detection, events_jobs, interaction_jobs, registry_jobs, wire_jobs
from botsieve.schemas import REGISTRY_SCHEMA


def store(spark, folder, name, rows, schema, **casts):
    df = spark.createDataFrame(rows, schema)
    df.withColumns({k: df[k].cast(kind) for k, kind in casts.items()}).write.parquet(f"{folder}/{name}.parquet")


def store_interactions(spark, folder, rows):
    columns = "event_time string, category_id long, ip string, interaction_type string"
    store(spark, folder, "interactions", rows, columns, event_time="timestamp")


def store_events(spark, folder, rows):
    store(spark, folder, "events", rows, "ts string, user_id long, event_type string, props string", ts="timestamp_ntz")


def cells(df, *columns):
    """Sorted rows as text, so that times don't depend on the machine's zone."""
    found = df.select(*[df[c].cast("string") for c in columns or df.columns]).collect()
    return sorted((tuple(r) for r in found), key=str)


def test_windows_begin_inclusive_and_end_exclusive(spark, scratch):
    times = ["2026-03-02 12:00:00", "2026-03-02 12:00:09.999", "2026-03-02 12:00:10", "1970-01-01 00:00:01", "1969-12-31 23:59:59", None]
    store_interactions(spark, scratch, [(x, 1, "a", "view") for x in times])
    assert cells(interaction_jobs.tag_windows(spark, scratch), "event_time", "window_start", "window_end") == [
        ("1969-12-31 23:59:59", "1969-12-31 23:59:50", "1970-01-01 00:00:00"),
        ("1970-01-01 00:00:01", "1970-01-01 00:00:00", "1970-01-01 00:00:10"),
        ("2026-03-02 12:00:00", "2026-03-02 12:00:00", "2026-03-02 12:00:10"),
        ("2026-03-02 12:00:09.999", "2026-03-02 12:00:00", "2026-03-02 12:00:10"),
        ("2026-03-02 12:00:10", "2026-03-02 12:00:10", "2026-03-02 12:00:20"),
    ]


WINDOWED = [
    ("2026-03-02 12:00:00", 1, "a", "click"), ("2026-03-02 12:00:59.999", 1, "a", "click"), ("2026-03-02 12:00:30", None, "a", "view"),
    ("2026-03-02 12:01:00", 1, "a", "CLICK"), ("2026-03-02 12:00:30", 2, None, "view"), ("1970-01-01 00:00:01", 3, "a", None),
    (None, 4, "a", "click"),
    *[("2026-03-02 12:05:10", k, "crawler", "view") for k in range(6)],
    *[(f"2026-03-02 12:0{5 + k // 3}:10", k, "slow", "view") for k in range(6)],
]


def test_windowed_profile(spark, scratch):
    store_interactions(spark, scratch, WINDOWED[:7])
    want = [
        ("1970-01-01 00:00:00", "1970-01-01 00:01:00", "a", "1", "1", "0", "0", "0.0"),
        ("2026-03-02 12:00:00", "2026-03-02 12:01:00", "a", "3", "2", "2", "1", "2.0"),
        ("2026-03-02 12:00:00", "2026-03-02 12:01:00", None, "1", "1", "0", "1", "0.0"),
        ("2026-03-02 12:01:00", "2026-03-02 12:02:00", "a", "1", "1", "0", "0", "0.0"),
    ]
    assert cells(interaction_jobs.windowed_profile(spark, scratch)) == want
    stored = interaction_jobs.load_interactions(spark, scratch)
    assert cells(detection.windowed_profile(stored, long_windows=True)) == want


def test_windowed_bots_need_all_categories_in_one_window(spark, scratch):
    store_interactions(spark, scratch, WINDOWED)
    assert cells(interaction_jobs.windowed_bots(spark, scratch)) == [
        ("2026-03-02 12:05:00", "2026-03-02 12:06:00", "crawler", "false", "false", "true", "0.0", "6", "6")
    ]


def test_detection_summary(spark, scratch):
    rows = [("2026-03-02 12:00:00", k, ip, "view") for ip in ("p", None) for k in range(6)]
    rows += [("2026-03-02 12:00:00", 1, "r", x) for x in ["click"] * 4 + ["view"]] + [("2026-03-02 12:00:00", 1, "calm", "view")]
    store_interactions(spark, scratch, rows)
    assert cells(interaction_jobs.detection_summary(spark, scratch)) == [
        ("false", "false", "true", "2", "12"), ("true", "false", "false", "1", "5")
    ]


def test_bots_of_the_click_stream(spark, scratch):
    rows = [("2026-03-02 12:00:00", 255, "view", '{"k":1}')] * 76 + [("2026-03-02 12:00:00", 256, "view", '{"k":1}')] * 75
    store_events(spark, scratch, rows + [(None, 256, "view", None), ("2026-03-02 12:00:00", None, "view", "{")])
    assert cells(events_jobs.detect_bots_shared_events(spark, scratch)) == [
        ("172.10.1.0", "false", "true", "false", "0.0", "76", "1")
    ]


def test_daily_bots_of_the_click_stream(spark, scratch):
    parted = [("2026-03-02 23:59:59.999", 255, "view", '{"k":1}')] * 5 + [("2026-03-03 00:00:00", 255, "view", '{"k":1}')]
    props = ['{"k":1}', '{"k":2}', '{"k":3}', '{"k":4}', '{"k":"x"}']
    store_events(spark, scratch, parted + [(f"2026-03-02 0{k}:00:00", 1, "view", x) for k, x in enumerate(props)])
    assert cells(events_jobs.windowed_bots_shared_events(spark, scratch)) == [
        ("2026-03-02 00:00:00", "2026-03-03 00:00:00", "172.10.0.1", "false", "false", "true", "0.0", "5", "5")
    ]


def test_ten_day_bots_of_the_click_stream(spark, scratch):
    rows = [("2026-03-10 23:59:59", 1, "view", "{}")] * 29 + [("2026-03-10 23:59:59", 2, "view", "{}")] * 28
    rows += [("2026-03-11 00:00:00", 2, "view", "{}")] + [("2026-03-31 00:00:00", 3, "view", None)] * 29
    store_events(spark, scratch, rows)
    assert cells(events_jobs.batch_bots_shared_events(spark, scratch)) == [
        ("0", "172.10.0.1", "false", "true", "false", "0.0", "29", "1"), ("3", "172.10.0.3", "false", "true", "false", "0.0", "29", "1")
    ]


def test_late_rows_by_batch(spark, scratch):
    noon = 1772452800000  # 2026-03-02 12:00 UTC
    minutes = [(30, "a"), (40, None), (29, "a"), (29.99, "b"), (30, "a"), (0, None)]
    values = [json.dumps({"unix_time": int(noon + 60_000 * m), "ip": ip}).encode() for m, ip in minutes]
    store(spark, scratch, "wire_messages", [("t", 0, k, x) for k, x in enumerate(values)] * 2, "topic string, partition int, offset long, value binary")
    ranges = [(0, "t", 0, 0, 2), (1, "t", 0, 2, 6), (2, "t", 0, 6, 6)]
    store(spark, scratch, "batch_offsets", ranges, "batch_id long, topic string, partition int, start_offset long, end_offset long")
    assert cells(wire_jobs.late_rows_by_batch(spark, scratch)) == [
        ("0", "1", "0", None), ("1", "3", "2", "2026-03-02 12:30:00"), ("2", "0", "0", "2026-03-02 12:30:00")
    ]


def test_registry_changes(spark, scratch):
    def row(ip, date, ratio, requests):
        return ip, ratio, requests, False, date, 4.0, 5, 1

    rows = [row("new", 5, True, False)] * 2 + [row("same", 5, True, False), row("same", 9, True, False)]
    rows += [row("other", 7, True, True), row("other", 6, True, False), row("other", 1, False, True)]
    store(spark, scratch, "bot_registry", rows, REGISTRY_SCHEMA)
    assert cells(registry_jobs.registry_changes(spark, scratch), "ip", "change", "register_date", "tot_requests", "prev_register_date", "prev_tot_requests") == [
        ("new", "first", "5", "false", None, None),
        ("other", "rules_changed", "7", "true", "6", "false"),
        ("same", "same_rules", "9", "false", "5", "false"),
    ]

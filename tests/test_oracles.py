"""Every job with a SQL statement of its result, checked against DuckDB on the test tables."""

import os

import pytest

from botsieve.plans import events_jobs, interaction_jobs, log_jobs, registry_jobs, traffic_jobs, wire_jobs
from tests.compare import assert_same_rows

JOBS = [
    (interaction_jobs, "detect_bots"),
    (interaction_jobs, "profile_ips"),
    (interaction_jobs, "type_histogram"),
    (interaction_jobs, "distinct_categories"),
    (interaction_jobs, "category_sets"),
    (interaction_jobs, "windowed_profile"),
    (interaction_jobs, "windowed_bots"),
    (interaction_jobs, "tag_windows"),
    (interaction_jobs, "parse_text_event_times"),
    (wire_jobs, "decode_messages"),
    (wire_jobs, "quarantine_bad_messages"),
    (wire_jobs, "classify_payload_dialects"),
    (wire_jobs, "detect_bots_from_messages"),
    (log_jobs, "parse_log_lines"),
    (log_jobs, "detect_bots_from_log_lines"),
    (log_jobs, "check_category_sets"),
    (log_jobs, "export_json_lines"),
    (log_jobs, "replay_log_to_topic"),
    (events_jobs, "detect_bots_shared_events"),
    (events_jobs, "windowed_bots_shared_events"),
    (events_jobs, "batch_bots_shared_events"),
    (registry_jobs, "latest_bot_verdicts"),
    (log_jobs, "skipped_log_lines"),
    (interaction_jobs, "detection_summary"),
    (wire_jobs, "event_lateness"),
    (wire_jobs, "late_rows_by_batch"),
    (registry_jobs, "registry_changes"),
    (interaction_jobs, "bot_sessions"),
    (traffic_jobs, "remove_bot_traffic"),
    (traffic_jobs, "category_clicks_without_bots"),
    (traffic_jobs, "session_bots"),
    (wire_jobs, "audit_stream_verdicts"),
    (wire_jobs, "repair_topic_messages"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module, name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_sql(spark, data_root, folder, module, name):
    tables = os.path.join(data_root, folder)
    df = getattr(module, name)(spark, tables)
    assert_same_rows(df, getattr(module, name.upper() + "_SQL"), tables)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_approx_category_count_error_bounds(spark, data_root, folder):
    df = interaction_jobs.approx_category_count(spark, os.path.join(data_root, folder)).collect()
    errors = [abs(r["approx_count"] - r["exact_count"]) for r in df]
    assert all(e <= 0.2 * r["exact_count"] for e, r in zip(errors, df))
    assert sum(e <= 0.05 * r["exact_count"] for e, r in zip(errors, df)) >= 0.95 * len(df)
    assert all((r["approx_count"] == 0) == (r["exact_count"] == 0) for r in df)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registry_jobs_score_like_detect_bots(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    bots = interaction_jobs.detect_bots(spark, tables)
    written = registry_jobs.write_bot_registry(spark, tables)
    assert written.select("register_date").distinct().count() <= 1
    expected = sorted((r["ip"] if r["ip"] is not None else "null", r["request_count"]) for r in bots.collect())
    assert sorted((r["ip"], r["tot_requests_amount"]) for r in written.collect()) == expected
    merged = registry_jobs.upsert_bot_registry(spark, tables)
    assert merged.count() == merged.select("ip").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_registry_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = registry_jobs.daily_bot_registry(spark, tables).drop("register_date")
    # pandas has no dates, so DuckDB's arrive as midnights.
    rows = rows.withColumn("run_day", rows["run_day"].cast("timestamp"))
    assert_same_rows(rows, registry_jobs.DAILY_BOT_REGISTRY_SQL, tables)


def test_landed_dump_holds_interactions_and_quarantine(spark, data_root):
    from botsieve.schemas import DECODED_RECORD_SCHEMA
    from botsieve.sources import topic

    tables = os.path.join(data_root, "odd")
    decoded = spark.read.schema(DECODED_RECORD_SCHEMA).parquet(wire_jobs.land_dump(spark, tables))
    assert_same_rows(topic.quarantine_part(decoded), wire_jobs.QUARANTINE_BAD_MESSAGES_SQL, tables)
    landed = topic.landed_part(decoded)
    assert_same_rows(landed, wire_jobs.DECODE_MESSAGES_SQL.replace(
        "FROM dec\n", "FROM dec WHERE event_time IS NOT NULL\n"), tables)


def test_parsed_lines_table_lists_skipped_lines(spark, data_root):
    tables = os.path.join(data_root, "odd")
    parsed = log_jobs.parse_log_lines(spark, tables)
    location = parsed.inputFiles()[0].rsplit("/status=", 1)[0]
    skipped = (
        spark.read.parquet(location)
        .where("status <> 'parsed'")
        .selectExpr("file", "line_no", "line", "status AS reason")
    )
    assert_same_rows(skipped, log_jobs.SKIPPED_LOG_LINES_SQL, tables)

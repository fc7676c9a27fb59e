"""Run a batch job from the command line and write its result as Parquet.

    spark-submit --py-files botsieve.zip botsieve/__main__.py detect_bots /lake/tables /lake/out/bots
    python -m botsieve detect_bots /lake/tables /lake/out/bots
    python -m botsieve --list

The job reads ``<tables>/<name>.parquet`` tables and its result is written to
the output folder, which must not exist yet. Jobs that write something else than a
Parquet result (JSON lines, messages, a registry) write that to the output folder; the
registries there grow with every run.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from botsieve.plans import behaviour_jobs, events_jobs, interaction_jobs, log_jobs, registry_jobs, traffic_jobs, wire_jobs

JOBS = {
    "detect_bots": interaction_jobs.detect_bots,
    "profile_ips": interaction_jobs.profile_ips,
    "type_histogram": interaction_jobs.type_histogram,
    "distinct_categories": interaction_jobs.distinct_categories,
    "category_sets": interaction_jobs.category_sets,
    "approx_category_count": interaction_jobs.approx_category_count,
    "windowed_profile": interaction_jobs.windowed_profile,
    "windowed_bots": interaction_jobs.windowed_bots,
    "tag_windows": interaction_jobs.tag_windows,
    "parse_text_event_times": interaction_jobs.parse_text_event_times,
    "detection_summary": interaction_jobs.detection_summary,
    "bot_sessions": interaction_jobs.bot_sessions,
    "decode_messages": wire_jobs.decode_messages,
    "quarantine_bad_messages": wire_jobs.quarantine_bad_messages,
    "classify_payload_dialects": wire_jobs.classify_payload_dialects,
    "detect_bots_from_messages": wire_jobs.detect_bots_from_messages,
    "event_lateness": wire_jobs.event_lateness,
    "late_rows_by_batch": wire_jobs.late_rows_by_batch,
    "parse_log_lines": log_jobs.parse_log_lines,
    "skipped_log_lines": log_jobs.skipped_log_lines,
    "detect_bots_from_log_lines": log_jobs.detect_bots_from_log_lines,
    "check_category_sets": log_jobs.check_category_sets,
    "export_json_lines": log_jobs.export_json_lines,
    "replay_log_to_topic": log_jobs.replay_log_to_topic,
    "detect_bots_shared_events": events_jobs.detect_bots_shared_events,
    "windowed_bots_shared_events": events_jobs.windowed_bots_shared_events,
    "batch_bots_shared_events": events_jobs.batch_bots_shared_events,
    "write_bot_registry": registry_jobs.write_bot_registry,
    "upsert_bot_registry": registry_jobs.upsert_bot_registry,
    "latest_bot_verdicts": registry_jobs.latest_bot_verdicts,
    "registry_changes": registry_jobs.registry_changes,
    "daily_bot_registry": registry_jobs.daily_bot_registry,
    "audit_stream_verdicts": wire_jobs.audit_stream_verdicts,
    "repair_topic_messages": wire_jobs.repair_topic_messages,
    "remove_bot_traffic": traffic_jobs.remove_bot_traffic,
    "category_clicks_without_bots": traffic_jobs.category_clicks_without_bots,
    "session_bots": traffic_jobs.session_bots,
    "clockwork_addresses": behaviour_jobs.clockwork_addresses,
    "coordinated_bots": behaviour_jobs.coordinated_bots,
    "learned_threshold_bots": behaviour_jobs.learned_threshold_bots,
    "bot_reputation": behaviour_jobs.bot_reputation,
    "bot_evidence": behaviour_jobs.bot_evidence,
}

# These write to the output folder themselves.
WRITERS = {
    "daily_bot_registry", "export_json_lines", "repair_topic_messages", "replay_log_to_topic", "write_bot_registry"
}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="botsieve", description="Run a botsieve batch job.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), help="job to run")
    parser.add_argument("tables", nargs="?", help="folder holding <name>.parquet tables")
    parser.add_argument("out", nargs="?", help="output folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.tables and args.out):
        parser.error("job, tables and out are required")
    session = spark or SparkSession.builder.appName(f"botsieve-{args.job}").getOrCreate()
    if args.job in WRITERS:
        JOBS[args.job](session, args.tables, args.out)
    else:
        JOBS[args.job](session, args.tables).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

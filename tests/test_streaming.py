"""Streams driven one file per micro-batch: late data, state, per-batch scoring and restarts."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from botsieve.config import Thresholds
from botsieve.schemas import INTERACTION_SCHEMA, MESSAGE_SCHEMA, with_batch_id
from botsieve.streaming import bot_gate, landing, registry_stream, stateful
from tests.helpers import at

NEVER = Thresholds(max_requests=-1, max_categories=-1, max_ratio=-1.0)
LATE_BATCHES = [
    [(at(12, 0, 1), 1, "a", "view"), (at(12, 0, 2), 2, "a", "view")],
    [(at(12, 5, 0), 1, "b", "view")],
    [(at(12, 0, 3), None, "a", "view")],
    [(at(12, 30, 0), 1, "b", "view")],
    [(at(12, 30, 1), 1, "b", "view")],
    [(at(12, 0, 4), 4, "a", "view")],
]


def run_batches(spark, root, batches, schema, start, first=0):
    """Stage each batch as a new file and process it with an availableNow run."""
    for i, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/src/b{i:03d}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/src")
        query = start(stream)
        query.awaitTermination()
        assert query.exception() is None


def test_windowed_stream_drops_late_rows(spark, scratch):
    def start(stream):
        det = stateful.windowed_detection(stream, "10 seconds", "10 minutes", NEVER)
        return stateful.start_windowed_sink(det, f"{scratch}/out", f"{scratch}/ck", {"availableNow": True})

    run_batches(spark, scratch, LATE_BATCHES, INTERACTION_SCHEMA, start)
    got = sorted((r["ip"], r["window_start"], r["request_count"], r["category_count"])
                 for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [("a", at(12, 0, 0), 3, 3), ("b", at(12, 5, 0), 1, 1)]


def test_running_stream_counts_everything(spark, scratch):
    def start(stream):
        det = stateful.running_counts(stream)
        return stateful.start_running_sink(det, f"{scratch}/out", f"{scratch}/ck", {"availableNow": True})

    run_batches(spark, scratch, LATE_BATCHES, INTERACTION_SCHEMA, start)
    got = sorted((r["ip"], r["request_count"], r["category_count"])
                 for r in stateful.read_current_bots(spark, f"{scratch}/out", NEVER).collect())
    assert got == [("a", 4, 4), ("b", 3, 1)]


def test_running_updates_match_complete_mode(spark, scratch):
    def start(stream):
        det = stateful.running_counts(stream)
        return stateful.start_running_updates(det, f"{scratch}/out", f"{scratch}/ck", {"availableNow": True})

    run_batches(spark, scratch, LATE_BATCHES, INTERACTION_SCHEMA, start)
    got = sorted((r["ip"], r["request_count"], r["category_count"])
                 for r in stateful.read_current_bots_from_updates(spark, f"{scratch}/out", NEVER).collect())
    assert got == [("a", 4, 4), ("b", 3, 1)]
    # Only changed addresses are written: batch 1 touched b alone.
    assert spark.read.parquet(f"{scratch}/out").where("batch_id = 1").count() == 1


def test_running_updates_reverse_verdicts(spark, scratch):
    ratio_only = Thresholds(max_requests=10**6, max_categories=10**6, max_ratio=1.0)
    batches = [[(at(12, 0), 1, "a", "click")] * 3 + [(at(12, 0), 1, "a", "view"), (at(12, 0), 1, "c", "click")] * 2,
               [(at(12, 1), 1, "a", "view")] * 5]

    def start(stream):
        det = stateful.running_counts(stream)
        return stateful.start_running_updates(det, f"{scratch}/out", f"{scratch}/ck", {"availableNow": True})

    run_batches(spark, scratch, batches[:1], INTERACTION_SCHEMA, start)
    assert stateful.read_current_bots_from_updates(spark, f"{scratch}/out", ratio_only).count() == 1
    run_batches(spark, scratch, batches[1:], INTERACTION_SCHEMA, start, first=1)
    assert stateful.read_current_bots_from_updates(spark, f"{scratch}/out", ratio_only).count() == 0


def test_running_stream_verdicts_reverse(spark, scratch):
    ratio_only = Thresholds(max_requests=10**6, max_categories=10**6, max_ratio=1.0)
    batches = [[(at(12, 0), 1, "a", "click")] * 3 + [(at(12, 0), 1, "a", "view")], [(at(12, 1), 1, "a", "view")] * 5]

    def start(stream):
        det = stateful.running_counts(stream)
        return stateful.start_running_sink(det, f"{scratch}/out", f"{scratch}/ck", {"availableNow": True})

    run_batches(spark, scratch, batches[:1], INTERACTION_SCHEMA, start)
    assert stateful.read_current_bots(spark, f"{scratch}/out", ratio_only).count() == 1
    run_batches(spark, scratch, batches[1:], INTERACTION_SCHEMA, start, first=1)
    assert stateful.read_current_bots(spark, f"{scratch}/out", ratio_only).count() == 0


def message(offset, millis, ip, kind="view", category=1):
    """A made-up topic record in the consumer dialect."""
    payload = f'{{"unix_time":{millis},"category_id":{category},"ip":"{ip}","interactionType":"{kind}"}}'
    return ("eventbot", 0, offset, dt.datetime(2018, 1, 12), 1, None, payload.encode())


def test_registry_stream_scores_each_batch_alone(spark, scratch):
    b0 = [message(i, 1515759000000 + i, "x", category=i) for i in range(4)]
    b1 = [message(4 + i, 1515759100000 + i, "x", category=10 + i) for i in range(4)]
    b2 = [message(8 + i, 1515759200000 + i, "x", category=20 + i) for i in range(6)]

    def start(stream):
        return registry_stream.start_registry_stream(stream, f"{scratch}/reg", f"{scratch}/ck",
                                                     trigger={"availableNow": True})

    run_batches(spark, scratch, [b0, b1, b2], MESSAGE_SCHEMA, start)
    # Eight categories over the first two batches, but four per batch: only batch 2 trips the rule.
    got = [(r["batch_id"], r["ip"], r["tot_categories_amount"])
           for r in registry_stream.read_stream_registry(spark, f"{scratch}/reg").collect()]
    assert got == [(2, "x", 6)]


def test_registry_stream_restart_replaces_partial_output(spark, scratch):
    rows = [message(i, 1515759000000 + i, "x", category=i) for i in range(7)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/src/b000")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/src")
    limits = Thresholds(max_requests=1000, max_categories=2, max_ratio=3.0)
    full = registry_stream.registry_batch_writer(f"{scratch}/reg", limits, clock=lambda: 1)

    def crash(batch, batch_id):
        # Made-up failure: part of the batch is written, then the job stops before its commit.
        full(batch.where(F.col("offset") < 3), batch_id)
        raise RuntimeError("stopped before commit")

    q = registry_stream.start_registry_stream(stream, f"{scratch}/reg", f"{scratch}/ck", limits,
                                              trigger={"availableNow": True}, writer=crash)
    try:
        q.awaitTermination()
    except Exception:
        pass
    partial = registry_stream.read_stream_registry(spark, f"{scratch}/reg").collect()
    assert [(r["batch_id"], r["tot_categories_amount"]) for r in partial] == [(0, 3)]
    for _ in range(2):
        q = registry_stream.start_registry_stream(stream, f"{scratch}/reg", f"{scratch}/ck", limits,
                                                  trigger={"availableNow": True})
        q.awaitTermination()
        reg = registry_stream.read_stream_registry(spark, f"{scratch}/reg").collect()
        assert [(r["batch_id"], r["ip"], r["tot_categories_amount"]) for r in reg] == [(0, "x", 7)]


def test_landing_splits_and_lands_once(spark, scratch):
    # Made-up records: one good payload, one that is not JSON, one null value.
    rows = [message(0, 1515759000000, "x"), ("eventbot", 0, 1, dt.datetime(2018, 1, 12), 1, None, b"not json"),
            ("eventbot", 0, 2, dt.datetime(2018, 1, 12), 1, None, None)]

    def start(stream):
        return landing.start_landing(stream, f"{scratch}/land", f"{scratch}/q", f"{scratch}/ck", {"availableNow": True})

    run_batches(spark, scratch, [rows, [message(3, 1515759000001, "y")]], MESSAGE_SCHEMA, start)
    start(spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/src")).awaitTermination()
    landed = sorted(r["offset"] for r in landing.read_landed(spark, f"{scratch}/land").collect())
    quarantined = sorted((r["offset"], r["reason"]) for r in landing.read_quarantine(spark, f"{scratch}/q").collect())
    assert landed == [0, 3] and quarantined == [(1, "not_object"), (2, "null_value")]


def test_log_ingest_publishes_each_line_once_across_restarts(spark, scratch):
    import os

    from botsieve.streaming import log_ingest

    logs_dir = os.path.join(scratch, "logs")
    os.makedirs(logs_dir)

    def add(name, body):
        with open(os.path.join(logs_dir, name), "w") as fh:
            fh.write(body)

    def run():
        lines = log_ingest.read_log_stream(spark, logs_dir, max_files_per_trigger=1)
        q = log_ingest.start_log_ingest(lines, f"{scratch}/out", f"{scratch}/ck", trigger={"availableNow": True})
        q.awaitTermination()

    add("a.json", '[\n{"unix_time": 1, "ip": "x"},\n\n{"unix_time": 2\n')
    add("b.json", ' {"ip": "y"} , \n')
    run()
    add("c.json", "only line")
    run()
    run()
    got = sorted((r["file"], r["line_no"], r["key"], bytes(r["value"]))
                 for r in log_ingest.read_published(spark, f"{scratch}/out").collect())
    assert got == [
        ("a.json", 1, None, b"["), ("a.json", 2, None, b'{"unix_time": 1, "ip": "x"},'), ("a.json", 3, None, b""),
        ("a.json", 4, None, b'{"unix_time": 2'), ("b.json", 1, None, b' {"ip": "y"} , '),
        ("c.json", 1, None, b"only line"),
    ]


def test_compact_stream_registry_keeps_rows(spark, scratch):
    limits = Thresholds(max_requests=1000, max_categories=2, max_ratio=3.0)
    write = registry_stream.registry_batch_writer(f"{scratch}/reg", limits, clock=lambda: 1515759000000)
    for b in range(3):
        rows = [message(10 * b + i, 1515759000000 + i, f"ip{b}", category=i) for i in range(4)]
        write(spark.createDataFrame(rows, MESSAGE_SCHEMA), b)
    compacted = registry_stream.compact_stream_registry(spark, f"{scratch}/reg", f"{scratch}/by_day", tasks=4)
    got = sorted((r["batch_id"], r["ip"], str(r["register_day"])) for r in compacted.collect())
    assert got == [(0, "ip0", "2018-01-12"), (1, "ip1", "2018-01-12"), (2, "ip2", "2018-01-12")]


def test_rows_without_address_still_advance_the_watermark(spark, scratch):
    batches = [
        [(at(12, 30, 0), 1, None, "view"), (at(12, 0, 5), 1, "a", "view")],
        [(at(12, 0, 10), 2, "a", "view")],
        [(at(13, 0, 0), 1, "b", "view")],
    ]

    def start(stream):
        det = stateful.windowed_detection(stream, "60 seconds", "10 minutes", NEVER)
        return stateful.start_windowed_sink(det, f"{scratch}/out", f"{scratch}/ck", {"availableNow": True})

    run_batches(spark, scratch, batches, INTERACTION_SCHEMA, start)
    got = sorted((r["ip"], r["window_start"], r["request_count"]) for r in stateful.read_windowed(spark, f"{scratch}/out").collect())
    # The 12:30 row has no address but moves the watermark to 12:20, so the 12:00:10 row is late.
    assert got == [("a", at(12, 0, 0), 1)]


def test_landing_restart_after_partial_write_lands_each_record_once(spark, scratch):
    rows = [message(i, 1515759000000 + i, "x", category=i) for i in range(5)]
    rows.append(("eventbot", 0, 5, dt.datetime(2018, 1, 12), 1, None, b"{broken"))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/src/b000")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/src")
    full = landing.landing_batch_writer(f"{scratch}/land", f"{scratch}/q")

    def crash(batch, batch_id):
        # Made-up failure: part of the batch is landed, then the job stops before its commit.
        full(batch.where(F.col("offset") < 2), batch_id)
        raise RuntimeError("stopped before commit")

    q = landing.start_landing(stream, f"{scratch}/land", f"{scratch}/q", f"{scratch}/ck", {"availableNow": True},
                              writer=crash)
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert sorted(r["offset"] for r in landing.read_landed(spark, f"{scratch}/land").collect()) == [0, 1]
    for _ in range(2):
        q = landing.start_landing(stream, f"{scratch}/land", f"{scratch}/q", f"{scratch}/ck", {"availableNow": True})
        q.awaitTermination()
        assert sorted(r["offset"] for r in landing.read_landed(spark, f"{scratch}/land").collect()) == [0, 1, 2, 3, 4]
        assert [r["offset"] for r in landing.read_quarantine(spark, f"{scratch}/q").collect()] == [5]


def test_resumed_registry_redoes_only_uncommitted_batches(spark, scratch):
    # Batch 0 is committed. Batch 1 was stopped; its first three records alone look like a bot's.
    limits = Thresholds(max_requests=1000, max_categories=1000, max_ratio=2.0)
    kinds = ["click"] * 4 + ["view"] + ["click"] * 3 + ["view"] * 3
    messages = spark.createDataFrame([message(i, 1515759000000 + i, "x", kind) for i, kind in enumerate(kinds)], MESSAGE_SCHEMA)
    when = dt.datetime(2018, 1, 12)
    offsets = spark.createDataFrame(
        [(0, "eventbot", 0, 0, 5, when), (1, "eventbot", 0, 4, 11, None)],
        "batch_id long, topic string, partition int, start_offset long, end_offset long, committed_at timestamp",
    )
    registry = f"{scratch}/reg"
    registry_stream.registry_batch_writer(registry, limits)(messages.where("offset BETWEEN 4 AND 7"), 1)
    assert registry_stream.read_stream_registry(spark, registry).count() == 1
    redone = [
        registry_stream.resume_registry(messages, offsets, registry, f"{scratch}/commits", limits) for _ in range(2)
    ]
    assert redone == [[1], []]
    assert registry_stream.read_stream_registry(spark, registry).count() == 0


def test_known_bots_are_those_registered_before_arrival(spark, scratch):
    from botsieve.operators import known_bots

    day = known_bots.DAY_MILLIS
    registry = spark.createDataFrame(
        [("a", day + 5), ("a", day + 9), ("a", 3 * day), ("a", day + 9), ("null", 7)], "ip string, register_date long"
    )
    by_day = known_bots.registrations_by_day(registry)
    asked = [("a", 0), ("a", day + 4), ("a", day + 5), ("a", day + 8), ("a", 2 * day), ("a", 3 * day - 1), ("a", 3 * day),
             ("a", 9 * day), ("b", 9 * day), (None, 6), (None, 7), ("null", 8)]
    rows = spark.createDataFrame(asked, "ip string, at long")
    marked = known_bots.mark_known_bots(rows, by_day, known_bots.last_registrations(by_day), F.col("at")).collect()
    assert {(r["ip"], r["at"]): r["registered_at"] for r in marked} == dict(zip(asked, [
        None, None, day + 5, day + 5, day + 9, day + 9, 3 * day, 3 * day, None, None, 7, 7], strict=True))
    assert all(r["known_bot"] == (r["registered_at"] is not None) for r in marked) and len(marked) == len(asked)


def test_compacted_updates_give_the_same_verdicts(spark, scratch):
    log, compacted = f"{scratch}/out", f"{scratch}/compacted"

    def start(stream):
        return stateful.start_running_updates(stateful.running_counts(stream), log, f"{scratch}/ck", {"availableNow": True})

    def verdicts(**options):
        return sorted(map(tuple, stateful.read_current_bots_from_updates(spark, log, NEVER, **options).collect()))

    run_batches(spark, scratch, LATE_BATCHES[:3], INTERACTION_SCHEMA, start)
    assert stateful.compact_updates(spark, log, compacted) == 2
    assert verdicts(compacted=compacted) == verdicts()
    run_batches(spark, scratch, LATE_BATCHES[3:], INTERACTION_SCHEMA, start, first=3)
    assert verdicts(compacted=compacted) == verdicts()
    assert stateful.compact_updates(spark, log, compacted) == 5
    assert verdicts(compacted=compacted) == verdicts() and len(verdicts()) == 2


def test_gate_blocks_flagged_addresses_for_a_while(spark, scratch):
    """Blocked from the batch after the flag until the time is up, also across restarts and a batch that is run again."""
    hour = 3_600_000_000
    clock = [0, hour, 2 * hour, 3 * hour, 4 * hour].__getitem__
    writer = bot_gate.gate_batch_writer(f"{scratch}/gate", dt.timedelta(hours=3), Thresholds(max_requests=1), clock)

    def start(stream):
        return bot_gate.start_gate(stream, f"{scratch}/gate", f"{scratch}/ck", {"availableNow": True}, writer)

    def batch(first, *ips):
        found = [message(first + k, 1515759000000 + k, ip) for k, ip in enumerate(ips)]
        return [(*x[:6], x[6].replace(b'"None"', b"null")) for x in found]

    batches = [
        batch(0, "a", "a", "b"), batch(10, "a", None, None, "b"), batch(20, "a", "a", None, "b", "b"),
        batch(30, "a", "b", "a"), batch(40, "a", None),
    ]
    run_batches(spark, scratch, batches, MESSAGE_SCHEMA, start)
    again = spark.createDataFrame(batches[3], MESSAGE_SCHEMA)
    for _ in range(2):
        found = sorted((r["batch_id"], r["ip"] or "", r["held_rows"]) for r in bot_gate.report_blocks(spark, f"{scratch}/gate").collect())
        assert found == [(0, "a", 3), (1, "", 1), (2, "b", 1), (3, "a", 1)]
        assert sorted(r["offset"] for r in bot_gate.read_held(spark, f"{scratch}/gate").collect()) == [10, 20, 21, 22, 31, 40]
        passed = [r["offset"] for r in bot_gate.read_passed(spark, f"{scratch}/gate").collect()]
        assert sorted(passed) == [0, 1, 2, 11, 12, 13, 23, 24, 30, 32, 41]
        writer(again, 3)
    kept = spark.read.parquet(f"{scratch}/gate/blocks/batch_id=4").collect()
    assert sorted(r["ip"] for r in kept) == ["a", "b"]  # the block of rows without an address has ended


def test_gate_takes_many_recorded_batches_in_one_trigger(spark, scratch):
    """Same blocks as batch by batch, wherever the triggers end. The messages are made up."""
    flags = ["a", "a", "b"], ["a", "n", "n", "b"], ["a", "a", "n", "b", "b"], ["a", "b", "a"], ["a", "n"]
    planned = spark.createDataFrame([(k, at(k, 0, 0)) for k in range(5)], "batch_id long, planned_at timestamp")
    schema = with_batch_id(MESSAGE_SCHEMA)
    rows = [[(*message(10 * k + j, 1515759000000 + j, ip), k) for j, ip in enumerate(ips)] for k, ips in enumerate(flags)]
    for name, triggers in {"one": [rows], "two": [rows[:2], rows[2:]]}.items():
        path = f"{scratch}/{name}"
        writer = bot_gate.gate_batch_writer(path, dt.timedelta(hours=3), Thresholds(max_requests=1), planned=planned)
        for k, batches in enumerate(triggers):
            writer(spark.createDataFrame([row for batch in batches for row in batch], schema), k)
        found = sorted((r["batch_id"], r["ip"], r["held_rows"]) for r in bot_gate.report_blocks(spark, path).collect())
        assert found == [(0, "a", 3), (1, "n", 1), (2, "b", 1), (3, "a", 1)]
        assert sorted(r["offset"] for r in bot_gate.read_held(spark, path).collect()) == [10, 20, 21, 22, 31, 40]
        assert {r["batch_id"] for r in bot_gate.read_passed(spark, path).collect()} == {0, 1, 2, 3, 4}


def test_registry_scores_recorded_batches_of_one_trigger_alone(spark, scratch):
    """Two requests in one batch are flagged, two in two batches aren't. The messages are made up."""
    rows = [(*message(k, 1515759000000 + k, ip), batch) for k, (ip, batch) in enumerate([("a", 0), ("b", 0), ("a", 0), ("b", 1), ("c", 1), ("c", 1)])]
    messages = spark.createDataFrame(rows, with_batch_id(MESSAGE_SCHEMA))
    write = registry_stream.registry_batch_writer(f"{scratch}/reg", Thresholds(max_requests=1), recorded=True)
    for _ in range(2):  # a trigger that is run again replaces its rows
        write(messages, 0)
        found = registry_stream.read_stream_registry(spark, f"{scratch}/reg").collect()
        assert sorted((r["batch_id"], r["ip"]) for r in found) == [(0, "a"), (1, "c")]

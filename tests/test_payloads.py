"""Decoding of topic payloads and log lines, and their wire dialects."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from botsieve.functions.payloads import normalized_json_text
from botsieve.schemas import LOG_LINE_SCHEMA, MESSAGE_SCHEMA
from botsieve.sources import logs, topic

# Payloads and log lines below, damaged ones included, are made up for the tests.
CONSUMER = '{"unix_time":1515759000123,"category_id":1000,"ip":"172.10.0.1","interactionType":"view"}'
LOGGER = '{"unix_time":1515759000,"category_id":1000,"ip":"172.10.0.1","type":"click"}'


def messages(spark, payloads):
    rows = [
        ("eventbot", 0, i, dt.datetime(2018, 1, 12), 1, None, None if p is None else (p if isinstance(p, bytes) else p.encode()))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def decode_one(spark, payload):
    return topic.decode_messages(messages(spark, [payload])).collect()[0].asDict()


def test_consumer_payload(spark):
    got = decode_one(spark, CONSUMER)
    assert got["event_time"] == dt.datetime(2018, 1, 12, 12, 10, 0, 123000)
    assert (got["category_id"], got["ip"], got["interaction_type"]) == (1000, "172.10.0.1", "view")


def test_logger_dialect_on_the_consumer_schema(spark):
    got = decode_one(spark, LOGGER)
    assert got["interaction_type"] is None
    assert got["event_time"].year == 1970


@pytest.mark.parametrize("wrap", [CONSUMER + ",", "  " + CONSUMER + " ,\n", '"' + CONSUMER.replace('"', '\\"') + '"'])
def test_tolerated_wrappings(spark, wrap):
    assert decode_one(spark, wrap)["ip"] == "172.10.0.1"


def test_only_surroundings_of_a_payload_are_dropped(spark):
    texts = {
        '{"a": 1}': '{"a": 1}', ' {"a": 1},\n': '{"a": 1}', '{"a": 1} , ': '{"a": 1}', '{"a": 1},,': '{"a": 1},',
        "{": "{", "{,": "{", "}": "}", ",": "", "{ , }": "{ , }", '"{}",': '"{}"', None: None,
    }
    rows = spark.createDataFrame([(x,) for x in texts], "text string")
    assert dict(map(tuple, rows.select("text", normalized_json_text(F.col("text"))).collect())) == texts


def test_wrong_json_types_read_as_null(spark):
    got = decode_one(spark, '{"unix_time":1515759000123,"category_id":"x","ip":7,"interactionType":true}')
    assert got["event_time"] is not None
    assert (got["category_id"], got["ip"], got["interaction_type"]) == (None, None, None)


@pytest.mark.parametrize(
    "bad",
    ["not json", "{}", "", None, "[]", "null", CONSUMER[:40], CONSUMER + " junk", CONSUMER + " x}", CONSUMER + CONSUMER,
     CONSUMER + "," + CONSUMER, b"\xff\xfe{"],
)
def test_damaged_payloads_never_fail(spark, bad):
    got = decode_one(spark, bad)
    assert got["event_time"] is None


def test_quarantine_reasons(spark):
    df = messages(spark, [None, "not json", '{"ip":"a"}', CONSUMER])
    _, quarantined = topic.split_decoded(df)
    assert {r["offset"]: r["reason"] for r in quarantined.collect()} == {0: "null_value", 1: "not_object", 2: "no_event_time"}


def test_dialects(spark):
    quoted = '"' + CONSUMER.replace('"', '\\"') + '"'
    df = messages(spark, [None, quoted, LOGGER, CONSUMER, "[1]", "", '"just text"', b"\xc3\x28"])
    got = [r["dialect"] for r in topic.with_payload_dialect(df).orderBy("offset").collect()]
    assert got == ["null", "quoted", "log", "consumer", "damaged", "damaged", "damaged", "damaged"]


def test_record_repeated_whole_counts_once(spark):
    df = messages(spark, [CONSUMER, CONSUMER])
    repeated = df.unionByName(df.where("offset = 0"))
    assert topic.distinct_records(repeated).count() == 2


def test_log_lines(spark):
    lines = [
        ("f.json", 1, "["), ("f.json", 2, LOGGER + ","), ("f.json", 3, LOGGER + "  "), ("f.json", 4, ""),
        ("f.json", 5, LOGGER[:30]), ("f.json", 6, "]"), ("f.json", 7, '{"unix_time":1,"ip":"é"}'),
    ]
    df = spark.createDataFrame(lines, LOG_LINE_SCHEMA)
    parsed = {r["line_no"]: r.asDict() for r in logs.parse_log_lines(df).collect()}
    assert sorted(parsed) == [2, 3, 7]
    assert parsed[2]["event_time"] == dt.datetime(2018, 1, 12, 12, 10, 0)
    assert parsed[2]["interaction_type"] == "click" and parsed[7]["ip"] == "é"
    skipped = {r["line_no"]: r["reason"] for r in logs.skipped_log_lines(df).collect()}
    assert skipped == {1: "framing", 4: "blank", 5: "damaged", 6: "framing"}


def test_lines_as_messages_keep_text_unchanged(spark):
    df = spark.createDataFrame([("f", 1, ' {"a":1}, '), ("f", 2, "")], LOG_LINE_SCHEMA)
    got = {r["line_no"]: (r["key"], bytes(r["value"])) for r in logs.lines_as_messages(df).collect()}
    assert got == {1: (None, b' {"a":1}, '), 2: (None, b"")}


def test_read_log_files_numbers_lines_per_file(spark, scratch):
    import os

    for name, body in {"a.json": "x1\nx2\n\nx4\n", "b.json": "y1\ny2"}.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(body)
    got = sorted(map(tuple, logs.read_log_files(spark, scratch).collect()))
    assert got == [("a.json", 1, "x1"), ("a.json", 2, "x2"), ("a.json", 3, ""), ("a.json", 4, "x4"),
                   ("b.json", 1, "y1"), ("b.json", 2, "y2")]


def test_line_numbers_across_splits_of_one_file(spark, scratch):
    import os

    lines = [f'{{"n": {i}, "pad": "{"x" * (i % 50)}"}}' if i % 97 else "" for i in range(1, 20001)]
    with open(os.path.join(scratch, "big.json"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(scratch, "small.json"), "w") as fh:
        fh.write("a\nb\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
        df = logs.read_log_files(spark, scratch)
        assert spark.read.text(os.path.join(scratch, "big.json")).rdd.getNumPartitions() > 5
        got = {(r["file"], r["line_no"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {("big.json", i + 1): line for i, line in enumerate(lines)}
    expected.update({("small.json", 1): "a", ("small.json", 2): "b"})
    assert got == expected


def test_no_payload_passes_for_two_values(spark):
    for mark in ("end of payload", "", "x"):
        assert decode_one(spark, CONSUMER + f',"{mark}"],' + CONSUMER)["event_time"] is None

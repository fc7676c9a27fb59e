"""Cases with written-out results: redone batches, damaged payloads, large ids, odd file names, lag figures."""

import datetime as dt

from pyspark.sql import functions as F

from botsieve.functions.addresses import id_to_ip
from botsieve.functions.payloads import with_json_object
from botsieve.plans.wire_jobs import lateness
from botsieve.schemas import MESSAGE_SCHEMA
from botsieve.sources.logs import read_log_files
from botsieve.streaming import registry_stream
from tests.test_streaming import message


def test_redone_batch_without_bots_clears_partial_rows(spark, scratch):
    write = registry_stream.registry_batch_writer(f"{scratch}/reg", clock=lambda: 1)
    clicks = [message(i, 1515759000000 + i, "x", kind="click") for i in range(4)] + [message(4, 1515759000000, "x", kind="view")]
    views = [message(5 + i, 1515759000000 + i, "x", kind="view") for i in range(4)]
    write(spark.createDataFrame(clicks, MESSAGE_SCHEMA), 0)
    assert registry_stream.read_stream_registry(spark, f"{scratch}/reg").count() == 1
    write(spark.createDataFrame(clicks + views, MESSAGE_SCHEMA), 0)
    assert registry_stream.read_stream_registry(spark, f"{scratch}/reg").count() == 0


def test_only_single_objects_decode(spark):
    # Made-up payloads, some of them damaged on purpose.
    good = ['{"a":1}', ' {"a":1} ,', '"{\\"a\\":1}"', '{"a":{"b":[1,2]}}']
    bad = ['{"a":1}]}', '{"a":1}],[{"a":1}', '{"a":1}{"a":1}', '{"a":1} x', '"{\\"a\\":1}]}"', '{"a":1,"a":2}', '["a"]', "", "null"]
    rows = spark.createDataFrame([(x, x in good) for x in good + bad], "text string, good boolean")
    found = with_json_object(rows, F.col("text"), "o", unwrap_string=True).where(F.col("o").isNotNull() != F.col("good"))
    assert [r["text"] for r in found.collect()] == []


def test_addresses_of_large_ids(spark):
    ids = [0, 254, 255, 9007199254741759, None]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in ids], "id long").select(id_to_ip(F.col("id"))).collect()]
    assert got == [x if x is None else f"172.10.{x // 255}.{x % 255}" for x in ids]


def test_file_names_are_kept(spark, tmp_path):
    names = ["traffic é 1.json", "a+b%20c.json", "k=v.json"]
    for name in names:
        (tmp_path / name).write_text("{}\n")
    assert sorted(r["file"] for r in read_log_files(spark, str(tmp_path)).collect()) == sorted(names)


def test_lag_figures_leave_misdated_records_out(spark):
    now = dt.datetime(2026, 3, 2, 12)
    lags = [1, 2, 3, 700, None]
    rows = [("t", 0, now, dt.datetime(1970, 1, 2) if x is None else now - dt.timedelta(seconds=x)) for x in lags]
    got = lateness(spark.createDataFrame(rows, "topic string, partition int, timestamp timestamp, event_time timestamp"))
    assert tuple(got.first()) == ("t", 0, 5, 1, 1, 2, 700, 700, 700)

"""Source and sink options, and the non-Parquet sink paths (exercised with built-in formats)."""

import datetime as dt

from botsieve.plans.log_jobs import write_messages
from botsieve.plans.registry_jobs import append_to_registry
from botsieve.schemas import MESSAGE_SCHEMA, VERDICT_SCHEMA
from botsieve.sources.topic import kafka_options
from botsieve.streaming.registry_stream import registry_batch_writer


def test_kafka_subscription_options():
    opts = kafka_options("b1:9092,b2:9092")
    assert opts == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "eventbot",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }


def test_registry_append_through_another_format(spark, scratch):
    v = spark.createDataFrame([("x", True, False, False, 3.5, 9, 1)], VERDICT_SCHEMA)
    append_to_registry(v, None, register_date=7, fmt="json", options={"path": scratch + "/reg"})
    row = spark.read.json(scratch + "/reg").collect()[0]
    assert (row["ip"], row["register_date"], row["ratio"]) == ("x", 7, True)


def test_registry_stream_writer_through_another_format(spark, scratch):
    # Made-up consumer payloads.
    payloads = [
        f'{{"unix_time":{1515759000000 + i},"category_id":{i},"ip":"x","interactionType":"view"}}'.encode()
        for i in range(6)
    ]
    batch = spark.createDataFrame(
        [("eventbot", 0, i, dt.datetime(2018, 1, 12), 1, None, p) for i, p in enumerate(payloads)], MESSAGE_SCHEMA
    )
    write = registry_batch_writer(None, clock=lambda: 5, fmt="json", options={"path": scratch + "/reg"})
    write(batch, 3)
    row = spark.read.json(scratch + "/reg").collect()[0]
    assert (row["batch_id"], row["ip"], row["tot_categories_amount"], row["register_date"]) == (3, "x", 6, 5)


def test_message_sink_through_another_format(spark, scratch):
    df = spark.createDataFrame([("f", 1, None, b"{}")], "file string, line_no bigint, key binary, value binary")
    write_messages(df, scratch + "/msgs", fmt="parquet")
    assert spark.read.parquet(scratch + "/msgs").count() == 1

"""Laws that hold for any input: split invariance, round trips, detector consistency."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from botsieve import detect_bots, profile_ips
from botsieve.plans.log_jobs import write_json_lines
from botsieve.sources import logs
from tests.helpers import interactions

row = st.tuples(
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2026, 3, 2), max_value=dt.datetime(2026, 3, 9))),
    st.one_of(st.none(), st.integers(min_value=990, max_value=1010)),
    st.one_of(st.none(), st.sampled_from(["10.0.0.1", "10.0.0.2", " 10.0.0.2", "::1"])),
    st.one_of(st.none(), st.sampled_from(["click", "view", "Click", "purchase"])),
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_detect_bots_are_flagged_profiles(spark, rows):
    df = interactions(spark, rows)
    profiles = profile_ips(df).where("high_click_ratio OR too_many_requests OR too_many_categories")
    assert sorted(map(tuple, detect_bots(df).collect()), key=repr) == sorted(map(tuple, profiles.collect()), key=repr)


def test_export_then_parse_round_trips(spark, scratch):
    rows = [
        (dt.datetime(2026, 3, 2, 0, 0, 4, 414000), 1002, "172.20.14.3", "view"),
        (None, None, None, None),
        (dt.datetime(1970, 1, 21, 0, 0, 0), 7, 'quote " and é', " click"),
    ]
    df = interactions(spark, rows)
    write_json_lines(df, scratch + "/out")
    lines = spark.read.text(scratch + "/out").select(
        F.lit("f").alias("file"), F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )
    back = logs.parse_log_lines(lines).drop("file", "line_no")
    expected = df.withColumn("event_time", F.date_trunc("second", "event_time"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=30))
def test_consumer_payload_round_trips(spark, rows):
    from botsieve.functions import encode_consumer_payload
    from botsieve.sources import topic

    df = interactions(spark, rows).withColumn("event_time", F.date_trunc("millisecond", "event_time"))
    messages = df.select(
        F.lit("eventbot").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        encode_consumer_payload(*[F.col(c) for c in ["event_time", "category_id", "ip", "interaction_type"]]).alias(
            "value"
        ),
    )
    back = topic.decode_messages(messages).drop("topic", "partition", "offset")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


fragment = st.sampled_from(['{', '}', '"', ',', ':', '[', ']', 'null', '1e3', '-7', '"ip"', '"unix_time"',
                            '"interactionType"', ' ', '\\', 'é', '"x"', '1772409778500', 'true'])


@SETTINGS
@given(st.lists(st.lists(fragment, max_size=14).map("".join), min_size=1, max_size=25))
def test_any_payload_text_decodes_without_failing(spark, texts):
    # Made-up payload text: random JSON fragments, mostly damaged.
    from botsieve.sources import logs, topic

    rows = [("eventbot", 0, i, t.encode()) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    decoded = topic.decoded_with_status(messages).collect()
    assert len(decoded) == len(texts)
    assert {r["status"] for r in decoded} <= {"landed", "not_object", "no_event_time"}
    dialects = topic.with_payload_dialect(messages).select("dialect").collect()
    assert {r["dialect"] for r in dialects} <= {"consumer", "log", "quoted", "damaged"}
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file string, line_no bigint, line string")
    statuses = logs.lines_with_status(lines).collect()
    assert len(statuses) == len(texts)
    assert {r["status"] for r in statuses} <= {"parsed", "blank", "framing", "damaged"}


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_decoding_ignores_order_and_repeats(spark, rows):
    from botsieve.functions import encode_consumer_payload
    from botsieve.sources import topic

    df = interactions(spark, rows)
    base = df.select(
        F.lit("eventbot").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        encode_consumer_payload(*[F.col(c) for c in ["event_time", "category_id", "ip", "interaction_type"]]).alias(
            "value"
        ),
    )
    fixed = spark.createDataFrame(base.collect(), base.schema)
    once = topic.decode_messages(fixed).distinct()
    shuffled = topic.decode_messages(fixed.unionByName(fixed).repartition(3).orderBy(F.desc("offset"))).distinct()
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, shuffled.collect()), key=repr)

"""Column functions: ratio, addresses, time conversions and JSON encoding."""

import datetime as dt

from pyspark.sql import functions as F

from botsieve.functions import (
    encode_logger_line,
    epoch_millis_to_time,
    floored_ratio,
    id_to_ip,
    parse_utc_text,
    utc_text,
)


def test_floored_ratio_is_exact(spark):
    pairs = [(c, v) for v in range(1, 120) for c in range(0, 400, 7)] + [(5, 0)]
    df = spark.createDataFrame(pairs, "c long, v long").select("c", "v", floored_ratio(F.col("c"), F.col("v")).alias("r"))
    for c, v, r in df.collect():
        expected = 0.0 if v == 0 else (c * 100 // v) / 100
        assert r == expected, (c, v, r)


def test_id_to_ip(spark):
    df = spark.createDataFrame([(0,), (254,), (255,), (65000,), (None,)], "u long")
    got = [r[0] for r in df.select(id_to_ip(F.col("u"))).collect()]
    assert got == ["172.10.0.0", "172.10.0.254", "172.10.1.0", "172.10.254.230", None]


def test_epoch_out_of_range_is_null(spark):
    df = spark.createDataFrame([(1515759000123,), (9 * 10**18,), (None,)], "m long")
    got = [r[0] for r in df.select(epoch_millis_to_time(F.col("m"))).collect()]
    assert got[0] == dt.datetime(2018, 1, 12, 12, 10, 0, 123000) and got[1:] == [None, None]


def test_utc_text_round_trip_ignores_session_zone(spark):
    import calendar

    micros = calendar.timegm((2026, 3, 8, 6, 30, 5)) * 1_000_000 + 250_000
    df = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("t"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = (
            df.select("t", utc_text(F.col("t")).alias("s"))
            .select("s", (F.unix_micros(parse_utc_text(F.col("s"))) == F.lit(micros - 250_000)).alias("same"))
            .collect()[0]
        )
        assert row["s"] == "2026-03-08 06:30:05" and row["same"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    bad = spark.createDataFrame([("2026-3-8 1:2:3",), ("2026-02-30 00:00:00",), ("x",)], "s string")
    assert [r[0] for r in bad.select(parse_utc_text(F.col("s"))).collect()] == [None, None, None]


def test_encode_logger_line_keeps_nulls(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 12, 12, 10, 0, 999000), None, "a\"b", None)],
                               "t timestamp, c long, ip string, ty string")
    line = df.select(encode_logger_line(*[F.col(c) for c in ["t", "c", "ip", "ty"]])).collect()[0][0]
    assert line == '{"unix_time":1515759000,"category_id":null,"ip":"a\\"b","type":null}'


def test_cluster_settings_scale_with_input():
    from botsieve.config import cluster_settings

    small, large = cluster_settings(10 * 1024**3), cluster_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) > 200 and large["spark.sql.adaptive.enabled"] == "true"
    assert large["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")

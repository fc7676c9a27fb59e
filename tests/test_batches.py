"""Assigning topic records to recorded micro-batches by offset range."""

import pytest

from botsieve.sources import topic

MESSAGES = "topic string, partition int, offset bigint, value binary"
OFFSETS = "batch_id bigint, topic string, partition int, start_offset bigint, end_offset bigint"


@pytest.mark.parametrize("broadcast_limit", [2_000_000, 0])
def test_records_get_the_batch_whose_range_holds_them(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(topic, "MAX_BROADCAST_RANGES", broadcast_limit)
    # Made-up records over two partitions; batch 1 has an empty range in partition 1.
    records = spark.createDataFrame(
        [("t", p, o, b"x") for p in (0, 1) for o in range(0, 40)], MESSAGES
    )
    offsets = spark.createDataFrame(
        [(0, "t", 0, 0, 13), (1, "t", 0, 13, 30), (2, "t", 0, 30, 40),
         (0, "t", 1, 0, 25), (1, "t", 1, 25, 25), (2, "t", 1, 25, 35)],
        OFFSETS,
    )
    got = {(r["partition"], r["offset"]): r["batch_id"] for r in topic.assign_batches(records, offsets, 8).collect()}
    expected = {}
    for b, _, p, start, end in [(0, "t", 0, 0, 13), (1, "t", 0, 13, 30), (2, "t", 0, 30, 40),
                                (0, "t", 1, 0, 25), (2, "t", 1, 25, 35)]:
        expected.update({(p, o): b for o in range(start, end)})
    assert got == expected

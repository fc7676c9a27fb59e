"""Splitting traffic into that of people and of bots."""

from botsieve.plans.traffic_jobs import split_bot_traffic


def test_split_leaves_its_input_as_it_is(spark, scratch):
    columns = "event_time timestamp, category_id long, ip string, interaction_type string"
    rows = spark.createDataFrame([(None, 1, "a", "view")], columns)
    before = rows.columns
    people, bots = split_bot_traffic(rows, scratch + "/traffic")
    assert rows.columns == people.columns == bots.columns == before and len(rows.schema) == 4
    assert (people.count(), bots.count()) == (1, 0)

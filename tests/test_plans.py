"""Physical plan checks: pruned scans, no Python evaluation, no single-partition funnel."""

import os

from pyspark.sql import functions as F

from botsieve.plans import detection, interaction_jobs, log_jobs, wire_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_detection_plan_is_jvm_only_and_partitioned(spark, data_root):
    df = interaction_jobs.detect_bots(spark, os.path.join(data_root, "sf0.001"))
    text = formatted(df)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    assert "SinglePartition" not in text and "Coalesce" not in text
    assert "hashpartitioning(ip" in text
    assert "ReadSchema: struct<event_time:timestamp,category_id:bigint,ip:string,interaction_type:string>" in text
    assert "PushedFilters: [IsNotNull(event_time)]" in text


def test_topic_decoding_reads_only_needed_columns(spark, data_root):
    df = wire_jobs.decode_messages(spark, os.path.join(data_root, "sf0.001"))
    text = formatted(df)
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary>" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_detection_over_a_dump_reads_only_the_landed_partition(spark, data_root):
    df = wire_jobs.detect_bots_from_messages(spark, os.path.join(data_root, "sf0.001"))
    text = formatted(df)
    assert "PartitionFilters: [isnotnull(status" in text and "(status" in text and "= landed)" in text
    assert "ReadSchema: struct<event_time:timestamp,category_id:bigint,ip:string,interaction_type:string>" in text


def test_log_parsing_has_no_python(spark, data_root):
    text = formatted(log_jobs.detect_bots_from_log_lines(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # Detection needs only the text; file and line number are read only to
    # spread a small, unsplit input over the cores.
    assert "ReadSchema: struct<line:string>" in text or "ReadSchema: struct<file:string,line_no:bigint,line:string>" in text


def test_profiles_combine_before_every_shuffle(spark, data_root):
    """A hot address is reduced map-side: each exchange is fed by a partial aggregate."""
    df = interaction_jobs.profile_ips(spark, os.path.join(data_root, "sf0.001"))
    lines = [line.strip() for line in formatted(df).split("\n\n")[0].splitlines()]
    nodes = [line.split("- ")[-1].split(" (")[0] for line in lines if "(" in line]
    exchanges = [i for i, n in enumerate(nodes) if n.startswith("Exchange")]
    assert len(exchanges) == 2
    for i in exchanges:
        assert nodes[i + 1].startswith("HashAggregate")
    assert "partial_count" in formatted(df) and "partial_sum" in formatted(df)


def test_latest_verdicts_use_one_shuffle(spark, data_root):
    from botsieve.plans import registry_jobs

    text = formatted(registry_jobs.latest_bot_verdicts(spark, os.path.join(data_root, "sf0.001")))
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 1 and "partial_max" in text and "Window" not in tree


def test_short_windows_use_one_shuffle(spark, data_root):
    for job in (interaction_jobs.windowed_profile, interaction_jobs.windowed_bots):
        tree = formatted(job(spark, os.path.join(data_root, "sf0.001"))).split("\n\n")[0]
        assert tree.count("Exchange") == 1


def _single_rows(spark):
    columns = F.timestamp_seconds(F.col("id") * 60).alias("event_time"), F.col("id").alias("category_id"), F.col("id").cast("string").alias("ip"), F.lit("view").alias("interaction_type")
    return spark.range(400).select(*columns)


def test_windowed_bots_have_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(detection, "TASK_ROWS", 10)
    assert detection.windowed_bots(_single_rows(spark)).rdd.getNumPartitions() == 40


def test_windowed_profile_has_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(detection, "TASK_ROWS", 10)
    profiles = detection.windowed_profile(_single_rows(spark))
    assert profiles.count() == 400 and profiles.rdd.getNumPartitions() == 40

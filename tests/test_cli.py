"""The command-line runner."""

import os

from botsieve.__main__ import JOBS, main
from botsieve.plans import interaction_jobs
from botsieve.plans.registry_jobs import read_registry


def test_cli_writes_a_job_result(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    assert main(["detect_bots", tables, scratch + "/bots"], spark=spark) == 0
    written = sorted(map(tuple, spark.read.parquet(scratch + "/bots").collect()), key=repr)
    assert written == sorted(map(tuple, interaction_jobs.detect_bots(spark, tables).collect()), key=repr)


def test_cli_writes_json_lines_and_registries_where_asked(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    assert main(["export_json_lines", tables, scratch + "/lines"], spark=spark) == 0
    assert spark.read.json(scratch + "/lines").columns == ["category_id", "ip", "type", "unix_time"]
    counts = []
    for _ in range(2):
        assert main(["write_bot_registry", tables, scratch + "/registry"], spark=spark) == 0
        counts.append(read_registry(spark, scratch + "/registry").count())
    assert counts[1] == 2 * counts[0] > 0


def test_cli_lists_jobs(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)

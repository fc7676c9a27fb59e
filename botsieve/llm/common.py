"""Helpers that the corpus operators share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators.links import components
from botsieve.sources.staged import join_counted, saved

__all__ = ["components", "join_counted", "saved", "table", "union_all", "without_ids"]


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``dropped`` (rows without an id stay), columns unchanged."""
    gone = saved(dropped.select("doc_id").distinct(), "dropped_ids")
    return join_counted(docs, gone, ["doc_id"], "left_anti").select(*docs.columns)


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

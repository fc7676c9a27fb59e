"""Reading named Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread the rows over the cluster's cores when the scan yields fewer tasks.

    Decoding JSON is CPU bound. A few large, unsplittable inputs (one Parquet
    row group, one gzip file) would otherwise decode in a handful of tasks.
    On a cluster reading many files the scan already has more tasks than
    cores, and nothing is added. Rows are dealt round robin, which Spark makes
    retry-safe; hashing on a record key instead would send every copy of a
    much-repeated record to the same task.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        tasks = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(cores) if tasks < cores else df

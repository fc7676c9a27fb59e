"""Intermediate tables: written below the cluster's shared folder, read back, and joined by their counted size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.config import run_dir

# A join side of at most this many narrow rows (an id and a few numbers, under 100 bytes each) is broadcast.
MAX_BROADCAST_ROWS = 500_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the cluster's shared checkpoint folder and read back.

    This cuts the lineage, so a lost executor costs only the tasks it was
    running, and nothing is computed twice.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join with a stored table of narrow rows: broadcast up to ``MAX_BROADCAST_ROWS`` counted rows, else shuffled."""
    small = right.count() <= MAX_BROADCAST_ROWS
    return left.join(F.broadcast(right) if small else right.hint("merge"), keys, how)

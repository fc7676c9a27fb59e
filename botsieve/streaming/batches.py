"""Output of single micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch's rows to its own ``batch_id=N`` folder below ``path``.

    Whatever an earlier, unfinished run of the same batch wrote there is
    replaced, also when the whole batch has no rows to write. Rows that have a
    ``batch_id`` of their own, as those of recorded micro-batches, keep it; their
    folder is ``trigger=N``.
    """
    folder = "trigger" if "batch_id" in df.columns else "batch_id"
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}={int(batch_id)}")

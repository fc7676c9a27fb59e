"""Labelled training rows for document classifiers, and scoring of all documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.common import saved
from botsieve.llm.words import text_slices

MAX_LABELLED_ROWS = 20_000  # a classifier is fitted on a sample of at most so many labelled documents


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = MAX_LABELLED_ROWS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``most`` documents with a label that training may see, each text once."""
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return saved(texts.join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("label").alias("label")), "labelled_sample")


def score_documents(docs: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray], threshold: float) -> DataFrame:
    """Score every document: ``score`` gets the bytes of some texts and their offsets.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(1)):
                values = np.clip(score(data, offsets), 0, 1).astype(float)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i).cast(pa.int64()), pa.array(values)], names=["doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )

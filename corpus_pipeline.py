"""From raw documents to training sequences: the corpus pipeline and its stages.

Each stage takes the session, the documents that the stage before it kept, and the folder
of the tables, and works on all of these documents. All stages but the last return
documents with the same columns; the last one returns their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.llm import decontamination, exact_dedup, ngram_join, packing, toxicity
from botsieve.llm.common import saved, table
from botsieve.llm.tokens import vocabulary_path

# Each Python worker that an earlier stage has left running gets a share of the packing, and so a cache of its own.
CACHED_PARTS = 100_000


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on ``labels``, doesn't judge toxic."""
    return toxicity.drop_toxic(docs, table(spark, tables_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, at least 80 % in common."""
    return ngram_join.drop_near_duplicates(docs, words=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which passages of ``benchmark`` make up less than a twentieth."""
    return decontamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 2048."""
    return packing.pack_documents(docs, vocabulary_path("word_bpe_49k.json"), cached_parts=CACHED_PARTS)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on ``documents``. Each stage's result is stored before the next one begins."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs

"""Binary storage of token ids: fixed-size blocks, split into byte planes that are compressed one by one.

The first bytes of neighbouring ids resemble each other, the last ones do not.
Stored plane by plane, the high bytes shrink to almost nothing. Blocks lie in
Parquet files together with a chunk index: a row holds the blocks of some whole
documents, with the documents' ids and lengths and the position of the first
token, so a reader can pick the chunks it needs and decode each on its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.config import run_dir
from botsieve.llm.common import join_counted, saved, table
from botsieve.llm.tokens import END_OF_DOCUMENT, encoder, vocabulary_path
from botsieve.llm.words import text_slices

BLOCK_TOKENS = 1 << 16
CHUNK_TOKENS = 1 << 20  # a chunk is closed after the document with which it reaches this size
TEXT_BYTES_PER_SHARD = 64 << 20
CACHED_PARTS = 1_500_000  # encoded words that a Python worker keeps, about 300 MB

CHUNK_SCHEMA = (
    "shard long, first_in_shard long, n_tokens long, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "planes array<binary>"
)


def encode_blocks(ids: bytes, block_tokens: int = BLOCK_TOKENS) -> list[bytes]:
    """Four compressed byte planes for every block of little-endian 32-bit ids; the last block may be shorter."""
    compress = zstandard.ZstdCompressor(level=1).compress
    size = 4 * block_tokens
    return [
        compress(np.ascontiguousarray(plane))
        for at in range(0, len(ids), size)
        for plane in np.frombuffer(ids[at : at + size], np.uint8).reshape(-1, 4).T
    ]


def decode_blocks(planes: list[bytes]) -> bytes:
    """The ids that ``encode_blocks`` was given."""
    decompress = zstandard.ZstdDecompressor().decompress
    blocks = []
    for k in range(0, len(planes), 4):
        block = [np.frombuffer(decompress(x), np.uint8) for x in planes[k : k + 4]]
        blocks.append(np.stack(block, axis=1).tobytes())
    return b"".join(blocks)


def write_tokens(docs: DataFrame, vocabulary: str, path: str, shards: int | None = None) -> None:
    """Tokenise all documents (``doc_id``, ``text``) and write them in ascending order of their id to ``path``.

    Every document ends with id 0. Documents without an id come first; a null
    text is empty; repeated ids keep their rows in any order.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, ids, lengths, tokens, size = TaskContext.get().partitionId(), 0, [], [], [], 0
        encode = encoder(vocabulary, True, CACHED_PARTS).encode

        def chunk() -> pa.RecordBatch:
            row = [shard, first, size, ids, lengths, encode_blocks(b"".join(tokens))]
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays(
                [pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)],
                names=["shard", "first_in_shard", "n_tokens", "doc_ids", "doc_tokens", "planes"],
            )

        for batch in batches:
            for i, j, _, _ in text_slices(batch.column(1)):
                texts = [x or "" for x in batch.column(1).slice(i, j - i).to_pylist()]
                for doc_id, found in zip(batch.column(0).slice(i, j - i).to_pylist(), encode(texts), strict=True):
                    ids.append(doc_id)
                    lengths.append(len(found) // 4 + 1)
                    tokens += [found, END_OF_DOCUMENT]
                    size += lengths[-1]
                    if size >= CHUNK_TOKENS:
                        yield chunk()
                        first, ids, lengths, tokens, size = first + size, [], [], [], 0
        if ids:
            yield chunk()

    narrow = docs.select("doc_id", "text")
    if shards is None:
        size = narrow.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shards = max(narrow.sparkSession.sparkContext.defaultParallelism, size // TEXT_BYTES_PER_SHARD + 1)
    ordered = narrow.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(chunks, CHUNK_SCHEMA).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents from files of ``write_tokens``: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (binary, 32-bit)."""
    return _read(spark, path, "ids", "binary", pa.binary(), bytes)


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_tokens``, with the CRC-32 of each document's ids (``ids_crc32``) in place of the ids."""
    return _read(spark, path, "ids_crc32", "long", pa.int64(), zlib.crc32)


def _read(spark: SparkSession, path: str, name: str, kind: str, arrow_kind: pa.DataType, value) -> DataFrame:
    stored = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    shards = saved(stored.groupBy("shard").agg(F.sum("n_tokens").alias("many")), "shard_sizes")
    # One row per shard file: the positions of whole shards are summed, never those of documents.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = saved(shards.select("shard", F.coalesce(F.sum("many").over(before), F.lit(0)).alias("before")), "shard_starts")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, ids, lengths, planes = (batch.column(k)[row].as_py() for k in range(4))
                tokens = memoryview(decode_blocks(planes))
                ends = np.cumsum(lengths)
                values = [value(tokens[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), lengths, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths, pa.int64()), pa.array(values, arrow_kind)],
                    names=["doc_id", "start", "n_tokens", name],
                )

    placed = join_counted(stored, first, ["shard"], "inner")
    return placed.select(F.col("before") + F.col("first_in_shard"), "doc_ids", "doc_tokens", "planes").mapInArrow(
        documents, f"doc_id long, start long, n_tokens long, {name} {kind}"
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tokens of all ``documents`` and return each document's place and checksum as read back."""
    path = run_dir(spark, "tokens")
    write_tokens(table(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_50k.json"), path)
    return read_checksums(spark, path)

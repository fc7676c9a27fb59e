"""Collocations: phrases of a corpus whose words stand together far more often than apart.

Phrases are counted by 64-bit hashes, which tasks send on packed: each distinct phrase of a
task takes ten bytes and no row of its own. Only phrases whose words are all frequent are counted.

The text of a frequent phrase is then read off where it occurs, but not everywhere. Every document has
a mark from 0 to 255, by its words, and only documents with the lowest mark among those that have the
phrase write it out. So there are hardly more texts than frequent phrases, however many tasks there are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.llm.common import join_counted, saved, table
from botsieve.llm.filters import bit_filter, passes
from botsieve.llm.words import hash_runs, letter_values, located_words, mix, text_slices

MAX_WORDS = 4
MIN_COUNT = 30
CONTAINED_PERCENT = 80
TOP_PHRASES = 2000
HELD_PHRASES = 1 << 21  # phrases whose counts a task merges before it passes them on
TEXT_BYTES_PER_PART = 8 << 20

_MARKS = b".,;:!?\n\v\f\r"
WORDS_OF_PIECES = letter_values(lambda b: b in b" \t" + _MARKS)
_ENDS_PIECE = np.isin(np.arange(256), list(_MARKS))


class _Slice:
    """The words of some texts: their hashes, which differ between languages, the piece that each stands in, and its text's mark."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: pa.Array):
        coded = langs.dictionary_encode()
        self.langs = coded.dictionary.to_pylist()
        self.data = data
        hashes, self.first, self.begins, self.stops = located_words(data, offsets, WORDS_OF_PIECES)
        text = np.repeat(np.arange(len(langs)), np.diff(self.first))
        self.lang = coded.indices.to_numpy()[text]
        salts = np.array([zlib.crc32(x.encode()) for x in self.langs], np.uint64)
        self.hashes = mix(hashes ^ mix(salts + np.uint64(1))[self.lang]) if len(text) else hashes
        marks = np.cumsum(_ENDS_PIECE[data])[self.begins] if len(text) else text
        self.piece = np.cumsum(np.diff(marks, prepend=0).astype(bool) | np.diff(text, prepend=0).astype(bool))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.hashes)))
        self.mark = (mix(sums[self.first[1:]] - sums[self.first[:-1]]) >> np.uint64(56)).astype(np.uint8)[text]

    def phrases(self, length: int, words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each phrase of ``length`` words in one piece; all of its words must pass the filter ``words``."""
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        fits = self.piece[:n] == self.piece[length - 1 :]
        if words is not None:
            rare = np.concatenate(([0], np.cumsum(~passes(words, self.hashes))))
            fits &= rare[length:] == rare[:n]
        at = np.flatnonzero(fits)
        return at, (self.hashes if length == 1 else hash_runs(self.hashes, length))[at]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Slice]:
    for batch in batches:
        for i, j, data, offsets in text_slices(batch.column(0)):
            yield _Slice(data, offsets, batch.column(1).slice(i, j - i))


def _places(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Hashes of phrases together with the marks of texts."""
    return mix(hashes + marks)


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each value begins in a sorted array."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[: len(values)])


def frequent_hashes(texts: DataFrame, lengths: tuple[int, ...], min_count: int, parts: int, words: np.ndarray | None = None) -> DataFrame:
    """The phrases that occur ``min_count`` times: ``hash``, ``many``, and the hash and lowest mark as one (``place``)."""
    words = words if words is None else texts.sparkSession.sparkContext.broadcast(words)

    def pack(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, marks = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = _starts(hashes)
        many = np.diff(np.append(starts, len(hashes)))
        marks = np.minimum.reduceat(marks[order], starts) if len(starts) else marks
        times = (many + 254) // 255  # a count takes one byte, so larger ones are sent in parts
        hashes, marks, counts = np.repeat(hashes[starts], times), np.repeat(marks, times), np.full(times.sum(), 255, np.uint8)
        counts[np.cumsum(times) - 1] = many - 255 * (times - 1)
        part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        begins = _starts(part)
        cuts = [*begins.tolist(), len(part)]
        packed = [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()) for x in (hashes, counts, marks)]
        return pa.RecordBatch.from_arrays([pa.array(part[begins].astype(np.int32)), *packed], names=["part", "hashes", "counts", "marks"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for piece in _slices(batches):
            for k in lengths:
                at, hashes = piece.phrases(k, words and words.value)
                held.append((hashes, piece.mark[at]))
            if sum(len(x[0]) for x in held) >= HELD_PHRASES:
                yield pack(held)
                held = []
        if held:
            yield pack(held)

    def merge(group: pa.Table) -> pa.Table:
        hashes, counts, marks = (
            np.frombuffer(b"".join(group.column(name).to_pylist()), x) for name, x in (("hashes", np.uint64), ("counts", np.uint8), ("marks", np.uint8))
        )
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = _starts(hashes)
        many = np.add.reduceat(counts[order], starts, dtype=np.int64)
        often = many >= min_count
        hashes, marks = hashes[starts[often]], np.minimum.reduceat(marks[order], starts)[often]
        return pa.table({"hash": hashes.view(np.int64), "many": many[often], "place": _places(hashes, marks).view(np.int64)})

    counted = texts.mapInArrow(count, "part int, hashes binary, counts binary, marks binary")
    return counted.groupBy("part").applyInArrow(merge, "hash long, many long, place long")


def count_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """How often each phrase of up to ``max_words`` words occurs, if it does ``min_count`` times (``lang``, ``phrase``, ``words``, ``many``).

    The row of each language with 0 words counts all of its words.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // TEXT_BYTES_PER_PART + 1
    single = saved(frequent_hashes(texts, (1,), min_count, parts), "frequent_words")
    words = bit_filter(single)
    longer = saved(frequent_hashes(texts, tuple(range(2, max_words + 1)), min_count, parts, words), "frequent_phrases")
    counts = single.unionByName(longer)
    # Two filters by different bits: most phrases of most texts must not pass.
    places = [bit_filter(counts.select(F.shiftrightunsigned("place", k).alias("hash"))) for k in (0, 32)]
    filters = docs.sparkSession.sparkContext.broadcast((words, *places))

    def write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, low, high = filters.value
        total: dict[str, int] = {}

        def batch_of(hashes: np.ndarray, langs: list[str], phrases: list[bytes], length: int, many: list[int]) -> pa.RecordBatch:
            columns = [
                pa.array(hashes.view(np.int64)), pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                pa.array([length] * len(langs), pa.int32()), pa.array(many, pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["hash", "lang", "phrase", "words", "total"])

        for piece in _slices(batches):
            for lang, n in zip(piece.langs, np.bincount(piece.lang, minlength=len(piece.langs)).tolist(), strict=True):
                total[lang] = total.get(lang, 0) + n
            text = piece.data.tobytes().lower()
            for k in range(1, max_words + 1):
                at, hashes = piece.phrases(k, words)
                place = _places(hashes, piece.mark[at])
                passed = np.flatnonzero(passes(low, place))
                passed = passed[passes(high, place[passed] >> np.uint64(32))]
                hashes, one = np.unique(hashes[passed], return_index=True)
                at = at[passed[one]]
                phrases = [b" ".join(text[x:y].split()) for x, y in zip(piece.begins[at].tolist(), piece.stops[at + k - 1].tolist(), strict=True)]
                yield batch_of(hashes, [piece.langs[x] for x in piece.lang[at].tolist()], phrases, k, [0] * len(at))
        yield batch_of(np.zeros(len(total), np.uint64), list(total), [b""] * len(total), 0, list(total.values()))

    written = saved(texts.mapInArrow(write_out, "hash long, lang string, phrase string, words int, total long"), "written_phrases")
    phrases = written.where("words > 0").select("hash", "lang", "phrase", "words").distinct()
    totals = written.where("words = 0").groupBy("lang", "phrase", "words").agg(F.sum("total").alias("many"))
    return phrases.join(counts.select("hash", "many"), "hash").select("lang", "phrase", "words", "many").unionByName(totals)


def collocations(
    docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
    contained_percent: int = CONTAINED_PERCENT, top: int = TOP_PHRASES,
) -> DataFrame:
    """The ``top`` phrases of each language (``docs`` has ``text`` and ``lang``) by how firmly their words belong together.

    Letters A-Z are lower-cased. Phrases have 2 to ``max_words`` words without punctuation or a
    line break between them. With ``a`` occurrences of a phrase, ``l`` of its
    beginning and ``r`` of its rest, its score is 2,000,000 a / (l + r), rounded down, at the cut that makes it lowest. Phrases
    that mostly occur inside one longer frequent phrase (``contained_percent``) are left out.
    ``n`` counts all words of the language; texts without one count as ``und``. Repeated
    rows count as often as they occur, null texts not at all; without frequent phrases there are no rows.
    """
    counted = saved(count_phrases(docs, max_words, min_count), "phrases")
    phrases = saved(counted.where("words > 0").select("lang", "phrase", "words", "many", F.split("phrase", " ").alias("_words")), "frequent")
    longer = phrases.where("words > 1")
    counts = phrases.select("lang", "phrase", "many")

    def part(first, length):
        return F.array_join(F.slice("_words", first, length), " ")

    cuts = longer.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", "phrase", "many", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right")
    )
    for side in ("left", "right"):
        cuts = join_counted(cuts, counts.withColumnsRenamed({"phrase": side, "many": f"{side}_many"}), ["lang", side], "inner")
    score = F.expr("(cast(many AS decimal(20, 0)) * 2000000) div (cast(left_many AS decimal(20, 0)) + right_many)")
    scored = cuts.groupBy("lang", "phrase", "many").agg(F.min(F.struct(score.alias("score"), "cut", "left_many", "right_many")).alias("worst"))

    inner = phrases.where("words > 2").withColumn("length", F.explode(F.expr("sequence(2, words - 1)")))
    inner = inner.withColumn("at", F.explode(F.expr("sequence(1, words - length + 1)")))
    around = saved(
        inner.select("lang", part(F.col("at"), F.col("length")).alias("phrase"), F.col("many").alias("around"))
        .groupBy("lang", "phrase").agg(F.max("around").alias("around")),
        "containing_phrases",
    )
    free = join_counted(scored, around, ["lang", "phrase"], "left").where(
        f"around IS NULL OR cast(around AS decimal(20, 0)) * 100 < cast(many AS decimal(20, 0)) * {int(contained_percent)}"
    )
    best = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("many"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counted.where("words = 0").select("lang", F.col("many").alias("n"))
    return join_counted(ranked, totals, ["lang"], "inner").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("many").alias("a"),
        F.col("worst.left_many").alias("l"), F.col("worst.right_many").alias("r"), "n", F.col("worst.score").alias("score"),
    )


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of ``documents``."""
    return collocations(table(spark, tables_dir, "documents"))

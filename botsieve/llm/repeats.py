"""Periodic runs: stretches of a text that say the same words over and over.

A run of period ``q`` agrees with itself ``q`` words further on, over at least
``(min_repeats - 1) q`` words. That overlap is guaranteed, so word k-grams of that length are indexed
and each is paired with its next occurrence in the same document. A pair is a seed on the diagonal
of its lag. Seeds that follow each other word by word on a diagonal lie in what
the first of them already covers, so only the first is extended, up to where the
furthest one ends.

Lags are worked on in classes that double, each with the k-grams that its smallest lag
guarantees. These are at least as long as the class's largest lag, and a run's k-gram then
returns after exactly one smallest period. So a document has at most one seed for each word and class,
however often its words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.words import hash_runs, hash_words, letter_values, mix, text_slices

MIN_WORDS = 6
MIN_REPEATS = 4
EXACT_WORDS = letter_values(lambda b: b in b" \t\n\v\f\r", keeps_case=True)

RUNS = "array<struct<start: long, length: long, period: long>>"


def find_runs(
    hashes: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs in the words of several texts, by start, then period: first word, length and smallest period.

    ``first`` is the number of each text's first word, and the number of words in the end.
    ``min_repeats`` is at least 3.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    ends = first[1:][text]
    found = [np.zeros((3, 0), np.int64)]
    lag, size = 1, min_repeats - 1
    grams = hash_runs(hashes, size)
    seeds = np.arange(len(grams))
    while True:
        seeds = seeds[seeds + size <= ends[seeds]]
        if not len(seeds):
            break
        keys = mix(grams[seeds] + text[seeds].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        at = seeds[order]
        lags = np.diff(at)
        fits = same & (lags >= lag) & (lags < 2 * lag)
        begins, own = at[:-1][fits], lags[fits]
        order = np.lexsort((begins, own))
        begins, own = begins[order], own[order]
        opens = np.flatnonzero(np.concatenate(([True], (np.diff(begins) != 1) | (np.diff(own) != 0)))[: len(begins)])
        furthest = begins[np.append(opens[1:], len(begins))[: len(opens)] - 1]
        starts, periods = begins[opens], own[opens]
        found.append(np.stack((starts, furthest + size + periods - starts, periods)))
        # Longer k-grams can only return where these do.
        again = np.zeros(len(grams), bool)
        again[at[:-1][same]] = again[at[1:][same]] = True
        seeds = np.flatnonzero(again[: max(0, len(grams) - size)])
        grams = mix(grams[:-size] * np.uint64(3) + grams[size:]) if len(grams) > size else grams[:0]
        lag, size = 2 * lag, 2 * size
    starts, lengths, periods = np.concatenate(found, axis=1)
    kept = lengths >= np.maximum(min_words, min_repeats * periods)
    order = np.lexsort((periods[kept], starts[kept]))
    return starts[kept][order], lengths[kept][order], periods[kept][order]


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """All periodic runs of each text (``doc_id``, ``text``), and the text without the repeats.

    A run is a stretch of at least ``min_words`` words and ``min_repeats`` times its smallest
    period that neither neighbouring word continues. Words are separated by white space and compared
    letter by letter. Returns per row ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in words,
    from 0) and ``collapsed``: the words that no run holds after its first period, joined
    by single spaces. A null or empty text has no runs and an empty ``collapsed``; repeated
    rows are treated one by one.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(1)):
                hashes, first = hash_words(data, offsets, EXACT_WORDS)
                starts, lengths, periods = find_runs(hashes, first, min_words, min_repeats)
                owner = np.searchsorted(first, starts, "right") - 1
                repeats = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(repeats, starts + periods, 1)
                np.add.at(repeats, starts + lengths, -1)
                kept = np.cumsum(repeats) == 0
                data = data.tobytes()
                words = [data[a:b].split() for a, b in zip(offsets.tolist(), offsets[1:].tolist(), strict=False)]
                for k in np.unique(owner).tolist():
                    words[k] = [words[k][x] for x in np.flatnonzero(kept[first[k] : first[k + 1]]).tolist()]
                fields = [pa.array(x) for x in (starts - first[owner], lengths, periods)]
                cuts = pa.array(np.searchsorted(owner, np.arange(j - i + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(i, j - i).cast(pa.int64()),
                        pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                        pa.array([b" ".join(x) for x in words], pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "runs", "collapsed"],
                )

    return docs.select("doc_id", "text").mapInArrow(runs, f"doc_id long, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One narrow row per text: how many runs it has, its most repetitive one, and checksums of all runs and of the collapsed text.

    The most repetitive run is the one with the greatest length in periods (then the
    first, then the one of the smallest period); its columns are null without runs.
    """
    # Negated, so that the smallest start and period win ties.
    strongest = F.array_max(F.expr("transform(runs, x -> struct(x.length / x.period AS exponent, -x.start AS start, -x.period AS period, x.length AS length))"))
    lines = F.expr("array_join(transform(runs, x -> concat(x.start, ',', x.length, ',', x.period, '\\n')), '')")
    return periodic_runs(docs).withColumn("_best", strongest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_best.start")).alias("start"),
        F.col("_best.length").alias("length"),
        (-F.col("_best.period")).alias("period"),
        F.expr("1000 * _best.length div -_best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

"""Toxic documents by weak supervision.

Many simple voters look at a document: short lexicons, patterns, and word stems that
labelled toxic documents use and others don't. A generative model estimates from the
votes on all documents how often each voter fires on toxic and on other documents, and
which voters repeat each other. A linear classifier on word stems is trained on the
labels that are given. A document is as toxic as the one of the two says that finds it worse.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.common import saved, table, without_ids
from botsieve.llm.labels import labelled_sample, score_documents
from botsieve.llm.words import LETTERS_AND_DIGITS, hash_words, text_slices

TOXIC_FROM = 0.5
STEM_BYTES = (4, 5, 6, 8)  # a word counts by its first bytes and as a whole
MAX_STEMS = 4096
MINED_VOTERS = 8
LEXICONS = {
    "insults": "idiot moron imbecile stupid dumb fool loser clown jerk",
    "contempt": "pathetic worthless disgusting filthy scum trash garbage vermin",
    "profanity": "fuck fucking shit bullshit bitch bastard asshole crap damn",
    "threats": "kill murder strangle stab hang exterminate",
}


def _hashes(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return np.unique(hash_words(data, np.array([0, len(data)]), LETTERS_AND_DIGITS)[0])


def document_stems(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their beginnings, and the text that each belongs to."""
    whole, first, *parts = hash_words(data, offsets, LETTERS_AND_DIGITS, STEM_BYTES)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return np.concatenate((whole, *parts)), np.tile(doc, 1 + len(parts))


class StemTable:
    """Finds those of many hashes that a short list holds."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.astype(np.uint64))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes & np.uint64(0xFFFFF)] = True

    def incidence(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text with each listed stem that it holds, once: the texts' numbers and the stems'."""
        stems, doc = document_stems(data, offsets)
        some = np.flatnonzero(self.maybe[stems & np.uint64(0xFFFFF)])
        at = np.searchsorted(self.hashes, stems[some])
        there = self.hashes[np.minimum(at, len(self.hashes) - 1)] == stems[some] if len(self.hashes) else np.zeros(0, bool)
        pairs = np.unique(doc[some][there] * len(self.hashes) + at[there])
        return np.divmod(pairs, max(len(self.hashes), 1))


def toxic_stems(sample: DataFrame, most: int = MAX_STEMS) -> np.ndarray:
    """Stems that toxic documents of the sample use far more than others do, those in the most documents first.

    A stem counts if chance would hardly give a single one of all stems such an uneven
    distribution, if nine of ten documents with it are toxic, and if it is not a peculiarity
    of a few copied documents, so that at least one in 200 toxic ones has it. A first pass counts the stems of toxic documents, a second one looks
    for the frequent ones in the others.
    """
    count = sample.groupBy("label").count().collect()
    toxic, other = (sum(r["count"] for r in count if r["label"] == x) for x in (1, 0))

    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                found, doc = document_stems(data, offsets)
                order = np.lexsort((doc, found))
                found, doc = found[order], doc[order]
                new = np.concatenate(([True], (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])))[: len(found)]
                found, often = np.unique(found[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(often)], names=["stem", "n"])

    counted = sample.where("label = 1").select("text").mapInArrow(stems, "stem long, n long").groupBy("stem").agg(F.sum("n").alias("n"))
    counted = saved(counted, "toxic_stems")
    tried = counted.count()
    candidates = counted.where("n > 1").orderBy(F.desc("n"), "stem").limit(25 * most).collect()
    sought = StemTable(np.array([r["stem"] for r in candidates], np.int64).view(np.uint64))
    often = dict(zip((np.array([r["stem"] for r in candidates], np.int64).view(np.uint64)).tolist(), (r["n"] for r in candidates), strict=True))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(sought.hashes), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                seen += np.bincount(sought.incidence(data, offsets)[1], minlength=len(seen))
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], names=["stem", "n"])

    innocent = np.zeros(len(sought.hashes))
    for r in sample.where("label = 0").select("text").mapInArrow(others, "stem long, n long").groupBy("stem").agg(F.sum("n")).collect():
        innocent[r[0]] = r[1]
    guilty = np.array([often[x] for x in sought.hashes.tolist()], float)
    expected = toxic / max(toxic + other, 1)
    share = guilty / np.maximum(guilty + innocent, 1)
    surprise = guilty * np.log(share / expected) + innocent * np.log(np.maximum(1 - share, 1e-9) / max(1 - expected, 1e-9))
    marks = np.flatnonzero((share >= 0.9) & (guilty >= toxic / 200) & (surprise > np.log(tried) + 2))
    return sought.hashes[marks[np.argsort(-guilty[marks], kind="stable")][:most]]


class Voters:
    """All voters; a document's votes are the bits of a number."""

    def __init__(self, mined: np.ndarray):
        lexicons = [*[_hashes(x) for x in LEXICONS.values()], *np.array_split(mined, MINED_VOTERS)]
        # Variants of a stem are about as frequent as each other, so they mostly come to one voter.
        self.stems = StemTable(np.concatenate(lexicons))
        self.lexicons = np.stack([np.isin(self.stems.hashes, x) for x in lexicons])
        self.count = len(lexicons) + 2

    def votes(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Lexicons fire on one of their words; patterns fire on shouting and on doubled exclamation marks."""
        doc, stem = self.stems.incidence(data, offsets)
        texts, total = len(offsets) - 1, np.zeros(len(offsets) - 1, np.int64)
        for k, lexicon in enumerate(self.lexicons):
            total |= (np.bincount(doc[lexicon[stem]], minlength=texts) > 0).astype(np.int64) << k
        upper, lower, marks = (
            np.diff(np.concatenate(([0], np.cumsum(x)))[offsets])
            for x in ((data >= 65) & (data <= 90), (data >= 97) & (data <= 122), np.concatenate((data[1:] == 33, [False]))[: len(data)] & (data == 33))
        )
        return total | ((upper > lower).astype(np.int64) << (self.count - 2)) | ((marks > 0).astype(np.int64) << (self.count - 1))

    def fired(self, votes: np.ndarray) -> np.ndarray:
        """A row for each document's votes, with 1 for the voters that fired."""
        return (votes[:, None] >> np.arange(self.count) & 1).astype(float)


@dataclass
class LabelModel:
    """How likely a document with given votes is toxic."""

    prior: float
    rates: np.ndarray  # how often each voter fires on other and on toxic documents
    weights: np.ndarray  # under 1 for voters that repeat others

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Probability that a document is toxic, for rows of votes."""
        ratio = np.where(fired > 0, np.log(self.rates[1] / self.rates[0]), np.log((1 - self.rates[1]) / (1 - self.rates[0])))
        return 1 / (1 + np.exp(-np.log(self.prior / (1 - self.prior)) - ratio @ self.weights))


def fit_label_model(fired: np.ndarray, counts: np.ndarray, prior: float, start: np.ndarray, steps: int = 50) -> LabelModel:
    """Expectation maximisation over vote patterns (``fired``) and the number of documents with each.

    ``start`` holds the voters' rates to begin with. After each step, voters that agree beyond what
    their labels explain are correlated and share their weight.
    """
    model = LabelModel(prior, start, np.ones(fired.shape[1]))
    for _ in range(steps):
        toxic = model.posterior(fired)
        shares = np.stack(((1 - toxic) * counts, toxic * counts))
        rates = (shares @ fired + 50 * start) / (shares.sum(1)[:, None] + 50)  # start counts as 50 documents of either kind
        rest = fired - np.einsum("kp,kv->pv", np.stack((1 - toxic, toxic)), rates)
        spread = (rest * counts[:, None]).T @ rest
        size = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        related = np.clip(spread / size / size[:, None], 0, 1)
        np.fill_diagonal(related, 1)
        model = LabelModel(prior, np.clip(rates, 1e-4, 1 - 1e-4), 1 / related.sum(1))
    return model


def fit_linear(doc: np.ndarray, stem: np.ndarray, labels: np.ndarray, width: int, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 features (pairs of document and stem)."""
    weights, bias = np.zeros(width), 0.0
    scale = np.sqrt(np.bincount(stem, minlength=width) + 1)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.bincount(doc, weights[stem], len(labels)) - bias))
        error = labels - chance
        weights += (np.bincount(stem, error[doc], width) - 0.01 * weights) / scale
        bias += 4 * error.mean() if len(error) else 0
        np.clip(weights, -20, 20, out=weights)
    return weights, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame):
    """A function that scores texts, given as bytes and offsets."""
    sample = labelled_sample(docs, labels, "toxic")
    voters = Voters(toxic_stems(sample))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                pattern, count = np.unique(voters.votes(data, offsets), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(count)], names=["votes", "n"])

    def patterns(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """The different votes, at most 2 to the number of voters, and how many documents have each."""
        rows = texts.select("text").mapInArrow(vote, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
        votes = np.array([r["votes"] for r in rows], np.int64)
        return voters.fired(votes), np.array([r["n"] for r in rows], float)

    known = [patterns(sample.where(F.col("label") == k)) for k in (0, 1)]
    sizes = [n.sum() for _, n in known]
    start = np.clip(np.stack([(n @ fired + 0.5) / (n.sum() + 1) for fired, n in known]), 1e-4, 1 - 1e-4)
    model = fit_label_model(*patterns(docs), (sizes[1] + 0.5) / (sum(sizes) + 1), start)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                doc, stem = voters.stems.incidence(data, offsets)
                own = np.split(stem.astype(np.int32), np.searchsorted(doc, np.arange(1, len(offsets) - 1)))
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in own], pa.binary())], names=["stems"])

    rows = [(r["stems"], k) for k in (0, 1) for r in sample.where(F.col("label") == k).select("text").mapInArrow(features, "stems binary").collect()]
    stems = [np.frombuffer(own, np.int32) for own, _ in rows]
    doc, stem = np.repeat(np.arange(len(rows)), [len(x) for x in stems]), np.concatenate([np.zeros(0, np.int32), *stems])
    weights, bias = fit_linear(doc, stem, np.array([k for _, k in rows], float), len(voters.stems.hashes))

    def score(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        doc, stem = voters.stems.incidence(data, offsets)
        learned = 1 / (1 + np.exp(-np.bincount(doc, weights[stem], len(offsets) - 1) - bias))
        return np.maximum(learned, model.posterior(voters.fired(voters.votes(data, offsets))))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document (``doc_id``, ``text``), learned from ``labels`` (``doc_id``, ``toxic``).

    Scores depend on the whole text and on nothing else of a row; null and empty texts
    have one too. Without labels, the lexicons alone decide.
    """
    return score_documents(docs, fit_toxicity(docs, labels), TOXIC_FROM)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that are judged toxic, columns unchanged."""
    return without_ids(docs, score_toxicity(docs, labels).where("predicted = 1"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``."""
    return score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))

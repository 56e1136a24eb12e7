"""Text quality graded by an ordinal regression on hashed text.

Ratings are ordered grades.  One weight per hashed feature gives a text its
score, and ordered thresholds turn the score into the chance of each grade
or better (a cumulative-link model), so all grades share the weights.

Features are the distinct words and word beginnings of the whole lower-cased
text, and levels of its length, repetition, marks and capitals.  Texts without words
are graded by the thresholds alone.  Rows without a rating or a text are not used for fitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.words import BY_PUNCTUATION, chunks, mix, prepare, words

FEATURE_BITS = 20
#: Lengths of word beginnings, in bytes, that are features of their own.
STEMS = (4, 5)
#: Levels of the number of words, and of the shares of distinct words, of marks per word and of capitals among letters.
MEASURES, LEVELS = ("words", "distinct", "marks", "capitals"), 10
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123))
MARKS = b"#*$%&|<>!?=~^_{}[]"
#: Sampled texts that must share a feature before it gets a weight.
LEAST_TEXTS = 4


class Model(NamedTuple):
    """Grades count from 0; ``thresholds[k]`` separates grade k from the better ones."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: list[np.ndarray]) -> np.ndarray:
        """Chance of a grade above 0, 1, ... per text."""
        scores = np.array([self.weights[f].sum() * _scale(len(f)) for f in features])
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def _scale(n: int | np.ndarray) -> float | np.ndarray:
    """Keeps scores of long and short texts comparable, yet lets one telling run count in a long text."""
    return np.maximum(n, 1) ** -0.25


def features(texts: list) -> Iterator[np.ndarray]:
    """Feature numbers of each text, sorted and distinct."""
    room = np.uint64((1 << FEATURE_BITS) - len(MEASURES) * LEVELS)
    for part in chunks(texts):
        found = words(texts[part], BY_PUNCTUATION)
        data = np.frombuffer(found.data + bytes(max(STEMS)), dtype=np.uint8)
        whole, stem, runs = (found.hashes % room).astype(np.int64), np.full(len(found.starts), 1, dtype=np.uint64), []
        for k in range(max(STEMS)):
            at = found.starts + k
            stem = stem << np.uint64(8) | np.where(at < found.ends, data[at], 0).astype(np.uint64)
            if k + 1 in STEMS:
                runs.append((mix(stem) % room).astype(np.int64))
        for t, lo, hi in zip(texts[part], found.first, found.first[1:]):
            if hi == lo:
                yield np.zeros(0, dtype=np.int64)
                continue
            distinct = np.unique(np.concatenate([whole[lo:hi], *(r[lo:hi] for r in runs)]))
            raw = t.encode("utf-8", "surrogatepass")
            letters = len(raw) - len(raw.translate(None, LETTERS))
            shares = (np.log2(hi - lo) / LEVELS, np.unique(whole[lo:hi]).size / (hi - lo), (len(raw) - len(raw.translate(None, MARKS))) / (hi - lo),
                      (len(raw) - len(raw.translate(None, CAPITALS))) / max(1, letters))
            # A level includes those below it, so they share what they tell.
            levels = [int(room) + m * LEVELS + k for m, share in enumerate(shares) for k in range(min(LEVELS, int(LEVELS * share) + 1))]
            yield np.append(distinct, levels)


def fit_rows(rows: list[np.ndarray], grades: np.ndarray, steps: int = 250, rate: float = 0.05, decay: float = 1e-3) -> Model:
    """Maximum likelihood by full gradients with Adam; thresholds stay ordered through positive gaps."""
    n_grades = int(grades.max()) + 1
    seen = np.bincount(np.concatenate(rows), minlength=1 << FEATURE_BITS)
    lengths = np.array([len(r) for r in rows])
    rows = [r[seen[r] >= LEAST_TEXTS] for r in rows]
    sizes = np.array([len(r) for r in rows])
    flat, ends = np.concatenate(rows), np.cumsum(sizes)
    used, at = np.unique(flat, return_inverse=True)
    scale = _scale(lengths)
    above = grades[:, None] > np.arange(n_grades - 1)
    # A feature counts by how unevenly the best grade and the others use it, so the many even ones add no noise.
    best = grades == n_grades - 1
    good, other = (np.bincount(at, np.repeat(which, sizes), len(used)) + 1 for which in (best, ~best))
    tell = np.log(good / (best.sum() + 1)) - np.log(other / ((~best).sum() + 1))
    # theta: a weight per used feature, the first threshold, then the logarithms of the gaps.
    theta = np.zeros(len(used) + n_grades - 1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        gaps = np.exp(theta[len(used) + 1:])
        thresholds = theta[len(used)] + np.append(0, np.cumsum(gaps))
        sums = np.append(0, np.cumsum((theta[:len(used)] * tell)[at]))
        scores = (sums[ends] - sums[ends - sizes]) * scale
        error = 1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -50, 50))) - above
        slope = tell * np.bincount(at, np.repeat(error.sum(axis=1) * scale, sizes), len(used)) / len(rows) + decay * theta[:len(used)]
        by_threshold = -error.mean(axis=0)
        gradient = np.concatenate((slope, [by_threshold.sum()], np.cumsum(by_threshold[::-1])[::-1][1:] * gaps))
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    weights[used] = theta[:len(used)] * tell
    return Model(weights, theta[len(used)] + np.append(0, np.cumsum(np.exp(theta[len(used) + 1:]))))


def rated_texts(documents: DataFrame, ratings: DataFrame, id: str = "doc_id", text: str = "text", grade: str = "grade",
                most_rows: int = 4000) -> DataFrame:
    """(grade, text) of at most ``most_rows`` rated documents, chosen by a hash of their ids.

    The choice is made on ids and hashes of texts, so only the chosen texts leave their partitions.
    Repeated rows count once; ratings without a document, a grade or a text are left out.
    """
    key = ["id", "content"]
    texts = documents.where(F.length(text) > 0).select(F.col(id).alias("id"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    chosen = ratings.where(F.col(grade).isNotNull()).select(F.col(id).alias("id"), F.col(grade).cast("bigint").alias("grade")).distinct().join(
        texts.select(*key).distinct(), "id").orderBy(F.xxhash64("id"), "content", "grade").limit(most_rows)
    # At most ``most_rows`` rows of three numbers, whatever the tables hold.
    return texts.join(F.broadcast(chosen), key).groupBy(*key, "grade").agg(F.min("text").alias("text")).select("grade", "text")


def fit(documents: DataFrame, ratings: DataFrame, id: str = "doc_id", text: str = "text", grade: str = "grade", most_rows: int = 4000) -> Model | None:
    """A model fitted to at most ``most_rows`` rated documents; None if no rated document has a text.

    Only the features of that sample reach the driver, so the bound also bounds its memory.
    """
    prepare(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [f.astype("<i4").tobytes() for f in features(batch.column(1).to_pylist())]
            yield pa.record_batch([batch.column(0), pa.array(data, pa.binary())], names=["grade", "features"])

    sample = rated_texts(documents, ratings, id, text, grade, most_rows)
    rows = sorted(sample.mapInArrow(run, "grade bigint, features binary").collect())
    if not rows:
        return None
    return fit_rows([np.frombuffer(r["features"], dtype="<i4") for r in rows], np.array([r["grade"] for r in rows]))


def grade(documents: DataFrame, model: Model | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, ``expected_grade`` and ``tails``, the chances of a grade above 0, 1, ...

    Without a model both are null.
    """
    if model is None:
        return documents.select(id, F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("array<double>").alias("tails"))
    prepare(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                tails = shared.value.tails(list(features(batch.column(1).to_pylist())))
                yield pa.record_batch([batch.column(0), pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64()))],
                                      names=[id, "expected_grade", "tails"])

    kind = documents.schema[id].dataType.simpleString()
    return documents.select(id, text).mapInArrow(run, f"`{id}` {kind}, expected_grade double, tails array<double>")

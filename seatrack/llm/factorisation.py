"""A quality classifier: a factorisation machine over words and structure.

Features are hashed words, with their share of the text, and a few statistics
of its structure. Besides a weight per feature, every feature has a short
vector, and the product of two vectors is the weight of that pair. The sum over
all pairs needs no pairs: it is half the square of the sum of the vectors less
the sum of their squares, so scoring is linear in the length of a text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.llm.words import utf8

#: Hashed word features; the structure statistics come after them.
WORD_FEATURES = 1 << 15
FACTORS = 8
#: Labelled documents to learn from at most, chosen by a hash of their ids.
TRAINING_ROWS = 8000
#: Every so many documents, by a checksum of the id, one part is held out.
FOLDS, HELD_OUT = 4, 2
KEPT_FROM = 0.7

_ROUNDS, _BATCH, _RATE, _DECAY = 12, 128, 0.02, 1e-4
_KINDS = tuple(re.compile(p) for p in (rb"[A-Z]", rb"[0-9]", rb"[#*$%&|<>]", rb"[!?]", rb"[.,;:]", rb"\n"))
STATISTICS = 14


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text, each number once."""
    data = utf8(text)
    words = data.split()
    count = max(len(words), 1)
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    numbers, times = np.unique(hashes % WORD_FEATURES, return_counts=True)
    values = times / max(np.sqrt((times * times).sum()), 1e-9)
    lines = [line for line in data.split(b"\n") if line.strip()]
    pairs = hashes[1:] * 31 + hashes[:-1]
    statistics = [
        *(np.sqrt(len(kind.findall(data)) / max(len(data), 1)) for kind in _KINDS),
        len(np.unique(hashes)) / count, len(np.unique(pairs)) / max(len(pairs), 1), np.mean(hashes[1:] == hashes[:-1]) if len(words) > 1 else 0.0,
        len(set(lines)) / max(len(lines), 1), min(len(data) / count, 20) / 20, np.log1p(count) / 10, float(not words), 1.0]
    return np.concatenate([numbers, WORD_FEATURES + np.arange(STATISTICS)]), np.concatenate([values, statistics])


class FactorisationMachine:
    def __init__(self, weights: np.ndarray, vectors: np.ndarray):
        self.weights, self.vectors = weights, vectors

    def margin(self, numbers: np.ndarray, values: np.ndarray) -> float:
        terms = self.vectors[numbers] * values[:, None]
        total = terms.sum(axis=0)
        return float(self.weights[numbers] @ values + 0.5 * (total @ total - (terms * terms).sum()))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(*features(text)), -40, 40))))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> FactorisationMachine:
    """Learn from (numbers, values, label) by stochastic gradient steps with
    per-feature rates. The same rows give the same machine."""
    random = np.random.default_rng(1)
    size = WORD_FEATURES + STATISTICS
    weights, vectors = np.zeros(size), random.normal(0, 0.05, (size, FACTORS))
    seen_w, seen_v = np.full(size, 1e-8), np.full((size, FACTORS), 1e-8)
    for _ in range(_ROUNDS):
        order = random.permutation(len(rows))
        for start in range(0, len(rows), _BATCH):
            part = [rows[k] for k in order[start:start + _BATCH]]
            owner = np.repeat(np.arange(len(part)), [len(n) for n, _, _ in part])
            edges = np.flatnonzero(np.diff(owner, prepend=-1))
            numbers, values = (np.concatenate([p[k] for p in part]) for k in (0, 1))
            terms = vectors[numbers] * values[:, None]
            total = np.add.reduceat(terms, edges)
            margin = np.add.reduceat(weights[numbers] * values, edges) + 0.5 * ((total * total).sum(1) - np.add.reduceat((terms * terms).sum(1), edges))
            error = (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - [p[2] for p in part])[owner] / len(part)
            used, at = np.unique(numbers, return_inverse=True)
            step_w = np.bincount(at, error * values) + _DECAY * weights[used]
            pull = (error * values)[:, None] * (total[owner] - terms)
            step_v = np.stack([np.bincount(at, pull[:, k]) for k in range(FACTORS)], axis=1) + _DECAY * vectors[used]
            seen_w[used] += step_w ** 2
            seen_v[used] += step_v ** 2
            weights[used] -= 5 * _RATE * step_w / np.sqrt(seen_w[used])
            vectors[used] -= _RATE * step_v / np.sqrt(seen_v[used])
    return FactorisationMachine(weights, vectors)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [features(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([n.astype(np.int32).tobytes() for n, _ in found], pa.binary()),
                                          pa.array([v.astype(np.float32).tobytes() for _, v in found], pa.binary()), batch.column("quality")],
                                         ["doc_id", "numbers", "values", "quality"])


def held_out(doc_id) -> F.Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """Learn from labelled documents outside the held-out part.

    ``labels`` needs doc_id and quality (1 good, 0 bad, null unknown). Without
    a labelled document every score is one half.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")).where("doc_id IS NOT NULL AND quality IS NOT NULL")
    known = known.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_ROWS)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(known), "doc_id").select("doc_id", "text", "quality").mapInArrow(  # TRAINING_ROWS bounds the broadcast
        _training_rows, "doc_id long, numbers binary, values binary, quality int").toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending"), ("numbers", "ascending")])
    return fit([(np.frombuffer(n, np.int32), np.frombuffer(v, np.float32).astype(float), q) for n, v, q in zip(*(rows.column(c).to_pylist() for c in ("numbers", "values", "quality")))])


def with_scores(docs: DataFrame, labels: DataFrame, column: str = "score") -> DataFrame:
    """``docs`` with a learned score of its ``text``, 0 to 1, in a new column."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.value.score).astype(float)

    return docs.withColumn(column, score(F.col("text").cast("string")))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score and predicted.

    Scores come from the text alone; a null or empty text has a score as well.
    ``predicted`` is 1 from a score of 0.7 on.
    """
    return with_scores(docs.select("doc_id", "text"), labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEPT_FROM).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a score of 0.7 or more, all columns as they are."""
    return with_scores(docs, labels, "__score").where(F.col("__score") >= KEPT_FROM).drop("__score")

"""A text-quality classifier: a linear support vector machine over naive Bayes features.

Features are indicators of one- and two-word runs (punctuation counts as
words) and of any word three times in a row, hashed to a fixed number of
buckets. Each indicator is scaled by the
log ratio of its smoothed frequencies in the two classes; a linear hinge-loss
model is fitted to these by dual coordinate descent, and a logistic curve turns
its margin into the probability of label 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import shingle_hashes, slices, word_hashes

BUCKETS = 1 << 18


def features(texts: pa.Array) -> list[np.ndarray]:
    """Distinct feature buckets of each text."""
    words, offsets = word_hashes(texts, marks=True)
    pairs, pair_offsets = shingle_hashes(words, offsets, 2)
    spread = [(x >> np.uint64(40)).astype(np.int32) % BUCKETS for x in (words, pairs)]
    runs = np.zeros(len(words), bool)  # a word that ends a run of three equal ones
    runs[2:] = (words[2:] == words[1:-1]) & (words[2:] == words[:-2])
    return [
        np.unique(np.concatenate((spread[0][a:b], spread[1][c:d], [0] * int(runs[a + 2 : b].any())))).astype(np.int32)
        for a, b, c, d in zip(offsets, offsets[1:], pair_offsets, pair_offsets[1:])
    ]


def log_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log ratio of each feature's share of all indicators in class 1 and in class 0."""
    counts = np.full((2, BUCKETS), smoothing)
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[np.ndarray], values: np.ndarray, labels: np.ndarray, cost: np.ndarray, rounds: int = 15, seed: int = 7) -> np.ndarray:
    """Weights of a linear model (bias last) for unit-length rows, by dual coordinate descent on the hinge loss."""
    scaled = [values[r] / max(np.linalg.norm(values[r]), 1e-9) for r in rows]
    signs = np.where(labels > 0, 1.0, -1.0)
    norms = [float(x @ x) + 1 for x in scaled]
    dual, weights, bias = np.zeros(len(rows)), np.zeros(len(values)), 0.0
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ scaled[i] + bias) - 1
            step = min(max(dual[i] - gradient / norms[i], 0.0), cost[i]) - dual[i]
            if step:
                dual[i] += step
                weights[rows[i]] += step * signs[i] * scaled[i]
                bias += step * signs[i]
    return np.append(weights, bias)


def fit_curve(margins: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to label 1, by Newton steps with a small penalty."""
    x = np.stack((margins, np.ones(len(margins))), axis=1)
    at = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (importance * (labels - p)) - 1e-3 * at
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(at[0]), float(at[1])


@dataclass
class Model:
    """Log ratios, their weights, and the curve from margin to probability."""

    values: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        out = np.full(len(rows), self.weights[-1])
        for i, r in enumerate(rows):
            if len(r):
                v = self.values[r]
                out[i] += self.weights[r] @ v / max(np.linalg.norm(v), 1e-9)
        return out

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(rows) + self.offset, -30, 30)))


def fit_model(rows: list[np.ndarray], labels: np.ndarray, importance: np.ndarray) -> Model:
    """Fit to labelled texts; a fifth of them is kept aside to fit the curve, then the model is fitted to all."""
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: every text gets the one label's share
        return Model(np.zeros(BUCKETS), np.zeros(BUCKETS + 1), 0.0, 3.0 * (2 * float(labels.mean()) - 1) if len(labels) else 0.0)
    cost = importance / importance.mean()

    def fit(use: np.ndarray) -> Model:
        chosen = [rows[i] for i in use]
        values = log_ratios(chosen, labels[use])
        return Model(values, fit_hinge(chosen, values, labels[use], cost[use]), 1.0, 0.0)

    every = np.arange(len(rows))
    aside = every % 5 == 4
    if len(set(labels[~aside].tolist())) < 2 or not aside.any():
        aside[:] = False
    trial = fit(every[~aside])
    test = every[aside] if aside.any() else every
    model = fit(every)
    model.slope, model.offset = fit_curve(trial.margins([rows[i] for i in test]), labels[test], importance[test])
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = 8000) -> Model:
    """Fit a model to at most ``most`` labelled rows, half of each class as far as it has them.

    The rows are those with the lowest hashes of their id; class frequencies
    are taken over all labels. Labels other than 0 and 1, and rows without an
    id, are left out; of several labels for an id the highest counts.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    halves = [known.where(F.col("label") == x).orderBy(F.xxhash64("id"), "id").limit(most // 2) for x in (0, 1)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            found = [x.astype(np.int32).tobytes() for x in features(b.column("text"))]
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("label"), pa.array(found, pa.binary())], ["id", "label", "found"])

    # The chosen ids are at most ``most`` rows, so they can go to every task.
    chosen = rows.join(F.broadcast(halves[0].union(halves[1])), "id").select("id", "label", "text")
    first = Window.partitionBy("id").orderBy("found")
    sample = chosen.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, label int, found binary").withColumn("n", F.row_number().over(first)).where("n = 1")
    got = sorted(sample.select(F.xxhash64("id").alias("h"), "label", "found").collect())
    y = np.array([r["label"] for r in got], float)
    each = {x: shares.get(x, 0) / max(1, int((y == x).sum())) for x in (0, 1)}
    importance = np.array([each[int(x)] for x in y])
    return fit_model([np.frombuffer(r["found"], np.int32) for r in got], y, importance / max(importance.sum(), 1) * len(y))


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability of label 1 to every row; null and empty texts get that of a text without features."""
    shared = docs.sparkSession.sparkContext.broadcast((model.values, model.weights, model.slope, model.offset))  # of a fixed size, however many documents were labelled
    others = [c for c in docs.columns if c != score_col]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for b in slices(batches, text_col):
            found = model.scores(features(b.column(text_col)))
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in others), pa.array(found)], [*others, score_col])

    return docs.select(*others).mapInArrow(run, docs.select(*others).schema.add(score_col, "double"))


def probability(spark: SparkSession, model: Model, text_col: str = "text") -> Column:
    """The same probability as a column, for filters: only the texts go to Python and only the scores come back."""
    shared = spark.sparkContext.broadcast((model.values, model.weights, model.slope, model.offset))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Model(*shared.value)
        for texts in batches:
            parts = slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text")
            yield pa.array(np.concatenate([np.zeros(0), *(model.scores(features(b.column("text"))) for b in parts)]))

    return F.arrow_udf(run, "double", F.ArrowUDFType.SCALAR_ITER)(text_col)

"""Linear text classifiers over n-gram indicators scaled by naive Bayes log-count ratios.

The classifier is fitted on a bounded sample of labelled rows: their features are computed on the
executors and at most ``max_rows`` sparse rows reach the driver.  Scoring covers every row and needs
two arrays of ``2 ** bits`` floats, which are broadcast.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.features import Indicators, log_count_ratios, text_bytes

NgramBuckets = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TextClassifier:
    """Weights over hashed n-grams, and the sigmoid that turns a margin into a probability."""

    buckets: NgramBuckets
    bits: int
    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float
    offset: float

    def probability(self, row: np.ndarray) -> float:
        margin = self.bias + self.weights[row].sum() / np.sqrt(self.squares[row].sum() + 1e-9)
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -35, 35))))


def sparse_row(indicators: Indicators, buckets: NgramBuckets, text: str | None) -> np.ndarray:
    return indicators.distinct(buckets(text_bytes(text)))


def scorer(spark: SparkSession, model: TextClassifier) -> Callable[[Column], Column]:
    """A column function giving the probability of the positive class; null counts as an empty text."""
    shared = spark.sparkContext.broadcast(cloudpickle.dumps(model))  # by value: workers may lack this package

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = pickle.loads(shared.value)
        indicators = Indicators(fitted.bits)
        for texts in batches:
            yield pa.array([fitted.probability(sparse_row(indicators, fitted.buckets, t.as_py())) for t in texts],
                           pa.float64())

    return score


def labelled_features(documents: DataFrame, labels: DataFrame, label: str, buckets: NgramBuckets, bits: int,
                      max_rows: int, max_chars: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Sparse rows and labels of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Labels of documents that aren't there take no one's place.  Texts of over ``max_chars`` characters are not learnt from.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .join(documents.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (documents.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) <= max_chars)
            .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indicators = Indicators(bits)
        for batch in batches:
            found = [sparse_row(indicators, buckets, t.as_py()).astype(np.int32).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"].cast(pa.int32()),
                                              pa.array(found, pa.binary())], ["doc_id", "label", "row"])

    got = rows.mapInArrow(extract, "doc_id bigint, label int, row binary").toArrow().sort_by("doc_id")
    return ([np.frombuffer(r.as_py(), np.int32) for r in got["row"]],
            np.array(got["label"].to_pylist(), dtype=np.int64) > 0)


def hinge_dual_descent(rows: list[np.ndarray], positive: np.ndarray, scale: np.ndarray, cost: float,
                       epochs: int) -> tuple[np.ndarray, float]:
    """Fit a linear hinge-loss classifier by coordinate descent on its dual.

    Each example has one dual variable between 0 and ``cost``; a step solves for it alone and moves the
    weights by the difference.  Examples are scaled by ``scale`` and brought to unit length.
    """
    order = np.random.default_rng(0)
    weights, bias, dual = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    values = [scale[r] / np.sqrt((scale[r] ** 2).sum() + 1e-9) for r in rows]
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            sign = 1.0 if positive[i] else -1.0
            slack = sign * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slack / (values[i] @ values[i] + 1), 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * sign
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights, bias


def sigmoid_of_margins(margins: np.ndarray, positive: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the sigmoid that best explains the labels, by Newton steps on smoothed targets."""
    hits = positive.sum()
    target = np.where(positive, (hits + 1) / (hits + 2), 1 / (len(positive) - hits + 2))
    fit = np.array([1.0, 0.0])
    inputs = np.stack([margins, np.ones(len(margins))])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(fit @ inputs, -35, 35)))
        curve = (inputs * (p * (1 - p))) @ inputs.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, inputs @ (p - target) + 1e-3 * fit)
        fit = fit - step / max(1.0, np.abs(step).max())
    return float(fit[0]), float(fit[1])


def fit_classifier(documents: DataFrame, labels: DataFrame, label: str, buckets: NgramBuckets, bits: int,
                   cost: float = 3.0, epochs: int = 8, max_rows: int = 8000,
                   max_chars: int = 100_000) -> TextClassifier:
    """Fit log-count ratios, the linear model and its sigmoid on labelled documents.

    A fifth of the sample is kept for the sigmoid.  With no labelled row, or only one class, every text
    gets the same score: the smoothed share of positive rows.
    """
    rows, positive = labelled_features(documents, labels, label, buckets, bits, max_rows, max_chars)
    size = 1 << bits
    kept = np.arange(len(rows)) % 5 == 4
    if min(positive[~kept].sum(), (~positive[~kept]).sum()) == 0:
        share = (positive.sum() + 1) / (len(rows) + 2)
        flat = np.zeros(size, np.float32)
        return TextClassifier(buckets, bits, flat, flat, 0.0, 1.0, float(np.log(share / (1 - share))))
    learn = [r for r, k in zip(rows, kept) if not k]
    ratios = log_count_ratios(learn, positive[~kept], size)
    weights, bias = hinge_dual_descent(learn, positive[~kept], ratios.astype(np.float64), cost, epochs)
    weights, squares = (weights * ratios).astype(np.float32), ratios ** 2
    plain = TextClassifier(buckets, bits, weights, squares, bias, 1.0, 0.0)
    odds = np.array([plain.probability(r) for r, k in zip(rows, kept) if k])
    slope, offset = sigmoid_of_margins(np.log(odds / (1 - odds)), positive[kept])
    return TextClassifier(buckets, bits, weights, squares, bias, slope, offset)

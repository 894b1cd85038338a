"""Document quality from labelled examples: a linear classifier over naive-Bayes-scaled n-grams.

Each n-gram indicator is scaled by the log ratio of how often it occurs in
good and in poor examples. A linear hinge-loss model is then fitted by dual
coordinate descent, and its margin is turned into a probability on examples
that the fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.features import BITS, CHUNK_BYTES, indicators, sample, sums
from starloom.llm.words import text_chunks

SAMPLE_ROWS = 12_000


@dataclass
class Classifier:
    """``weights`` and squared ``scale`` by feature; the probability is a logistic of the text's margin."""

    weights: np.ndarray
    scale: np.ndarray
    slope: float
    intercept: float

    def probability(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        length = np.sqrt(np.maximum(sums(self.scale[features], bounds), 1e-12))
        margin = sums(self.weights[features], bounds) / length
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.intercept, -30, 30)))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per feature, the log of its smoothed share among good examples over that among poor ones."""
    counts = [
        1.0 + np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == side] or [[]]).astype(np.int64),
                          minlength=1 << BITS)
        for side in (True, False)
    ]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def hinge_by_dual_descent(
    rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, penalty: float, epochs: int
) -> np.ndarray:
    """Weights of a linear support vector machine over unit-length rows ``ratios[features]``."""
    rng = np.random.default_rng(5)
    side = np.where(good, 1.0, -1.0)
    values = [(ratios[r] / max(np.linalg.norm(ratios[r]), 1e-6)).astype(np.float32) for r in rows]
    share = np.array([penalty / (2 * max(g, 1e-9)) for g in (np.mean(~good), np.mean(good))])[good.astype(int)]
    weights, dual = np.zeros(len(ratios)), np.zeros(len(rows))
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            if len(rows[i]):
                slack = side[i] * (weights[rows[i]] @ values[i]) - 1
                now = min(max(dual[i] - slack, 0.0), share[i])
                if now != dual[i]:
                    weights[rows[i]] += (now - dual[i]) * side[i] * values[i]
                    dual[i] = now
    return weights


def logistic_of_margin(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the probability that a margin belongs to a good example (Newton's method)."""
    beta = np.array([1.0, 0.0])
    x = np.stack((margin, np.ones(len(margin))), 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2
        beta = beta + np.linalg.solve(hessian, x.T @ (good - p) - 1e-2 * beta)
    return max(float(beta[0]), 1e-3), float(beta[1])


def fit(labelled: DataFrame, label: str = "quality", limit: int = SAMPLE_ROWS, epochs: int = 8) -> Classifier:
    """Fit on about ``limit`` rows of (text, label 0/1); other labels count as 0, null rows are left out.

    Without examples every text scores one half.
    """
    rows, labels = sample(labelled, label, limit)
    good = labels == 1
    held = np.arange(len(rows)) % 5 == 0
    if not len(rows) or len(set(good[~held])) < 2:
        share = (good.sum() + 1) / (len(good) + 2)
        return Classifier(np.zeros(1 << BITS), np.zeros(1 << BITS), 1.0, float(np.log(share / (1 - share))))
    train = [r for r, h in zip(rows, held) if not h]
    ratios = log_count_ratios(train, good[~held])
    weights = hinge_by_dual_descent(train, good[~held], ratios, 1.0, epochs) * ratios
    model = Classifier(weights, ratios**2, 1.0, 0.0)
    seen = [r for r, h in zip(rows, held) if h]
    bounds = np.concatenate(([0], np.cumsum([len(r) for r in seen])))
    features = np.concatenate(seen)
    margin = sums(weights[features], bounds) / np.sqrt(np.maximum(sums(model.scale[features], bounds), 1e-12))
    model.slope, model.intercept = logistic_of_margin(margin, good[held].astype(float))
    return model


def score(docs: DataFrame, model: Classifier, column: str = "score") -> DataFrame:
    """Add the probability that a text is good. A null or empty text has no n-grams: it gets the prior.

    All other columns pass through; one named ``column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != column]
    at = kept.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.probability(*indicators(c)) for c in text_chunks(batch.column(at), size=CHUNK_BYTES)]
            found = pa.array(np.concatenate(scores) if scores else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*kept, column])

    schema = docs.select(*kept).schema.add(column, "double")
    return docs.select(*kept).mapInArrow(run, schema)

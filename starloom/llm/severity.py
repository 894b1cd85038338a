"""Severity of toxic language as ordered grades, by cumulative-link regression.

One weight per word is shared by all thresholds: the probability that a text's
grade is above ``k`` is a logistic of its weighted words minus threshold ``k``.
Words also count by their stems, so that an insult is known in forms not seen before.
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
WORDS_AND_STEMS = {"trigrams": False, "pairs": False, "stems": (4, 5, 6)}


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold, one row per text."""
        return logistic(sums(self.weights[features], bounds)[:, None] - self.thresholds[None, :])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_features(rows: list[np.ndarray], toxic: np.ndarray, least: int = 5, deviations: float = 5.0) -> np.ndarray:
    """Which features occur in ``least`` examples or more and go with toxic or clean ones beyond chance.

    Chance is stated in standard deviations of the number of toxic examples among them.
    """
    share = toxic.mean() if len(toxic) else 0.0
    features = np.concatenate([*rows, np.zeros(0, dtype=np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), np.array([len(r) for r in rows], dtype=np.int64))
    seen = np.bincount(features, minlength=1 << BITS)
    surplus = np.bincount(features, toxic[owner].astype(float), minlength=1 << BITS) - seen * share
    return (seen >= least) & (np.abs(surplus) > deviations * np.sqrt(seen * share * (1 - share)))


def grade_by_markers(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0 (clean), 1 and 2 for examples that are only marked as toxic or not.

    Markers are words at least ten times as frequent among toxic examples;
    toxic examples with more distinct markers than their median are graded 2.
    """
    if not toxic.any():
        return toxic.astype(np.int64)
    counts = [np.bincount(np.concatenate([r for r, t in zip(rows, toxic) if t == side] or [[]]).astype(np.int64),
                          minlength=1 << BITS) for side in (True, False)]
    share = counts[0] / toxic.sum(), (counts[1] + 1) / max((~toxic).sum(), 1)
    marker = (counts[0] >= 5) & (share[0] >= 10 * share[1])
    found = np.array([marker[r].sum() for r in rows])
    return np.where(toxic, 1 + (found > np.median(found[toxic])), 0)


def fit_grades(rows: list[np.ndarray], grades: np.ndarray, steps: int = 600, ridge: float = 1e-5) -> OrdinalModel:
    """Penalised maximum likelihood of the cumulative-link model; grades are 0..K.

    Gradient steps with momentum, scaled by each word's curvature, so that a rare
    but telling word is learned as fast as a common one.
    """
    top = int(grades.max()) if len(grades) else 0
    if top < 1:
        return OrdinalModel(np.zeros(1 << BITS), np.full(1, 30.0))
    above_share = np.array([(np.sum(grades > k) + 0.5) / (len(grades) + 1) for k in range(top)])
    thresholds = np.sort(-np.log(above_share / (1 - above_share)))
    features = np.concatenate(rows).astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum([len(r) for r in rows])))
    owner = np.repeat(np.arange(len(rows)), np.diff(bounds))
    weights, speed, cut_speed = np.zeros(1 << BITS), np.zeros(1 << BITS), np.zeros(top)
    curvature = np.bincount(features, minlength=1 << BITS) / (4 * len(rows)) + ridge
    rate = 1 / max(len(features) / len(rows), 1)
    at = np.arange(len(rows))
    for _ in range(steps):
        above = logistic(sums(weights[features], bounds)[:, None] - thresholds[None, :])
        padded = np.concatenate((np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))), 1)
        likelihood = np.maximum(padded[at, grades] - padded[at, grades + 1], 1e-9)
        slope = padded * (1 - padded)
        upper, lower = slope[at, grades] / likelihood, slope[at, grades + 1] / likelihood
        cuts = np.zeros(top + 2)
        np.add.at(cuts, grades, -upper)
        np.add.at(cuts, grades + 1, lower)
        step = np.bincount(features, (upper - lower)[owner], minlength=1 << BITS) / len(rows)
        step -= ridge * weights
        speed = 0.9 * speed + rate * step / curvature
        weights += speed
        cut_speed = 0.9 * cut_speed + 0.3 * cuts[1:-1] / len(rows)
        thresholds = np.sort(thresholds + cut_speed)
    return OrdinalModel(weights, thresholds)


def fit(labelled: DataFrame, label: str, graded: bool = True, limit: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on about ``limit`` rows of (text, label), over the features that tell toxic texts from clean ones.

    With ``graded=False`` the label only marks toxic texts, and
    ``grade_by_markers`` derives the grades. Rows with a null label are left out.
    """
    rows, labels = sample(labelled, label, limit, **WORDS_AND_STEMS)
    telling = telling_features(rows, labels > 0)
    rows = [r[telling[r]] for r in rows]
    return fit_grades(rows, labels if graded else grade_by_markers(rows, labels > 0))


def score(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add ``severity`` (the expected grade) and ``grade`` (the median one).

    A null or empty text has no words and gets the grade of a text that says nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("severity", "grade")]
    at = kept.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = [shared.value.above(*indicators(c, **WORDS_AND_STEMS)) for c in text_chunks(batch.column(at), size=CHUNK_BYTES)]
            above = np.concatenate(above) if above else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(1)), pa.array((above > 0.5).sum(1).astype(np.int32))],
                names=[*kept, "severity", "grade"],
            )

    schema = docs.select(*kept).schema.add("severity", "double").add("grade", "integer")
    return docs.select(*kept).mapInArrow(run, schema)

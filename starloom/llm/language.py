"""Languages of a document as a mixture, from character trigrams.

Every language has a trigram distribution learned from tagged texts. A
document is explained as a mixture of languages: expectation-maximisation
finds the proportions, and a further language is accepted only if it raises
the likelihood by more than a penalty that grows with the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType

from starloom.llm.features import PLAIN
from starloom.llm.words import Texts, mix, text_chunks

BITS = 16
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Log probability of each hashed trigram in each language, and each language's share of all trigrams."""

    languages: list[str]
    log_share: np.ndarray
    prior: np.ndarray


def trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed lower-case trigrams in order and the text each belongs to; runs of blanks are left out."""
    data = PLAIN[texts.data].astype(np.uint64)
    if len(data) < 3:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    letters = (data != 0x20).astype(np.int8)
    useful = (owner[2:] == owner[:-2]) & (letters[:-2] + letters[1:-1] + letters[2:] >= 2)
    grams = mix((data[:-2] << np.uint64(16)) + (data[1:-1] << np.uint64(8)) + data[2:])
    return (grams[useful] >> np.uint64(64 - BITS)).astype(np.int64), owner[:-2][useful]


def fit(tagged: DataFrame, language: str = "lang") -> LanguageModel:
    """Trigram distributions of every language named in ``tagged``, from whole texts of all its rows.

    Rows with a null language are left out. The model has one fixed-size table
    per language, so its size depends on the number of languages alone.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), dtype=str)
            for chunk in text_chunks(batch.column(0)):
                grams, owner = trigrams(chunk)
                known, which = np.unique(names[chunk.first : chunk.first + len(chunk)], return_inverse=True)
                counts = np.bincount((which[owner] << BITS) + grams, minlength=len(known) << BITS)
                for k, name in enumerate(known):
                    found = counts[k << BITS : (k + 1) << BITS]
                    totals[name] = totals[name] + found if name in totals else found
        for name, found in totals.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(found[seen])],
                names=["language", "gram", "n"],
            )

    rows = tagged.where(F.col(language).isNotNull()).select("text", F.col(language).alias("language"))
    table = (
        rows.mapInArrow(count, "language string, gram long, n long")
        .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    languages, which = np.unique(np.array(table["language"].to_pylist(), dtype=str), return_inverse=True)
    counts = np.full((1 << BITS, len(languages)), 0.5)
    counts[table["gram"].to_numpy(), which] += table["n"].to_numpy()
    prior = counts.sum(0) / counts.sum() if len(languages) else np.zeros(0)
    return LanguageModel(languages.tolist(), np.log(counts / counts.sum(0)).astype(np.float32), prior)


@dataclass
class Evidence:
    """Distinct trigrams of several texts: their log share in each language and how often each occurs."""

    logs: np.ndarray
    weight: np.ndarray
    sizes: np.ndarray

    def of(self, texts: np.ndarray) -> Evidence:
        """The part that belongs to some of the texts (ascending numbers)."""
        wanted = np.zeros(len(self.sizes), dtype=bool)
        wanted[texts] = True
        rows = np.repeat(wanted, self.sizes)
        return Evidence(self.logs[rows], self.weight[rows], self.sizes[texts])

    def fit(self, mixture: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's mixture after expectation-maximisation from ``mixture``, and its log likelihood."""
        starts = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        share, total = np.exp(self.logs), np.add.reduceat(self.weight, starts)
        for _ in range(steps):
            joint = mixture[owner] * share
            joint *= (self.weight / joint.sum(1))[:, None]
            mixture = np.add.reduceat(joint, starts, axis=0) / total[:, None]
        reached = np.log((mixture[owner] * share).sum(1)) * self.weight
        return mixture, np.add.reduceat(reached, starts)


def mixtures(texts: Texts, model: LanguageModel, steps: int = 12, penalty: float = 4.0) -> np.ndarray:
    """Language proportions of each text; the training mixture where it has no usable trigram."""
    out = np.repeat(model.prior[None, :], len(texts), axis=0)
    grams, owner = trigrams(texts)
    if not len(grams) or not model.languages:
        return out
    keys, weight = np.unique((owner << BITS) + grams, return_counts=True)
    text = keys >> BITS
    starts = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    logs = model.log_share[keys & ((1 << BITS) - 1)]
    evidence = Evidence(logs, weight.astype(np.float32), np.diff(np.append(starts, len(text))))
    price = penalty * np.log(np.add.reduceat(evidence.weight, starts) + 1)

    # The best single language, then the mixture of all: only texts it explains much better go on.
    single = np.add.reduceat(logs * evidence.weight[:, None], starts, axis=0)
    reached = single.max(1)
    chosen = np.eye(len(model.languages), dtype=np.float32)[single.argmax(1)]
    everything, bound = evidence.fit(np.full_like(chosen, 1 / chosen.shape[1]), steps)
    trying = np.flatnonzero(bound - reached > price)
    order = np.argsort(-everything, axis=1)
    for size in range(2, chosen.shape[1] + 1):
        if not len(trying):
            break
        allowed = np.zeros((len(trying), chosen.shape[1]), dtype=np.float32)
        np.put_along_axis(allowed, order[trying, :size], 1 / size, axis=1)
        fitted, now = evidence.of(trying).fit(allowed, steps)
        better = now - reached[trying] > price[trying]
        trying = trying[better]
        chosen[trying], reached[trying] = fitted[better], now[better]
    out[text[starts]] = chosen
    return out


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its share ``score`` and ``mixture``, the shares of all languages found.

    A text that is null or has no letter is ``und`` with score 0 and an empty mixture.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "mixture")]
    at = kept.index("text")
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*shared.value.languages, UNDETERMINED])
        for batch in batches:
            found = [mixtures(c, shared.value) for c in text_chunks(batch.column(at))]
            shares = np.concatenate(found) if found else np.zeros((0, len(names) - 1))
            shares[~batch.column(len(kept)).to_numpy(zero_copy_only=False)] = 0
            # The last column wins only where no language has a share.
            best = np.concatenate((shares, np.full((len(shares), 1), 1e-12)), 1).argmax(1)
            text, which = np.nonzero(shares > 0.01)
            bounds = np.searchsorted(text, np.arange(len(shares) + 1)).astype(np.int32)
            mixture = pa.MapArray.from_arrays(
                pa.array(bounds), names.take(pa.array(which)), pa.array(shares[text, which], pa.float64())
            )
            score = shares.max(1, initial=0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], names.take(pa.array(best)), pa.array(np.clip(score, 0, 1)), mixture],
                names=[*kept, "lang_pred", "score", "mixture"],
            )

    schema = (
        docs.select(*kept).schema.add("lang_pred", "string").add("score", "double").add("mixture", MapType(StringType(), DoubleType()))
    )
    return docs.select(*kept, has_letter.alias("__letter")).mapInArrow(run, schema)

"""Add-one word model: exact corpus counts of every word, and texts scored by them.

The most frequent words are looked up in a shared table of bounded size; the
others are joined, so no count is lost and no frequent word is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import keep
from starloom.llm.words import LOWER, Texts, find_words, hash_words, text_chunks

SHARED_WORDS = 1 << 20


def lower_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words and their bounds by text."""
    lower = Texts(texts.first, LOWER[texts.data], texts.offsets)
    words = find_words(lower)
    return hash_words(lower.data, words), words.bounds


@dataclass
class WordCounts:
    """``rare`` (word, n) holds the words that ``words`` and ``counts`` (sorted by word) do not."""

    tokens: int
    distinct: int
    ends: int
    words: np.ndarray
    counts: np.ndarray
    rare: DataFrame


def count_words(texts: DataFrame) -> WordCounts:
    """Count all words of ``texts``; every text also ends with one end token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                found, n = np.unique(lower_words(chunk)[0], return_counts=True)
                held[0].append(found)
                held[1].append(n)
                if sum(map(len, held[0])) > 4_000_000:
                    held = _summed(*held)
        (words,), (counts,) = _summed(*held)
        for at in range(0, len(words), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[part].view(np.int64)), pa.array(counts[part])], names=["word", "n"]
            )

    ends = texts.count()
    counted, _ = keep(
        texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words"
    )
    # Words by the size class of their count, most frequent first, as long as they fit the shared table.
    size = F.floor(F.log2("n") * 8).cast("int")
    least, words, tokens, fit = 1 << 30, 0, ends, True
    for row in counted.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).orderBy(
        F.desc("size")
    ).collect():
        words, tokens = words + row["words"], tokens + row["n"]
        fit = fit and words <= SHARED_WORDS
        least = row["size"] if fit else least
    shared = counted.where(size >= least).toArrow()
    keys = shared["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return WordCounts(
        tokens, words + (ends > 0), ends, keys[order], shared["n"].to_numpy()[order], counted.where(size < least)
    )


def _summed(words: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    found, at = np.unique(np.concatenate(words), return_inverse=True)
    return [found], [np.bincount(at, np.concatenate(counts), minlength=len(found)).astype(np.int64)]

"""Sparse text features: which hashed words, word pairs and byte trigrams a text contains."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import uniform
from starloom.llm.words import LOWER, Texts, Words, find_words, hash_words, mix, text_chunks

BITS = 18
# Every byte begins a trigram, so a chunk's features take far more memory than its text.
CHUNK_BYTES = 1 << 19

# Lower-cased bytes with ASCII punctuation and digits read as blanks, so that "Word," is "word".
PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def indicators(
    texts: Texts, trigrams: bool = True, pairs: bool = True, stems: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, concatenated, with their bounds by text.

    ``stems`` are lengths in bytes: longer words also count by their first so
    many bytes, which inflected forms of a word share.
    """
    plain = Texts(texts.first, PLAIN[texts.data], texts.offsets)
    words = find_words(plain)
    hashes = hash_words(plain.data, words)
    owner = words.owner
    owners, found = [owner], [hashes]
    for size in stems:
        longer = words.ends - words.starts > size
        starts = words.starts[longer]
        owners.append(owner[longer])
        found.append(hash_words(plain.data, Words(starts, starts + size, words.bounds)))
    if pairs and len(hashes) > 1:
        same = owner[1:] == owner[:-1]
        owners.append(owner[1:][same])
        pair = mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])
        pair[hashes[:-1] == hashes[1:]] = 0  # any word followed by itself is one and the same feature
        found.append(pair[same])
    if trigrams and len(texts.data) > 2:
        data = LOWER[texts.data].astype(np.uint64)
        grams = mix((data[:-2] << np.uint64(16)) + (data[1:-1] << np.uint64(8)) + data[2:])
        lengths = np.maximum(np.diff(texts.offsets) - 2, 0)
        at = np.repeat(texts.offsets[:-1] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
        owners.append(np.repeat(np.arange(len(texts)), lengths))
        found.append(grams[at + np.arange(len(at))])
    keys = np.concatenate(owners).astype(np.uint64) << np.uint64(BITS)
    keys |= np.concatenate(found) >> np.uint64(64 - BITS)
    keys = np.unique(keys)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BITS))
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int64), bounds


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each pair of neighbouring bounds."""
    total = np.concatenate(([0.0], np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]


def with_labels(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """The documents that have a label, about ``limit`` of them, chosen by a hash of their id.

    Only the chosen ids and labels travel, never the texts.
    """
    total = labels.count()
    if total > limit:
        labels = labels.where(uniform("doc_id") < F.lit(int(limit / total * (1 << 63))))
    return docs.join(F.broadcast(labels), "doc_id")


def sample(labelled: DataFrame, label: str, limit: int, **which) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of about ``limit`` labelled rows, chosen and ordered by a hash of their text.

    ``limit`` bounds what reaches the driver, whatever the size of the table.
    The rows and their order don't depend on how the table is partitioned.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(
        "text", F.col(label).cast("int").alias("label"), uniform("text").alias("place")
    )
    total = rows.count()
    picked = rows.where(F.col("place") < F.lit(int(limit / total * (1 << 63)))) if total > limit else rows

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(0), size=CHUNK_BYTES):
                found, bounds = indicators(chunk, **which)
                features = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int32()))
                others = (batch.column(c)[chunk.first : chunk.first + len(chunk)] for c in (1, 2))
                yield pa.RecordBatch.from_arrays([features, *others], names=["features", "label", "place"])

    table = picked.mapInArrow(extract, "features array<int>, label int, place long").toArrow()
    table = table.sort_by([("place", "ascending"), ("label", "ascending")])
    found = [np.asarray(f.values) for f in table["features"]]
    return found, table["label"].to_numpy().astype(np.int64)

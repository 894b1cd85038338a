"""Find benchmark items that occur in documents, also with some words changed.

Texts are compared word by word. A random walk turns a run of words into a
sequence in which few edits become few differing places (the CGK embedding);
runs that agree in sampled places are candidates. Several walks, each started
at several words of the item, make a miss unlikely. Candidates are confirmed
by their edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import LOWER, Texts, find_words, hash_words, mix, text_chunks

# Share of an item's words that may be edited.
TOLERANCE = 0.2
# So many that of items with that share of words replaced at most one in 1,000 is missed, and one in 100 with words added or left out.
WALKS = 40
STARTS = 6
SAMPLED = 3
ITEMS_PER_PASS = 50_000
MATCHES = "row_key long, item_id long, edits int, item_words int, first_word long, last_word long"

# Lower-cased bytes with ASCII punctuation read as blanks: only letters and digits count.
LETTERS_AND_DIGITS = LOWER.copy()
LETTERS_AND_DIGITS[[b for b in range(128) if not chr(b).isalnum()]] = 0x20

_rng = np.random.default_rng(23)
_SEEDS = mix(np.arange(1, WALKS + 1, dtype=np.uint64)) | np.uint64(1)
# Run lengths in words, and for each the places of every walk that are compared; a walk never leaves its run.
# Items too short for a run are found by their first word alone, in one walk.
_RUNS = {1: np.zeros((1, 0), dtype=np.int64)} | {
    # Longer runs hold more edits, so fewer of their walks agree.
    size: np.sort([_rng.choice(np.arange(1, size), min(SAMPLED, size - 1), replace=False) for _ in range(WALKS - 16 + size // 2)], axis=1)
    for size in (4, 8, 16, 32)
}


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, bounds by text and word lengths, punctuation and case aside."""
    plain = Texts(texts.first, LETTERS_AND_DIGITS[texts.data], texts.offsets)
    words = find_words(plain)
    return hash_words(plain.data, words), words.bounds, words.ends - words.starts


def turns_of(words: np.ndarray, walk: int) -> np.ndarray:
    """For every word 64 random bits, which decide at each step whether a walk on that word moves on."""
    return mix(words * _SEEDS[walk])


def signature(words: np.ndarray, turns: np.ndarray, at: np.ndarray, end: np.ndarray, size: int, walk: int) -> np.ndarray:
    """A hash of the sampled places of one walk through the ``size`` words from each position ``at``.

    Past ``end`` the walk reads nothing.
    """
    place, places = at.copy(), _RUNS[size][walk]
    value, last = mix(words[at] + np.uint64(walk)), end - 1
    for step in range(1, places.max(initial=0) + 1):
        place += (turns[np.minimum(place, last)] >> np.uint64(step) & np.uint64(1)).astype(np.int64)
        if step in places:
            now = np.where(place < end, words[np.minimum(place, last)], np.uint64(0))
            value = mix(value * np.uint64(31) + now)
    return value


@dataclass
class Runs:
    """The runs of one length: words that start one, and per walk the sorted signatures with item and start."""

    is_start: np.ndarray
    keys: list[np.ndarray]
    item: list[np.ndarray]
    start: list[np.ndarray]


@dataclass
class Items:
    """Benchmark items: ids, words, and their runs by length."""

    ids: np.ndarray
    words: list[np.ndarray]
    runs: dict[int, Runs]


def index_items(ids: list[int], texts: pa.Array) -> Items:
    """Index items by runs from their longest words, which are the rarest; items without words match nothing."""
    words, starts = [], []
    for chunk in text_chunks(texts):
        hashes, bounds, lengths = word_hashes(chunk)
        for a, b in zip(bounds[:-1], bounds[1:]):
            words.append(hashes[a:b])
            early = np.arange(max(1, min(b - a, (b - a) * 6 // 10)) if b > a else 0)
            starts.append(early[np.argsort(-lengths[a:b][early], kind="stable")[:STARTS]])
    flat = np.concatenate([*words, np.zeros(1, dtype=np.uint64)])
    base = np.cumsum([0, *(len(w) for w in words)])
    item = np.repeat(np.arange(len(words)), np.array([len(s) for s in starts], dtype=np.int64))
    start = np.concatenate([*starts, np.zeros(0, dtype=np.int64)]).astype(np.int64)
    at, end = base[item] + start, base[item + 1] if len(item) else item
    longest = np.full(len(at), 1)
    for size in _RUNS:
        longest[end - at >= size] = size
    runs = {}
    for size in np.unique(longest).tolist():
        own = np.flatnonzero(longest == size)
        is_start = np.zeros(1 << 20, dtype=bool)
        is_start[(flat[at[own]] >> np.uint64(44)).astype(np.int64)] = True
        runs[size] = Runs(is_start, [], [], [])
        for walk in range(len(_RUNS[size])):
            key = signature(flat, turns_of(flat, walk), at[own], end[own], size, walk)
            order = np.argsort(key, kind="stable")
            runs[size].keys.append(key[order])
            runs[size].item.append(item[own][order])
            runs[size].start.append(start[own][order])
    return Items(np.array(ids, dtype=np.int64), words, runs)


def candidates(items: Items, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (item, word of the chunk where the item would begin) that agree in some walk's sampled places."""
    found = [np.zeros((0, 2), dtype=np.int64)]
    short = (words >> np.uint64(44)).astype(np.int64)
    places = {size: np.flatnonzero(runs.is_start[short]) for size, runs in items.runs.items()}
    ends = {size: bounds[np.searchsorted(bounds, at, side="right")] for size, at in places.items()}
    for walk in range(WALKS):
        turns = turns_of(words, walk)
        for size, at in places.items():
            runs = items.runs[size]
            if not len(at) or walk >= len(runs.keys):
                continue
            keys, values = runs.keys[walk], signature(words, turns, at, ends[size], size, walk)
            first = np.searchsorted(keys, values, side="left")
            hit = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == values)
            first = first[hit]
            count = np.searchsorted(keys, values[hit], side="right") - first
            rows = np.repeat(first, count) + ragged(count)
            found.append(np.stack((runs.item[walk][rows], np.repeat(at[hit], count) - runs.start[walk][rows]), 1))
    pairs = np.unique(np.concatenate(found), axis=0)
    return pairs[:, 0], pairs[:, 1]


def ragged(counts: np.ndarray) -> np.ndarray:
    """0..n-1 for every count n, concatenated."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def edits(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edit distance between ``item`` and any part of each window, and where that part ends."""
    columns = np.arange(windows.shape[1] + 1, dtype=np.int32)
    cost = np.zeros((len(windows), len(columns)), dtype=np.int32)
    for i, word in enumerate(item):
        replaced = cost[:, :-1] + (windows != word)
        cost = cost + 1
        cost[:, 1:] = np.minimum(cost[:, 1:], replaced)
        cost[:, 0] = i + 1
        cost = np.minimum.accumulate(cost - columns, axis=1) + columns
    return cost.min(1), cost.argmin(1)


def confirm(items: Items, words: np.ndarray, bounds: np.ndarray, item: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Confirmed occurrences as rows (text, item, edits, first word, last word), one per text and item."""
    out = []
    order = np.argsort(item, kind="stable")
    item, begin = item[order], begin[order]
    edges = np.flatnonzero(np.concatenate(([True], item[1:] != item[:-1], [True]))) if len(item) else [0]
    for a, b in zip(edges[:-1], edges[1:]):
        wanted = items.words[item[a]]
        allowed = int(TOLERANCE * len(wanted))
        for part in range(a, b, 2048):
            at = begin[part : min(b, part + 2048)]
            # The run's start lies in the text, even where the item would begin before it.
            text = np.searchsorted(bounds, np.clip(at + allowed, 0, len(words) - 1), side="right") - 1
            places = at[:, None] - allowed + np.arange(len(wanted) + 2 * allowed)
            inside = (places >= bounds[text][:, None]) & (places < bounds[text + 1][:, None])
            windows = np.where(inside, words[np.clip(places, 0, len(words) - 1)], np.uint64(0))
            distance, last = edits(wanted, windows)
            for k in np.flatnonzero(distance <= allowed):
                _, length = edits(wanted[::-1], windows[k : k + 1, : last[k]][:, ::-1])
                stop = places[k, 0] + last[k] - bounds[text[k]]
                out.append((text[k], item[a], distance[k], stop - length[0], stop - 1))
    rows = np.array(out, dtype=np.int64).reshape(-1, 5)
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    _, best = np.unique(rows[:, :2], axis=0, return_index=True)
    return rows[best]


def occurrences(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document and benchmark item that occurs in it, with its edits and word span.

    ``docs`` has a bigint ``key`` and ``text``; ``benchmark`` has item_id and
    text. Up to a fifth of an item's words may be changed, added or missing;
    items under five words must occur exactly. Null and empty texts match
    nothing. A benchmark of more than ``ITEMS_PER_PASS`` items is searched in
    several passes.
    """
    spark = docs.sparkSession
    wanted = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).where(F.length("text") > 0)
    passes = wanted.count() // ITEMS_PER_PASS + 1
    results = []
    for number in range(passes):
        table = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        shared = spark.sparkContext.broadcast(index_items(table["item_id"].to_pylist(), table["text"]))
        results.append(docs.select(F.col(key).cast("long"), F.lower("text")).mapInArrow(_search(shared), MATCHES))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out.withColumnRenamed("row_key", key)


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                words, bounds, _ = word_hashes(chunk)
                item, begin = candidates(items, words, bounds)
                if not len(item):
                    continue
                rows = confirm(items, words, bounds, item, begin)
                sizes = np.array([len(w) for w in items.words], dtype=np.int32)[rows[:, 1]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows[:, 0] + chunk.first)), pa.array(items.ids[rows[:, 1]]),
                     pa.array(rows[:, 2].astype(np.int32)), pa.array(sizes), pa.array(rows[:, 3]), pa.array(rows[:, 4])],
                    names=[c.split()[0] for c in MATCHES.split(", ")],
                )

    return run

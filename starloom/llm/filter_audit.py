"""How document filters interact: what each removes, in every order they could be applied.

Whether a filter removes a document depends only on which filters came before
it, not on their order, so all orders follow from the survivors of each
subset of filters. Documents are first counted by the set of filters they
fail. A walk through the subsets in Gray-code order then toggles one filter
at a time and keeps, for every such set, how many of its filters are active;
documents survive where that counter is zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import keep
from starloom.llm.words import find_words, hash_words, text_chunks

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$%&*|", dtype=np.uint8))
CAPITALS = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
# Every byte but the continuation bytes of UTF-8 begins a code point.
FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80

MEASURES = ("documents", "good", "toxic")
SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)
LAST_ID = (1 << 63) - 1


def _count(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marked bytes of each text."""
    total = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def text_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text, the last column, by the bits of the filters A to D that it fails."""
    for batch in batches:
        failed = [np.zeros(0, dtype=np.int32)]
        for texts in text_chunks(batch.column(batch.num_columns - 1)):
            words = find_words(texts)
            found = np.stack((words.owner, hash_words(texts.data, words).view(np.int64)))
            found = found[:, np.lexsort(found)]
            fresh = np.ones(found.shape[1], dtype=bool)
            fresh[1:] = (found[:, 1:] != found[:, :-1]).any(axis=0)
            distinct = np.bincount(found[0][fresh], minlength=len(texts))
            points = _count(FIRST_BYTES[texts.data], texts.offsets)
            failed.append(
                (words.counts < LEAST_WORDS)
                | (100 * distinct < LEAST_DISTINCT_PERCENT * words.counts) << 1
                | (100 * _count(CAPITALS[texts.data], texts.offsets) > MOST_CAPITALS_PERCENT * points) << 2
                | (_count(SYMBOLS[texts.data], texts.offsets) > 0) << 3
            )
        columns = [*batch.columns[:-1], pa.array(np.concatenate(failed).astype(np.int32))]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "failed"])


def failures(docs: DataFrame) -> DataFrame:
    """Per document its id, language and ``failed``, a number whose bits 0 to 4 stand for the filters A to E.

    A: under 100 words. B: under 80% of the words distinct. C: over 10% capitals
    A-Z. D: any of ``#$%&*|``. E: the text of a document with a smaller id. Null
    text reads as empty and null language as ''. Documents without id come last,
    and rows that share an id don't count as copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.md5(text)).alias("text_key"), text.alias("text"),
    )
    judged, _ = keep(rows.mapInArrow(text_failures, "doc_id long, part string, text_key binary, failed int"), "filter_failures")
    place = F.coalesce("doc_id", F.lit(LAST_ID))
    first = judged.groupBy("text_key").agg(F.min(place).alias("first"))
    copied = F.when(place > F.col("first"), 1 << 4).otherwise(0)
    return judged.join(first, "text_key").select("doc_id", "part", F.col("failed").bitwiseOR(copied).alias("failed"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """For each subset of filters, how much of every measure passes all of them.

    ``cells[failed, measure]`` counts documents by the set of filters they fail.
    """
    failed = np.arange(len(cells))
    active = np.zeros(len(cells), dtype=np.int64)
    states = np.zeros_like(cells)
    alive = states[0] = cells.sum(axis=0)
    subset = 0
    for step in range(1, len(cells)):
        toggled = step & -step
        subset ^= toggled
        hit = failed & toggled > 0
        if subset & toggled:
            alive = alive - cells[hit & (active == 0)].sum(axis=0)
            active[hit] += 1
        else:
            active[hit] -= 1
            alive = alive + cells[hit & (active == 0)].sum(axis=0)
        states[subset] = alive
    return states


def _all_orders(part: pd.DataFrame) -> pd.DataFrame:
    cells = np.zeros((1 << len(FILTERS), len(MEASURES)), dtype=np.int64)
    cells[part["failed"]] = part[list(MEASURES)]
    states = survivors(cells)
    rows, shares = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, start=1):
            bit = 1 << FILTERS.index(name)
            removed, good, toxic = states[before] - states[before | bit]
            failing = states[0][0] - states[bit][0]
            before |= bit
            shares[name] += removed
            rows.append(("".join(order), step, states[before][0], removed, failing - removed, cells[bit][0], good, toxic, name))
    out = pd.DataFrame(rows, columns=[*[c.split()[0] for c in SCHEMA.split(", ")[1:-1]], "shapley"])
    out["shapley"] = out["shapley"].map(shares)
    out.insert(0, "part", part["part"].iloc[0])
    return out


def audit(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with what the step removes and keeps.

    ``judged`` is what ``failures`` returns. A document counts as good or toxic
    if any row of ``labels`` says so. ``shapley`` is what the step's filter
    removes, summed over all orders. No documents give no rows.
    """
    said = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic")
    )
    cells = judged.join(said, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("is_good").alias("good"), F.count_if("is_toxic").alias("toxic")
    )
    return cells.groupBy("part").applyInPandas(_all_orders, SCHEMA)

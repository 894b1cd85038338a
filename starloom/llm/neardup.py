"""Near-duplicate documents: links between similar texts and the groups they form.

A text is the set of its distinct five-word shingles. Texts with equal sets are
one class from the start. Classes meet in buckets of equal minima (banded
MinHash), every bucket's members are compared with its pivot, and the links
found are merged into components. Buckets that still hold several components
are then compared in full, in blocks, by signature. A link counts only after a
comparison of the full sets.

With 40 bands of 6 minima, two texts at the threshold miss all buckets with a
probability below 1e-8.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import components
from starloom.llm.stored import buckets_for, keep, small_or_shuffled
from starloom.llm.words import LOWER, Texts, find_words, hash_words, mix, shingles, text_chunks

BANDS, ROWS = 40, 6
PERCENT = 85
# Two texts at the threshold differ by more than this in their signatures with a probability below 1e-8, as in the buckets.
SIGNATURE_SLACK = 0.15
OWNER_BITS = 10
BLOCK = 512
# Minima take one pass over a chunk's shingles each, which is fastest while they fit the processor's cache.
CHUNK_BYTES = 1 << 18

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, concatenated, with their bounds by text."""
    lower = Texts(texts.first, LOWER[texts.data], texts.offsets)
    words = find_words(lower)
    found, bounds = shingles(hash_words(lower.data, words), words.bounds)
    keys = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds)) << np.uint64(64 - OWNER_BITS)
    keys = np.unique(keys | (found >> np.uint64(OWNER_BITS)))
    return keys & np.uint64((1 << (64 - OWNER_BITS)) - 1), np.searchsorted(keys >> np.uint64(64 - OWNER_BITS),
                                                                          np.arange(len(texts) + 1, dtype=np.uint64))


def minima(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every set, its least value under each of the universal hash functions."""
    values = (sets >> np.uint64(32 - OWNER_BITS)).astype(np.uint32)
    out = np.empty((len(_FACTORS), len(starts)), dtype=np.uint32)
    for k, factor in enumerate(_FACTORS):
        out[k] = np.minimum.reduceat(values * factor, starts)
    return out.T


def sketch(docs: DataFrame) -> DataFrame:
    """Per document: set size and key, bucket keys and a one-byte-per-minimum signature.

    Texts without words have size 0 and no key, buckets or signature.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(2), max_rows=1 << OWNER_BITS, size=CHUNK_BYTES):
                sets, bounds = shingle_sets(chunk)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                starts = bounds[:-1][full]
                keys, bands = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
                signatures = []
                if len(full):
                    keys = mix(np.add.reduceat(mix(sets), starts) + sizes[full].astype(np.uint64)).view(np.int64)
                    least = minima(sets, starts)
                    rolled = np.zeros((len(full), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                    for k in range(ROWS):
                        rolled = mix(rolled + least[:, k::ROWS])
                    bands = rolled.view(np.int64).ravel()
                    one_byte = ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
                    signatures = [row.tobytes() for row in one_byte]
                at = np.full(len(chunk), -1)
                at[full] = np.arange(len(full))
                index = pa.array(at, mask=at < 0)
                band_lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(full) + 1) * BANDS, pa.int32()), pa.array(bands)
                )
                rows = slice(chunk.first, chunk.first + len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], batch.column(1)[rows], pa.array(sizes.astype(np.int64)),
                     pa.array(keys).take(index), band_lists.take(index),
                     pa.array(signatures, pa.binary()).take(index)],
                    names=["doc_id", "text_key", "n_shingles", "set_key", "bands", "signature"],
                )

    schema = "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>, signature binary"
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").mapInArrow(run, schema)


def _similar_signatures(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs whose signatures do not rule the threshold out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(-1, BANDS * ROWS)
                for c in (2, 3)
            )
            yield batch.select([0, 1]).filter(pa.array(may_be_similar(left, right)))

    sides = [classes.select(F.col("set_key").alias(s), F.col("signature").alias(f"of_{s}")) for s in "ab"]
    joined = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "of_a", "of_b")
    return joined.mapInArrow(run, "a long, b long")


def may_be_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether signatures agree in as many places as similar sets would (equal bytes by chance included)."""
    expected = PERCENT / 100 - SIGNATURE_SLACK
    return (left == right).mean(-1) >= expected + (1 - expected) / 256


def _full_sets(wanted: DataFrame, rows: int, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The shingles of the ``rows`` classes named in ``wanted`` (set_key), computed from one text each."""
    chosen, _ = keep(classes.join(small_or_shuffled(wanted, rows), "set_key").select("set_key", "sample"), "pairs")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    same = texts["text_key"] == F.col("sample.text_key")
    same &= texts["doc_id"].eqNullSafe(F.col("sample.doc_id"))
    texts = texts.join(small_or_shuffled(chosen, rows), same).select("set_key", "text").dropDuplicates(["set_key"])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1), max_rows=1 << OWNER_BITS, size=CHUNK_BYTES):
                found, bounds = shingle_sets(chunk)
                whole = [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[chunk.first : chunk.first + len(chunk)], pa.array(whole, pa.binary())],
                    names=["set_key", "shingles"],
                )

    return texts.mapInArrow(expand, "set_key long, shingles binary")


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold.

    Pairs are dealt into a grid by the hashes of both sides. A set is sent once to
    each grid cell that needs it, not once per pair.
    """
    pairs, _ = keep(pairs, "pairs")
    wanted, sets = keep(pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct(), "pairs")
    side = max(8, math.ceil(sets / 2000))
    cell = F.pmod(F.xxhash64("a"), F.lit(side)) * side + F.pmod(F.xxhash64("b"), F.lit(side))
    dealt = pairs.withColumn("cell", cell)
    needs = dealt.select(F.col("cell").alias("place"), F.explode(F.array("a", "b")).alias("set_key")).distinct()
    shipped = needs.join(_full_sets(wanted, sets, classes, docs), "set_key")

    def compare(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        sets = {k: np.frombuffer(s, dtype=np.uint64) for k, s in zip(given["set_key"], given["shingles"])}
        return asked.loc[[similar(sets[a], sets[b]) for a, b in zip(asked["a"], asked["b"])], ["a", "b"]]

    return dealt.groupBy("cell").cogroup(shipped.groupBy("place")).applyInPandas(compare, "a long, b long")


def similar(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two sets of distinct shingles share at least ``PERCENT`` percent of their union."""
    if PERCENT * max(len(left), len(right)) > 100 * min(len(left), len(right)):
        return False
    merged = np.sort(np.concatenate((left, right)), kind="stable")
    shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return 100 * shared >= PERCENT * (len(merged) - shared)


def _missing_links(members: DataFrame, classes: DataFrame, roots: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between different components that share a bucket, found by comparing its members with each other.

    Large buckets are cut into blocks, and each pair of blocks is compared in
    its own group, so no task holds a whole bucket. Full sets travel with the
    members: only links leave a group, however many pairs it compares.
    """
    labelled, _ = keep(
        members.join(roots, members["set_key"] == roots["node"], "left").select(
            "bucket", "band", "size", "pivot", "set_key", F.coalesce("root", "set_key").alias("root")
        ),
        "buckets",
    )
    mixed = labelled.where("size > 2").groupBy(F.col("bucket").alias("open")).agg(
        F.min("root").alias("low"), F.max("root").alias("high")
    )
    mixed, buckets = keep(mixed.where("low <> high").select("open"), "buckets")
    # Pairs with the pivot were compared before.
    left = labelled.where("set_key <> pivot").join(
        small_or_shuffled(mixed, buckets), labelled["bucket"] == mixed["open"], "left_semi"
    )
    left, _ = keep(left, "buckets")
    wanted, sets = keep(left.select("set_key").distinct(), "buckets")
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_key"), parts).cast("int")
    dealt = left.withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    dealt = dealt.select(
        "set_key", "root", "band", "part",
        F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
    )
    full = _full_sets(wanted, sets, classes, docs).join(classes.select("set_key", "signature", "bands"), "set_key")
    copies = left.agg(F.sum(parts)).first()[0] or 0  # a member is sent to each block that it is compared in
    groups = buckets_for(members.sparkSession, copies, 2000)
    grouped = dealt.join(full, "set_key").groupBy(F.pmod("block", F.lit(groups)).alias("group"))
    return grouped.applyInPandas(_links_in_blocks, "a long, b long").distinct()


def _links_in_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that join different components within each block of the rows."""
    rows = rows.sort_values("block", kind="stable")
    block, root, band, part, key = (rows[c].to_numpy() for c in ("block", "root", "band", "part", "set_key"))
    root = root.copy()
    sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
    size = np.array([len(s) for s in sets])
    signature = np.frombuffer(b"".join(rows["signature"]), dtype=np.uint8).reshape(-1, BANDS * ROWS)
    buckets = np.array(rows["bands"].tolist(), dtype=np.int64).reshape(-1, BANDS)
    edges = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1], [True]))) if len(rows) else [0]
    links = []
    for start, end in zip(edges[:-1], edges[1:]):
        across = part[start:end].min() != part[start:end].max()
        for i in range(start, end - 1):
            later = np.arange(i + 1, end)
            wanted = root[later] != root[i]
            wanted &= PERCENT * np.maximum(size[later], size[i]) <= 100 * np.minimum(size[later], size[i])
            if across:
                wanted &= part[later] != part[i]
            later = later[wanted]
            if len(later):
                # Each pair is compared in the first bucket that both share.
                first = (buckets[later] == buckets[i]).argmax(1) == band[i]
                later = later[first & may_be_similar(signature[later], signature[i])]
            for j in later:
                if root[j] != root[i] and similar(sets[i], sets[j]):
                    links.append((min(key[i], key[j]), max(key[i], key[j])))
                    root[start:end][root[start:end] == root[j]] = root[i]
    links = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``text_key``, ``n_shingles``, ``group_key``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest doc_id reachable over links, the document
    itself included; ``kept`` marks that document. Texts without words link
    with nothing. Rows that repeat a doc_id share its component. A null doc_id
    takes its group's id, or null if the group has none. ``group_key`` tells the
    groups apart where ids cannot; it is null for texts without words.
    """
    sketched, _ = keep(sketch(docs), "sketches")
    classes, _ = keep(
        sketched.where("n_shingles > 0").groupBy("set_key").agg(
            F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_key")).alias("sample"),
            F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
            F.first("signature").alias("signature"),
        ),
        "classes",
    )
    entries = classes.select("set_key", F.posexplode("bands").alias("band", "bucket"))
    buckets, count = keep(
        entries.groupBy("bucket").agg(
            F.count(F.lit(1)).alias("size"), F.min_by("set_key", F.xxhash64("bucket", "set_key")).alias("pivot")
        ).where("size > 1"),
        "buckets",
    )
    members, _ = keep(entries.join(small_or_shuffled(buckets, count), "bucket"), "buckets")
    pairs = members.where("set_key <> pivot").select(
        F.least("set_key", "pivot").alias("a"), F.greatest("set_key", "pivot").alias("b")
    ).distinct()
    links, _ = keep(_confirmed(_similar_signatures(pairs, classes), classes, docs), "links")
    roots = components(links)
    more, found = keep(_missing_links(members, classes, roots, docs), "links")
    if found:
        roots = components(links.unionByName(more))
    roots, linked = keep(roots, "components")
    labelled = classes.join(small_or_shuffled(roots, linked), classes["set_key"] == roots["node"], "left").select(
        "set_key", "doc_id", F.coalesce("root", "set_key").alias("root")
    )
    labelled, _ = keep(labelled, "components")
    least, groups = keep(labelled.groupBy("root").agg(F.min("doc_id").alias("component_id")), "components")
    named = labelled.join(small_or_shuffled(least, groups), "root").select(
        F.col("set_key").alias("class"), F.col("root").alias("group_key"), "component_id"
    )
    named, _ = keep(named, "components")
    return sketched.join(named, sketched["set_key"] == named["class"], "left").select(
        "doc_id", "text_key", "n_shingles", "group_key",
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))

"""Passages that an earlier document already holds, found with partitioned suffix trees over words.

A passage repeats if it has at least ``least`` words. The suffixes of all
documents are split into groups by their prefix, and each group's suffix tree
is built by one task: suffixes are ranked by ever longer beginnings, and those
that still agree after ``least`` words hang below one deep internal node. All
but the node's earliest documents repeat it; neighbouring repeats join into
maximal ones.

Two measures keep the groups small. Within every ``least`` words, the five-word
prefix with the smallest hash is chosen, and neighbouring suffixes that agree
on it travel as one stretch of text, in the group of that prefix. Equal
passages choose equal prefixes, so they always meet; stretches whose prefix
occurs in one document only are left out. Where a prefix is so common that its
group would not fit a task, the suffixes are split by all their ``least`` words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import buckets_for
from starloom.llm.words import Words, find_words, hash_words, mix, slices, text_chunks

LEAST = 13
PREFIX = 5
LAST_ID = (1 << 63) - 1
DOCUMENTS_PER_GROUP = 20_000

# A prefix is common if over this share of a sample of documents holds it. The
# sample decides only how the work is split, never what is found.
COMMON_SHARE = 0.005
SAMPLE = 20_000

NUMBERS = pa.binary()


def _fold(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position."""
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[at + k]
    return mix(total)


def stretches(hashes: np.ndarray, words: Words, least: int) -> tuple[np.ndarray, ...]:
    """Neighbouring suffixes that choose the same prefix: text, first word, how many, and the prefix.

    Suffixes with fewer than ``least`` words are left out. First words count from 0 in each text.
    """
    per_text = np.maximum(words.counts - least + 1, 0)
    text = np.repeat(np.arange(len(per_text)), per_text)
    if not len(text):
        return text, text, text, text.astype(np.uint64)
    base = words.bounds[:-1]
    start = np.arange(len(text)) + np.repeat(base - np.cumsum(per_text) + per_text, per_text)
    prefixes = _fold(hashes, np.arange(len(hashes) - PREFIX + 1), PREFIX)
    n = len(hashes) - least + 1
    smallest, chosen = prefixes[:n].copy(), np.arange(n)
    for ahead in range(1, least - PREFIX + 1):
        other = prefixes[ahead : ahead + n]
        chosen = np.where(other < smallest, np.arange(ahead, ahead + n), chosen)
        smallest = np.minimum(smallest, other)
    chosen = chosen[start]
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    text, start = text[first], start[first]
    return text, start - base[text], np.diff(first, append=len(chosen)), smallest[start]


def _blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """8-byte numbers as one binary value between each pair of neighbouring bounds."""
    return pa.Array.from_buffers(
        NUMBERS, len(bounds) - 1, [None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
    )


def _numbers(column: pa.ChunkedArray, kind=np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _sample_prefixes(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column(0)):
            words = find_words(texts)
            text, _, _, prefix = stretches(hash_words(texts.data, words), words, least)
            found = np.unique(np.stack((text.astype(np.uint64), prefix)), axis=1)[1]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["prefix"])


def common_prefixes(texts: DataFrame, rows: int, least: int) -> np.ndarray:
    """Prefixes that many documents hold, in ascending order."""
    picked = texts.select("text").sample(min(1.0, SAMPLE / max(rows, 1)), seed=5)
    counts = picked.mapInArrow(partial(_sample_prefixes, least=least), "prefix long").groupBy("prefix").count()
    found = counts.where(F.col("count") > COMMON_SHARE * min(rows, SAMPLE) + 10).select("prefix").toArrow()
    return np.sort(found["prefix"].to_numpy().view(np.uint64))


def _deal_prefixes(batches: Iterator[pa.RecordBatch], least: int, common: np.ndarray, groups: int) -> Iterator[pa.RecordBatch]:
    """Every stretch's prefix, document and place, in one row per batch and group."""
    for batch in batches:
        keys = batch.column(0).to_numpy()
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for texts in text_chunks(batch.column(1)):
            words = find_words(texts)
            text, first, _, prefix = stretches(hash_words(texts.data, words), words, least)
            rare = ~np.isin(prefix, common)
            parts.append((prefix[rare], keys[texts.first + text[rare]], first[rare]))
        prefix, key, first = (np.concatenate(p) for p in zip(*parts))
        group = (prefix % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        present, bounds = np.unique(group[order], return_index=True)
        bounds = np.append(bounds, len(order))
        columns = [pa.array(present.astype(np.int32)), *(_blobs(v[order], bounds) for v in (prefix, key, first))]
        yield pa.RecordBatch.from_arrays(columns, names=["group", "prefixes", "keys", "firsts"])


def _shared_prefixes(table: pa.Table) -> pa.Table:
    """Places of the prefixes that more than one document holds."""
    prefix, key, first = _numbers(table["prefixes"], np.uint64), _numbers(table["keys"]), _numbers(table["firsts"])
    order = np.argsort(prefix, kind="stable")
    prefix, key = prefix[order], key[order]
    begin = np.flatnonzero(np.concatenate(([True], prefix[1:] != prefix[:-1]))) if len(prefix) else np.zeros(0, np.int64)
    if len(begin):
        several = np.minimum.reduceat(key, begin) != np.maximum.reduceat(key, begin)
        kept = np.repeat(several, np.diff(begin, append=len(key)))
        key, order = key[kept], order[kept]
    return pa.table({"key": key, "first": first[order]})


def _deal_suffixes(batches: Iterator[pa.RecordBatch], least: int, common: np.ndarray, groups: int) -> Iterator[pa.RecordBatch]:
    """Stretches of text that may repeat, with their places.

    Of equal stretches in a batch only those of the smallest id are compared
    further. The others repeat it for certain; they are sent on without text.
    """
    for batch in batches:
        keys, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        shared = batch.column(3)
        parts, pieces = [], []
        for texts in text_chunks(batch.column(2)):
            words = find_words(texts)
            hashes = hash_words(texts.data, words)
            text, first, count, prefix = stretches(hashes, words, least)
            marks = shared.slice(texts.first, len(texts))
            owner = np.repeat(np.arange(len(texts)), marks.value_lengths().fill_null(0).to_numpy())
            wanted = np.isin(text << 40 | first, owner << 40 | marks.flatten().to_numpy())
            often = np.flatnonzero(np.isin(prefix, common))
            wanted[often] = False
            alone = np.repeat(often, count[often])
            ahead = np.arange(len(alone)) - np.repeat(np.cumsum(count[often]) - count[often], count[often])
            text, first = np.concatenate((text[wanted], text[alone])), np.concatenate((first[wanted], first[alone] + ahead))
            at = words.bounds[text] + first
            count = np.concatenate((count[wanted], np.ones(len(alone), dtype=np.int64)))
            prefix = np.concatenate((prefix[wanted], _fold(hashes, at[len(at) - len(alone) :], least)))
            pieces.append(slices(texts.data, words.starts[at], words.ends[at + count + least - 2]))
            parts.append((keys[texts.first + text], ids[texts.first + text], first * least + count - 1, prefix))
        if not parts:
            continue
        key, doc, place, prefix = (np.concatenate(p) for p in zip(*parts))
        if not len(key):
            continue
        piece = pa.concat_arrays(pieces)
        same = piece.dictionary_encode().indices.to_numpy()
        order = np.lexsort((key, doc, same))
        key, doc, place, same = key[order], doc[order], place[order], same[order]
        new = np.concatenate(([True], same[1:] != same[:-1]))
        earliest = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
        repeated = doc > earliest
        new[1:] |= (key[1:] != key[:-1]) | (repeated[1:] != repeated[:-1])
        begin = np.flatnonzero(new)
        text = piece.take(pa.array(np.where(repeated[begin], -1, order[begin]), mask=repeated[begin]))
        group = np.where(repeated[begin], key[begin].view(np.uint64), prefix[order[begin]]) % np.uint64(groups)
        whole = pa.RecordBatch.from_arrays(
            [pa.array(group.astype(np.int32)), pa.array(key[begin]), pa.array(doc[begin]), text, _blobs(place, np.append(begin, len(key)))],
            names=["group", "key", "id", "words", "places"],
        )
        for start in range(0, len(whole), 1 << 15):
            yield whole.slice(start, 1 << 15)


def rank_suffixes(hashes: np.ndarray, depth: int) -> np.ndarray:
    """Rank of the suffix from each word, by its first ``depth`` words; equal ranks share those words.

    Ranks of single words are joined into ranks of 2, 4, 8, ... words. Near the
    end of the words, ranks mean nothing.
    """

    def join(ranks: np.ndarray, ahead: int) -> np.ndarray:
        later = np.concatenate((ranks[ahead:], np.zeros(min(ahead, len(ranks)), dtype=np.int64)))
        return np.unique(ranks * len(ranks) + later, return_inverse=True)[1]

    ranks, known = np.unique(hashes, return_inverse=True)[1], 1
    while 2 * known <= depth:
        ranks, known = join(ranks, known), 2 * known
    return join(ranks, depth - known) if known < depth else ranks


def _repeats_in_group(table: pa.Table, least: int) -> pa.Table:
    """Bits of the suffixes, in each stretch, whose first ``least`` words an earlier document holds."""
    certain = table["words"].is_null().to_numpy(zero_copy_only=False)
    bits = np.full(len(table), -1, dtype=np.int64)
    open_rows = np.flatnonzero(~certain)
    if len(open_rows):
        compared = table.take(pa.array(open_rows))
        hashes, counts = [], []
        for texts in text_chunks(compared["words"].cast(pa.string())):
            words = find_words(texts)
            hashes.append(hash_words(texts.data, words))
            counts.append(words.counts)
        counts = np.concatenate(counts)
        suffixes = counts - least + 1
        begin = np.cumsum(suffixes) - suffixes
        ahead = np.arange(suffixes.sum()) - np.repeat(begin, suffixes)
        node = rank_suffixes(np.concatenate(hashes), least)[np.repeat(np.cumsum(counts) - counts, suffixes) + ahead]
        doc = np.repeat(compared["id"].to_numpy(), suffixes)
        order = np.argsort(node, kind="stable")
        new = np.concatenate(([True], node[order][1:] != node[order][:-1]))
        earliest = np.zeros(len(node), dtype=np.int64)
        earliest[order] = np.minimum.reduceat(doc[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        bits[open_rows] = np.add.reduceat((doc > earliest).astype(np.int64) << ahead, begin)
    places = _numbers(table["places"])
    held = np.array([len(p) // 8 for p in table["places"].to_pylist()], dtype=np.int64)
    first, count = places // least, places % least + 1
    found = np.repeat(bits, held) & ((1 << count) - 1)
    hit = found > 0
    key = np.repeat(table["key"].to_numpy(), held)
    return pa.table({"key": key[hit], "found": first[hit] << least | found[hit]})


def _cut(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated words, and where they were."""
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            words = find_words(texts)
            marks = batch.column(2).slice(texts.first, len(texts))
            owner = np.repeat(words.bounds[:-1], marks.value_lengths().fill_null(0).to_numpy())
            found = marks.flatten().to_numpy()
            first, bits = owner + (found >> least), found & ((1 << least) - 1)
            starts = np.concatenate([first[bits >> k & 1 > 0] + k for k in range(least)]).astype(np.int64)
            n = len(words.starts)
            change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + least, minlength=n + 1)
            gone = np.cumsum(change)[:n] > 0
            text = words.owner

            edge = np.ones(n, dtype=bool)
            edge[1:] = (gone[1:] != gone[:-1]) | (text[1:] != text[:-1])
            begin = np.flatnonzero(edge)
            length = np.diff(begin, append=n)[gone[begin]]
            begin = begin[gone[begin]]
            runs = pa.StructArray.from_arrays(
                [pa.array((begin - words.bounds[text[begin]]).astype(np.int32)), pa.array(length.astype(np.int32))],
                names=["first", "words"],
            )
            run_bounds = np.searchsorted(begin, words.bounds).astype(np.int32)

            # A kept word takes the blank behind it along, as a space, unless it is the last one kept of its text.
            stays = np.flatnonzero(~gone)
            follows = np.append(text[stays][1:] == text[stays][:-1], False) if len(stays) else np.zeros(0, dtype=bool)
            data = texts.data.copy()
            data[words.ends[stays[follows]]] = 0x20
            size = np.zeros(len(texts), dtype=np.int64)
            np.add.at(size, text[stays], words.ends[stays] - words.starts[stays] + follows)
            whole = slices(data, words.starts[stays], words.ends[stays] + follows)
            bounds = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
            clean = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(bounds), whole.buffers()[2]])

            removed = np.bincount(text[gone], minlength=len(texts))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(texts.first, len(texts)), pa.array(words.counts.astype(np.int64)), pa.array(removed.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(run_bounds), runs), clean,
                ],
                names=["doc_id", "n_words", "n_removed", "repeats", "text"],
            )


def remove_repeats(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Remove from every document the passages of ``least`` or more words that a document with a smaller id holds.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (first word and
    length of each removed stretch) and ``text``, the words that stay, joined by
    one space. All passages are judged on the texts as given. Null and empty
    texts give no words and empty text. Documents without id come after all
    others. Rows that share an id are not compared with each other, and repeated
    rows stay repeated. ``least`` may be from 6 to 20.
    """
    if not PREFIX < least <= 20:
        raise ValueError(f"least must be from {PREFIX + 1} to 20, not {least}")
    whole = F.coalesce("text", F.lit("")).alias("text")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole).withColumn("key", F.xxhash64("doc_id", "text"))
    rows = texts.count()
    groups = buckets_for(docs.sparkSession, rows, DOCUMENTS_PER_GROUP)
    common = common_prefixes(texts, rows, least)
    settings = {"least": least, "common": common, "groups": groups}

    dealt = texts.select("key", "text").mapInArrow(
        partial(_deal_prefixes, **settings), "group int, prefixes binary, keys binary, firsts binary"
    )
    shared = dealt.groupBy("group").applyInArrow(_shared_prefixes, "key long, first long")
    places = shared.groupBy("key").agg(F.collect_list("first").alias("marks"))

    # Both joins deal out the texts in the same way, so Spark moves them once.
    candidates = texts.join(places, "key", "left").select(
        "key", F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "text", "marks"
    )
    suffixes = candidates.mapInArrow(partial(_deal_suffixes, **settings), "group int, key long, id long, words binary, places binary")
    found = suffixes.groupBy("group").applyInArrow(lambda group: _repeats_in_group(group, least), "key long, found long")
    marks = found.groupBy("key").agg(F.collect_list("found").alias("marks"))
    return texts.join(marks, "key", "left").select("doc_id", "text", "marks").mapInArrow(
        partial(_cut, least=least),
        "doc_id long, n_words long, n_removed long, repeats array<struct<first: int, words: int>>, text string",
    )

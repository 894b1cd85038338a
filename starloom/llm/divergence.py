"""How far the sources of a language differ in their words.

Every group of documents (a language and a source) gives each common term of
its language a smoothed share of its words, in billionths. Two groups differ
by the absolute differences of their shares, summed over all terms. Each
group's terms are held as sorted arrays of term number and count, and a task
merges the arrays of two groups: a galloping intersection finds the terms
they share, and terms that one or both lack are priced without being listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.stored import keep, small_or_shuffled
from starloom.llm.words import LOWER, Texts, find_words, hash_words, mix, slices, text_chunks
from starloom.operators.keys import number_sorted

LEAST_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
# Terms per block and sources per tile: together they bound what one merging task holds.
BLOCK_TERMS = 1 << 16
TILE_SOURCES = 8
RUN = 256

# ASCII letters in lower case and all bytes of other scripts; the rest separates terms.
LETTERS = LOWER.copy()
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group, added up within a batch.

    Every group also gets a row with an empty term, so that groups without terms are seen.
    """
    for batch in batches:
        groups = pa.StructArray.from_arrays(batch.columns[:2], names=["lang", "source"])
        names = {}
        code = np.array([names.setdefault((g["lang"], g["source"]), len(names)) for g in groups.to_pylist()], dtype=np.int64)
        keys, owners, uses, docs, terms = [], [], [], [], []
        for texts in text_chunks(batch.column(2)):
            plain = Texts(texts.first, LETTERS[texts.data], texts.offsets)
            words = find_words(plain)
            if not len(words.starts):
                continue
            owner = words.owner
            group = code[texts.first + owner]
            key = mix(hash_words(plain.data, words) + group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            order = np.argsort(key, kind="stable")
            key, text = key[order], owner[order]
            fresh = np.concatenate(([True], key[1:] != key[:-1]))
            first = np.flatnonzero(fresh)
            fresh[1:] |= text[1:] != text[:-1]
            at = order[first]
            keys.append(key[first])
            owners.append(group[at])
            uses.append(np.diff(first, append=len(key)))
            docs.append(np.add.reduceat(fresh, first, dtype=np.int64))
            terms.append(slices(plain.data, words.starts[at], words.ends[at], pa.string()))
        none = np.zeros(len(names), dtype=np.int64)
        owner, count, held, term = np.arange(len(names)), none, none, pa.array([""] * len(names), pa.string())
        if keys:
            key = np.concatenate(keys)
            order = np.argsort(key, kind="stable")
            key = key[order]
            first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            at = order[first]
            owner = np.concatenate((owner, np.concatenate(owners)[at]))
            count = np.concatenate((count, np.add.reduceat(np.concatenate(uses)[order], first)))
            held = np.concatenate((held, np.add.reduceat(np.concatenate(docs)[order], first)))
            term = pa.concat_arrays([term, pa.concat_arrays(terms).take(pa.array(at))])
        lang, source = (pa.array([name[k] for name in names], pa.string()).take(pa.array(owner)) for k in (0, 1))
        whole = pa.RecordBatch.from_arrays(
            [lang, source, term, pa.array(count), pa.array(held)], names=["lang", "source", "term", "uses", "docs"]
        )
        for begin in range(0, len(whole), 1 << 16):
            yield whole.slice(begin, 1 << 16)


def billionths(counts: np.ndarray, size) -> np.ndarray:
    """1 + the whole billionths that ``counts`` + 5 make of ``size``, exact for sizes below 9e15."""
    whole, rest = np.divmod(counts + SMOOTHING, size)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digits
    return whole + 1


def overlap(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two ascending arrays without repeats agree: positions in each.

    For every run of the shorter one, steps of doubling length through the
    longer one bound the stretch that is searched.
    """
    at, inside, places = 0, [], []
    for first in range(0, len(short), RUN):
        run = short[first : first + RUN]
        end, step = at, RUN
        while end < len(long) and long[end] <= run[-1]:
            end, step = end + step, 2 * step
        stretch = long[at : end + 1]
        place = np.searchsorted(stretch, run)
        hit = np.flatnonzero(place < len(stretch))
        hit = hit[stretch[place[hit]] == run[hit]]
        inside.append(first + hit)
        places.append(at + place[hit])
        at += int(place[-1])
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *inside]), np.concatenate([none, *places])


def distance(a: tuple, b: tuple, terms: int) -> int:
    """Summed absolute difference of two groups' shares over ``terms`` terms.

    A group is (term numbers, counts, size); terms that it lacks count as 0.
    """
    if len(a[0]) > len(b[0]):
        a, b = b, a
    (ids_a, counts_a, size_a), (ids_b, counts_b, size_b) = a, b
    if not terms:
        return 0
    in_a, in_b = overlap(ids_a, ids_b)
    shares_a, shares_b = billionths(counts_a, size_a), billionths(counts_b, size_b)
    none_a, none_b = (int(billionths(np.int64(0), size)) for size in (size_a, size_b))
    only_a, only_b = np.delete(shares_a, in_a), np.delete(shares_b, in_b)
    absent = terms - len(ids_a) - len(ids_b) + len(in_a)
    return int(
        np.abs(shares_a[in_a] - shares_b[in_b]).sum() + np.abs(only_a - none_b).sum() + np.abs(only_b - none_a).sum()
        + absent * abs(none_a - none_b)
    )


def _merge_pairs(table: pa.Table) -> pa.Table:
    """Distances within a block of terms for every pair of groups of two tiles, each pair both ways."""
    rows = table.select(["source", "tile", "size", "terms"]).to_pylist()
    ids, counts = (
        [np.zeros(0, dtype=np.int64) if not x.is_valid else x.values.to_numpy(zero_copy_only=False) for x in table[c]]
        for c in ("ids", "uses")
    )
    same_tile = len(set(table["low"].to_pylist()) | set(table["high"].to_pylist())) == 1
    found = []
    for i, a in enumerate(rows):
        for j in range(i):
            b = rows[j]
            if same_tile or a["tile"] != b["tile"]:
                d = distance((ids[i], counts[i], a["size"]), (ids[j], counts[j], b["size"]), a["terms"])
                found += [(a["source"], b["source"], d), (b["source"], a["source"], d)]
    lang = table["lang"][0].as_py()
    columns = [[lang] * len(found), *([f[k] for f in found] for k in range(3))]
    kinds = (pa.string(), pa.string(), pa.string(), pa.int64())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "item", "value"])


def compare_sources(docs: DataFrame) -> DataFrame:
    """Rank, for every language and source, the other sources by distance and the terms it uses more than usual.

    Rows of part ``pair`` hold the distance to each other source of the language.
    Rows of part ``term`` hold the 50 terms whose share in the source exceeds that
    in the whole language the most. Terms are runs of ASCII letters and characters
    of other scripts, with A-Z in lower case; a language's terms are those in at
    least 30 of its documents. Null text, language and source read as ''. Ties
    rank by name. A group without terms is compared all the same.
    """
    spark = docs.sparkSession
    plain = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = plain.mapInArrow(count_terms, "lang string, source string, term string, uses long, docs long")
    counts, _ = keep(found.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")), "term_counts")

    common = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("uses").alias("all_uses"), F.sum("docs").alias("docs"))
    numbered = number_sorted(common.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"), ["lang", "term"], "id")
    vocabulary, n_terms = keep(numbered, "vocabulary")
    kept, _ = keep(counts.drop("docs").join(small_or_shuffled(vocabulary, n_terms), ["lang", "term"]), "common_term_counts")

    languages = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all_uses").alias("lang_uses"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("uses").alias("n"))
    smoothed = F.coalesce("terms", F.lit(0)) * SMOOTHING
    groups, n_groups = keep(
        counts.where("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
        .select("lang", "source", (F.coalesce("n", F.lit(0)) + smoothed).alias("size"), (F.col("lang_uses") + smoothed).alias("lang_size")),
        "groups",
    )

    # Both tables of a pair of tiles meet in one task for each block of terms; block -1 is for languages without terms.
    block = F.expr(f"id div {BLOCK_TERMS}")
    blocks = vocabulary.groupBy("lang", block.alias("block")).agg(F.count(F.lit(1)).alias("terms")).unionByName(
        groups.select("lang", F.lit(-1).cast("long").alias("block"), F.lit(0).cast("long").alias("terms")).distinct()
    )
    most = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 1
    tiles = -(-most // TILE_SOURCES)
    arrays = kept.groupBy("lang", "source", block.alias("block")).agg(F.array_sort(F.collect_list(F.struct("id", "uses"))).alias("held"))
    held = groups.join(blocks, "lang").join(arrays, ["lang", "source", "block"], "left").select(
        "lang", "source", "block", "size", "terms", F.col("held.id").alias("ids"), F.col("held.uses").alias("uses"),
        F.pmod(F.xxhash64("source"), F.lit(tiles)).alias("tile"),
    )
    tasks = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    )
    partial = tasks.groupBy("lang", "block", "low", "high").applyInArrow(
        _merge_pairs, "lang string, source string, item string, value long"
    )
    pairs = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    share = "1 + (1000000000 * (cast({0} as decimal(27, 0)) + {2})) div {1}"
    more = F.expr(share.format("uses", "size", SMOOTHING)) - F.expr(share.format("all_uses", "lang_size", SMOOTHING))
    terms = kept.where("uses > 0").join(small_or_shuffled(groups, n_groups), ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), more.cast("long").alias("value")
    ).where("value > 0")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ("lang", "source", "part", "item", "value", "rank")
    ranked = [part.withColumns({"part": F.lit(name), "rank": F.row_number().over(by_value)}) for name, part in (("pair", pairs), ("term", terms))]
    return ranked[0].select(*columns).unionByName(ranked[1].where(F.col("rank") <= TOP_TERMS).select(*columns))

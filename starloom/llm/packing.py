"""Pack tokenised documents into fixed-length training sequences, wasting as little as possible.

Best-fit decreasing places the longest pieces first, each into the open
sequence with the least room that still takes it. A piece's place depends only
on its length, so the plan is made over the histogram of lengths (at most one
entry per token of capacity) and covers all pieces of the corpus at once. A
segment tree over remaining capacities finds the tightest open sequence in
logarithmic time. Tasks then look each piece up in the plan.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import keep, rank_in_groups, rows_to_python, small_or_shuffled, uniform

PIECES = "row_id long, doc_id long, piece int, start long, length long, ids_crc32 long"
CACHED_WORDS = 100_000
# Documents whose ids are held before they are passed on.
ROWS_AT_ONCE = 500
# Letters that normalising only lower-cases, then ASCII punctuation.
LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-/:-@\[-`{-~]*)").fullmatch


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) of words between blanks, filled on first use.

    The vocabulary never joins tokens across blanks, nor letters and following
    punctuation, so a text's ids are its words' ids in order. Most new words are
    plain letters, which go straight to the tokenizer's model: its steps before
    that, normalising and splitting, take most of the time and only lower-case them.
    It ignores case except in control tokens such as ``<|endoftext|>``, so only
    texts without them are lower-cased to share cached words.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        # How the model spells letters beyond ASCII.
        self.spelling = {n: as_bytes.pre_tokenize_str(chr(n))[0][0] for n in range(0xDF, 0x100)}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = LETTERS_THEN_MARKS(text)
        if plain and plain[1] and plain[2]:
            ids = self[plain[1].encode()] + self[plain[2].encode()]
        else:
            if plain:
                found = [t.id for t in self.model.tokenize(text.lower().translate(self.spelling))]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = array("I", found).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """Documents as token pieces of at most ``capacity``; each document ends with ``end_id``."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(tokenizer_file)
        for batch in (b.slice(first, ROWS_AT_ONCE) for b in batches for first in range(0, len(b), ROWS_AT_ONCE)):
            rows = []
            for key, doc, text in zip(*(batch.column(i).to_pylist() for i in range(2)), batch.column(2)):
                ids = ids_of.encode((text.as_py() or "").encode()) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    row = (key, doc, k, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, dtype="<u4").astype(np.int32)) if with_ids else row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)], names=names
            )
        # The worker process stays for later stages, which need its memory.
        ids_of.clear()
        pa.default_memory_pool().release_unused()

    schema = PIECES + (", ids array<int>" if with_ids else "")
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * with_ids
    keyed = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"), "text")
    return keyed.mapInArrow(cut, schema)


class TightestRoom:
    """Segment tree over room 0..capacity; a leaf counts the open sequences with exactly that room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, sequences: int) -> None:
        at = self.leaves + room
        while at:
            self.count[at] += sequences
            at //= 2

    def at_least(self, length: int) -> int | None:
        """The least room of ``length`` or more that some open sequence has."""
        at = self.leaves + length
        while not self.count[at]:
            while at % 2:  # a right child: its later neighbours hang further up
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_decreasing(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, pieces, first sequence, offset).

    Consecutive ranks of a row go to consecutive sequences at one offset.
    Sequences with equal room form intervals, so the number of rows depends on
    the capacity and not on the number of pieces.
    """
    room, rows, sequences = TightestRoom(capacity), [], 0
    intervals: dict[int, list[tuple[int, int]]] = {}
    for length in sorted(histogram, reverse=True):
        placed, pieces = 0, histogram[length]
        while placed < pieces:
            left = pieces - placed
            tightest = room.at_least(length)
            if tightest is None:
                tightest = capacity
                first, count = sequences, max(1, left // (capacity // length))
                sequences += count
            else:
                first, count = intervals[tightest].pop()
                room.add(tightest, -count)
            each = min(tightest // length, left)  # a sequence just filled is tighter than its neighbours
            used = min(count, left // each)
            for level in range(each):
                rows.append((length, placed + level * used, used, first, capacity - tightest + level * length))
            placed += each * used
            for at, n, now in ((first, used, tightest - each * length), (first + used, count - used, tightest)):
                if n:
                    intervals.setdefault(now, []).append((at, n))
                    room.add(now, n)
    return np.array(rows, dtype=np.int64).reshape(-1, 5)


def pack(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False
) -> DataFrame:
    """One row per piece of every document: its place (``sequence_id``, ``offset``) and token span.

    A null or empty text is a piece of the end token alone. Only documents
    longer than ``capacity`` are cut. Repeated rows are packed as often as they
    occur. ``with_ids`` adds the token ids. An empty table gives an empty result.
    """
    with rows_to_python(docs.sparkSession, ROWS_AT_ONCE):
        pieces, rows = keep(tokenised_pieces(docs, tokenizer_file, capacity, end_id, with_ids), "pieces")
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = best_fit_decreasing(lengths, capacity)
    # Lengths and ranks as one sorted key: a piece belongs to the last plan row at or before it.
    order = np.lexsort((plan[:, 1], plan[:, 0]))
    plan = plan[order]
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shared.value
        keys = (rows[:, 0] << 48) + rows[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = rows[np.searchsorted(keys, (length << 48) + rank - 1, side="right") - 1]
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(row[:, 3] + rank - 1 - row[:, 1]), pa.array(row[:, 4])],
                names=[*columns, "sequence_id", "offset"],
            )

    # Token ids stay where they are: only their pieces' places move.
    columns = ["row_id", "piece"] if with_ids else pieces.columns
    types = dict(pieces.dtypes)
    ranked = rank_in_groups(
        pieces.drop("ids").withColumn("at", uniform("row_id", "piece")), rows, ["length"], "at", ["row_id", "piece"], "rank"
    )
    schema = ", ".join(f"{c} {types[c]}" for c in columns) + ", sequence_id long, offset long"
    placed = ranked.mapInArrow(place, schema)
    if with_ids:
        placed = pieces.join(small_or_shuffled(placed, rows), ["row_id", "piece"])
    return placed.select(*[c for c in pieces.columns if c != "row_id"], "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids, one row per sequence (pieces from ``pack(..., with_ids=True)``)."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))

"""Find licence notices in documents, whole or in part.

Word triples of the notices are winnowed to a few fingerprints each and kept in
an inverted index. Fingerprints that a text shares with a notice are chained in
order, across passages that were added or left out. The words between neighbouring
ones are aligned in a narrow band, which tells how much of the notice is there and where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.decontaminate import LETTERS_AND_DIGITS
from starloom.llm.license_notices import NOTICES
from starloom.llm.words import Texts, find_words, hash_words, shingles, text_chunks

GRAM, WINDOW, BAND = 3, 3, 6
LEAST_COVERAGE = 0.75
# What a chain of fingerprints loses per word of text it spans, and where words were added or left out.
SPAN_COST, SHIFT_COST = 1 / 32, 0.5
_POINT = 1 << 20  # one point of alignment score; the lower bits count matched words
_NEVER = -(1 << 60)


def winnow(grams: np.ndarray) -> np.ndarray:
    """Positions of the fingerprints: the least (last such) hash of every ``WINDOW`` neighbouring ones."""
    if len(grams) <= WINDOW:
        return np.flatnonzero(grams == grams.min())[-1:] if len(grams) else np.zeros(0, dtype=np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    return np.unique(np.arange(len(views)) + WINDOW - 1 - views[:, ::-1].argmin(1))


def align(notice: np.ndarray, text: np.ndarray, whole: bool) -> tuple[int, int]:
    """Align from the first words of both: words matched, and words of ``text`` used.

    ``whole`` uses up both sides; otherwise the alignment ends where it is best.
    A match counts for one point, a word replaced, added or left out against one.
    The band is ``BAND`` words wide on either side of the two ends' diagonals.
    """
    surplus = len(text) - len(notice) if whole else 0
    low, high = min(0, surplus) - BAND, max(0, surplus) + BAND
    slope = np.arange(high - low + 1, dtype=np.int64) * _POINT
    row = np.where(slope + low * _POINT >= 0, -slope - low * _POINT, _NEVER)
    padded = np.zeros(len(notice) + high - low + 1, dtype=np.uint64)
    held = text[: len(notice) + high]
    padded[-low : len(held) - low] = held
    best, used = 0, 0
    for i, word in enumerate(notice):
        now = row + np.where(padded[i : i + len(row)] == word, _POINT + 1, -_POINT)
        now[:-1] = np.maximum(now[:-1], row[1:] - _POINT)
        row = np.maximum.accumulate(now + slope) - slope
        if not whole and (top := row.max()) > best:
            best, used = int(top), i + 1 + low + int(row.argmax())
    if whole:
        best, used = int(row[surplus - low]), len(text)
    return best & (_POINT - 1), used


def chains(at: np.ndarray, place: np.ndarray, least: int) -> list[list[int]]:
    """Chains of ``least`` or more hits that go forward in text (``at``) and notice (``place``), the best first.

    Hits come in order of ``at``, those at one word by falling ``place``. Each belongs to one chain at most.
    """
    top = np.full(int(place.max()) + 2, -np.inf)  # the best chain that ends before each place, and its last hit
    last = np.full(len(top), -1)
    score, before, along = np.ones(len(at)), np.full(len(at), -1), {}
    for i, (a, q) in enumerate(zip(at.tolist(), place.tolist())):
        options = [(top[q] - SHIFT_COST - a * SPAN_COST, last[q])]
        if a - q in along:
            options.append((score[along[a - q]] - (a - at[along[a - q]]) * SPAN_COST, along[a - q]))
        value, previous = max(options)
        if value > 0:
            score[i], before[i] = value + 1, previous
        along[a - q] = i
        value = score[i] + a * SPAN_COST
        end = np.searchsorted(top, value)
        top[q + 1 : end], last[q + 1 : end] = value, i
    found, free = [], np.ones(len(at), dtype=bool)
    for i in np.argsort(-score, kind="stable"):
        chain = []
        while i >= 0 and free[i]:
            free[i] = False
            chain.append(int(i))
            i = before[i]
        if len(chain) >= least:
            found.append(chain[::-1])
    return found


def matched_span(notice: np.ndarray, text: np.ndarray, at: np.ndarray, place: np.ndarray) -> tuple[int, int, int]:
    """Words of ``notice`` found along one chain of hits, and the first and last word of ``text`` they span."""
    a, q = int(at[0]), int(place[0])
    matched, used = align(notice[:q][::-1], text[max(0, a - q - BAND) : a][::-1], whole=False)
    first = a - used
    for start, begin in zip(at.tolist(), place.tolist()):
        overlap = max(0, a - start, q - begin)
        if overlap >= GRAM:
            continue
        start, begin = start + overlap, begin + overlap
        if start > a and begin > q:
            matched += align(notice[q:begin], text[a:start], whole=True)[0]
        matched += GRAM - overlap
        a, q = start + GRAM - overlap, begin + GRAM - overlap
    more, used = align(notice[q:], text[a : a + len(notice) - q + BAND], whole=False)
    return matched + more, first, a + used - 1


def notices_in(text: np.ndarray, found: np.ndarray, templates: list[np.ndarray], least: np.ndarray) -> list[tuple]:
    """Notices of one text as (template, words matched, first word, last word), the best of those that overlap.

    ``found`` has rows (template, word of the text, word of the notice), one for each fingerprint they share.
    """
    rows = []
    found = found[np.lexsort((-found[:, 2], found[:, 1], found[:, 0]))]
    for own in np.split(found, np.flatnonzero(np.diff(found[:, 0])) + 1):
        template, notice = int(own[0, 0]), templates[own[0, 0]]
        for chain in chains(own[:, 1], own[:, 2], least[template]):
            matched, first, last = matched_span(notice, text, own[chain, 1], own[chain, 2])
            if matched >= LEAST_COVERAGE * len(notice):
                rows.append((template, matched, first, last))
    chosen: list[tuple] = []
    for row in sorted(set(rows), key=lambda r: (-r[1], len(templates[r[0]]) - r[1], r[3] - r[2], r)):
        if all(row[3] < other[2] or row[2] > other[3] for other in chosen):
            chosen.append(row)
    return sorted(chosen, key=lambda r: r[2])


def scan(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per licence notice found: doc_id, license, coverage (share of the notice's words) and its text.

    ``first_byte`` and ``last_byte`` (exclusive) delimit the notice in the UTF-8
    text. Notices are reported from three quarters of their words, also with
    passages added between them; case and punctuation do not matter. Null and empty texts have none. Repeated rows
    are reported as often as they occur.
    """
    templates, keys, owner, offset = [], [], [], []
    for chunk in text_chunks(pa.array([text for _, text in notices])):
        plain = Texts(chunk.first, LETTERS_AND_DIGITS[chunk.data], chunk.offsets)
        words = find_words(plain)
        hashes = hash_words(plain.data, words)
        grams, bounds = shingles(hashes, words.bounds, GRAM)
        for k in range(len(chunk)):
            own = grams[bounds[k] : bounds[k + 1]]
            picked = winnow(own)
            templates.append(hashes[words.bounds[k] : words.bounds[k + 1]])
            keys.append(own[picked])
            owner.append(np.full(len(picked), chunk.first + k))
            offset.append(picked)
    keys, owner, offset = (np.concatenate(x) for x in (keys, owner, offset))
    order = np.argsort(keys, kind="stable")
    keys, owner, offset = keys[order], owner[order], offset[order]
    names = [name for name, _ in notices]
    # With a quarter of its words changed, a notice keeps a quarter of its fingerprints or more. Long ones are aligned
    # only along chains of half as many, short ones along any.
    least = np.maximum(1, np.bincount(owner, minlength=len(notices)) // 8 - 8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for chunk in text_chunks(batch.column(1)):
                plain = Texts(chunk.first, LETTERS_AND_DIGITS[chunk.data], chunk.offsets)
                words = find_words(plain)
                hashes = hash_words(plain.data, words)
                grams, bounds = shingles(hashes, words.bounds, GRAM)
                left = np.searchsorted(keys, grams)
                hits = np.flatnonzero(keys[np.minimum(left, len(keys) - 1)] == grams)
                if not len(hits):
                    continue
                many = np.searchsorted(keys, grams[hits], side="right") - left[hits]
                row = np.repeat(left[hits] - np.cumsum(many) + many, many) + np.arange(many.sum())
                hits = np.repeat(hits, many)
                text = np.searchsorted(bounds, hits, side="right") - 1
                pair, at, shared = np.unique(text * len(names) + owner[row], return_inverse=True, return_counts=True)
                enough = (shared >= least[pair % len(names)])[at]
                found = np.stack((owner[row], hits - bounds[text], offset[row]), axis=1)[enough]
                text = text[enough]
                for k in np.unique(text):
                    own = found[np.searchsorted(text, k) : np.searchsorted(text, k, side="right")]
                    first, end = words.bounds[k], words.bounds[k + 1]
                    for template, matched, a, b in notices_in(hashes[first:end], own, templates, least):
                        a, b = first + a, first + b
                        span = words.starts[a] - chunk.offsets[k], words.ends[b] - chunk.offsets[k]
                        whole = chunk.data[words.starts[a] : words.ends[b]].tobytes().decode(errors="replace")
                        row = batch.column(0)[int(chunk.first + k)].as_py()
                        out.append((row, names[template], matched / len(templates[template]), *map(int, span), whole))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), types)],
                    names=["doc_id", "license", "coverage", "first_byte", "last_byte", "notice"],
                )

    types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
    schema = "doc_id long, license string, coverage double, first_byte long, last_byte long, notice string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)

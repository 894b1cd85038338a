"""Repeated passages against a comparison of all windows of all texts."""

import random
import re

import numpy as np

from starloom.llm import repeats

LEAST = repeats.LEAST


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute(rows):
    """Per row: words, and which of them lie in a window that a smaller id also holds."""
    place = lambda i: repeats.LAST_ID if i is None else i
    first = {}
    for i, text in rows:
        w = words_of(text)
        for k in range(len(w) - LEAST + 1):
            window = tuple(w[k : k + LEAST])
            first[window] = min(first.get(window, repeats.LAST_ID), place(i))
    out = []
    for i, text in rows:
        w = words_of(text)
        gone = set()
        for k in range(len(w) - LEAST + 1):
            if first[tuple(w[k : k + LEAST])] < place(i):
                gone.update(range(k, k + LEAST))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def check(spark, rows):
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in found), key=str) == brute(rows)
    assert all(sum(s["words"] for s in r["repeats"]) == r["n_removed"] for r in found)


def made_up_texts(seed, n):
    """Texts that share passages of 8 to 60 words, some of one word only, with varied blanks between words."""
    rng = random.Random(seed)
    fresh = lambda k: [f"w{rng.randrange(60)}é" if rng.random() < 0.1 else f"w{rng.randrange(60)}" for _ in range(k)]
    passages = [fresh(rng.randrange(8, 60)) for _ in range(6)] + [["la"] * 40]
    rows = []
    for i in rng.sample(range(10 * n), n):
        words = [w for _ in range(rng.randrange(4)) for w in (rng.choice(passages) if rng.random() < 0.6 else fresh(rng.randrange(30)))]
        rows.append((i, "".join(w + rng.choice([" ", " ", "\n", " \t"]) for w in words)))
    return rows


def test_repeats_match_all_windows(spark):
    rows = made_up_texts(1, 150)
    check(spark, rows + rows[:5] + [(None, rows[3][1]), (None, rows[3][1]), (rows[7][0], rows[8][1]), (-4, rows[9][1])])


def test_common_prefixes_change_nothing(spark, monkeypatch):
    rows = made_up_texts(2, 120)
    monkeypatch.setattr(repeats, "common_prefixes", lambda texts, n, least: np.sort(_all_prefixes(rows)[::2]))
    check(spark, rows)


def _all_prefixes(rows):
    import pyarrow as pa

    from starloom.llm.words import find_words, hash_words, text_chunks

    found = []
    for texts in text_chunks(pa.array([t for _, t in rows])):
        words = find_words(texts)
        found.append(repeats.stretches(hash_words(texts.data, words), words, LEAST)[3])
    return np.unique(np.concatenate(found))


def test_repeats_of_odd_rows(spark, odd_docs, no_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    check(spark, rows)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_suffix_ranks_follow_their_first_words():
    rng = np.random.default_rng(4)
    hashes = rng.integers(0, 3, 400).astype(np.uint64)
    for depth in (1, 5, 8, 13):
        ranks = repeats.rank_suffixes(hashes, depth)
        n = len(hashes) - depth + 1
        heads = [tuple(hashes[k : k + depth]) for k in range(n)]
        order = sorted(range(n), key=lambda k: heads[k])
        assert all(
            (ranks[a] < ranks[b]) == (heads[a] < heads[b]) and (ranks[a] == ranks[b]) == (heads[a] == heads[b])
            for a, b in zip(order, order[1:])
        )

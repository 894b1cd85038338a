"""Words, near duplicates, components and licences against brute force."""

import collections
import math
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from starloom.llm import components, license_notices, licenses, neardup
from starloom.llm.words import find_words, hash_words, text_chunks

from .conftest import LINE


def test_words_and_hashes_follow_the_text_alone():
    texts = ["a bb  a", None, "\x0bbb\n", "", "é a", "a"]
    (chunk,) = text_chunks(pa.array(texts))
    words = find_words(chunk)
    hashes = hash_words(chunk.data, words)
    flat = [w for t in texts for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert words.counts.tolist() == [3, 0, 1, 0, 2, 1]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def brute_components(texts: dict) -> dict:
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    texts, n = {}, 0
    for _ in range(4):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([30, 120]))]
        for _ in range(45):
            words = [w if rng.random() > 0.012 else f"x{rng.randrange(10**6)}" for w in base]
            texts[n], n = " ".join(words), n + 1
    found = neardup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_components(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_bucket_members_are_compared_where_their_keys_first_agree():
    # In band 0 the signatures agree although the bucket keys differ.
    shared = np.arange(100, dtype=np.uint64).tobytes()
    bands = [np.arange(neardup.BANDS) + 1000 * k for k in (0, 1)]
    bands[1][3:] = bands[0][3:]
    rows = pd.DataFrame({
        "block": [5, 5], "root": [1, 2], "band": [3, 3], "part": [0, 0], "set_key": [1, 2], "shingles": [shared] * 2,
        "signature": [bytes(neardup.BANDS * neardup.ROWS)] * 2, "bands": bands,
    })
    assert neardup._links_in_blocks(rows).values.tolist() == [[1, 2]]
    assert neardup._links_in_blocks(rows.assign(band=4)).empty


def test_signatures_drop_similar_texts_no_more_often_than_buckets_do():
    n, similarity = neardup.BANDS * neardup.ROWS, neardup.PERCENT / 100
    equal = similarity + (1 - similarity) / 256
    agreeing = np.arange(n) < np.arange(n + 1)[:, None]
    kept = neardup.may_be_similar(agreeing, np.ones(n, dtype=bool))
    dropped = sum(math.comb(n, k) * equal**k * (1 - equal) ** (n - k) for k in np.flatnonzero(~kept).tolist())
    assert dropped < (1 - similarity**neardup.ROWS) ** neardup.BANDS


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = neardup.near_duplicates(odd_docs).collect()
    assert len(rows) == 10
    got = collections.defaultdict(set)
    for r in rows:
        got[r["doc_id"]].add((r["n_shingles"], r["component_id"], r["kept"]))
    n = len(LINE.split()) - 4
    assert got[1] == {(n, 1, True)} and got[2] == {(n, 1, False)}
    assert got[3] == {(0, 3, True)} and got[5] == {(0, 5, True)} and got[None] == {(1, None, False)}
    assert got[6] == {(29_996, 6, True)}
    assert neardup.near_duplicates(no_docs).count() == 0


def test_components_of_chains_stars_and_self_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 180)] + [(7, 7), (300, 300), (201, 200)]
    found = {r["node"]: r["root"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(41)} | {k: 100 for k in range(100, 180)} | {200: 200, 201: 200}
    assert found == expected


def test_license_notices_are_found_whole_and_in_part(spark, odd_docs, no_docs):
    docs = [
        (1, f"{LINE}\nLicensed under the Apache License, Version 2.0.\n{LINE}"),
        (2, "This work is licensed under the GNU General Public License, version 3."),
        (3, f"{LINE} permission is granted to read the License of this bridge"),
        (4, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ]
    found = {r["doc_id"]: r for r in licenses.scan(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {k: r["license"] for k, r in found.items()} == {1: "Apache-2.0", 2: "GPL-3.0", 4: "GPL-3.0"}
    assert found[1]["notice"] == "Licensed under the Apache License, Version 2.0"
    assert found[1]["coverage"] == 1 and 0.75 <= found[4]["coverage"] < 1
    assert docs[0][1].encode()[found[1]["first_byte"] : found[1]["last_byte"]].decode() == found[1]["notice"]
    assert licenses.scan(odd_docs).count() == licenses.scan(no_docs).count() == 0


def test_close_relatives_among_licenses_are_told_apart(spark):
    grant = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License " \
        "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    expected = {
        grant.format("program", "General", "2"): "GPL-2.0", grant.format("program", "General", "3"): "GPL-3.0",
        grant.format("library", "General", "2"): "GPL-2.0", grant.format("library", "Lesser General", "2.1"): "LGPL-2.1",
        grant.format("program", "Lesser General", "3"): "LGPL-3.0", grant.format("program", "Affero General", "3"): "AGPL-3.0",
    }
    # Whole licences, each with one word in fifty replaced.
    for name, text in license_notices.NOTICES:
        words = text.split()
        if len(words) > 100:
            expected[" ".join(w if k % 50 != 25 else "bridge" for k, w in enumerate(words))] = name
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "LGPL-2.1", "AGPL-3.0"} <= set(expected.values())
    docs = [(i, f"{LINE}\n{text}\n{LINE}") for i, text in enumerate(expected)]
    found = licenses.scan(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == list(enumerate(expected.values()))


def common_words(a: list, b: list) -> int:
    """Most words that two sequences share in order, by plain alignment."""
    row = [0] * (len(b) + 1)
    for x in a:
        corner = 0
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], corner + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


@pytest.mark.parametrize("name", ["CC0-1.0", "GPL-2.0", "MIT"])
def test_licenses_with_passages_added_or_left_out_match_plain_alignment(spark, name):
    text = max((t for n, t in license_notices.NOTICES if n == name), key=len).split()
    half, eighth = len(text) // 2, len(text) // 8
    docs = []
    for added in (0, 7, 30):
        docs.append(text[:half] + [f"w{i}" for i in range(added)] + text[half:])
    docs.append(text[: half - eighth] + text[half:])
    docs.append(text[:eighth] + ["new"] * 30 + text[eighth:half] + text[half + eighth // 2 :])
    docs.append(text + text)
    rows = [(i, f"{LINE}\n{' '.join(words)}\n{LINE}") for i, words in enumerate(docs)]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "first_byte").collect()
    assert [(r["doc_id"], r["license"]) for r in found] == [(i, name) for i in (0, 1, 2, 3, 4, 5, 5)]
    for r in found[:5]:
        words = docs[r["doc_id"]]
        assert abs(r["coverage"] - common_words(text, words) / len(text)) < 0.01
        assert abs(len(r["notice"].split()) - len(words)) <= 2
    assert all(r["coverage"] == 1 for r in found[5:])

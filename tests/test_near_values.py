"""Joins on similar names and close times against comparisons of all pairs, on small made-up tables."""

import datetime
import random

from starloom.operators import matching
from starloom.plans import happiness


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelt(rng, name):
    letters = list(name)
    for _ in range(rng.randrange(1 + len(letters) // 4)):
        k = rng.randrange(len(letters) + 1)
        letters[k : k + rng.choice([0, 1])] = rng.choice([[], [rng.choice("abcé")]])
    return "".join(letters)


def test_similar_names_match_all_pairs(spark):
    rng = random.Random(8)
    left = {"".join(rng.choice("abcé D") for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 9, 12, 20, 41]))) for _ in range(150)}
    right = {misspelt(rng, n) for n in sorted(left)} | {n.upper() for n in sorted(left)[::7]} | {""}
    expected = {}
    for a in left:
        for b in right:
            n = max(len(a), len(b))
            if b and 5 * edits(a.lower(), b.lower()) <= n:
                expected[a, b] = 1 - edits(a.lower(), b.lower()) / n
    table = lambda names: spark.createDataFrame([(n,) for n in sorted(names)] * 2, "name string")
    found = matching.similar_names(table(left), table(right), "name").collect()
    assert len(found) == len(expected) > 100
    assert {(r["left_name"], r["right_name"]): r["similarity"] for r in found} == expected


def test_tied_names_stay_unmatched(spark):
    years = {
        2019: [("Swaziland", 4.0), ("Korea North", 5.0), ("Testonia", 6.0), ("both", 1.0), ("Macedonia", None)],
        2020: [("SWAZILAND", 4.5), ("Korea Norte", 5.5), ("Testonia1", 6.5), ("Testonia2", 6.6), ("both", 2.0), ("Macedonja", 3.0)],
    }
    rows = [(name, year, score) for year, names in years.items() for name, score in names]
    found = happiness.name_matches(spark.createDataFrame(rows, "country string, year int, score double")).collect()
    assert {(r["country_2019"], r["country_2020"], r["score_2019"], r["score_2020"]) for r in found} == {
        ("Swaziland", "SWAZILAND", 4.0, 4.5), ("Korea North", "Korea Norte", 5.0, 5.5), ("Macedonia", "Macedonja", None, 3.0),
    }


def test_pairs_within_a_minute_match_all_pairs(spark):
    rng = random.Random(3)
    start = datetime.datetime(1969, 12, 31, 23, 50)
    rows = [
        (i, rng.choice(["a", "a", "b", None]), None if rng.random() < 0.05 else start + datetime.timedelta(seconds=rng.randrange(1500)))
        for i in rng.sample(range(1000), 300)
    ]
    found = matching.pairs_within(spark.createDataFrame(rows, "id long, k string, at timestamp_ntz"), "id", ["k"], "at", 60).collect()
    expected = sorted(
        (a[0], b[0]) for a in rows for b in rows
        if a[0] < b[0] and a[1] is not None and a[1] == b[1] and a[2] and b[2] and abs((a[2] - b[2]).total_seconds()) <= 60
    )
    assert sorted((r["first"]["id"], r["later"]["id"]) for r in found) == expected

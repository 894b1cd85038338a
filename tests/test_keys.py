"""Surrogate keys and order-dependent scans against brute force, with several ranges forced."""

import contextlib
import io
import random

import pytest

from pyspark.sql import functions as F

from starloom.operators import keys


def test_number_rows_is_dense_in_order_across_ranges(spark):
    ids = random.Random(7).sample(range(1, 10_000), 700)  # sparse, shuffled
    df = spark.createDataFrame([(i, f"x{i}") for i in ids], "row_id bigint, v string").repartition(5)
    got = {r.row_id: r.n for r in keys.number_rows(df, "row_id", "n", rows_per_range=50).collect()}
    assert got == {rid: pos + 1 for pos, rid in enumerate(sorted(ids))}


def test_number_rows_is_unchanged_by_repartitioning(spark):
    df = spark.createDataFrame([(i,) for i in range(0, 3000, 3)], "row_id bigint")
    a = {tuple(r) for r in keys.number_rows(df, "row_id", "n", rows_per_range=64).collect()}
    b = {tuple(r) for r in keys.number_rows(df.repartition(7), "row_id", "n", rows_per_range=64).collect()}
    assert a == b


def test_number_sorted_small_and_large_paths_agree(spark, monkeypatch):
    words = [f"w{random.Random(3).random():.6f}{i}" for i in range(400)] + ["", " a", "B", "a"]
    df = spark.createDataFrame([(w,) for w in words], "k string")
    expected = {w: i + 1 for i, w in enumerate(sorted(words, key=lambda s: s.encode()))}
    small = {r.k: r.n for r in keys.number_sorted(df, ["k"], "n").collect()}
    monkeypatch.setattr(keys, "SINGLE_TASK_MAX_ROWS", 10)
    large = {r.k: r.n for r in keys.number_sorted(df, ["k"], "n", partitions=6).collect()}
    assert small == expected == large


def test_first_seen_dimension_keeps_null_as_member(spark, monkeypatch):
    rows = [(5, "b"), (1, None), (2, "a"), (3, None), (4, "b"), (6, "a")]
    df = spark.createDataFrame(rows, "row_id bigint, k string")
    want = [(1, None), (2, "a"), (3, "b")]
    assert [tuple(r) for r in keys.dimension_first_seen(df, ["k"], "id", "row_id").orderBy("id").collect()] == want
    monkeypatch.setattr(keys, "SINGLE_TASK_MAX_ROWS", 1)
    assert [tuple(r) for r in keys.dimension_first_seen(df, ["k"], "id", "row_id").orderBy("id").collect()] == want


def test_lookup_matches_null_to_null(spark):
    fact = spark.createDataFrame([(1, None), (2, "a"), (3, "b")], "row_id bigint, k string")
    dim = spark.createDataFrame([(10, None), (11, "a"), (12, "b")], "id bigint, k string")
    got = sorted(tuple(r) for r in keys.lookup(fact, dim, ["k"], size_bound=3).select("row_id", "id").collect())
    assert got == [(1, 10), (2, 11), (3, 12)]


def test_max_before_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(i, rng.randint(0, 1000) if rng.random() > 0.1 else None) for i in range(1, 600)]
    df = spark.createDataFrame(rows, "row_id bigint, v int")
    got = {r.row_id: r.m for r in keys.max_before(df, "row_id", "v", "m", rows_per_range=37).collect()}
    seen = None
    for rid, v in rows:
        assert got[rid] == seen, rid
        if v is not None:
            seen = v if seen is None else max(seen, v)


def test_keep_first_and_latest_per_key(spark):
    rows = [(3, "a", None), (1, "a", None), (2, "b", 1.0), (4, "b", 1.0), (5, "B", 1.0)]
    df = spark.createDataFrame(rows, "row_id bigint, k string, x double")
    got = sorted(tuple(r) for r in keys.keep_first(df, "row_id").collect())
    assert got == [(1, "a", None), (2, "b", 1.0), (5, "B", 1.0)]
    revs = spark.createDataFrame(
        [("k1", None, 1.0), ("k1", 5, 2.0), ("k1", 3, 3.0), ("k2", None, 4.0)], "key string, at int, v double"
    )
    latest = sorted(tuple(r) for r in keys.latest_per_key(revs, ["key"], "at").collect())
    assert latest == [("k1", 5, 2.0), ("k2", None, 4.0)]


def test_skewed_member_is_combined_before_the_shuffle(spark):
    # One payment code holds most rows; the plan aggregates partially before exchanging.
    df = spark.range(0, 20_000).select(
        F.col("id").alias("row_id"), F.when(F.col("id") % 10 < 8, F.lit("1")).otherwise(F.col("id").cast("string")).alias("k")
    )
    members = df.groupBy("k").agg(F.min("row_id").alias("first"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        members.explain("formatted")
    assert "partial_min" in out.getvalue()


def test_exact_quantiles_match_interpolated_percentile(spark):
    import numpy as np

    from starloom.operators.analytics import exact_quantiles

    rng = random.Random(5)
    rows = [("hot", float(rng.randint(0, 300))) for _ in range(3000)]  # many ties, one big group
    rows += [("small", float(x)) for x in (5, 1, 3)] + [("one", 7.0), ("nulls", None), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75, "top": 1.0}
    got = {r.g: r for r in exact_quantiles(df, "v", ["g"], probs, partitions=7).collect()}
    for g in ("hot", "small", "one"):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g].n == len(vals)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12)
    assert "nulls" not in got


def test_number_rows_handles_a_key_with_huge_gaps(spark):
    ids = list(range(1, 101)) + list(range(10**12, 10**12 + 100))
    df = spark.createDataFrame([(i,) for i in ids], "row_id bigint").repartition(3)
    got = {r.row_id: r.n for r in keys.number_rows(df, "row_id", "n", rows_per_range=10).collect()}
    assert got == {rid: pos + 1 for pos, rid in enumerate(ids)}


def test_max_before_handles_a_key_with_huge_gaps(spark):
    rng = random.Random(2)
    ids = list(range(1, 151)) + list(range(10**12, 10**12 + 150))
    rows = [(i, rng.randint(0, 50)) for i in ids]
    df = spark.createDataFrame(rows, "row_id bigint, v int")
    got = {r.row_id: r.m for r in keys.max_before(df, "row_id", "v", "m", rows_per_range=10).collect()}
    seen = None
    for rid, v in rows:
        assert got[rid] == seen
        seen = v if seen is None else max(seen, v)


def test_distributed_rank_equals_window_rank(spark):
    from starloom.operators.analytics import rank_desc

    rng = random.Random(9)
    rows = [(y, f"c{i}", float(rng.randint(0, 40))) for y in (2019, 2020) for i in range(300)]
    df = spark.createDataFrame(rows, "year int, country string, score double")
    by_window = {(r.year, r.country): r["rank"] for r in rank_desc(df, "score", ["year"]).collect()}
    spread = {(r.year, r.country): r["rank"] for r in rank_desc(df, "score", ["year"], distributed=True).collect()}
    assert by_window == spread


def test_broadcast_needs_a_row_and_byte_bound(spark):
    narrow = spark.createDataFrame([], "id bigint, hour int, day_of_week int, is_weekend boolean")
    wide = spark.createDataFrame([], ", ".join(f"t{i} string" for i in range(5)))
    assert keys.broadcastable(narrow, 169)
    assert not keys.broadcastable(narrow, None)  # no proven bound
    assert not keys.broadcastable(narrow, keys.BROADCAST_MAX_ROWS + 1)
    assert keys.broadcastable(wide, 100_000)
    assert not keys.broadcastable(wide, 1_000_000)  # 5 text columns x 1M rows exceed the byte bound

"""Joins on values that are near each other rather than equal: similar names, close times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_names(left: DataFrame, right: DataFrame, name: str) -> DataFrame:
    """Pairs of names with a similarity of at least 0.8: ``left_name``, ``right_name``, ``similarity``.

    Similarity is 1 - edits / length of the longer name, in lower case. Names are
    compared only if they share a piece: one of n characters can differ from a
    partner by at most n div 4 edits, so of n div 4 + 1 pieces at least one
    stays whole and moves by no more places than that. No similar pair is lost.
    """
    low = F.lower(F.col(name))
    pieces = left.where(F.col(name) != "").select(F.col(name).alias("left_name"), low.alias("__l")).distinct().selectExpr(
        "*", "length(__l) AS __n", "explode(sequence(0, length(__l) div 4)) AS __i"
    ).selectExpr(
        "left_name", "__l", "__n", "__i",
        "substring(__l, __i * __n div (__n div 4 + 1) + 1, (__i + 1) * __n div (__n div 4 + 1) - __i * __n div (__n div 4 + 1)) AS __piece",
    )
    # Every length a partner may have, each of its pieces, and each place where the piece may stand.
    places = right.where(F.col(name) != "").select(F.col(name).alias("right_name"), low.alias("__r")).distinct().selectExpr(
        "*", "length(__r) AS __m", "explode(sequence((length(__r) * 4 + 4) div 5, length(__r) * 5 div 4)) AS __n"
    ).selectExpr("*", "explode(sequence(0, __n div 4)) AS __i").selectExpr(
        "*", "__i * __n div (__n div 4 + 1) AS __from", "(__i + 1) * __n div (__n div 4 + 1) - __i * __n div (__n div 4 + 1) AS __size"
    ).where("__from - __n div 4 <= __m - __size").selectExpr(
        "right_name", "__r", "__n", "__i", "__size",
        "explode(sequence(greatest(0, __from - __n div 4), greatest(0, least(__m - __size, __from + __n div 4)))) AS __at",
    ).selectExpr("right_name", "__r", "__n", "__i", "substring(__r, __at + 1, __size) AS __piece")
    pairs = pieces.join(places, ["__n", "__i", "__piece"]).select("left_name", "right_name", "__l", "__r").distinct()
    edits, longer = F.levenshtein("__l", "__r"), F.greatest(F.length("__l"), F.length("__r"))
    return pairs.where(edits * 5 <= longer).select("left_name", "right_name", (1 - edits / longer).alias("similarity"))


def best_of_both(pairs: DataFrame) -> DataFrame:
    """The pairs more similar than every other pair that holds either name; tied names stay unmatched."""
    out = pairs
    for side in ("left_name", "right_name"):
        best = pairs.groupBy(side).agg(F.max("similarity").alias("__best"))
        ties = pairs.join(best, side).where("similarity = __best").groupBy(side, "__best").count().where("count = 1")
        out = out.join(ties.select(side, F.col("__best").alias("similarity")), [side, "similarity"], "left_semi")
    return out


def pairs_within(df: DataFrame, id_col: str, keys, time: str, seconds: int) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose times lie at most ``seconds`` apart, each pair once.

    Returns structs ``first`` (the smaller id) and ``later`` of all columns. Time is
    cut into buckets as wide as the distance, so a row meets only rows of its own
    bucket and of the next. Rows with null in a key or the time are in no pair.
    """
    whole = df.dropna(subset=[*keys, time])
    start = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))
    rows = whole.select(F.struct(*df.columns).alias("row"), *[F.col(k).alias(f"__{k}") for k in keys], F.floor(start / seconds).alias("__bucket"))
    a = rows.withColumnRenamed("row", "a")
    b = rows.select(F.col("row").alias("b"), *[f"__{k}" for k in keys], F.explode(F.array(F.col("__bucket"), F.col("__bucket") - 1)).alias("__bucket"), F.col("__bucket").alias("__of"))
    met = a.join(b, [*[f"__{k}" for k in keys], "__bucket"])
    once = (F.col("__of") != F.col("__bucket")) | (F.col(f"a.{id_col}") < F.col(f"b.{id_col}"))
    apart = F.abs(F.timestamp_diff("MICROSECOND", F.col(f"a.{time}"), F.col(f"b.{time}")))
    in_order = F.col(f"a.{id_col}") < F.col(f"b.{id_col}")
    return met.where(once & (apart <= seconds * 1_000_000)).select(
        F.when(in_order, F.col("a")).otherwise(F.col("b")).alias("first"), F.when(in_order, F.col("b")).otherwise(F.col("a")).alias("later")
    )

"""Row filters and column renames that tolerate absent columns.

A rule whose column is absent is skipped while the plan is built, so one
pipeline serves inputs with different column sets. Every predicate is a
built-in expression that Catalyst fuses into a single filter above the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import present
from starloom.functions.text import MISSING_TOKENS, is_missing, number_between


def not_missing(df: DataFrame, cols, tokens=MISSING_TOKENS) -> Column:
    """Predicate: none of the present ``cols`` is null or a missing-value token."""
    cond = F.lit(True)
    for c in present(df.columns, cols):
        cond = cond & ~is_missing(F.col(c), tokens)
    return cond


def in_range(df: DataFrame, col: str, lo: float, hi: float, closed: str = "neither") -> Column:
    """Predicate: the text in ``col`` is a number within (lo, hi).

    ``closed`` is 'neither', 'left', 'right' or 'both'. A value that is not a
    number fails. When the column is absent the rule is skipped (always true).
    """
    if col not in df.columns:
        return F.lit(True)
    return number_between(F.col(col), lo, hi, closed)


def in_box(
    df: DataFrame,
    points=(("pickup_latitude", "pickup_longitude"), ("dropoff_latitude", "dropoff_longitude")),
    lat=(40.4, 41.0),
    lon=(-74.3, -73.5),
) -> Column:
    """Predicate: every (lat, lon) point is non-null and inside the box, bounds included.

    Written as null checks and plain comparisons, so it is never null and the
    parquet reader can skip row groups whose statistics fall outside the box.
    """
    cond = F.lit(True)
    for la, lo in points:
        if la in df.columns and lo in df.columns:
            for c, (low, high) in ((la, lat), (lo, lon)):
                cond = cond & F.col(c).isNotNull() & (F.col(c) >= low) & (F.col(c) <= high)
    return cond


def drop_missing(df: DataFrame, cols, tokens=MISSING_TOKENS) -> DataFrame:
    return df.filter(not_missing(df, cols, tokens))


def rename_present(df: DataFrame, mapping: dict) -> DataFrame:
    """Rename columns whose exact name (case included) exists; skip the rest."""
    applied = {s: t for s, t in mapping.items() if s in df.columns}
    return df.withColumnsRenamed(applied) if applied else df


def rename_report(spark: SparkSession, columns, mapping: dict) -> DataFrame:
    """One row per rename: (source, target, applied by exact name)."""
    have = set(columns)
    rows = [(s, t, s in have) for s, t in mapping.items()]
    return spark.createDataFrame(rows, "source string, target string, applied boolean")

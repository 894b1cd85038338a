"""Run reports computed as single aggregates.

A report never re-scans its input once per counter: every counter is a
``count_if`` inside one aggregate, whose partial aggregation runs map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def funnel(df: DataFrame, rules) -> DataFrame:
    """Rows before, after and removed at each rule, in order.

    ``rules`` is a list of ``(name, keep_predicate)``. A row counts against
    its first failing rule only: step k keeps rows passing rules 1..k.
    Returns ``step_no, step, rows_before, rows_after, removed``.
    """
    keep = F.lit(True)
    counters = [F.count(F.lit(1)).alias("c0")]
    for i, (_, pred) in enumerate(rules, start=1):
        keep = keep & pred
        counters.append(F.count_if(keep).alias(f"c{i}"))
    totals = df.agg(*counters)
    steps = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("step_no"),
                F.lit(name).alias("step"),
                F.col(f"c{i - 1}").cast("bigint").alias("rows_before"),
                F.col(f"c{i}").cast("bigint").alias("rows_after"),
            )
            for i, (name, _) in enumerate(rules, start=1)
        ]
    )
    return totals.select(F.inline(steps)).withColumn("removed", F.col("rows_before") - F.col("rows_after"))


def funnel_summary(df: DataFrame, keep: Column) -> DataFrame:
    """initial_rows, final_rows, removed_rows and unrounded pct_removed (0 if empty)."""
    t = df.agg(F.count(F.lit(1)).alias("initial_rows"), F.count_if(keep).alias("final_rows"))
    removed = F.col("initial_rows") - F.col("final_rows")
    return t.select(
        F.col("initial_rows").cast("bigint"),
        F.col("final_rows").cast("bigint"),
        removed.cast("bigint").alias("removed_rows"),
        F.coalesce(F.try_divide(removed * F.lit(100.0), F.col("initial_rows")), F.lit(0.0)).alias("pct_removed"),
    )


def value_counts(df: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Rows per distinct value, null its own value; most frequent first."""
    return df.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias(count_col)).orderBy(F.desc(count_col), col)


def describe(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """min, max, mean and exact median (interpolated between the middle two).

    The exact median keeps a count per distinct value; use ``describe_approx``
    for columns with unbounded distinct values.
    """
    c = F.col(col)
    return df.agg(
        F.min(c).cast("double").alias(f"min_{prefix}"),
        F.max(c).cast("double").alias(f"max_{prefix}"),
        F.avg(c).alias(f"mean_{prefix}"),
        F.percentile(c, 0.5).alias(f"median_{prefix}"),
    )


def describe_approx(df: DataFrame, col: str, prefix: str, accuracy: int = 10_000) -> DataFrame:
    """As ``describe`` with the median from a mergeable quantile sketch.

    The sketch has fixed size per task, so memory does not grow with the data;
    its rank error is at most n / accuracy.
    """
    c = F.col(col)
    return df.agg(
        F.min(c).cast("double").alias(f"min_{prefix}"),
        F.max(c).cast("double").alias(f"max_{prefix}"),
        F.avg(c).alias(f"mean_{prefix}"),
        F.percentile_approx(c, 0.5, accuracy).cast("double").alias(f"median_{prefix}"),
    )


def row_counts(tables: dict, name_col: str = "name", count_col: str = "rows") -> DataFrame:
    """One row per named table with its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col)).select(F.lit(name).alias(name_col), count_col)
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_n(df: DataFrame, order, n: int) -> DataFrame:
    """The first ``n`` rows by ``order``: a per-task top-n merged once, no full sort."""
    return df.orderBy(order).limit(n)

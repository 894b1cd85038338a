"""Surrogate keys, dimension members, lookups and order-dependent scans.

A global ``row_number()`` or running aggregate over a whole table moves every
row into one task. The operators here split the ordered input into ranges
instead: each range is numbered (or scanned) in its own task, and a tiny
table of per-range totals, whose size is fixed by construction, supplies
each range's offset through a broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir

BUCKET = "__range"
OFFSET = "__offset"
FIRST_SEEN = "__first_seen"

# Rows per numbering range: large enough that the range table stays small
# (one row per 4M input rows), small enough for one task to sort.
ROWS_PER_RANGE = 1 << 22

# ... and no smaller than this, when a smaller input is spread over all cores.
MIN_ROWS_PER_RANGE = 50_000

# A dimension this small is broadcast to every task without further checks.
BROADCAST_MAX_ROWS = 1_000_000
# ... provided its estimated size (rows x estimated row width) stays under this.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Width in bytes assumed per column type when estimating a broadcast's size;
# text and anything not listed count as 64 bytes.
COLUMN_WIDTH_BYTES = {
    "boolean": 1, "byte": 1, "short": 2, "integer": 4, "float": 4, "date": 4,
    "long": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8, "decimal": 16,
}
TEXT_WIDTH_BYTES = 64

# A member table up to this size is numbered by one window in a single task.
SINGLE_TASK_MAX_ROWS = 100_000

# A numbering range may hold this many times its target before the key is
# treated as unevenly spread.
RANGE_SLACK = 4


def key_stats(df: DataFrame, order: Column) -> tuple:
    """(min, max, count) of an integer key: one aggregate over that column alone."""
    s = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    return s["lo"], s["hi"], s["n"]


def range_rows(df: DataFrame, rows: int, most: int) -> int:
    """Rows per range that give every core a range, within ``MIN_ROWS_PER_RANGE`` and ``most``."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(most, max(MIN_ROWS_PER_RANGE, math.ceil(rows / cores)))


def add_ranges(
    df: DataFrame, order: Column, rows_per_range: int = ROWS_PER_RANGE, stats: tuple | None = None
) -> DataFrame:
    """Tag rows with a range number that grows with ``order`` (an integer key).

    Ranges have equal width over [min, max]; with a unique, roughly dense key
    such as a delivery sequence, each holds about ``rows_per_range`` rows.
    ``stats`` = (min, max, count) when already known (for instance observed
    while the input was written); otherwise one aggregate computes them.
    """
    lo, hi, n = stats if stats is not None else key_stats(df, order)
    if not n:
        return df.withColumn(BUCKET, F.lit(0).cast("bigint"))
    ranges = max(1, math.ceil(n / rows_per_range))
    width = max(1, math.ceil((int(hi) - int(lo) + 1) / ranges))
    return df.withColumn(BUCKET, F.floor((order - F.lit(int(lo))) / F.lit(width)).cast("bigint"))


def _offsets(totals: DataFrame, value: str, how: str) -> DataFrame:
    """Per range, the running total (or max) of all earlier ranges; tiny input."""
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    agg = F.sum(value) if how == "sum" else F.max(value)
    return totals.select(BUCKET, agg.over(before).alias(OFFSET))


def number_rows(
    df: DataFrame, order_col: str, id_col: str, rows_per_range: int = ROWS_PER_RANGE, stats: tuple | None = None
) -> DataFrame:
    """Add ``id_col`` = 1..N without gaps in ascending ``order_col`` (unique, integral).

    One shuffle by range; each range is sorted in its own task. Equal-width
    ranges suit a roughly dense key; if the measured totals show a range over
    ``RANGE_SLACK`` times its target (a key with large gaps), the rows are
    numbered through sampled range partitions instead.
    """
    stats = stats or key_stats(df, F.col(order_col))
    rows_per_range = range_rows(df, stats[2], rows_per_range)
    ranged = add_ranges(df, F.col(order_col), rows_per_range, stats)
    ensure_checkpoint_dir(df.sparkSession)
    totals = ranged.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    largest = totals.agg(F.max("n")).first()[0] or 0
    if largest > RANGE_SLACK * rows_per_range:
        return number_sorted(df, [order_col], id_col, force_ranges=True)
    offsets = _offsets(totals, "n", "sum")
    within = F.row_number().over(Window.partitionBy(BUCKET).orderBy(order_col))
    return (
        ranged.join(F.broadcast(offsets), BUCKET)
        .withColumn(id_col, (F.coalesce(F.col(OFFSET), F.lit(0)) + within).cast("bigint"))
        .drop(BUCKET, OFFSET)
    )


def number_sorted(
    df: DataFrame, order_cols, id_col: str, partitions: int | None = None, force_ranges: bool = False
) -> DataFrame:
    """Add ``id_col`` = 1..N in ascending order of any sortable columns (unique).

    The input is checkpointed and counted first. A small table is numbered by
    one window; a large one is range-partitioned by sampled bounds and that
    partitioning is checkpointed too, so counting and numbering see the same
    partitions even if a task is retried.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if force_ranges:
        stored = df
    else:
        stored = df.checkpoint(eager=True)
        if stored.count() <= SINGLE_TASK_MAX_ROWS:
            return stored.withColumn(id_col, F.row_number().over(Window.orderBy(*order_cols)).cast("bigint"))
    ranged = sampled_ranges(stored, order_cols, partitions)
    totals = ranged.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n"))
    offsets = _offsets(totals, "n", "sum")
    within = F.row_number().over(Window.partitionBy(BUCKET).orderBy(*order_cols))
    return (
        ranged.join(F.broadcast(offsets), BUCKET)
        .withColumn(id_col, (F.coalesce(F.col(OFFSET), F.lit(0)) + within).cast("bigint"))
        .drop(BUCKET, OFFSET)
    )


def number_members(members: DataFrame, order_col: str, id_col: str) -> DataFrame:
    """Number a member table 1..n by ``order_col``, choosing the plan by its measured size.

    The members are checkpointed to the shared folder (computing them once),
    counted, and then numbered by a single window when small or by ranges
    when large.
    """
    ensure_checkpoint_dir(members.sparkSession)
    stored = members.checkpoint(eager=True)
    if stored.count() <= SINGLE_TASK_MAX_ROWS:
        return stored.withColumn(id_col, F.row_number().over(Window.orderBy(order_col)).cast("bigint"))
    return number_rows(stored, order_col, id_col)


def dimension_first_seen(df: DataFrame, keys, id_col: str, order_col: str) -> DataFrame:
    """Distinct members of ``keys`` numbered 1..n by first appearance in ``order_col``.

    Null is a member of its own. The grouping runs partial aggregation
    map-side, so a member holding most rows costs no more than any other.
    """
    members = df.groupBy(*keys).agg(F.min(order_col).alias(FIRST_SEEN))
    return number_members(members, FIRST_SEEN, id_col).select(id_col, *keys)


def dimension_sorted(df: DataFrame, keys, id_col: str) -> DataFrame:
    """Distinct members of ``keys`` numbered 1..n in ascending (binary) key order."""
    return number_sorted(df.select(*keys).distinct(), list(keys), id_col).select(id_col, *keys)


def broadcastable(dim: DataFrame, rows: int | None) -> bool:
    """True when a table of ``rows`` rows (a proven bound) is small enough to broadcast.

    The size estimate counts each column at its ``COLUMN_WIDTH_BYTES`` width
    (text at ``TEXT_WIDTH_BYTES``).
    """
    if rows is None or rows > BROADCAST_MAX_ROWS:
        return False
    width = sum(COLUMN_WIDTH_BYTES.get(f.dataType.typeName(), TEXT_WIDTH_BYTES) for f in dim.schema.fields)
    return rows * max(width, 1) <= BROADCAST_MAX_BYTES


def lookup(fact: DataFrame, dim: DataFrame, keys, size_bound: int | None = None) -> DataFrame:
    """Left join ``dim`` onto ``fact`` on ``keys``, null matching null.

    With a proven ``size_bound`` (rows) that ``broadcastable`` accepts, the
    dimension is broadcast; otherwise the planner (and adaptive execution,
    from measured sizes) chooses, falling back to a shuffled join.
    """
    renamed = dim.select(
        *[F.col(k).alias(f"__dim_{k}") for k in keys], *[F.col(c) for c in dim.columns if c not in keys]
    )
    if broadcastable(dim, size_bound):
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        c = fact[k].eqNullSafe(renamed[f"__dim_{k}"])
        cond = c if cond is None else cond & c
    return fact.join(renamed, cond, "left").drop(*[f"__dim_{k}" for k in keys])


def sampled_ranges(df: DataFrame, order_cols, partitions: int | None = None) -> DataFrame:
    """Tag rows with a range number from sampled range partitioning of ``order_cols``.

    The partitioned rows are checkpointed so every later read, retries
    included, sees the same ranges.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order_cols).withColumn(BUCKET, F.spark_partition_id()).checkpoint(eager=True)


def max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with a smaller ``order_col``.

    Each range is scanned in its own task; the maxima of earlier ranges reach
    it through a broadcast of per-range totals. Ranges are equal-width over
    the key unless that leaves one over ``RANGE_SLACK`` times its target, in
    which case sampled range partitions are used.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stats = key_stats(df, F.col(order_col))
    rows_per_range = range_rows(df, stats[2], rows_per_range)
    ranged = add_ranges(df, F.col(order_col), rows_per_range, stats)
    totals = ranged.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n"), F.max(value_col).alias("m")).checkpoint(eager=True)
    if (totals.agg(F.max("n")).first()[0] or 0) > RANGE_SLACK * rows_per_range:
        ranged = sampled_ranges(df, [order_col])
        totals = ranged.groupBy(BUCKET).agg(F.max(value_col).alias("m"))
    offsets = _offsets(totals, "m", "max")
    within = F.max(value_col).over(
        Window.partitionBy(BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranged.join(F.broadcast(offsets), BUCKET)
        .withColumn(out_col, F.greatest(within, F.col(OFFSET)))
        .drop(BUCKET, OFFSET)
    )


def keep_first(df: DataFrame, order_col: str, keys=None) -> DataFrame:
    """One row per group of copies, the one with the smallest ``order_col``.

    Copies agree on every column in ``keys`` (default: all but ``order_col``),
    null equal to null. The minimum is combined map-side before the shuffle,
    so a group holding most rows is reduced in every task first.
    """
    keys = keys or [c for c in df.columns if c != order_col]
    return df.groupBy(*keys).agg(F.min(order_col).alias(order_col)).select(*df.columns)


def latest_per_key(df: DataFrame, keys, stamp: str) -> DataFrame:
    """One row per key: the row with the largest ``stamp``, a null stamp lowest."""
    others = [c for c in df.columns if c not in keys]
    best = F.max(
        F.struct(
            F.col(stamp).isNotNull().alias("__has"),
            F.col(stamp).alias("__at"),
            F.struct(*others).alias("__row"),
        )
    )
    return df.groupBy(*keys).agg(best.alias("__best")).select(*keys, "__best.__row.*").select(*df.columns)

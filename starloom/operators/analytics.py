"""Analytic operators: rolling means, ranks, scaling, quartile fences, top shares.

Per-group statistics are computed by a grouped aggregate (partial
aggregation map-side) and joined back, rather than by a window over each
whole group, so a group that holds most rows is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _attach(df: DataFrame, stats: DataFrame, by, small: bool) -> DataFrame:
    """Join per-group stats back, null matching null; broadcast when the caller has proved them small."""
    from starloom.operators.keys import lookup

    if not by:
        raise ValueError("per-group statistics need at least one grouping column")
    if small:
        stats = F.broadcast(stats)
    return lookup(df, stats, list(by))


def rolling_mean(df: DataFrame, cols: dict, by, date_col: str, days: int = 7, distributed: bool = False) -> DataFrame:
    """Trailing mean over the calendar days d-(days-1) .. d within each ``by`` group.

    Days absent from the data are skipped rather than counted, and nulls are
    ignored. ``cols`` maps source to output. By default a RANGE window over
    the day number sorts each group in one task, which suits groups bounded
    by the calendar (one row per key and day). With ``distributed`` each row
    is copied to the ``days`` days whose windows hold it, averaged per (key,
    day) with map-side combining, and joined back, so no group ever holds
    more than ``days`` rows per day.
    """
    if not distributed:
        w = Window.partitionBy(*by).orderBy(F.unix_date(F.col(date_col))).rangeBetween(-(days - 1), 0)
        return df.withColumns({out: F.avg(src).over(w) for src, out in cols.items()})
    from starloom.operators.keys import lookup

    copies = df.select(
        *by,
        F.unix_date(F.col(date_col)).alias("__from"),
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("__ahead"),
        *[F.col(src) for src in cols],
    ).withColumn("__day", F.col("__from") + F.col("__ahead"))
    means = copies.groupBy(*by, "__day").agg(*[F.avg(src).alias(out) for src, out in cols.items()])
    keyed = df.withColumn("__day", F.unix_date(F.col(date_col)))
    return lookup(keyed, means, [*by, "__day"]).drop("__day")


def rank_desc(df: DataFrame, col: str, by, out: str = "rank", distributed: bool = False) -> DataFrame:
    """1 + the number of rows in the group with a strictly higher value; ties share.

    By default a window ranks each group in one task, which suits groups of
    bounded size. With ``distributed`` the ranks come from ``value_spans``
    (rows above a value = group size - rows below - rows equal), joined back
    on (group, value), so no group is sorted in one task. Rows with a null
    value get a null rank there.
    """
    if not distributed:
        w = Window.partitionBy(*by).orderBy(F.col(col).desc())
        return df.withColumn(out, F.rank().over(w).cast("int"))
    from starloom.operators.keys import lookup

    spans = value_spans(df, col, by).select(
        *by, col, (F.col("__n") - F.col("__lo") - F.col("__c") + 1).cast("int").alias(out)
    )
    return lookup(df, spans, [*by, col])


def min_max_scale(df: DataFrame, col: str, by, out: str, small_groups: bool = False) -> DataFrame:
    """(x - min) / (max - min) within each group; null when max = min."""
    stats = df.groupBy(*by).agg(F.min(col).alias("__lo"), F.max(col).alias("__hi"))
    joined = _attach(df, stats, list(by), small_groups)
    scaled = F.when(
        F.col("__hi") != F.col("__lo"), (F.col(col) - F.col("__lo")) / (F.col("__hi") - F.col("__lo"))
    )
    return joined.withColumn(out, scaled).drop("__lo", "__hi")


def value_spans(
    df: DataFrame, col: str, by, partitions: int | None = None, groups_bound: int | None = None
) -> DataFrame:
    """Per group and distinct non-null value: its count, rows below it and the group size.

    Returns ``by``, ``col``, ``__c`` (rows with that value), ``__lo`` (rows of
    the group with a smaller value) and ``__n`` (rows of the group). No group
    is ever held by one task: the (group, value) histogram is combined
    map-side, range-partitioned by (group, value) so a hot group spreads over
    many partitions (checkpointed, so retries see the same partitions), and
    per-partition running counts plus per-partition offsets give every value
    its exact place. The offsets table has at most one row per partition plus
    one per group; with a known ``groups_bound`` it is broadcast.
    """
    from starloom.operators.keys import lookup
    from starloom.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    by = list(by)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hist = df.filter(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("__c"))
    ranged = (
        hist.repartitionByRange(n_parts, *by, col).withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    )
    part_totals = ranged.groupBy("__part", *by).agg(F.sum("__c").alias("__t"))
    earlier = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "__part",
        *by,
        F.coalesce(F.sum("__t").over(earlier), F.lit(0)).alias("__off"),
        F.sum("__t").over(Window.partitionBy(*by)).alias("__n"),
    )
    bound = None if groups_bound is None else n_parts + groups_bound
    below = Window.partitionBy("__part", *by).orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    counted = ranged.withColumn("__below", F.coalesce(F.sum("__c").over(below), F.lit(0)))
    return (
        lookup(counted, offsets, ["__part", *by], size_bound=bound)
        .select(*by, col, "__c", (F.col("__off") + F.col("__below")).alias("__lo"), "__n")
    )


def exact_quantiles(
    df: DataFrame, col: str, by, probs: dict, partitions: int | None = None, groups_bound: int | None = None
) -> DataFrame:
    """Per group, exact quantiles interpolated linearly at 0-based position (n-1)p.

    Spark's ``percentile`` merges each group's distinct values in one task;
    here the values at the needed ranks are picked from ``value_spans``, so a
    group holding most rows is spread over many tasks. Returns ``by``, ``n``
    and one column per name in ``probs``.
    """
    by = list(by)
    v = F.col(col)
    spans = value_spans(df, col, by, partitions, groups_bound)
    position = {name: (F.col("__n") - 1) * F.lit(float(p)) for name, p in probs.items()}
    picks = []
    for name, pos in position.items():
        for tag, k in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("__lo") <= k) & (k < F.col("__lo") + F.col("__c"))
            picks.append(F.max(F.when(hit, v)).alias(f"__{name}_{tag}"))
        picks.append(F.first(pos).alias(f"__{name}_pos"))
    chosen = spans.groupBy(*by).agg(F.first("__n").alias("n"), *picks)
    out = []
    for name in probs:
        lo_v, hi_v, pos = F.col(f"__{name}_lo"), F.col(f"__{name}_hi"), F.col(f"__{name}_pos")
        lo_k, hi_k = F.floor(pos), F.ceil(pos)
        out.append(F.when(hi_k == lo_k, lo_v).otherwise((hi_k - pos) * lo_v + (pos - lo_k) * hi_v).alias(name))
    return chosen.select(*by, F.col("n").cast("bigint"), *out)


def quartile_fences(
    df: DataFrame,
    col: str,
    by,
    k: float = 1.5,
    small_groups: bool = False,
    distributed: bool = False,
    groups_bound: int | None = None,
) -> DataFrame:
    """Add q1, q3 (linear interpolation at (n-1)p), the k*IQR fences and is_outlier.

    Outliers are flagged strictly outside the fences and never dropped. With
    ``distributed`` the quartiles come from ``exact_quantiles``, for groups too
    large for one task; otherwise from Spark's ``percentile``.
    """
    if distributed:
        stats = exact_quantiles(df, col, by, {"q1": 0.25, "q3": 0.75}, groups_bound=groups_bound).drop("n")
    else:
        stats = df.groupBy(*by).agg(F.percentile(F.col(col), [0.25, 0.75]).alias("__q"))
        stats = stats.select(*by, F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    stats = stats.withColumns(
        {"lower_fence": F.col("q1") - F.lit(k) * iqr, "upper_fence": F.col("q3") + F.lit(k) * iqr}
    )
    joined = _attach(df, stats, list(by), small_groups)
    v = F.col(col)
    return joined.withColumn(
        "is_outlier", F.coalesce((v < F.col("lower_fence")) | (v > F.col("upper_fence")), F.lit(False))
    )


def approx_quantiles(df: DataFrame, col: str, by, probs: dict, accuracy: int = 10_000) -> DataFrame:
    """Per group, quantiles from a fixed-size mergeable sketch; ``probs`` maps name to p."""
    names = list(probs)
    sketch = F.percentile_approx(F.col(col), [probs[n] for n in names], accuracy)
    out = df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("trips"), sketch.alias("__q"))
    return out.select(
        *by, "trips", *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )


def heavy_hitters(df: DataFrame, col: str, min_share: float, count_col: str) -> DataFrame:
    """Non-null values of ``col`` holding at least ``min_share`` of all rows, with counts.

    A grouped count combined map-side is exact and costs one pass, whatever
    the skew; the share threshold is applied against the total of all rows.
    """
    from starloom.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col)).checkpoint(eager=True)
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.filter(F.col(col).isNotNull() & (F.col(count_col) >= F.lit(min_share) * total)).select(
        col, F.col(count_col).cast("bigint")
    )


def share_pct(count: Column, total: Column) -> Column:
    return count * F.lit(100.0) / total

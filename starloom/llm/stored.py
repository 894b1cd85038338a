"""Stage tables in the shared folder, and ranks that no single task computes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import new_run_dir
from starloom.sources.tables import write_and_reload

# A small side is broadcast up to this many rows; beyond it the join is shuffled.
BROADCAST_ROWS = 1_000_000


def keep(df: DataFrame, job: str) -> tuple[DataFrame, int]:
    """Write a stage table to the session's shared folder; continue from the written copy."""
    return write_and_reload(df, new_run_dir(df.sparkSession, job))


@contextmanager
def rows_to_python(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python at most ``rows`` rows at a time in the jobs run meanwhile, since both sides hold them in memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(name))
    spark.conf.set(name, min(before, rows) if before > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_or_shuffled(side: DataFrame, rows: int) -> DataFrame:
    """Broadcast ``side`` if its measured row count allows, else leave the join to the planner."""
    return F.broadcast(side) if rows <= BROADCAST_ROWS else side


def buckets_for(spark: SparkSession, rows: int, rows_per_bucket: int = 50_000) -> int:
    """Buckets that keep every task busy and each bucket small."""
    return max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), rows // rows_per_bucket + 1)


def rank_in_groups(df: DataFrame, rows: int, groups: list[str], spread: str, ties: list[str], name: str) -> DataFrame:
    """Add ``name`` = 1..n without gaps within each group, in order of ``spread``.

    ``spread`` is a uniformly distributed non-negative bigint, such as a hash.
    Its equal-width ranges split even a group that holds most rows over many
    tasks; earlier ranges' counts give each range its offset. Null is a group
    of its own. ``df`` should be a stored table, since it is read twice.
    """
    n = buckets_for(df.sparkSession, rows)
    split = df.withColumn("__part", F.expr(f"{spread} div {(1 << 63) // n + 1}"))
    counts = split.groupBy(*groups, "__part").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(g).alias(f"__of_{g}") for g in groups],
        F.col("__part").alias("__of_part"),
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
    )
    within = F.row_number().over(Window.partitionBy(*groups, "__part").orderBy(spread, *ties))
    ranked = split.withColumn("__within", within)
    same = ranked["__part"] == offsets["__of_part"]
    for g in groups:
        same &= ranked[g].eqNullSafe(offsets[f"__of_{g}"])
    return ranked.join(offsets, same).withColumn(name, F.col("__before") + F.col("__within")).select(*df.columns, name)


def uniform(*columns) -> F.Column:
    """A non-negative bigint hash of the columns, uniform over its range."""
    return F.xxhash64(*columns).bitwiseAND(F.lit((1 << 63) - 1))

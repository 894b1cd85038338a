"""Parquet tables: the columnar format between and after pipeline stages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("starloom")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Hash-partition a scan that yields fewer partitions than the cluster has cores.

    A large input already splits into far more partitions than cores and is
    returned unchanged; a small file with one row group would otherwise run
    every downstream expression in a single task.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key) if key else df.repartition(target)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=()) -> int:
    """Write a table and return its row count, observed during the write itself."""
    from pyspark.sql import Observation

    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = int(obs.get["rows"])
    log.info("wrote %s rows to %s", rows, path)
    return rows


def write_and_reload(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write a stage's table and continue from the written copy.

    Reading the written table back cuts the lineage: later stages and task
    retries start from stored files instead of recomputing the whole chain.
    """
    rows = write_parquet(df, path)
    return df.sparkSession.read.parquet(path), rows

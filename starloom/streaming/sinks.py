"""Batch-keyed tables written from ``foreachBatch``.

Each micro-batch writes its rows into the partition ``batch_id=<id>`` of a
table, replacing that partition only. When a batch is replayed after a
failure or restart, Structured Streaming hands it the same rows under the
same id, so the replay overwrites its own partial output and every row is
written exactly once. State carried between batches is read from partitions
with a smaller id only, never from the batch being (re)written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> int:
    """Replace this batch's partition of the table; returns the rows written."""
    from starloom.sources.tables import write_parquet

    return write_parquet(df, f"{path}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None, before: int | None = None) -> DataFrame | None:
    """All partitions of a batch-keyed table (or those before ``before``); None if none exist."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        if schema is None:
            return None
        return spark.createDataFrame([], f"{schema}, {BATCH} bigint")
    if before is not None:
        df = df.filter(F.col(BATCH) < before)
    return df


def stream_table(spark: SparkSession, folder: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Read one table in ``folder`` as a stream.

    The table is a file or a folder ``<name>.parquet``, or numbered deliveries
    such as ``<name>_001.parquet``, each a file or a folder of part files.
    Files are picked in arrival order; ``files_per_batch`` caps each
    micro-batch so a backlog is worked off in bounded steps.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,[_-][0-9]*}}.parquet")

"""COVID-19 revisions applied to the stored country-day table as they stream in.

The stored table is merge-on-read: the base rows plus a log of revision
batches, each micro-batch written under its own batch id. The current table
is, per (iso_code, date), the row with the latest ``revised_at`` (base rows
rank lowest), so a revision replaces the stored row only when it is newer,
arrival order does not matter, and a replayed batch changes nothing.
``compact`` folds the log into a new base version when readers need one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.keys import latest_per_key
from starloom.plans import covid
from starloom.streaming.sinks import BATCH, read_batches, write_batch


def start_revision_merge(updates_stream: DataFrame, log_path: str, checkpoint: str, trigger=None):
    """Append each batch's newest revision per key to the revision log."""

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_per_key(batch, list(covid.KEYS), covid.STAMP), log_path, batch_id)

    writer = updates_stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def current(stored: DataFrame, spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    """The merged table: stored rows overlaid with every logged revision."""
    revisions = read_batches(spark, log_path, schema).drop(BATCH)
    return covid.merge_revisions(stored, revisions)


def compact(stored: DataFrame, spark: SparkSession, log_path: str, schema: str, out_path: str) -> DataFrame:
    """Write the merged table as a new version and return it."""
    from starloom.sources.tables import write_parquet

    write_parquet(current(stored, spark, log_path, schema), out_path)
    return spark.read.parquet(out_path)

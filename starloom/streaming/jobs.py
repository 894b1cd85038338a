"""Streaming jobs over a folder of tables: each drains the stream and returns its result.

Each job reads its source table as a stream, processes everything available
(``availableNow``) and returns the table its sink holds. Run again with the
same ``out_dir`` it resumes from the checkpoint: only files that arrived since
are processed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import covid, taxi
from starloom.plans.taxi_jobs import LANDED_TRIPS_SCHEMA
from starloom.session import new_run_dir
from starloom.sources.tables import read_table
from starloom.streaming import covid as covid_stream
from starloom.streaming import taxi as taxi_stream
from starloom.streaming.sinks import stream_table

DRAIN = {"availableNow": True}


def _trips_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None) -> DataFrame:
    return stream_table(spark, tables_dir, "taxi_trips", LANDED_TRIPS_SCHEMA, files_per_batch)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def taxi_stream_star(spark, tables_dir, out_dir=None, files_per_batch=None) -> taxi.Star:
    """Drain the trip stream into the star and return its tables; resumable by ``out_dir``."""
    out = out_dir or new_run_dir(spark, "taxi_stream_star")
    loader, query = taxi_stream.start_star_load(
        _trips_stream(spark, tables_dir, files_per_batch), f"{out}/tables", f"{out}/checkpoint", DRAIN
    )
    _drain(query)
    return loader.result(spark)


def taxi_stream_star_load(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The streamed star's fact joined to its dimensions."""
    return taxi_stream_star(spark, tables_dir, out_dir, files_per_batch).joined()


def taxi_stream_clean_funnel(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Running cleaning counts over the trip stream, as one row per step."""
    out = out_dir or new_run_dir(spark, "taxi_stream_clean_funnel")
    query = taxi_stream.start_clean_funnel(
        _trips_stream(spark, tables_dir, files_per_batch), f"{out}/counts", f"{out}/checkpoint", DRAIN
    )
    _drain(query)
    return taxi_stream.funnel_result(spark, f"{out}/counts")


def taxi_stream_hourly_trips(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Trips and fare per pickup hour over the trip stream, late trips included."""
    out = out_dir or new_run_dir(spark, "taxi_stream_hourly_trips")
    query = taxi_stream.start_hourly_trips(
        _trips_stream(spark, tables_dir, files_per_batch), f"{out}/hourly", f"{out}/checkpoint", DRAIN
    )
    _drain(query)
    return taxi_stream.hourly_result(spark, f"{out}/hourly")


def taxi_stream_late_drop_windows(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Hourly trips closed at a three-hour watermark; later arrivals are dropped."""
    out = out_dir or new_run_dir(spark, "taxi_stream_late_drop_windows")
    query = taxi_stream.start_late_drop_windows(
        _trips_stream(spark, tables_dir, files_per_batch), f"{out}/windows", f"{out}/checkpoint", trigger=DRAIN
    )
    _drain(query)
    return spark.read.schema(
        "window_start timestamp_ntz, window_end timestamp_ntz, trips bigint, total_fare double"
    ).parquet(f"{out}/windows")


def covid_update_stream_merge(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the revisions into the log, then compact it over the stored table."""
    out = out_dir or new_run_dir(spark, "covid_update_stream_merge")
    query = covid_stream.start_revision_merge(
        stream_table(spark, tables_dir, "covid_update", covid.UPDATE_SCHEMA, files_per_batch),
        f"{out}/revisions",
        f"{out}/checkpoint",
        DRAIN,
    )
    _drain(query)
    stored = read_table(spark, tables_dir, "covid_daily")
    # Each run compacts into a folder of its own; readers take the newest.
    merged = f"{out}/merged/{uuid.uuid4().hex}"
    return covid_stream.compact(stored, spark, f"{out}/revisions", covid.UPDATE_SCHEMA, merged)


__all__ = [
    "covid_update_stream_merge",
    "taxi_stream_clean_funnel",
    "taxi_stream_hourly_trips",
    "taxi_stream_late_drop_windows",
    "taxi_stream_star",
    "taxi_stream_star_load",
]

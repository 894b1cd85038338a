"""The taxi pipeline over trips arriving as a stream.

* ``start_star_load``: cleans and transforms each micro-batch, appends new
  dimension members and fact rows. Ids continue from earlier batches, so
  with trips arriving in delivery order the written star equals the batch
  star: a member's id, once given, never changes.
* ``start_clean_funnel``: running counts per cleaning rule (stateful).
* ``start_hourly_trips``: trips and fare per pickup hour, late trips
  included (no watermark; update mode).
* ``start_late_drop_windows``: the same hourly counts closed at a watermark;
  trips arriving after it are dropped (append mode).

All progress lives in the query's checkpoint folder, so stopping and starting
again resumes where the last committed micro-batch ended.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import instant_to_ntz, ntz_to_instant
from starloom.operators.keys import FIRST_SEEN, number_members
from starloom.plans import taxi
from starloom.sources.tables import spread
from starloom.streaming.sinks import BATCH, read_batches, write_batch

log = logging.getLogger("starloom")

TIME_SCHEMA = "time_id bigint, hour int, day_of_week int, is_weekend boolean"
PAYMENT_SCHEMA = "payment_id bigint, payment_type string"
PROGRESS_SCHEMA = "fact_rows bigint, max_time_id bigint, max_payment_id bigint"
FACT_SCHEMA = (
    "trip_id bigint, time_id bigint, payment_id bigint, fare_amount double, trip_distance double, "
    "trip_duration_minutes double, speed_mph double, fare_per_mile double, passenger_count bigint"
)


def _new_members(batch_trips: DataFrame, known: DataFrame, keys, id_col: str, start: int) -> DataFrame:
    """Members first seen in this batch, numbered from ``start + 1`` by first appearance."""
    seen = batch_trips.groupBy(*keys).agg(F.min(taxi.ORDER).alias(FIRST_SEEN))
    cond = None
    for k in keys:
        c = seen[k].eqNullSafe(known[k])
        cond = c if cond is None else cond & c
    fresh = seen.join(known.select(*keys), cond, "left_anti")
    numbered = number_members(fresh, FIRST_SEEN, "__seq")
    return numbered.select((F.col("__seq") + F.lit(start)).cast("bigint").alias(id_col), *keys)


class StarLoader:
    """``foreachBatch`` handler appending one micro-batch to the trip star under ``out_dir``."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir
        self.paths = {name: f"{out_dir}/{name}" for name in ("dim_time", "dim_payment", "fact_trips", "progress")}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        p = self.paths
        progress = read_batches(spark, p["progress"], PROGRESS_SCHEMA, before=batch_id)
        prior = progress.agg(
            F.coalesce(F.sum("fact_rows"), F.lit(0)).alias("rows"),
            F.coalesce(F.max("max_time_id"), F.lit(0)).alias("time"),
            F.coalesce(F.max("max_payment_id"), F.lit(0)).alias("payment"),
        ).first()
        trips = taxi.transform(taxi.clean(spread(batch, taxi.ORDER))).persist()
        try:
            times = taxi.with_time_parts(trips.select(taxi.ORDER, "pickup_datetime"))
            known_times = read_batches(spark, p["dim_time"], TIME_SCHEMA, before=batch_id)
            new_times = _new_members(times, known_times, list(taxi.TIME_KEYS), "time_id", prior["time"])
            added_times = write_batch(new_times, p["dim_time"], batch_id)

            known_pay = read_batches(spark, p["dim_payment"], PAYMENT_SCHEMA, before=batch_id)
            pays = trips.select(taxi.ORDER, "payment_type")
            new_pay = _new_members(pays, known_pay, ["payment_type"], "payment_id", prior["payment"])
            added_pay = write_batch(new_pay, p["dim_payment"], batch_id)

            # Ids run 1..max without gaps, so the members so far number exactly the largest id.
            time_dim = read_batches(spark, p["dim_time"], TIME_SCHEMA, before=batch_id + 1).drop(BATCH)
            pay_dim = read_batches(spark, p["dim_payment"], PAYMENT_SCHEMA, before=batch_id + 1).drop(BATCH)
            pay_rows = prior["payment"] + added_pay
            fact = taxi.fact_trips(trips, time_dim, pay_dim, pay_rows).withColumn(
                "trip_id", F.col("trip_id") + F.lit(prior["rows"])
            )
            written = write_batch(fact, p["fact_trips"], batch_id)
            summary = spark.createDataFrame([(written, prior["time"] + added_times, pay_rows)], PROGRESS_SCHEMA)
            # Written last: a batch without progress is incomplete and is replayed.
            write_batch(summary, p["progress"], batch_id)
            log.info("star batch %s: %s fact rows", batch_id, written)
        finally:
            trips.unpersist()

    def result(self, spark: SparkSession) -> taxi.Star:
        committed = read_batches(spark, self.paths["progress"], PROGRESS_SCHEMA).select(BATCH)

        def table(name, schema):
            df = read_batches(spark, self.paths[name], schema)
            return df.join(committed, BATCH, "left_semi").drop(BATCH)

        pay = table("dim_payment", PAYMENT_SCHEMA)
        return taxi.Star(table("dim_time", TIME_SCHEMA), pay, table("fact_trips", FACT_SCHEMA), pay.count())


def start_star_load(trips_stream: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    loader = StarLoader(out_dir)
    writer = trips_stream.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    return loader, (writer.trigger(**trigger) if trigger else writer).start()


def funnel_counts(raw_stream: DataFrame) -> DataFrame:
    """Running counts: all rows, then rows passing rules 1..k for each k."""
    keep = F.lit(True)
    counters = [F.count(F.lit(1)).alias("c0")]
    for i, (_, pred) in enumerate(taxi.cleaning_rules(raw_stream), start=1):
        keep = keep & pred
        counters.append(F.count_if(keep).alias(f"c{i}"))
    return raw_stream.agg(*counters)


def funnel_rows(counts: DataFrame) -> DataFrame:
    """Turn the stored running counts into one row per cleaning step."""
    names = taxi.CLEANING_STEPS
    steps = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("step_no"),
                F.lit(name).alias("step"),
                F.col(f"c{i - 1}").cast("bigint").alias("rows_before"),
                F.col(f"c{i}").cast("bigint").alias("rows_after"),
            )
            for i, name in enumerate(names, start=1)
        ]
    )
    return counts.select(F.inline(steps)).withColumn("removed", F.col("rows_before") - F.col("rows_after"))


def start_clean_funnel(raw_stream: DataFrame, out_path: str, checkpoint: str, trigger=None):
    """Keep the running counts: each micro-batch writes the totals so far under its batch id.

    Readers take the newest batch (``funnel_result``), so they never see a
    table half replaced.
    """

    def store(counts: DataFrame, batch_id: int) -> None:
        write_batch(counts, out_path, batch_id)

    writer = (
        funnel_counts(raw_stream).writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def funnel_result(spark: SparkSession, out_path: str) -> DataFrame:
    """The funnel rows from the newest stored running counts."""
    counts = read_batches(spark, out_path)
    names = [f"c{i}" for i in range(len(taxi.CLEANING_STEPS) + 1)]
    newest = counts.agg(F.max(F.struct(F.col(BATCH), *[F.col(c) for c in names])).alias("__n"))
    return funnel_rows(newest.select(*[F.col(f"__n.{c}").alias(c) for c in names]))


def hourly(trips_stream: DataFrame) -> DataFrame:
    trips = taxi.transform(taxi.clean(trips_stream)).filter(F.col("pickup_datetime").isNotNull())
    return trips.groupBy(F.window("pickup_datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"), F.sum("fare_amount").alias("total_fare")
    ).select(F.col("w.start").alias("window_start"), "trips", "total_fare")


def start_hourly_trips(trips_stream: DataFrame, out_path: str, checkpoint: str, trigger=None):
    """Windows updated by each micro-batch are appended under its batch id."""

    def store(updated: DataFrame, batch_id: int) -> None:
        write_batch(updated, out_path, batch_id)

    writer = hourly(trips_stream).writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def hourly_result(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest value of every window: the row from the largest batch id."""
    rows = read_batches(spark, out_path, "window_start timestamp_ntz, trips bigint, total_fare double")
    latest = F.max(F.struct(F.col(BATCH), F.col("trips"), F.col("total_fare")))
    return rows.groupBy("window_start").agg(latest.alias("__l")).select(
        "window_start", F.col("__l.trips").alias("trips"), F.col("__l.total_fare").alias("total_fare")
    )


def start_late_drop_windows(
    trips_stream: DataFrame, out_path: str, checkpoint: str, lateness: str = "3 hours", trigger=None
):
    """Hourly trip counts closed once the watermark passes; late trips are dropped.

    The watermark is the newest pickup seen in earlier micro-batches less
    ``lateness``. A window is written once it ends at or before the watermark;
    a trip is dropped when its window ended at or before the previous batch's
    watermark, so results depend on how trips are batched. The parquet file
    sink keeps its own log of committed files, so a restart never writes a
    window twice.
    """
    trips = (
        taxi.transform(taxi.clean(trips_stream))
        .filter(F.col("pickup_datetime").isNotNull())
        .withColumn("__event", ntz_to_instant("pickup_datetime"))
    )
    windows = (
        trips.withWatermark("__event", lateness)
        .groupBy(F.window("__event", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("trips"), F.sum("fare_amount").alias("total_fare"))
        .select(
            instant_to_ntz("w.start").alias("window_start"),
            instant_to_ntz("w.end").alias("window_end"),
            "trips",
            "total_fare",
        )
    )
    writer = windows.writeStream.outputMode("append").format("parquet").option("path", out_path).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(**trigger) if trigger else writer).start()

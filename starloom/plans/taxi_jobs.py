"""Taxi jobs: each reads the landed ``taxi_trips`` table from a folder of tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that
write tables put them in a fresh run folder under the session's shared folder
(``spark.checkpoint.dir``) unless ``out_dir`` is given.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import (
    is_weekend,
    minutes_between,
    normalize_code,
    parse_number,
    parse_timestamp,
    per_unit,
    rate_per_hour,
    weekday_monday0,
)
from starloom.operators import gates
from starloom.operators.analytics import approx_quantiles, heavy_hitters, quartile_fences
from starloom.operators.dates import date_orders, with_slashed_times
from starloom.operators.filters import in_box, in_range, not_missing, rename_report
from starloom.operators.keys import keep_first, max_before, number_rows
from starloom.operators.reports import describe, describe_approx, first_n, row_counts, value_counts
from starloom.plans import taxi
from starloom.session import ensure_checkpoint_dir, new_run_dir
from starloom.sources.csv import read_csv, read_csv_checked, write_csv
from starloom.sources.jdbc import read_jdbc, replace_tables
from starloom.sources.tables import read_table, spread, write_and_reload, write_parquet

log = logging.getLogger("starloom")

TABLE = "taxi_trips"
LATENESS_MINUTES = 180
HEAVY_HITTER_SHARE = 0.05
FIRST_N = 1000


def landed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed trips as scanned; counts over it are answered from file footers."""
    return read_table(spark, tables_dir, TABLE)


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed trips, spread over the cluster's cores when the scan alone would not be."""
    return spread(landed_trips(spark, tables_dir), taxi.ORDER)


def transformed_trips(spark: SparkSession, tables_dir: str, negative: str = "zero") -> DataFrame:
    """Cleaned and transformed trips, planned as one fused scan-filter-project stage."""
    return taxi.transform(taxi.clean(raw_trips(spark, tables_dir)), negative)


# ---------------------------------------------------------------- staged jobs that write


def taxi_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gate the delivery on its row count, then land it unchanged."""
    out = out_dir or new_run_dir(spark, "taxi_ingest")
    return taxi.ingest(landed_trips(spark, tables_dir), f"{out}/raw_trips")


def taxi_clean(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned trips; removals per rule are observed on the same pass."""
    out = out_dir or new_run_dir(spark, "taxi_clean")
    cleaned, _ = taxi.clean_and_write(raw_trips(spark, tables_dir), f"{out}/clean_trips")
    return cleaned


def taxi_transform(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned trips typed and enriched, negative durations set to 0; fails on empty input."""
    out = out_dir or new_run_dir(spark, "taxi_transform")
    cleaned = taxi.clean(raw_trips(spark, tables_dir))
    trips, _ = taxi.transform_and_write(cleaned, f"{out}/transformed_trips", "zero")
    return trips


def taxi_transform_drop_negative(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """As ``taxi_transform``, but trips whose dropoff precedes pickup are removed."""
    out = out_dir or new_run_dir(spark, "taxi_transform_drop_negative")
    cleaned = taxi.clean(raw_trips(spark, tables_dir))
    trips, _ = taxi.transform_and_write(cleaned, f"{out}/transformed_trips", "drop")
    return trips


def taxi_star(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> taxi.Star:
    """Run the staged star load and return its tables (written under ``out_dir``)."""
    out = out_dir or new_run_dir(spark, "taxi_star")
    return taxi.run_star(landed_trips(spark, tables_dir), out, spread_key=taxi.ORDER)


def taxi_star_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """End to end: write the star, return the fact joined to its dimensions."""
    return taxi_star(spark, tables_dir, out_dir).joined()


def taxi_dim_time(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the time dimension: pickup hour, weekday and weekend flag seen."""
    out = out_dir or new_run_dir(spark, "taxi_dim_time")
    taxi.write_parquet(taxi.dim_time(transformed_trips(spark, tables_dir)), f"{out}/dim_time")
    return spark.read.parquet(f"{out}/dim_time")


def taxi_dim_payment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the payment dimension: normalised codes seen, null included."""
    out = out_dir or new_run_dir(spark, "taxi_dim_payment")
    taxi.write_parquet(taxi.dim_payment(transformed_trips(spark, tables_dir)), f"{out}/dim_payment")
    return spark.read.parquet(f"{out}/dim_payment")


def taxi_fact_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the star and return the trip fact with dense ids and dimension keys."""
    return taxi_star(spark, tables_dir, out_dir).fact_trips


def taxi_star_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three star tables as headered CSV and read the fact back typed."""
    out = out_dir or new_run_dir(spark, "taxi_star_csv_export")
    star = taxi_star(spark, tables_dir, f"{out}/tables")
    for name in ("dim_time", "dim_payment", "fact_trips"):
        write_csv(getattr(star, name), f"{out}/csv/{name}")
    return read_csv(spark, f"{out}/csv/fact_trips", schema=star.fact_trips.schema)


def export_star_jdbc(star: taxi.Star, url: str, batch_size: int = 1000, **options) -> None:
    """Replace the three star tables in a database, all at once; infinite speeds are stored as null."""
    from starloom.functions import finite_or_null

    fact = star.fact_trips.withColumn("speed_mph", finite_or_null("speed_mph"))
    tables = {"dim_time": star.dim_time, "dim_payment": star.dim_payment, "fact_trips": fact}
    replace_tables(fact.sparkSession, tables, url, batch_size, **options)


def taxi_star_database_export(
    spark: SparkSession, tables_dir: str, url: str | None = None, out_dir: str | None = None, **options
) -> DataFrame:
    """Replace the star tables over JDBC and read the fact back from the database.

    Without ``url`` an embedded in-memory Derby database is used; it lives in
    the driver's JVM, so that default suits single-machine runs only.
    """
    url = url or "jdbc:derby:memory:starloom;create=true"
    star = taxi_star(spark, tables_dir, out_dir)
    export_star_jdbc(star, url, **options)
    # Trip ids run from 1 to the number of trips without gaps, so equal ranges of them are equal shares.
    shares = {
        "partitionColumn": "trip_id", "lowerBound": 1, "upperBound": max(2, star.row_counts["fact_trips"]),
        "numPartitions": spark.sparkContext.defaultParallelism,
    }
    back = read_jdbc(spark, url, "fact_trips", **{**shares, **options})
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in star.fact_trips.schema.fields])


# ---------------------------------------------------------------- landed CSV

# Declared schema of a landed trip export: the order key and coordinates are
# typed, everything else is raw text.
LANDED_TRIPS_SCHEMA = (
    "row_id bigint, VendorID string, tpep_pickup_datetime string, tpep_dropoff_datetime string, "
    "passenger_count string, trip_distance string, RatecodeID string, store_and_fwd_flag string, "
    "PULocationID string, DOLocationID string, payment_type string, fare_amount string, extra string, "
    "mta_tax string, tip_amount string, tolls_amount string, improvement_surcharge string, "
    "total_amount string, congestion_surcharge string, pickup_longitude double, pickup_latitude double, "
    "dropoff_longitude double, dropoff_latitude double"
)


def star_from_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> taxi.Star:
    """Run the staged star load on a landed CSV folder.

    Columns are matched by header name, and quoted fields may hold line breaks.
    """
    text = read_csv(spark, csv_path, multiline=True)
    declared = spark.createDataFrame([], LANDED_TRIPS_SCHEMA).schema
    landed = text.select(*[F.col(f.name).cast(f.dataType) for f in declared])
    return taxi.run_star(landed, out_dir or new_run_dir(spark, "taxi_csv_star"), spread_key=taxi.ORDER)


def read_landed_trips(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a headered trip CSV folder with the declared schema; empty text is null."""
    return read_csv(spark, csv_path, schema=LANDED_TRIPS_SCHEMA, multiline=True)


def read_landed_trips_text(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a trip CSV folder as text, missing-value tokens as null, ``row_id`` as bigint."""
    from starloom.sources.csv import read_csv_strings

    df = read_csv_strings(spark, csv_path, multiline=True)
    return df.withColumn(taxi.ORDER, F.col(taxi.ORDER).try_cast("bigint"))


def quarantine_csv(spark: SparkSession, csv_path: str, schema: str, out_dir: str | None = None) -> DataFrame:
    """Land a trip CSV delivery that may hold broken records: write the good trips and the broken records.

    Returns all records, as written; a broken one has only its ``row_id`` and its text. Give
    the result to ``no_broken_records`` to refuse a delivery that holds any.
    """
    out = out_dir or new_run_dir(spark, "taxi_quarantine")
    landed, _ = write_and_reload(read_csv_checked(spark, csv_path, schema, keep=[taxi.ORDER]), f"{out}/records")
    rows = write_parquet(landed.where("broken_record is null").drop("broken_record"), f"{out}/trips")
    broken = write_parquet(landed.where("broken_record is not null").select(taxi.ORDER, "broken_record"), f"{out}/broken_records")
    log.info("landed %s trips and set aside %s broken records", rows, broken)
    return landed


def no_broken_records(records: DataFrame) -> DataFrame:
    """Check that a delivery holds no broken record; fail with their number otherwise."""
    broken = records.where("broken_record is not null").count()
    return gates.enforce(
        records.sparkSession.createDataFrame([("broken records", broken, 0, not broken)], gates.CHECK_SCHEMA)
    )


def pickup_times_in_any_order(trips: DataFrame) -> DataFrame:
    """Read pickup times from providers that write the day or the month first, without saying which.

    Each provider's own dates decide; providers whose dates allow both are logged, and their times are null.
    """
    orders = date_orders(trips, "pickup_datetime", ["VendorID"])
    undecided = orders.where("day_first is null").select("VendorID").limit(20).collect()
    if undecided:
        log.warning("undecided whether the day or the month comes first (20 at most): %s", [r[0] for r in undecided])
    read = with_slashed_times(trips, orders, "pickup_datetime", ["VendorID"])
    return read.select(taxi.ORDER, F.col("VendorID").alias("vendor_id"), "day_first", "pickup_datetime")


# ---------------------------------------------------------------- row-level operators


def taxi_first_n(spark: SparkSession, tables_dir: str, n: int = FIRST_N) -> DataFrame:
    """The first ``n`` landed trips in delivery order."""
    return first_n(landed_trips(spark, tables_dir), taxi.ORDER, n)


def drop_null_critical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trips with pickup time, fare and distance all present."""
    raw = landed_trips(spark, tables_dir)
    return raw.filter(not_missing(raw, taxi.REQUIRED_FIELDS))


def filter_fare_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trips whose fare is a number strictly between 0 and 500."""
    raw = landed_trips(spark, tables_dir)
    return raw.filter(in_range(raw, "fare_amount", *taxi.FARE_RANGE))


def filter_distance_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trips whose distance is a number strictly between 0 and 100 miles."""
    raw = landed_trips(spark, tables_dir)
    return raw.filter(in_range(raw, "trip_distance", *taxi.DISTANCE_RANGE))


def filter_bounding_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trips whose pickup and dropoff both lie inside the city's box."""
    raw = landed_trips(spark, tables_dir)
    return raw.filter(in_box(raw))


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the six model renames apply to the landed columns, by exact name."""
    return rename_report(spark, landed_trips(spark, tables_dir).columns, taxi.RENAMES)


def coerce_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and dropoff text parsed into zone-less timestamps, bad values null."""
    raw = raw_trips(spark, tables_dir)
    return raw.select(
        taxi.ORDER,
        parse_timestamp("tpep_pickup_datetime").alias("pickup_datetime"),
        parse_timestamp("tpep_dropoff_datetime").alias("dropoff_datetime"),
    )


def coerce_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine money and distance columns as numbers, bad or missing values 0.0."""
    raw = raw_trips(spark, tables_dir)
    return raw.select(taxi.ORDER, *[F.coalesce(parse_number(c), F.lit(0.0)).alias(c) for c in taxi.MEASURES])


def normalize_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment codes trimmed, missing tokens nulled, text before the first dot kept."""
    return landed_trips(spark, tables_dir).select(taxi.ORDER, normalize_code("payment_type").alias("payment_type"))


def trip_duration_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired trip duration per landed trip: filled, negatives zeroed, capped, rounded."""
    raw = raw_trips(spark, tables_dir)
    minutes = minutes_between(parse_timestamp("tpep_pickup_datetime"), parse_timestamp("tpep_dropoff_datetime"))
    return raw.select(taxi.ORDER, taxi.repaired_minutes(minutes, "zero").alias("trip_duration_minutes"))


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup hour, Monday-based weekday and weekend flag per landed trip."""
    ts = parse_timestamp("tpep_pickup_datetime")
    return raw_trips(spark, tables_dir).select(
        taxi.ORDER,
        F.hour(ts).cast("int").alias("hour"),
        weekday_monday0(ts).cast("int").alias("day_of_week"),
        is_weekend(ts).alias("is_weekend"),
    )


def speed_mph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Miles per hour of each transformed trip; infinite over zero minutes, null for 0/0."""
    return transformed_trips(spark, tables_dir).select(
        taxi.ORDER, rate_per_hour("trip_distance", "trip_duration_minutes").alias("speed_mph")
    )


def fare_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare per mile of each transformed trip, the fare itself when distance is not positive."""
    return transformed_trips(spark, tables_dir).select(
        taxi.ORDER, per_unit("fare_amount", "trip_distance").alias("fare_per_mile")
    )


def trip_dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per group of identical trip records, the first delivered."""
    return keep_first(landed_trips(spark, tables_dir), taxi.ORDER)


def trip_dense_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids 1..N without gaps in delivery order, over the transformed trips."""
    ensure_checkpoint_dir(spark)
    trips = transformed_trips(spark, tables_dir).select(taxi.ORDER).checkpoint(eager=True)
    return number_rows(trips, taxi.ORDER, "trip_id")


def late_arrivals(trips: DataFrame, lateness_minutes: int = LATENESS_MINUTES) -> DataFrame:
    """Trips picked up more than ``lateness_minutes`` before the latest pickup delivered earlier."""
    ensure_checkpoint_dir(trips.sparkSession)
    t = trips.select(taxi.ORDER, "pickup_datetime").checkpoint(eager=True)
    seen = max_before(t, taxi.ORDER, "pickup_datetime", "max_seen")
    late_by = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("max_seen"))
    return seen.filter(F.col("pickup_datetime").isNotNull() & (late_by > F.lit(lateness_minutes * 60_000_000))).select(
        taxi.ORDER,
        "pickup_datetime",
        "max_seen",
        minutes_between("pickup_datetime", "max_seen").alias("delay_minutes"),
    )


def taxi_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transformed trips picked up over three hours before a trip delivered earlier."""
    return late_arrivals(transformed_trips(spark, tables_dir))


def taxi_rejected_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the trips that cleaning removes, each with the first rule it fails."""
    out = f"{out_dir or new_run_dir(spark, 'taxi_rejected')}/rejected_trips"
    taxi.rejected(landed_trips(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- reports


def taxi_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fares, tips, tolls and totals per provider, with subtotals per month and overall."""
    return taxi.revenue_report(transformed_trips(spark, tables_dir))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before, after and removed at each cleaning rule, first failing rule only."""
    return taxi.cleaning_funnel(raw_trips(spark, tables_dir))


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial, kept and removed rows of the cleaning, and the percent removed."""
    return taxi.cleaning_summary(raw_trips(spark, tables_dir))


def taxi_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality profile of the landed trips: missing and non-numeric values per column."""
    return taxi.column_profile(landed_trips(spark, tables_dir))


def coercion_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls that parsing creates in the cleaned trips' time and payment columns."""
    return taxi.coercion_null_counts(taxi.clean(raw_trips(spark, tables_dir)))


def payment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transformed trips per normalised payment code, null included."""
    return value_counts(transformed_trips(spark, tables_dir), "payment_type", "trips")


def duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum, mean and exact median trip duration."""
    return describe(transformed_trips(spark, tables_dir), "trip_duration_minutes", "minutes")


def duration_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``duration_stats`` with the median from a fixed-size sketch."""
    return describe_approx(transformed_trips(spark, tables_dir), "trip_duration_minutes", "minutes")


def transform_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transform report for both negative-duration strategies, one row each."""
    cleaned = taxi.clean(raw_trips(spark, tables_dir))
    return taxi.transform_report(cleaned, "zero").unionByName(taxi.transform_report(cleaned, "drop"))


def sample_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three transformed trips on the preview columns."""
    return taxi.sample_preview(transformed_trips(spark, tables_dir))


def gate_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that cleaning left at least one trip; fail otherwise."""
    return gates.enforce(gates.non_empty(taxi.clean(raw_trips(spark, tables_dir)), "cleaned trips non-empty"))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per star table and per ingested happiness year."""
    years = {name: read_table(spark, tables_dir, name) for name in ("happiness_2019", "happiness_2020")}
    return taxi.star_row_counts(transformed_trips(spark, tables_dir)).unionByName(row_counts(years))


def gate_min_rows(spark: SparkSession, tables_dir: str, n: int = taxi.MIN_ROWS) -> DataFrame:
    """Check that the trips and each happiness year hold at least ``n`` rows; fail naming every short table."""
    tables = {
        "taxi_trips rows": landed_trips(spark, tables_dir),
        "happiness 2019 rows": read_table(spark, tables_dir, "happiness_2019"),
        "happiness 2020 rows": read_table(spark, tables_dir, "happiness_2020"),
    }
    return gates.enforce(gates.min_rows(tables, n))


# ---------------------------------------------------------------- analytics


def trips_by_hour_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean fare per mile per pickup hour and payment code, over the star's rows."""
    return taxi.hour_payment_summary(taxi.star_rows(transformed_trips(spark, tables_dir)))


def trip_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean duration and fare, and total miles per weekday."""
    return taxi.weekday_profile(taxi.star_rows(transformed_trips(spark, tables_dir)))


def pickup_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, share of all trips and mean fare per pickup zone."""
    return taxi.zone_demand(transformed_trips(spark, tables_dir))


def trip_payment_mix_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each payment code among the transformed trips of each pickup zone."""
    return taxi.payment_mix_by_zone(transformed_trips(spark, tables_dir))


def trip_route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean distance, duration and fare per pickup and dropoff zone pair."""
    return taxi.route_summary(transformed_trips(spark, tables_dir))


def trip_fare_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip flagged when its fare per mile lies outside its payment code's quartile fences."""
    star = taxi.star_in_memory(transformed_trips(spark, tables_dir))
    fact = star.fact_trips.select("trip_id", "payment_id", "fare_per_mile")
    # One payment code holds most trips and fare per mile is nearly unique: quartiles are
    # selected from a range-partitioned histogram rather than merged in one task per code.
    flagged = quartile_fences(
        fact,
        "fare_per_mile",
        ["payment_id"],
        small_groups=star.payment_rows <= 100_000,
        distributed=True,
        groups_bound=star.payment_rows,
    )
    return flagged.select("trip_id", "payment_id", "fare_per_mile", "is_outlier")


def trip_fare_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles of fare per mile per payment code."""
    joined = taxi.star_rows(transformed_trips(spark, tables_dir)).select("payment_type", "fare_per_mile")
    return approx_quantiles(joined, "fare_per_mile", ["payment_type"], {"q1": 0.25, "median": 0.5, "q3": 0.75})


def pickup_zone_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones carrying at least five percent of trips, with their counts."""
    trips = transformed_trips(spark, tables_dir).select("pickup_location_id")
    return heavy_hitters(trips, "pickup_location_id", HEAVY_HITTER_SHARE, "trips_approx")

"""Yellow-taxi trips: raw landed text to a validated star schema.

Stages, each a DataFrame -> DataFrame function:

* ``clean``: drop trips missing pickup, fare or distance, or with fare or
  distance outside the open ranges (0, 500) and (0, 100).
* ``transform``: rename to model names, parse times, coerce measures,
  normalise payment codes and derive a repaired trip duration.
* ``dim_time`` / ``dim_payment`` / ``fact_trips``: the star schema, with
  surrogate keys in first-appearance (delivery) order.

``run_star`` composes them as one job that writes each table once. The
counters of every report are aggregates over the same scan (or observations
on the write itself), never one re-scan per number.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starloom.functions import (
    is_missing,
    is_weekend,
    minutes_between,
    normalize_code,
    parse_number,
    parse_timestamp,
    parse_whole_number,
    per_unit,
    present,
    rate_per_hour,
    round_half_even,
    weekday_monday0,
)
from starloom.functions.time import with_parsed_timestamps
from starloom.session import ensure_checkpoint_dir
from starloom.operators import gates
from starloom.operators.filters import in_range, not_missing, rename_present
from starloom.operators.analytics import share_pct
from starloom.operators.keys import broadcastable, dimension_first_seen, lookup, number_rows
from starloom.operators.reports import funnel, funnel_summary
from starloom.sources.tables import spread, write_parquet

log = logging.getLogger("starloom")

ORDER = "row_id"
MIN_ROWS = 100
FARE_RANGE = (0.0, 500.0)
DISTANCE_RANGE = (0.0, 100.0)
DURATION_CAP_MINUTES = 240.0
DURATION_DIGITS = 4

# Raw fields a trip cannot lack.
REQUIRED_FIELDS = ("tpep_pickup_datetime", "fare_amount", "trip_distance")

# Raw column name -> model column name.
RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
    "RatecodeID": "rate_code_id",
}

# Money and distance columns read as numbers; bad or missing values become 0.0.
MEASURES = (
    "fare_amount",
    "trip_distance",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)

TIME_KEYS = ("hour", "day_of_week", "is_weekend")
# hour x weekday fixes the weekend flag: at most 24 * 7 members plus the null one.
DIM_TIME_MAX_ROWS = 24 * 7 + 1

PREVIEW_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "trip_duration_minutes",
    "fare_amount",
    "trip_distance",
    "payment_type",
)

NEGATIVE_STRATEGIES = ("zero", "drop")

FACT_COLUMNS = (
    "trip_id",
    "time_id",
    "payment_id",
    "fare_amount",
    "trip_distance",
    "trip_duration_minutes",
    "speed_mph",
    "fare_per_mile",
    "passenger_count",
)


# ---------------------------------------------------------------- cleaning

CLEANING_STEPS = ("nulls", "fare", "distance")


def cleaning_rules(raw: DataFrame):
    """``(name, keep predicate)`` in order; a rule whose column is absent keeps all.

    The pickup need only be present here: unparseable text survives cleaning
    and becomes null when the transform parses it.
    """
    predicates = (
        not_missing(raw, REQUIRED_FIELDS),
        in_range(raw, "fare_amount", *FARE_RANGE),
        in_range(raw, "trip_distance", *DISTANCE_RANGE),
    )
    return list(zip(CLEANING_STEPS, predicates))


def keeps(raw: DataFrame) -> Column:
    cond = F.lit(True)
    for _, pred in cleaning_rules(raw):
        cond = cond & pred
    return cond


def clean(raw: DataFrame) -> DataFrame:
    """Rows passing every cleaning rule, all columns unchanged."""
    return raw.filter(keeps(raw))


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    return funnel(raw, cleaning_rules(raw))


def cleaning_summary(raw: DataFrame) -> DataFrame:
    return funnel_summary(raw, keeps(raw))


# ---------------------------------------------------------------- transform

RAW_MINUTES = "__raw_minutes"


def _raw_minutes(df: DataFrame) -> Column:
    if "pickup_datetime" in df.columns and "dropoff_datetime" in df.columns:
        return minutes_between("pickup_datetime", "dropoff_datetime")
    return F.lit(None).cast("double")


def typed(cleaned: DataFrame) -> DataFrame:
    """Rename, parse times, coerce measures and payment codes; add the raw duration."""
    df = rename_present(cleaned, RENAMES)
    times = present(df.columns, ("pickup_datetime", "dropoff_datetime"))
    df = with_parsed_timestamps(df, {c: c for c in times})
    casts = {c: F.coalesce(parse_number(c), F.lit(0.0)) for c in present(df.columns, MEASURES)}
    if "payment_type" in df.columns:
        casts["payment_type"] = normalize_code("payment_type")
    df = df.withColumns(casts)
    return df.withColumn(RAW_MINUTES, _raw_minutes(df))


def repaired_minutes(raw_minutes: Column, negative: str) -> Column:
    """Fill null with 0, zero negatives, cap, then round half to even (in that order)."""
    filled = F.coalesce(raw_minutes, F.lit(0.0))
    if negative == "zero":
        filled = F.greatest(filled, F.lit(0.0))
    capped = F.least(filled, F.lit(DURATION_CAP_MINUTES))
    return round_half_even(capped, DURATION_DIGITS)


def transform(cleaned: DataFrame, negative: str = "zero") -> DataFrame:
    """Typed, enriched trips with ``trip_duration_minutes``.

    ``negative='zero'`` sets a dropoff-before-pickup duration to 0;
    ``negative='drop'`` removes those trips (a null duration stays, as 0).
    """
    if negative not in NEGATIVE_STRATEGIES:
        raise ValueError(f"negative must be one of {NEGATIVE_STRATEGIES}, not {negative!r}")
    df = typed(cleaned)
    if negative == "drop":
        df = df.filter(F.coalesce(F.col(RAW_MINUTES) >= 0, F.lit(True)))
    return df.withColumn("trip_duration_minutes", repaired_minutes(F.col(RAW_MINUTES), negative)).drop(
        RAW_MINUTES
    )


def transform_counters(typed_df: DataFrame) -> list[Column]:
    """Aggregate expressions of the transform report, over ``typed`` rows."""
    m = F.col(RAW_MINUTES)
    return [
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(m.isNull()).alias("null_durations"),
        F.count_if(m < 0).alias("negative_durations"),
        F.count_if(m > DURATION_CAP_MINUTES).alias("over_cap_durations"),
    ]


def transform_report_row(counts: DataFrame, columns, negative: str) -> DataFrame:
    """Finish the report from the counters of ``transform_counters``."""
    renamed = [c for c in RENAMES if c in set(columns)]
    measures = len(present(columns, MEASURES))
    removed = F.col("negative_durations") if negative == "drop" else F.lit(0)
    after = F.col("input_rows") - removed
    return counts.select(
        F.lit(negative).alias("strategy"),
        F.col("input_rows").cast("bigint"),
        F.col("null_durations").cast("bigint"),
        F.col("negative_durations").cast("bigint"),
        F.col("over_cap_durations").cast("bigint"),
        after.cast("bigint").alias("rows_after_duration"),
        after.cast("bigint").alias("final_rows"),
        removed.cast("bigint").alias("removed_rows"),
        F.array(*[F.lit(c) for c in renamed]).cast("array<string>").alias("renamed_columns"),
        F.lit(measures).cast("int").alias("measures_cast"),
        F.coalesce(F.round(F.try_divide(after * F.lit(100.0), F.col("input_rows")), 2), F.lit(0.0)).alias(
            "retention_pct"
        ),
    )


def transform_report(cleaned: DataFrame, negative: str = "zero") -> DataFrame:
    t = typed(cleaned)
    return transform_report_row(t.agg(*transform_counters(t)), cleaned.columns, negative)


def coercion_null_counts(cleaned: DataFrame) -> DataFrame:
    """Nulls created by parsing each time column, and null payment codes after normalising."""
    counters = []
    for raw, model in (("tpep_pickup_datetime", "pickup_datetime"), ("tpep_dropoff_datetime", "dropoff_datetime")):
        if raw in cleaned.columns:
            made_null = ~is_missing(F.col(raw)) & parse_timestamp(raw).isNull()
            counters.append((model, F.count_if(made_null)))
    if "payment_type" in cleaned.columns:
        counters.append(("payment_type", F.count_if(normalize_code("payment_type").isNull())))
    totals = cleaned.agg(*[c.alias(f"__n{i}") for i, (_, c) in enumerate(counters)])
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("column"), F.col(f"__n{i}").cast("bigint").alias("new_nulls"))
            for i, (name, _) in enumerate(counters)
        ]
    )
    return totals.select(F.inline(rows))


def column_profile(raw: DataFrame) -> DataFrame:
    """Per raw text column: rows, missing values, and present values that are not numbers.

    ``not_number`` is counted for the measure columns only (null elsewhere).
    One aggregate over the table, unpivoted into one row per column.
    """
    from starloom.functions import is_missing as missing

    text_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    measures = set(MEASURES) | {"passenger_count"}
    aggs, rows = [], []
    for i, c in enumerate(text_cols):
        aggs.append(F.count_if(missing(c)).alias(f"__m{i}"))
        if c in measures:
            aggs.append(F.count_if(~missing(c) & parse_number(c).isNull()).alias(f"__n{i}"))
        rows.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col("__rows").cast("bigint").alias("rows"),
                F.col(f"__m{i}").cast("bigint").alias("missing"),
                (F.col(f"__n{i}") if c in measures else F.lit(None)).cast("bigint").alias("not_number"),
            )
        )
    totals = raw.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    return totals.select(F.inline(F.array(*rows)))


def sample_preview(trips: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` trips by delivery order on the preview columns present."""
    cols = [ORDER, *present(trips.columns, PREVIEW_COLUMNS)]
    return trips.select(*cols).orderBy(ORDER).limit(n)


# ---------------------------------------------------------------- star schema


def with_time_parts(trips: DataFrame) -> DataFrame:
    ts = F.col("pickup_datetime")
    return trips.withColumns(
        {
            "hour": F.hour(ts).cast("int"),
            "day_of_week": weekday_monday0(ts).cast("int"),
            "is_weekend": is_weekend(ts),
        }
    )


def dim_time(trips: DataFrame) -> DataFrame:
    """``time_id, hour, day_of_week, is_weekend`` for the combinations seen."""
    parts = with_time_parts(trips.select(ORDER, "pickup_datetime"))
    return dimension_first_seen(parts, list(TIME_KEYS), "time_id", ORDER)


def dim_payment(trips: DataFrame) -> DataFrame:
    """``payment_id, payment_type``; null is a member of its own."""
    return dimension_first_seen(trips.select(ORDER, "payment_type"), ["payment_type"], "payment_id", ORDER)


def fact_trips(
    trips: DataFrame,
    time_dim: DataFrame,
    payment_dim: DataFrame,
    payment_rows: int | None = None,
    order_stats: tuple | None = None,
) -> DataFrame:
    """One row per trip with dense ``trip_id`` in delivery order and dimension keys.

    Numbering needs only ``row_id``; both lookups are map-side broadcast joins
    (the time dimension is bounded by construction, the payment dimension by
    its measured ``payment_rows``).
    """
    base = trips.select(
        ORDER,
        "pickup_datetime",
        "payment_type",
        "fare_amount",
        "trip_distance",
        "trip_duration_minutes",
        "passenger_count",
    )
    numbered = with_time_parts(number_rows(base, ORDER, "trip_id", stats=order_stats))
    keyed = lookup(numbered, time_dim, list(TIME_KEYS), size_bound=DIM_TIME_MAX_ROWS)
    keyed = lookup(keyed, payment_dim, ["payment_type"], size_bound=payment_rows)
    return keyed.select(
        "trip_id",
        "time_id",
        "payment_id",
        "fare_amount",
        "trip_distance",
        "trip_duration_minutes",
        rate_per_hour("trip_distance", "trip_duration_minutes").alias("speed_mph"),
        per_unit("fare_amount", "trip_distance").alias("fare_per_mile"),
        parse_whole_number("passenger_count").alias("passenger_count"),
    )


def star_rows(trips: DataFrame) -> DataFrame:
    """The star's rows without surrogate keys: each trip with its dimension attributes and measures.

    For analytics that group by attributes only: every fact row matches exactly
    one member of each dimension, so grouping these rows gives the same result
    as grouping the fact joined to its dimensions, in one pass and without the
    shuffles that numbering needs.
    """
    parts = with_time_parts(trips)
    return parts.select(
        "fare_amount",
        "trip_distance",
        "trip_duration_minutes",
        rate_per_hour("trip_distance", "trip_duration_minutes").alias("speed_mph"),
        per_unit("fare_amount", "trip_distance").alias("fare_per_mile"),
        parse_whole_number("passenger_count").alias("passenger_count"),
        "hour",
        "day_of_week",
        "is_weekend",
        "payment_type",
    )


def star_row_counts(trips: DataFrame) -> DataFrame:
    """(name, rows) of the star's three tables, from one pass over the trips."""
    parts = with_time_parts(trips.select("pickup_datetime", "payment_type"))
    counts = parts.agg(
        F.count_distinct(F.struct(*TIME_KEYS)).alias("dim_time"),
        F.count_distinct(F.struct("payment_type")).alias("dim_payment"),
        F.count(F.lit(1)).alias("fact_trips"),
    )
    return counts.unpivot([], counts.columns, "name", "rows")


def join_star(fact: DataFrame, time_dim: DataFrame, payment_dim: DataFrame, payment_rows: int | None = None):
    """The fact with its dimension attributes; every fact row matches one member of each."""
    t = F.broadcast(time_dim) if broadcastable(time_dim, DIM_TIME_MAX_ROWS) else time_dim
    p = F.broadcast(payment_dim) if broadcastable(payment_dim, payment_rows) else payment_dim
    return fact.join(t, "time_id").join(p, "payment_id").select(
        *FACT_COLUMNS, "hour", "day_of_week", "is_weekend", "payment_type"
    )


@dataclass
class Star:
    dim_time: DataFrame
    dim_payment: DataFrame
    fact_trips: DataFrame
    payment_rows: int | None = None
    row_counts: dict = field(default_factory=dict)

    def joined(self) -> DataFrame:
        return join_star(self.fact_trips, self.dim_time, self.dim_payment, self.payment_rows)


def star_in_memory(trips: DataFrame) -> Star:
    """The star without writing tables: the trips and both dimensions are checkpointed."""
    ensure_checkpoint_dir(trips.sparkSession)
    trips = trips.checkpoint(eager=True)
    td = dim_time(trips).checkpoint(eager=True)
    pd_ = dim_payment(trips).checkpoint(eager=True)
    rows = pd_.count()
    return Star(td, pd_, fact_trips(trips, td, pd_, rows), rows)


# ---------------------------------------------------------------- staged job


def ingest(raw: DataFrame, out_path: str, min_rows: int = MIN_ROWS) -> DataFrame:
    """Fail below ``min_rows`` (writing nothing), else land the rows unchanged."""
    gates.enforce(gates.min_rows({"taxi_trips rows": raw}, min_rows))
    write_parquet(raw, out_path)
    return raw.sparkSession.read.parquet(out_path)


def clean_and_write(raw: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the cleaned trips; the funnel is observed on the same pass."""
    rules = cleaning_rules(raw)
    obs = Observation()
    keep = F.lit(True)
    metrics = [F.count(F.lit(1)).alias("c0")]
    for i, (_, pred) in enumerate(rules, start=1):
        keep = keep & pred
        metrics.append(F.count_if(keep).alias(f"c{i}"))
    raw.observe(obs, *metrics).filter(keep).write.mode("overwrite").parquet(out_path)
    c = obs.get
    spark = raw.sparkSession
    steps = [
        (i, name, int(c[f"c{i - 1}"]), int(c[f"c{i}"]), int(c[f"c{i - 1}"]) - int(c[f"c{i}"]))
        for i, (name, _) in enumerate(rules, start=1)
    ]
    report = spark.createDataFrame(steps, "step_no int, step string, rows_before bigint, rows_after bigint, removed bigint")
    initial, final = int(c["c0"]), int(c[f"c{len(rules)}"])
    log.info(
        "cleaning kept %s of %s rows (%.1f%% removed); per rule: %s",
        final,
        initial,
        (initial - final) * 100.0 / initial if initial else 0.0,
        steps,
    )
    return spark.read.parquet(out_path), report


def transform_and_write(cleaned: DataFrame, out_path: str, negative: str = "zero") -> tuple[DataFrame, dict]:
    """Write the transformed trips, observing the report counters on the same pass.

    Fails when the cleaned input is empty, before an earlier output is
    replaced; looking for one row ends at the first that is kept. The counters include
    the smallest and largest ``row_id`` written, for numbering the trips.
    """
    if negative not in NEGATIVE_STRATEGIES:
        raise ValueError(f"negative must be one of {NEGATIVE_STRATEGIES}, not {negative!r}")
    gates.enforce(
        gates.check_row("cleaned trips non-empty", 0 if cleaned.isEmpty() else 1, 1, cleaned.sparkSession)
    )
    t = typed(cleaned)
    obs = Observation()
    t = t.observe(obs, *transform_counters(t))
    if negative == "drop":
        t = t.filter(F.coalesce(F.col(RAW_MINUTES) >= 0, F.lit(True)))
    out = t.withColumn("trip_duration_minutes", repaired_minutes(F.col(RAW_MINUTES), negative)).drop(RAW_MINUTES)
    out_obs = Observation()
    out = out.observe(
        out_obs, F.min(ORDER).alias("lo"), F.max(ORDER).alias("hi"), F.count(F.lit(1)).alias("rows")
    )
    out.write.mode("overwrite").parquet(out_path)
    counts = dict(obs.get)
    written = out_obs.get
    counts["order_stats"] = (written["lo"], written["hi"], written["rows"])
    log.info("transform (%s): %s", negative, counts)
    return cleaned.sparkSession.read.parquet(out_path), counts


def run_star(raw: DataFrame, out_dir: str, min_rows: int = MIN_ROWS, spread_key: str | None = None) -> Star:
    """Gate, clean, transform and load; write dim_time, dim_payment, then fact_trips.

    Tables are written under ``out_dir`` and each later stage reads the
    written copy, so a lost executor costs only the current stage. Ids depend
    only on delivery order, so a rerun on the same input gives the same ids.
    """
    spark = raw.sparkSession
    gates.enforce(gates.min_rows({"taxi_trips rows": raw}, min_rows))
    source = spread(raw, spread_key) if spread_key else raw
    trips, counts = transform_and_write(clean(source), f"{out_dir}/transformed_trips")

    time_rows = write_parquet(dim_time(trips), f"{out_dir}/dim_time")
    payment_rows = write_parquet(dim_payment(trips), f"{out_dir}/dim_payment")
    td = spark.read.parquet(f"{out_dir}/dim_time")
    pd_ = spark.read.parquet(f"{out_dir}/dim_payment")
    fact = fact_trips(trips, td, pd_, payment_rows, counts["order_stats"])
    fact_rows = write_parquet(fact, f"{out_dir}/fact_trips")
    counts = {"dim_time": time_rows, "dim_payment": payment_rows, "fact_trips": fact_rows}
    log.info("star row counts: %s", counts)
    return Star(td, pd_, spark.read.parquet(f"{out_dir}/fact_trips"), payment_rows, counts)


# ---------------------------------------------------------------- analytics over the star


def hour_payment_summary(joined: DataFrame) -> DataFrame:
    """Trips and mean fare per mile per (hour, payment_type), nulls their own groups."""
    return joined.groupBy("hour", "payment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"), F.avg("fare_per_mile").alias("avg_fare_per_mile")
    )


def weekday_profile(joined: DataFrame) -> DataFrame:
    return joined.groupBy("day_of_week", "is_weekend").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        F.avg("fare_amount").alias("avg_fare"),
        F.sum("trip_distance").alias("total_miles"),
    )


def zone_demand(trips: DataFrame) -> DataFrame:
    """Trips, share of all trips and mean fare per pickup zone."""
    per_zone = trips.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare")
    )
    ensure_checkpoint_dir(trips.sparkSession)
    per_zone = per_zone.checkpoint(eager=True)  # few rows; the total is taken from them, not from the trips
    total = per_zone.agg(F.sum("trips")).scalar()
    return per_zone.select(
        "pickup_location_id",
        F.col("trips").cast("bigint"),
        share_pct(F.col("trips"), total).alias("share_pct"),
        "avg_fare",
    )


def payment_mix_by_zone(trips: DataFrame) -> DataFrame:
    """Per pickup zone and payment code: trips and their share of the zone's trips.

    Both aggregates combine map-side, so a zone holding a large share of all
    trips costs no more than any other; the zone totals join back on the zone
    (null a zone of its own).
    """
    from starloom.operators.keys import lookup

    per_pair = trips.groupBy("pickup_location_id", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    per_zone = per_pair.groupBy("pickup_location_id").agg(F.sum("trips").alias("__zone_trips"))
    return lookup(per_pair, per_zone, ["pickup_location_id"]).select(
        "pickup_location_id",
        "payment_type",
        F.col("trips").cast("bigint"),
        share_pct(F.col("trips"), F.col("__zone_trips")).alias("share_pct"),
    )


def route_summary(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.avg("trip_distance").alias("avg_miles"),
        F.avg("trip_duration_minutes").alias("avg_minutes"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def rejected(raw: DataFrame) -> DataFrame:
    """The trips that cleaning removes, unchanged, each with the first ``rule`` it fails."""
    rule = F.coalesce(*[F.when(~F.coalesce(keep, F.lit(False)), F.lit(name)) for name, keep in cleaning_rules(raw)])
    return raw.withColumn("rule", rule).filter("rule is not null")


def revenue_report(trips: DataFrame) -> DataFrame:
    """Trips and money per month and provider, with subtotals per month and overall, from one pass."""
    keyed = trips.withColumn("month", F.trunc("pickup_datetime", "month"))
    amounts = {"fares": "fare_amount", "tips": "tip_amount", "tolls": "tolls_amount", "total": "total_amount"}
    sums = [F.count(F.lit(1)).alias("trips"), *[F.sum(column).alias(name) for name, column in amounts.items()]]
    per_provider = keyed.groupBy("month", "vendor_id").agg(*sums)
    ensure_checkpoint_dir(trips.sparkSession)
    per_provider = per_provider.checkpoint(eager=True)  # few rows; the subtotals are taken from them
    again = [F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"), *[F.sum(name).alias(name) for name in amounts]]
    per_month = per_provider.groupBy("month").agg(*again)
    overall = per_provider.agg(*again)  # one row, also without trips
    levels = {"provider": per_provider, "month": per_month, "all": overall}
    out = None
    for level, df in levels.items():
        part = df.withColumn("level", F.lit(level))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select("level", "month", "vendor_id", "trips", *amounts)

"""Where taxis are, how many are needed and what rides should cost, from the transformed trips.

Hot zones cost nothing extra: trips are first added up per zone and hour (or
per moment), combined before the shuffle, and everything that needs an order,
such as running balances, works on these sums, whose number is bounded by the
calendar.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.keys import number_rows
from starloom.operators.matching import pairs_within
from starloom.plans import taxi
from starloom.plans.taxi_jobs import transformed_trips
from starloom.session import ensure_checkpoint_dir

REDELIVERY_SECONDS = 60
PAST_SHARE = 0.8
FORECAST_START = "2024-03-25 00:00:00"
FORECAST_WEEKS = 8
HOURS_PER_WEEK = 168
# Trips by which a zone's own weekly pattern is mixed with that of all zones.
PATTERN_WEIGHT = 4.0


def hour_of(time: str) -> Column:
    return F.date_trunc("hour", time).cast("timestamp_ntz")


# ---------------------------------------------------------------- balance per zone


def hourly_balance(trips: DataFrame) -> DataFrame:
    """Per zone and hour with a pickup or dropoff: both counts, their difference and its running sum over the zone.

    An end of a trip without zone or time is left out; the other end counts.
    """
    ends = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("pickup_location_id").alias("zone"), F.col("pickup_datetime").alias("at"), F.lit(1).alias("pickup")),
                F.struct(F.col("dropoff_location_id").alias("zone"), F.col("dropoff_datetime").alias("at"), F.lit(0).alias("pickup")),
            )
        ).alias("end")
    ).select("end.*").dropna()
    hours = ends.groupBy("zone", hour_of("at").alias("hour_start")).agg(
        F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs")
    )
    so_far = Window.partitionBy("zone").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.col("dropoffs") - F.col("pickups")
    return hours.select("zone", "hour_start", "pickups", "dropoffs", balance.alias("balance"), F.sum(balance).over(so_far).alias("running_balance"))


# ---------------------------------------------------------------- trips under way


def under_way(trips: DataFrame) -> DataFrame:
    """Per hour: the most trips under way at one moment, and the first moment with that many.

    A trip counts from its pickup up to, not including, its dropoff, and for
    four hours at most. Hours without trips get no row.
    """
    longest = F.timestamp_add("MINUTE", F.lit(int(taxi.DURATION_CAP_MINUTES)), F.col("pickup_datetime"))
    timed = trips.where("dropoff_datetime > pickup_datetime")
    changes = timed.select(
        F.explode(
            F.array(
                F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
                F.struct(F.least("dropoff_datetime", longest).alias("at"), F.lit(-1).alias("change")),
            )
        ).alias("c")
    ).select("c.*")
    ensure_checkpoint_dir(trips.sparkSession)
    moments = changes.groupBy("at").agg(F.sum("change").alias("change")).checkpoint(eager=True)

    # Trips last four hours at most, so each hour under way has a change in it or in the four before.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(int(taxi.DURATION_CAP_MINUTES) // 60)))
    hours = moments.groupBy(hour_of("at").alias("__hour")).agg(F.sum("change").alias("net"))
    reached = hours.select("__hour", "net", ahead.alias("__ahead")).select(
        F.timestamp_add("HOUR", F.col("__ahead"), F.col("__hour")).alias("hour_start"), F.when(F.col("__ahead") == 0, F.col("net")).otherwise(0).alias("net")
    ).groupBy("hour_start").agg(F.sum("net").alias("net"))
    # One row per hour of the calendar at most, so one task can add them up in order.
    earlier = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = reached.select(F.col("hour_start").alias("at"), F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("change"), F.lit(True).alias("carried"))

    # Within an hour, the number carried over comes first and changes at the hour's first moment join it.
    steps = starts.unionByName(moments.withColumn("carried", F.lit(False))).groupBy("at").agg(F.sum("change").alias("change"))
    in_hour = Window.partitionBy(hour_of("at")).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = steps.select("at", hour_of("at").alias("hour_start"), F.sum("change").over(in_hour).alias("n"))
    most = F.max(F.struct("n", (-F.timestamp_diff("MICROSECOND", F.col("hour_start"), F.col("at"))).alias("sooner"), "at"))
    return counted.groupBy("hour_start").agg(most.alias("peak")).where("peak.n > 0").select(
        "hour_start", F.col("peak.n").alias("peak_trips"), F.col("peak.at").alias("peak_at")
    )


# ---------------------------------------------------------------- redelivered trips


def redelivered(trips: DataFrame, seconds: int = REDELIVERY_SECONDS) -> DataFrame:
    """Pairs of trips of one provider between the same zones, picked up within a minute of each other."""
    keys = ("vendor_id", "pickup_location_id", "dropoff_location_id")
    pairs = pairs_within(trips.select(taxi.ORDER, *keys, "pickup_datetime", "fare_amount"), taxi.ORDER, keys, "pickup_datetime", seconds)
    return pairs.select(
        F.col(f"first.{taxi.ORDER}").alias("first_row_id"), F.col(f"later.{taxi.ORDER}").alias("later_row_id"),
        F.timestamp_diff("SECOND", F.col("first.pickup_datetime"), F.col("later.pickup_datetime")).alias("seconds_apart"),
        (F.col("later.fare_amount") - F.col("first.fare_amount")).alias("fare_change"),
    )


# ---------------------------------------------------------------- usual fares


def fare_features() -> list[Column]:
    """What a fare is estimated from; never null, and no amount of money among them."""
    miles, minutes = F.col("trip_distance"), F.col("trip_duration_minutes")
    timed = (minutes > 0).cast("double")
    return [F.lit(1.0), miles, F.sqrt(miles), minutes, timed, timed * miles]


def fit_fares(past: DataFrame) -> list[float]:
    """Least-squares weights of the features: one pass adds up their products, whatever the number of trips."""
    values = [*fare_features(), F.col("fare_amount")]
    n = len(values)
    products = [F.sum(values[i] * values[j]).alias(f"p{i}_{j}") for i in range(n) for j in range(i, n)]
    row = past.agg(*products).first()
    moments = np.array([[row[f"p{min(i, j)}_{max(i, j)}"] or 0.0 for j in range(n)] for i in range(n)])
    scale = np.sqrt(np.maximum(np.diag(moments)[:-1], 1e-300))
    system = moments[:-1, :-1] / np.outer(scale, scale)
    return (np.linalg.lstsq(system, moments[:-1, -1] / scale, rcond=1e-9)[0] / scale).tolist()


def estimate_fares(trips: DataFrame, past_share: float = PAST_SHARE) -> DataFrame:
    """Estimate the fares of the newest fifth of the trips from those delivered before.

    Estimates use distance and duration only, never an amount that was charged.
    Without earlier trips they are 0.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    known = trips.select(taxi.ORDER, "trip_distance", "trip_duration_minutes", "fare_amount").checkpoint(eager=True)
    numbered = number_rows(known, taxi.ORDER, "__place")
    past_rows = int(known.count() * round(past_share * 100)) // 100
    weights = fit_fares(numbered.where(F.col("__place") <= past_rows))
    estimate = sum((w * x for w, x in zip(weights, fare_features())), F.lit(0.0))
    return numbered.where(F.col("__place") > past_rows).select(taxi.ORDER, "fare_amount", F.greatest(estimate, F.lit(0.0)).alias("estimated_fare"))


# ---------------------------------------------------------------- demand


def forecast_demand(trips: DataFrame, start: str = FORECAST_START, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Expected and actual pickups for each zone and hour of the week from ``start``.

    The forecast is the zone's mean for that hour of the week over the ``weeks``
    before, drawn towards what the zone's total and the pattern of all zones
    suggest; zones with few trips follow the common pattern. Every zone with a
    trip before ``start`` gets all 168 hours.
    """
    begin = F.lit(start).cast("timestamp_ntz")
    counts = trips.where("pickup_location_id is not null and pickup_datetime is not null").groupBy(
        F.col("pickup_location_id").alias("zone"), hour_of("pickup_datetime").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("trips"))
    ensure_checkpoint_dir(trips.sparkSession)
    hours = counts.withColumn("__from_start", F.timestamp_diff("HOUR", begin, F.col("hour_start"))).checkpoint(eager=True)
    past = hours.where(F.col("hour_start") < begin)
    recent = past.where(F.col("__from_start") >= -weeks * HOURS_PER_WEEK).groupBy(
        "zone", F.pmod("__from_start", F.lit(HOURS_PER_WEEK)).alias("__hour")
    ).agg(F.sum("trips").alias("__seen"))
    pattern = recent.groupBy("__hour").agg(F.sum("__seen").alias("__all"))
    total = recent.agg(F.sum("__seen")).scalar()
    zones = recent.groupBy("zone").agg(F.sum("__seen").alias("__zone"))

    week = past.select("zone").distinct().withColumn("__hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
    known = week.join(recent, ["zone", "__hour"], "left").join(zones, "zone", "left").join(F.broadcast(pattern), "__hour", "left")
    seen = F.coalesce("__seen", F.lit(0))
    common = F.coalesce(F.try_divide(F.col("__zone") * F.col("__all"), total), F.lit(0.0))
    # With more trips seen in an hour than the weight, the zone's own mean counts for more than the common pattern.
    own = common / (common + PATTERN_WEIGHT)
    expected = (own * seen + (1 - own) * common) / weeks
    actual = hours.where(F.col("__from_start").between(0, HOURS_PER_WEEK - 1) & (F.col("hour_start") >= begin)).select(
        "zone", F.col("__from_start").alias("__hour"), "trips"
    )
    return known.select("zone", "__hour", expected.alias("expected_trips")).join(actual, ["zone", "__hour"], "left").select(
        "zone", F.timestamp_add("HOUR", F.col("__hour"), begin).alias("hour_start"), F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), "expected_trips"
    )


# ---------------------------------------------------------------- jobs


def zone_hourly_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups, dropoffs and their running balance per zone and hour."""
    return hourly_balance(transformed_trips(spark, tables_dir))


def taxi_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips under way at the same moment of each hour, and when that was."""
    return under_way(transformed_trips(spark, tables_dir))


def taxi_redelivered_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of trips that may be one ride delivered twice, corrected or not."""
    return redelivered(transformed_trips(spark, tables_dir))


def trip_fare_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual fares for the newest fifth of the trips, learned from the trips before."""
    return estimate_fares(transformed_trips(spark, tables_dir))


def taxi_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected and actual pickups per zone and hour for the last week of March 2024."""
    return forecast_demand(transformed_trips(spark, tables_dir))

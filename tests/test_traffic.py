"""Fare estimates and demand forecasts: quality on the tables, and what they may not depend on."""

import os
import statistics

import pytest
from pyspark.sql import functions as F

from starloom.plans import taxi, taxi_jobs, taxi_traffic


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return taxi_jobs.transformed_trips(spark, os.path.join(data_root, "sf0.01")).checkpoint()


def test_fares_are_estimated_well_from_past_trips_only(trips):
    rows = trips.orderBy(taxi.ORDER).collect()
    past, new = rows[: len(rows) * 4 // 5], rows[len(rows) * 4 // 5 :]
    found = {r["row_id"]: r for r in taxi_traffic.estimate_fares(trips).collect()}
    assert set(found) == {r["row_id"] for r in new}
    median = statistics.median(r["fare_amount"] for r in past)
    error = sum(abs(r["estimated_fare"] - r["fare_amount"]) for r in found.values())
    assert error <= 0.35 * sum(abs(median - r["fare_amount"]) for r in new)

    later = F.col(taxi.ORDER) >= new[0]["row_id"]
    changed = trips.withColumns({c: F.when(later, F.lit(499.0)).otherwise(F.col(c)) for c in ("fare_amount", "total_amount", "tip_amount")})
    again = {r["row_id"]: r["estimated_fare"] for r in taxi_traffic.estimate_fares(changed).collect()}
    assert again == pytest.approx({i: r["estimated_fare"] for i, r in found.items()}, rel=1e-9)


def test_fares_without_past_or_time(trips):
    one = taxi_traffic.estimate_fares(trips.orderBy(taxi.ORDER).limit(1)).collect()
    assert [r["estimated_fare"] for r in one] == [0.0]
    assert taxi_traffic.estimate_fares(trips.limit(0)).count() == 0


def test_demand_forecast_beats_last_week_and_ignores_later_trips(trips):
    start = F.lit(taxi_traffic.FORECAST_START).cast("timestamp_ntz")
    rows = taxi_traffic.forecast_demand(trips).collect()
    zones = trips.where(F.col("pickup_datetime") < start).select("pickup_location_id").dropna().distinct().count()
    assert len(rows) == 168 * zones == len({(r["zone"], r["hour_start"]) for r in rows})
    week = trips.where((F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < start + F.expr("interval 7 days")))
    known = {r["zone"] for r in rows}
    assert sum(r["trips"] for r in rows) == week.where(F.col("pickup_location_id").isin(list(known))).count()
    hour = F.date_trunc("hour", F.col("pickup_datetime") + F.expr("interval 7 days")).cast("timestamp_ntz")
    before = {(r["zone"], r["h"]): r["count"] for r in trips.groupBy(F.col("pickup_location_id").alias("zone"), hour.alias("h")).count().collect()}
    error = sum((r["expected_trips"] - r["trips"]) ** 2 for r in rows)
    assert error <= 0.7 * sum((before.get((r["zone"], r["hour_start"]), 0) - r["trips"]) ** 2 for r in rows)

    past = taxi_traffic.forecast_demand(trips.where(F.col("pickup_datetime") < start)).collect()
    expected = {(r["zone"], r["hour_start"]): r["expected_trips"] for r in rows}
    assert {(r["zone"], r["hour_start"]): r["expected_trips"] for r in past} == expected
    assert all(r["trips"] == 0 for r in past)


def test_balance_where_one_zone_has_most_trips(spark):
    times = "timestamp_ntz'2024-01-01 00:10:00' + make_dt_interval(0, 0, {}, 0)"
    trips = spark.range(3000).selectExpr(
        "if(id % 10 = 0, 'b', 'a') AS pickup_location_id", "if(id % 10 = 0, 'a', 'a') AS dropoff_location_id",
        f"{times.format('id')} AS pickup_datetime", f"if(id % 7 = 0, null, {times.format('id + 5')}) AS dropoff_datetime",
    )
    rows = taxi_traffic.hourly_balance(trips).collect()
    total = {"a": 0, "b": 0}
    for r in sorted(rows, key=lambda r: (r["zone"], r["hour_start"])):
        assert r["balance"] == r["dropoffs"] - r["pickups"]
        total[r["zone"]] += r["balance"]
        assert r["running_balance"] == total[r["zone"]]
    assert sum(r["pickups"] for r in rows) == 3000 and total == {"a": 3000 - 429 - 2700, "b": -300}


def test_revenue_without_trips_is_one_row(trips):
    rows = taxi.revenue_report(trips.limit(0)).collect()
    assert [(r["level"], r["trips"]) for r in rows] == [("all", 0)]

"""Empty inputs and the row-count boundary of the staged star load."""

import os

import pytest

from starloom.operators import gates, keys, reports
from starloom.operators.analytics import exact_quantiles
from starloom.plans import taxi


def test_reports_on_empty_input(spark):
    empty = spark.createDataFrame([], "row_id bigint, tpep_pickup_datetime string, fare_amount string, trip_distance string")
    assert [tuple(r) for r in taxi.cleaning_funnel(empty).collect()] == [
        (1, "nulls", 0, 0, 0), (2, "fare", 0, 0, 0), (3, "distance", 0, 0, 0)]
    assert tuple(taxi.cleaning_summary(empty).first()) == (0, 0, 0, 0.0)
    assert tuple(reports.describe(spark.createDataFrame([], "m double"), "m", "minutes").first()) == (None,) * 4


def test_keys_and_quantiles_on_empty_input(spark):
    empty = spark.createDataFrame([], "row_id bigint, k string, v double")
    assert keys.number_rows(empty, "row_id", "n").count() == 0
    assert keys.dimension_first_seen(empty, ["k"], "id", "row_id").count() == 0
    assert exact_quantiles(empty, "v", ["k"], {"q1": 0.25}).count() == 0


def test_star_gate_boundary(spark, data_root, scratch):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "taxi_trips.parquet")).orderBy("row_id")
    with pytest.raises(gates.GateFailed):
        taxi.run_star(raw.limit(99), os.path.join(scratch, "short"))
    assert not os.path.exists(os.path.join(scratch, "short"))  # nothing written
    star = taxi.run_star(raw.limit(100), os.path.join(scratch, "exact"))
    assert star.row_counts["fact_trips"] == star.fact_trips.count() <= 100

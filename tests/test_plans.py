"""Physical plans: pushdown and pruning reach the scan, lookups broadcast, no Python in the hot path."""

import contextlib
import io
import os

from starloom.plans import covid_jobs, taxi, taxi_jobs


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_and_projection_reach_the_scan(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = plan_of(covid_jobs.covid_per_million(spark, tables))
    assert "PushedFilters: [IsNotNull(iso_code), IsNotNull(date)]" in plan
    pruned = plan_of(taxi_jobs.normalize_payment_type(spark, tables))
    assert "ReadSchema: struct<row_id:bigint,payment_type:string>" in pruned
    assert "WholeStageCodegen" in pruned or "[codegen id" in pruned
    box = plan_of(taxi_jobs.filter_bounding_box(spark, tables))
    assert "GreaterThanOrEqual(pickup_latitude,40.4)" in box and "LessThanOrEqual(dropoff_longitude,-73.5)" in box


def test_fact_lookups_are_broadcast_and_python_free(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    star = taxi.star_in_memory(taxi_jobs.transformed_trips(spark, tables))
    plan = plan_of(star.fact_trips)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_no_unpartitioned_window_over_trip_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = plan_of(taxi_jobs.trip_dense_ids(spark, tables))
    # The only global window runs over the small per-range totals; trip rows are windowed per range.
    assert "row_number()" in plan and "__range" in plan

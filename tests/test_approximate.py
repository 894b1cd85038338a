"""Sketch-based queries checked against exact answers within their stated tolerances."""

import os

import pytest

from starloom.plans import covid_jobs, taxi, taxi_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_median_rank_error(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = taxi_jobs.duration_stats_approx(spark, tables).first()
    exact = taxi_jobs.duration_stats(spark, tables).first()
    assert (got.min_minutes, got.max_minutes) == (exact.min_minutes, exact.max_minutes)
    assert got.mean_minutes == pytest.approx(exact.mean_minutes)
    durations = [r[0] for r in taxi_jobs.transformed_trips(spark, tables).select("trip_duration_minutes").collect()]
    n, v = len(durations), got.median_minutes
    assert v in set(durations)
    assert sum(d < v for d in durations) <= n / 2 + 0.01 * n
    assert sum(d > v for d in durations) <= n / 2 + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_countries(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = covid_jobs.covid_distinct_countries_approx(spark, tables).first()
    exact = covid_jobs.covid_ingest(spark, tables).first()
    assert abs(got.countries_approx - exact.countries) <= 0.05 * exact.countries
    assert (got.first_date, got.last_date, got.rows) == (exact.first_date, exact.last_date, exact.rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_fare_quartiles_rank_error(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = {r.payment_type: r for r in taxi_jobs.trip_fare_quartiles_approx(spark, tables).collect()}
    star = taxi.star_in_memory(taxi_jobs.transformed_trips(spark, tables))
    rows = star.joined().select("payment_type", "fare_per_mile").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.payment_type, []).append(r.fare_per_mile)
    assert set(got) == set(groups)
    for code, values in groups.items():
        values.sort()
        n = len(values)
        assert got[code].trips == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = got[code][name]
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, (code, name)
            assert min(abs(i - p * n) for i in range(ranks[0], ranks[-1] + 2)) <= 0.01 * n + 1

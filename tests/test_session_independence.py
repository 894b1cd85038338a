"""Time-dependent jobs give the same rows whatever the session time zone and ANSI setting."""

import os

import pytest

from starloom.plans import covid_jobs, covid_sql, taxi_jobs, taxi_sql
from tests.compare import differences

CASES = [
    (taxi_jobs.coerce_timestamps, taxi_sql.PARSED_TIMESTAMPS),
    (taxi_jobs.trip_duration_minutes, taxi_sql.REPAIRED_DURATIONS),
    (taxi_jobs.time_features, taxi_sql.PICKUP_TIME_PARTS),
    (taxi_jobs.taxi_late_arrivals, taxi_sql.LATE_ARRIVALS),
    (covid_jobs.covid_dim_date, covid_sql.DIM_DATE),
    (covid_jobs.covid_weekly_totals, covid_sql.WEEKLY_TOTALS),
]


@pytest.fixture()
def elsewhere(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_rows_in_another_session(elsewhere, data_root, job, sql):
    tables = os.path.join(data_root, "sf0.01")
    problems = differences(job(elsewhere, tables), tables, sql)
    assert not problems, "\n".join(problems)

"""Every job with reference SQL returns exactly the SQL's rows (DuckDB over the same tables)."""

import os

import pytest

from starloom.plans import covid_jobs, covid_sql, happiness_jobs, happiness_sql, taxi_jobs, taxi_sql, taxi_traffic
from starloom.streaming import jobs as stream_jobs
from tests.compare import differences

SQL = {**taxi_sql.BY_QUERY, **covid_sql.BY_QUERY, **happiness_sql.BY_QUERY}
MODULES = (taxi_jobs, taxi_traffic, covid_jobs, happiness_jobs, stream_jobs)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


CASES = sorted(name for name in SQL if job(name) is not None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    problems = differences(job(name)(spark, tables), tables, SQL[name])
    assert not problems, "\n".join(problems)

"""Jobs on deliveries that must be refused, and tables stored as folders of part files."""

import os

import pytest
from pyspark.sql import functions as F

from starloom.operators import analytics
from starloom.operators.gates import GateFailed
from starloom.plans import covid_jobs, happiness_jobs, taxi, taxi_jobs
from starloom.streaming import jobs as stream_jobs


@pytest.fixture()
def tables(spark, data_root, scratch):
    """The small tables, each a folder of several part files."""
    for name in ("taxi_trips", "covid_daily", "covid_update", "happiness_2019", "happiness_2020"):
        df = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        df.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def replace(spark, tables, name, df):
    rows = df.collect()
    spark.createDataFrame(rows, df.schema).write.mode("overwrite").parquet(f"{tables}/{name}.parquet")


def test_every_gate_job_fails_on_bad_input(spark, tables):
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    replace(spark, tables, "covid_daily", read("covid_daily").drop("date", "location"))
    with pytest.raises(GateFailed) as err:
        covid_jobs.gate_required_columns(spark, tables)
    assert {f.split(":")[0] for f in err.value.failed} == {"date", "location"}
    replace(spark, tables, "happiness_2020", read("happiness_2020").drop("ladder_score").limit(99))
    with pytest.raises(GateFailed, match="2020 score"):
        happiness_jobs.gate_any_of_columns(spark, tables)
    with pytest.raises(GateFailed, match="happiness 2020 rows"):
        taxi_jobs.gate_min_rows(spark, tables)
    replace(spark, tables, "taxi_trips", read("taxi_trips").withColumn("fare_amount", F.lit("abc")).limit(150))
    with pytest.raises(GateFailed, match="non-empty"):
        taxi_jobs.gate_non_empty(spark, tables)


def test_refused_transform_keeps_the_earlier_output(spark, tables):
    trips, out = spark.read.parquet(f"{tables}/taxi_trips.parquet"), f"{tables}/out"
    rows = taxi.transform_and_write(taxi.clean(trips), out)[0].count()
    dirty = trips.withColumn("fare_amount", F.lit("abc"))
    with pytest.raises(GateFailed):
        taxi.transform_and_write(taxi.clean(dirty), out)
    assert spark.read.parquet(out).count() == rows > 0


def test_streams_read_every_part_file_and_no_neighbour(spark, tables):
    spark.read.parquet(f"{tables}/taxi_trips.parquet").write.parquet(f"{tables}/taxi_trips_old.parquet")
    batch = {tuple(r) for r in taxi_jobs.cleaning_funnel(spark, tables).collect()}
    assert {tuple(r) for r in stream_jobs.taxi_stream_clean_funnel(spark, tables).collect()} == batch
    upserted = covid_jobs.covid_revision_upsert(spark, tables)
    streamed = stream_jobs.covid_update_stream_merge(spark, tables)
    assert streamed.filter("revised_at is not null").count() > 0
    assert streamed.exceptAll(upserted).count() == upserted.exceptAll(streamed).count() == 0


def test_spread_ranks_and_quantiles_keep_null_groups(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), (None, 3.0), ("a", 2.0), ("a", 5.0)], "g string, v double")
    ranks = {(r.g, r.v): r["rank"] for r in analytics.rank_desc(df, "v", ["g"], distributed=True).collect()}
    assert ranks == {(None, 3.0): 1, (None, 1.0): 3, ("a", 5.0): 1, ("a", 2.0): 2}
    medians = {r.g: r.m for r in analytics.exact_quantiles(df, "v", ["g"], {"m": 0.5}).collect()}
    assert medians == {None: 3.0, "a": 3.5}

"""The refreshed COVID star against a full load, whatever the deliveries' order and split."""

import os

import pytest
from pyspark.sql import functions as F

from starloom.plans import covid_sql
from starloom.plans.covid_refresh import Star
from tests.compare import differences


@pytest.fixture()
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_any_split_and_order_gives_the_full_load(spark, tables, scratch):
    star = Star(spark, f"{scratch}/star")
    star.load(spark.read.parquet(f"{tables}/covid_daily.parquet"))
    updates = spark.read.parquet(f"{tables}/covid_update.parquet").withColumn("part", F.pmod(F.xxhash64("iso_code", "revised_at"), F.lit(3)))
    changed = 0
    for part in (2, 0, 1):
        changed += star.refresh(updates.where(F.col("part") == part).drop("part"))
    assert changed > 0
    problems = differences(star.fact(), tables, covid_sql.REFRESHED_STAR)
    assert not problems, "\n".join(problems)
    version = star.version
    assert star.refresh(updates.drop("part")) == 0 and star.version == version  # nothing new: nothing written
    again = Star(spark, f"{scratch}/star")
    assert again.version == version and again.parts == star.parts


# A made-up country-day table: two countries, the cases of each day being its number.
DAYS = [
    (code, "Asia", code.title(), f"2023-{month:02d}-{day:02d}", 10.0 * day, float(day), 1.0, 0.0, 1000.0)
    for code in ("BBB", "DDD") for month in (1, 2, 3, 4) for day in range(1, 29)
]
COLUMNS = "iso_code string, continent string, location string, date string, total_cases double, new_cases double, " \
    "total_deaths double, new_deaths double, population double"


def made_up(spark, rows, stamp=None):
    df = spark.createDataFrame(rows, COLUMNS).withColumn("date", F.col("date").cast("date"))
    return df if stamp is None else df.withColumn("revised_at", F.lit(stamp).cast("timestamp_ntz"))


def test_only_months_in_reach_are_rewritten(spark, scratch):
    star = Star(spark, f"{scratch}/star")
    star.load(made_up(spark, DAYS))
    before = dict(star.parts)
    revised = [("BBB", None, "New name", "2023-02-27", None, 500.0, None, None, 0.0)]
    assert star.refresh(made_up(spark, revised, "2023-05-01 00:00:00")) == 1
    rewritten = {key for key, part in star.parts.items() if before[key] != part and key[1] != "all"}
    assert rewritten == {("country_days", "2023-02"), ("fact_covid", "2023-02"), ("fact_covid", "2023-03")}
    means = {str(r["date"]): r["new_cases_7d_avg"] for r in star.fact().where("iso_code = 'BBB'").collect()}
    assert means["2023-02-27"] == (500 + 26 + 25 + 24 + 23 + 22 + 21) / 7
    assert means["2023-03-05"] == (500 + 28 + 1 + 2 + 3 + 4 + 5) / 7 and means["2023-03-06"] == 7

    # An older revision of the same day changes nothing; a new first country moves all country ids.
    assert star.refresh(made_up(spark, revised, "2023-04-01 00:00:00")) == 0
    assert star.refresh(made_up(spark, [("AAA", None, "A", "2023-04-02", 1.0, 1.0, 0.0, 0.0, 10.0)], "2023-05-02 00:00:00")) == 1
    ids = {(r["iso_code"], r["country_id"]) for r in star.fact().select("iso_code", "country_id").distinct().collect()}
    assert ids == {("AAA", 1), ("BBB", 2), ("DDD", 3)}
    assert star.fact().count() == len(DAYS) + 1


def test_a_failed_refresh_leaves_the_star_readable(spark, scratch, monkeypatch):
    star = Star(spark, f"{scratch}/star")
    star.load(made_up(spark, DAYS))
    rows = star.fact().collect()
    change = made_up(spark, [("BBB", None, "B", "2023-01-05", 1.0, 9.0, 0.0, 0.0, 10.0)], "2023-05-02 00:00:00")

    def broken(parts):
        raise OSError("no space left")

    monkeypatch.setattr(star, "_commit", broken)
    with pytest.raises(OSError):
        star.refresh(change)
    assert sorted(star.fact().collect()) == sorted(Star(spark, f"{scratch}/star").fact().collect()) == sorted(rows)
    monkeypatch.undo()
    assert star.refresh(change) == 1

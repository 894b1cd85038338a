"""COVID-19 jobs over a folder holding ``covid_daily`` (and ``covid_update``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import gates
from starloom.plans import covid, covid_refresh
from starloom.session import new_run_dir
from starloom.sources.csv import read_csv
from starloom.sources.tables import read_table, write_and_reload, write_parquet

log = logging.getLogger("starloom")


def daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily COVID-19 table."""
    return read_table(spark, tables_dir, "covid_daily")


def covid_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the required columns from the schema, then profile the table."""
    df = covid.check_columns(daily(spark, tables_dir))
    profile = covid.profile(df)
    row = profile.collect()  # one row: logged, then returned without a second scan
    log.info("covid profile: %s", row[0].asDict())
    return spark.createDataFrame(row, profile.schema)


def gate_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each required COVID-19 column by exact name, from the schema; fail naming every missing one."""
    df = daily(spark, tables_dir)
    return gates.enforce(gates.required_columns(spark, df, covid.REQUIRED_COLUMNS))


def covid_distinct_countries_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The COVID-19 profile with a sketch-based count of distinct countries."""
    return covid.profile_approx(daily(spark, tables_dir))


def covid_per_million(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and cumulative cases and deaths per million inhabitants per country-day."""
    days = covid.with_rates(covid.country_days(daily(spark, tables_dir)))
    return days.select(*covid.KEYS, *covid.PER_MILLION.values())


def covid_fatality_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case fatality rate per country-day, as a percentage of cumulative cases."""
    days = covid.with_rates(covid.country_days(daily(spark, tables_dir)))
    return days.select(*covid.KEYS, "case_fatality_rate")


def covid_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-calendar-day means of new cases and deaths per country-day."""
    days = covid.with_rolling(covid.country_days(daily(spark, tables_dir)))
    return days.select(*covid.KEYS, *covid.ROLLING.values())


def covid_dim_country(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the country dimension, numbered in code order."""
    out = out_dir or new_run_dir(spark, "covid_dim_country")
    write_parquet(covid.dim_country(daily(spark, tables_dir)), f"{out}/dim_country")
    return spark.read.parquet(f"{out}/dim_country")


def covid_dim_date(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the date dimension with calendar parts, numbered in date order."""
    out = out_dir or new_run_dir(spark, "covid_dim_date")
    write_parquet(covid.dim_date(daily(spark, tables_dir)), f"{out}/dim_date")
    return spark.read.parquet(f"{out}/dim_date")


def write_star(df: DataFrame, out: str) -> DataFrame:
    """Write dim_country, dim_date, then the country-day fact of a daily table; return the fact."""
    spark = df.sparkSession
    country_rows = write_parquet(covid.dim_country(df), f"{out}/dim_country")
    date_rows = write_parquet(covid.dim_date(df), f"{out}/dim_date")
    countries = spark.read.parquet(f"{out}/dim_country")
    dates = spark.read.parquet(f"{out}/dim_date")
    fact_rows = write_parquet(covid.fact(df, countries, dates, country_rows, date_rows), f"{out}/fact_covid")
    log.info("covid star rows: dim_country %s, dim_date %s, fact %s", country_rows, date_rows, fact_rows)
    return spark.read.parquet(f"{out}/fact_covid")


def covid_star_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the required columns, then write dim_country, dim_date and the country-day fact; return the fact."""
    return write_star(covid.check_columns(daily(spark, tables_dir)), out_dir or new_run_dir(spark, "covid_star"))


def covid_star_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the star once, merge the later delivery into it and return the fact with each row's revision stamp."""
    star = covid_refresh.Star(spark, out_dir or new_run_dir(spark, "covid_star"))
    if not star.version:
        star.load(covid.check_columns(daily(spark, tables_dir)))
    star.refresh(read_table(spark, tables_dir, "covid_update"))
    return star.fact()


def covid_revision_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the stored table with the newest revision of each country-day merged in."""
    out = f"{out_dir or new_run_dir(spark, 'covid_revisions')}/covid_daily"
    write_parquet(covid.merge_revisions(daily(spark, tables_dir), read_table(spark, tables_dir, "covid_update")), out)
    return spark.read.parquet(out)


def covid_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: days, summed counts, last totals and the peak seven-day mean."""
    rolled = covid.with_rolling(covid.country_days(daily(spark, tables_dir)))
    return covid.country_summary(rolled)


def covid_continent_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases and deaths per continent and day, with countries reporting."""
    return covid.continent_daily(covid.country_days(daily(spark, tables_dir)))


def covid_weekly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases and deaths per country and Monday-based week."""
    return covid.weekly_totals(covid.country_days(daily(spark, tables_dir)))


def covid_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How completely each country reported: calendar days missing between its first and last report."""
    return covid.reporting_gaps(covid.country_days(daily(spark, tables_dir)))


# Declared schema of a landed daily COVID export.
LANDED_DAILY_SCHEMA = (
    "iso_code string, continent string, location string, date date, total_cases double, "
    "new_cases double, total_deaths double, new_deaths double, population double"
)


def read_landed_keys(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read only iso_code and date from landed COVID CSV; the parser skips other columns."""
    return read_csv(spark, csv_path, schema=LANDED_DAILY_SCHEMA, columns=["iso_code", "date"], multiline=True)


def star_from_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Check the header of a landed CSV folder, profile its rows, write the star and return the fact.

    Columns are matched by header name. An empty field is null; other text is
    kept as it is. Text that is no number or date is null.
    """
    text = covid.check_columns(read_csv(spark, csv_path, multiline=True))
    declared = spark.createDataFrame([], LANDED_DAILY_SCHEMA).schema
    typed = [
        F.col(f.name).try_cast(f.dataType) if f.name in text.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in declared
    ]
    out = out_dir or new_run_dir(spark, "covid_csv_star")
    df, _ = write_and_reload(text.select(*[c.alias(f.name) for c, f in zip(typed, declared)]), f"{out}/landed")
    log.info("covid profile: %s", covid.profile(df).first().asDict())
    return write_star(df, out)

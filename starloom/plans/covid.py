"""Daily COVID-19 counts per country: profile, enrich, merge revisions, star schema.

The grain is the country-day. Deliveries repeat rows identically, so every
stage starts from ``country_days``: null keys dropped and one row per
(iso_code, date). Rates are built-in expressions; the seven-day means use a
RANGE window over the day number so gaps in reporting are skipped, not
counted; dimensions are numbered by the distributed ``number_*`` operators.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import scaled_ratio, week_start, weekday_monday0
from starloom.operators import gates
from starloom.operators.analytics import rolling_mean
from starloom.operators.keys import latest_per_key, lookup, number_rows, number_sorted

log = logging.getLogger("starloom")

KEYS = ("iso_code", "date")
REQUIRED_COLUMNS = (
    "iso_code",
    "location",
    "date",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "population",
)
COUNTS = ("total_cases", "new_cases", "total_deaths", "new_deaths")
PER_MILLION = {c: f"{c}_per_million" for c in COUNTS}
ROLLING = {"new_cases": "new_cases_7d_avg", "new_deaths": "new_deaths_7d_avg"}
ROLLING_DAYS = 7
STAMP = "revised_at"

# Declared schema of a revision delivery: the daily columns plus the revision stamp.
UPDATE_SCHEMA = (
    "iso_code string, continent string, location string, date date, total_cases double, new_cases double, "
    "total_deaths double, new_deaths double, population double, revised_at timestamp_ntz"
)


def check_columns(df: DataFrame) -> DataFrame:
    """Fail, naming every absent required column, before any row is read; return ``df``."""
    gates.enforce(gates.required_columns(df.sparkSession, df, REQUIRED_COLUMNS))
    return df


def profile(df: DataFrame) -> DataFrame:
    """Exact distinct countries, first and last date, and all rows."""
    return df.agg(
        F.count_distinct("iso_code").cast("bigint").alias("countries"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def profile_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``profile`` with the distinct count from a HyperLogLog++ sketch."""
    return df.agg(
        F.approx_count_distinct("iso_code", rsd).cast("bigint").alias("countries_approx"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def country_days(df: DataFrame) -> DataFrame:
    """Rows with both keys, one per (iso_code, date); repeats of a country-day are copies."""
    return df.filter(F.col("iso_code").isNotNull() & F.col("date").isNotNull()).dropDuplicates(list(KEYS))


def with_rates(days: DataFrame) -> DataFrame:
    """Per-million counts and the case fatality rate (percent of cumulative cases)."""
    cols = {out: scaled_ratio(src, "population", 1e6) for src, out in PER_MILLION.items()}
    cols["case_fatality_rate"] = scaled_ratio("total_deaths", "total_cases", 100.0)
    return days.withColumns(cols)


def with_rolling(days: DataFrame) -> DataFrame:
    return rolling_mean(days, ROLLING, ["iso_code"], "date", ROLLING_DAYS)


def dim_country(df: DataFrame) -> DataFrame:
    """One member per iso_code, numbered in binary text order; attributes from its latest date."""
    latest = F.max(F.struct("date", "location", "continent", "population"))
    members = (
        df.filter(F.col("iso_code").isNotNull())
        .groupBy("iso_code")
        .agg(latest.alias("__m"))
        .select("iso_code", "__m.location", "__m.continent", "__m.population")
    )
    return number_sorted(members, ["iso_code"], "country_id").select(
        "country_id", "iso_code", "location", "continent", "population"
    )


def dim_date(df: DataFrame) -> DataFrame:
    """One member per reporting day, numbered in date order, with calendar parts."""
    days = df.select("date").filter(F.col("date").isNotNull()).distinct().withColumn("__day", F.unix_date("date"))
    return number_rows(days, "__day", "date_id").select(
        "date_id",
        "date",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        weekday_monday0("date").cast("int").alias("day_of_week"),
    )


def fact(df: DataFrame, countries: DataFrame, dates: DataFrame, country_rows=None, date_rows=None) -> DataFrame:
    """The country-day fact with its dimension ids, rates and seven-day means."""
    days = with_rolling(with_rates(country_days(df)))
    keyed = lookup(days, countries.select("country_id", "iso_code"), ["iso_code"], size_bound=country_rows)
    keyed = lookup(keyed, dates.select("date_id", "date"), ["date"], size_bound=date_rows)
    return keyed.select(
        F.col("country_id").cast("bigint"),
        F.col("date_id").cast("bigint"),
        "iso_code",
        "date",
        *COUNTS,
        *PER_MILLION.values(),
        *ROLLING.values(),
        "case_fatality_rate",
    )


def merge_revisions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: per (iso_code, date) the newest revision wins; untouched keys keep their row.

    A stored row keeps the stamp of the revision it came from, so a late
    delivery of an older revision changes nothing. Rows that were never revised
    have a null stamp, which ranks below any revision.
    """
    cols = updates.columns
    base = stored
    if STAMP not in stored.columns:
        base = stored.withColumn(STAMP, F.lit(None).cast(updates.schema[STAMP].dataType))
    base = base.select(*cols)
    return latest_per_key(base.unionByName(updates), list(KEYS), STAMP)


def country_summary(rolled: DataFrame) -> DataFrame:
    """Per country: days, summed counts, last cumulative cases and the peak seven-day mean."""
    tc, avg = F.col("total_cases"), F.col("new_cases_7d_avg")
    last_total = F.max(F.when(tc.isNotNull(), F.struct(F.col("date").alias("d"), tc.alias("v"))))
    # Highest mean first, then the earliest date (largest negated day number).
    peak = F.max(F.when(avg.isNotNull(), F.struct(avg.alias("v"), (-F.unix_date("date")).alias("d"))))
    return rolled.groupBy("iso_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.sum("new_cases").alias("cases"),
        F.sum("new_deaths").alias("deaths"),
        last_total["v"].alias("last_total_cases"),
        peak["v"].alias("peak_7d_cases"),
        F.date_from_unix_date(-peak["d"]).alias("peak_date"),
    )


def continent_daily(days: DataFrame) -> DataFrame:
    """Per (continent, date): summed new counts and countries reporting new cases."""
    return days.groupBy("continent", "date").agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        # One row per country-day, so counting rows counts countries.
        F.count_if(F.col("new_cases").isNotNull()).cast("bigint").alias("countries"),
    )


def weekly_totals(days: DataFrame) -> DataFrame:
    """Per country and Monday-based week: summed new counts and days reported."""
    return (
        days.withColumn("week_start", week_start("date"))
        .groupBy("iso_code", "week_start")
        .agg(
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
            F.count(F.lit(1)).cast("bigint").alias("days"),
        )
    )


def reporting_gaps(days: DataFrame) -> DataFrame:
    """Per country: first and last reporting day, days reported, and calendar days missing between."""
    first, last = F.min("date"), F.max("date")
    return days.groupBy("iso_code").agg(
        first.alias("first_date"),
        last.alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("days_reported"),
        (F.datediff(last, first) + 1 - F.count(F.lit(1))).cast("bigint").alias("days_missing"),
    )

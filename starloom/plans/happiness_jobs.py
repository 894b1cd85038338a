"""Happiness jobs over a folder holding ``happiness_2019`` and ``happiness_2020``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import gates
from starloom.plans import happiness
from starloom.session import new_run_dir
from starloom.sources.csv import read_csv, read_keyed
from starloom.sources.tables import read_table, table_path, write_parquet

log = logging.getLogger("starloom")

YEARS = (2019, 2020)

# Output columns of the stacked years: the year, then 2019's file columns,
# then those only 2020's file has.
BY_YEAR_COLUMNS = (
    "year",
    "country",
    "score",
    "gdp_per_capita",
    "country_name",
    "regional_indicator",
    "ladder_score",
    "standard_error_of_ladder_score",
    "logged_gdp_per_capita",
    "social_support",
    "healthy_life_expectancy",
    "freedom_to_make_life_choices",
    "generosity",
    "perceptions_of_corruption",
)


def frames(spark: SparkSession, tables_dir: str) -> dict:
    """Each survey year's table, read with its own columns."""
    return {y: read_table(spark, tables_dir, f"happiness_{y}") for y in YEARS}


def harmonized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both years under (country, year, score), after checking their key columns."""
    fs = frames(spark, tables_dir)
    happiness.check_key_columns(spark, fs)
    return happiness.harmonize(fs)


def happiness_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per survey year; fails naming every year under the minimum."""
    return happiness.ingest_counts(frames(spark, tables_dir))


def schema_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's column names in file order."""
    return gates.schemas(spark, frames(spark, tables_dir))


def gate_any_of_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which accepted country and score column each year has; fail naming every year that lacks one."""
    return gates.enforce(gates.any_of_columns(spark, frames(spark, tables_dir), happiness.ALIASES))


def csv_scan_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's table read with its own columns, tagged and stacked by name."""
    paths = {y: table_path(tables_dir, f"happiness_{y}") for y in YEARS}
    return read_keyed(spark, paths, key="year", fmt="parquet").select(*BY_YEAR_COLUMNS)


def happiness_harmonize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both years stacked under country, year and score, one row per country-year."""
    return harmonized(spark, tables_dir)


def happiness_factor_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each explanatory factor goes with the happiness score in each survey year."""
    return happiness.factor_correlation(frames(spark, tables_dir))


def happiness_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-year rank of each country's score, highest first, ties shared."""
    return happiness.ranked(harmonized(spark, tables_dir)).select("country", "year", "score", "rank")


def happiness_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores scaled to 0..1 within each year."""
    return happiness.normalized(harmonized(spark, tables_dir)).select("country", "year", "score_norm")


def happiness_iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores flagged outside the per-year interquartile fences, none dropped."""
    return happiness.outliers(harmonized(spark, tables_dir)).select(
        "country", "year", "score", "q1", "q3", "lower_fence", "upper_fence", "is_outlier"
    )


def happiness_dim_country(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the country dimension, numbered in text order."""
    out = out_dir or new_run_dir(spark, "happiness_dim_country")
    write_parquet(happiness.dim_country(harmonized(spark, tables_dir)), f"{out}/dim_country")
    return spark.read.parquet(f"{out}/dim_country")


def happiness_dim_year(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the year dimension, numbered in year order."""
    out = out_dir or new_run_dir(spark, "happiness_dim_year")
    write_parquet(happiness.dim_year(harmonized(spark, tables_dir)), f"{out}/dim_year")
    return spark.read.parquet(f"{out}/dim_year")


def write_star(h: DataFrame, out: str) -> DataFrame:
    """Write dim_country, dim_year, then fact_happiness of harmonised rows; return the fact."""
    spark = h.sparkSession
    country_rows = write_parquet(happiness.dim_country(h), f"{out}/dim_country")
    year_rows = write_parquet(happiness.dim_year(h), f"{out}/dim_year")
    countries = spark.read.parquet(f"{out}/dim_country")
    years = spark.read.parquet(f"{out}/dim_year")
    fact_rows = write_parquet(happiness.fact(h, countries, years, country_rows, year_rows), f"{out}/fact_happiness")
    log.info("happiness star rows: dim_country %s, dim_year %s, fact %s", country_rows, year_rows, fact_rows)
    return spark.read.parquet(f"{out}/fact_happiness")


def happiness_star_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate key columns, write dim_country, dim_year, then fact_happiness."""
    return write_star(harmonized(spark, tables_dir), out_dir or new_run_dir(spark, "happiness_star"))


def star_from_csv(spark: SparkSession, csv_paths: dict, out_dir: str | None = None) -> DataFrame:
    """Run the star load on each year's landed CSV folder, given as ``{year: path}``.

    Columns are matched by header name. Years with too few records fail, all
    named together. A score that is no finite number is null; names stay text.
    """
    landed = {year: read_csv(spark, path, multiline=True) for year, path in csv_paths.items()}
    happiness.ingest_counts(landed)
    happiness.check_key_columns(spark, landed)
    return write_star(happiness.harmonize(landed), out_dir or new_run_dir(spark, "happiness_csv_star"))


def happiness_score_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and rank changes from 2019 to 2020 for countries ranked in both."""
    return happiness.score_change(happiness.ranked(harmonized(spark, tables_dir)))


def happiness_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries spelled differently in the two survey years, matched by similarity, with their scores."""
    return happiness.name_matches(harmonized(spark, tables_dir))


def happiness_top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten happiest countries of each year, ties at the cutoff kept."""
    ranks = happiness.ranked(harmonized(spark, tables_dir)).select("country", "year", "score", "rank")
    return happiness.top_countries(ranks)


def happiness_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score spread per region in the survey year that records regions (2020)."""
    return happiness.region_summary(read_table(spark, tables_dir, "happiness_2020"))

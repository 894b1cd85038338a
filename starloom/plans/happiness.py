"""World happiness survey: per-year files with drifting headers to a comparable star.

Each year's file is read with its own header and bound by column name. The
harmonised rows (country, year, score) feed per-year ranks, min-max scaled
scores and interquartile outlier flags. Per-year statistics are grouped
aggregates joined back by broadcast: the number of years is known from the
inputs, so that table's size is bounded.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import parse_number, strip_ws
from starloom.functions.text import UNICODE_WHITESPACE
from starloom.operators import gates
from starloom.operators.analytics import min_max_scale, quartile_fences, rank_desc
from starloom.operators.keys import dimension_sorted, lookup, number_rows
from starloom.operators.matching import best_of_both, similar_names

log = logging.getLogger("starloom")

# Common name -> accepted source names, first match wins.
ALIASES = {"country": ("country", "country_name"), "score": ("score", "ladder_score")}
MIN_ROWS = 100
TOP_N = 10
IQR_K = 1.5


def check_key_columns(spark: SparkSession, frames: dict) -> DataFrame:
    """Fail unless each year has a country and a score column under an accepted name."""
    return gates.enforce(gates.any_of_columns(spark, frames, ALIASES))


def ingest_counts(frames: dict, min_rows: int = MIN_ROWS) -> DataFrame:
    """Rows per year; fails naming every year below ``min_rows`` together."""
    spark = next(iter(frames.values())).sparkSession
    for year, df in frames.items():
        log.info("happiness %s columns: %s", year, df.columns)
    counts = None
    for year, df in frames.items():
        c = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(year).cast("int").alias("year"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    checks = counts.select(
        F.concat(F.lit("happiness "), F.col("year").cast("string"), F.lit(" rows")).alias("check"),
        F.col("rows").alias("observed"),
        F.lit(min_rows).cast("bigint").alias("expected"),
        (F.col("rows") >= min_rows).alias("passed"),
    )
    gates.enforce(checks)
    return spark.createDataFrame(counts.collect(), counts.schema)  # one row per year


def harmonize(frames: dict) -> DataFrame:
    """Stack the years under (country, year, score), one row per country and year.

    Names are trimmed (case and inner spaces kept) and rows left without a
    name are dropped; of several rows for a country-year the highest score is
    kept, null lowest. Scores may be text, as landed; text that is no finite number, or NaN, is null.
    """
    parts = None
    for year, df in frames.items():
        name = next(c for c in ALIASES["country"] if c in df.columns)
        score = next(c for c in ALIASES["score"] if c in df.columns)
        text = df.schema[score].dataType.typeName() == "string"
        part = df.select(
            strip_ws(name, UNICODE_WHITESPACE).alias("country"),
            F.lit(year).cast("int").alias("year"),
            (parse_number(score) if text else F.nanvl(F.col(score).cast("double"), F.lit(None))).alias("score"),
        )
        parts = part if parts is None else parts.unionByName(part)
    named = parts.filter(F.col("country").isNotNull() & (F.col("country") != ""))
    return named.groupBy("country", "year").agg(F.max("score").alias("score"))


def scored(harmonized: DataFrame) -> DataFrame:
    return harmonized.filter(F.col("score").isNotNull())


def ranked(harmonized: DataFrame) -> DataFrame:
    return rank_desc(scored(harmonized), "score", ["year"], distributed=True)


def normalized(harmonized: DataFrame) -> DataFrame:
    return min_max_scale(scored(harmonized), "score", ["year"], "score_norm", small_groups=True)


def outliers(harmonized: DataFrame) -> DataFrame:
    return quartile_fences(scored(harmonized), "score", ["year"], IQR_K, small_groups=True)


def dim_country(harmonized: DataFrame) -> DataFrame:
    """One member per country with a score, numbered in binary text order."""
    return dimension_sorted(scored(harmonized), ["country"], "country_id")


def dim_year(harmonized: DataFrame) -> DataFrame:
    years = scored(harmonized).select("year").distinct()
    return number_rows(years, "year", "year_id").select("year_id", "year")


def fact(harmonized: DataFrame, countries: DataFrame, years: DataFrame, country_rows=None, year_rows=None):
    rows = quartile_fences(
        rank_desc(min_max_scale(scored(harmonized), "score", ["year"], "score_norm", small_groups=True), "score", ["year"], distributed=True),
        "score",
        ["year"],
        IQR_K,
        small_groups=True,
    )
    keyed = lookup(rows, countries, ["country"], size_bound=country_rows)
    keyed = lookup(keyed, years, ["year"], size_bound=year_rows)
    return keyed.select(
        F.col("country_id").cast("bigint"),
        F.col("year_id").cast("bigint"),
        "country",
        "year",
        "score",
        "score_norm",
        "rank",
        "is_outlier",
    )


def score_change(ranks: DataFrame, first: int = 2019, second: int = 2020) -> DataFrame:
    """Countries ranked in both years: score and rank in each, and their changes."""
    a = ranks.filter(F.col("year") == first).select(
        "country", F.col("score").alias(f"score_{first}"), F.col("rank").alias(f"rank_{first}")
    )
    b = ranks.filter(F.col("year") == second).select(
        "country", F.col("score").alias(f"score_{second}"), F.col("rank").alias(f"rank_{second}")
    )
    return a.join(b, "country").select(
        "country",
        f"score_{first}",
        f"score_{second}",
        (F.col(f"score_{second}") - F.col(f"score_{first}")).alias("change"),
        f"rank_{first}",
        f"rank_{second}",
        (F.col(f"rank_{first}") - F.col(f"rank_{second}")).cast("int").alias("rank_change"),
    )


def name_matches(harmonized: DataFrame, first: int = 2019, second: int = 2020) -> DataFrame:
    """Countries found in one year only, matched by similar spelling, with both years' scores.

    Each name is matched once at most, and only if no other pair is as similar.
    """
    once = harmonized.groupBy("country").agg(F.count(F.lit(1)).alias("years"), F.first("year").alias("year"), F.first("score").alias("score"))
    left, right = (once.where((F.col("years") == 1) & (F.col("year") == year)) for year in (first, second))
    pairs = best_of_both(similar_names(left, right, "country"))
    scores = [
        side.select(F.col("country").alias(name), F.col("score").alias(f"score_{year}"))
        for side, name, year in ((left, "left_name", first), (right, "right_name", second))
    ]
    return pairs.join(scores[0], "left_name").join(scores[1], "right_name").select(
        F.col("left_name").alias(f"country_{first}"), F.col("right_name").alias(f"country_{second}"), "similarity",
        f"score_{first}", f"score_{second}",
    )


def top_countries(ranks: DataFrame, n: int = TOP_N) -> DataFrame:
    """Rank n and better: every country tied at the cutoff is kept."""
    return ranks.filter(F.col("rank") <= n)


def region_summary(survey: DataFrame, region: str = "regional_indicator", score: str = "ladder_score") -> DataFrame:
    """Per region of one survey year: countries with a score, and their mean, lowest and highest score."""
    name = next(c for c in ALIASES["country"] if c in survey.columns)
    named = survey.withColumn("__country", strip_ws(name, UNICODE_WHITESPACE))
    per_country = named.filter(F.col(score).isNotNull() & (F.col("__country") != "")).groupBy(region, "__country").agg(
        F.max(score).alias("__score")
    )
    return per_country.groupBy(region).agg(
        F.count(F.lit(1)).cast("bigint").alias("countries"),
        F.avg("__score").alias("mean_score"),
        F.min("__score").alias("min_score"),
        F.max("__score").alias("max_score"),
    ).withColumnRenamed(region, "region")


# Explanatory factors: the name reported, and the column names accepted for it.
FACTORS = {
    "gdp": ("gdp_per_capita", "logged_gdp_per_capita"),
    "social_support": ("social_support",),
    "healthy_life_expectancy": ("healthy_life_expectancy",),
    "freedom_to_make_life_choices": ("freedom_to_make_life_choices",),
    "generosity": ("generosity",),
    "perceptions_of_corruption": ("perceptions_of_corruption",),
}


def factor_correlation(frames: dict) -> DataFrame:
    """Pearson correlation of every factor with the score, per year, over distinct survey rows.

    Null when fewer than two rows have both values or either value is constant.
    """
    years = []
    for year, df in frames.items():
        score = next(c for c in ALIASES["score"] if c in df.columns)
        aggregates = []
        for factor, names in FACTORS.items():
            x, y = (F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in (next(c for c in names if c in df.columns), score))
            both = x.isNotNull() & y.isNotNull()
            x, y = F.when(both, x), F.when(both, y)
            varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
            strength = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
            aggregates.append(
                F.struct(F.lit(factor).alias("factor"), F.count(x).alias("countries"), F.when(varies, strength).alias("correlation"))
            )
        # A year is one row of six results, whatever its size.
        one = df.distinct().agg(F.array(*aggregates).alias("found"))
        years.append(one.select(F.lit(year).cast("int").alias("year"), F.inline("found")))
    out = years[0]
    for more in years[1:]:
        out = out.unionByName(more)
    return out

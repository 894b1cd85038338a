"""Reference SQL (DuckDB dialect) stating what the happiness queries return."""

from __future__ import annotations

# Every Unicode white-space character, trimmed from both ends of names.
_WS = " || ".join(
    ["' '"]
    + [
        f"chr({c})"
        for c in (9, 10, 11, 12, 13, 0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                  0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
    ]
)

HARMONIZED_CTE = f"""stacked AS (
  SELECT trim(country, {_WS}) AS country, 2019 AS year, score FROM happiness_2019
  UNION ALL SELECT trim(country_name, {_WS}), 2020, ladder_score FROM happiness_2020),
harmonized AS (
  SELECT country, CAST(year AS INTEGER) AS year, max(score) AS score FROM stacked
  WHERE country IS NOT NULL AND country <> '' GROUP BY country, year),
scored AS (SELECT * FROM harmonized WHERE score IS NOT NULL)"""

RANKED_CTE = f"""{HARMONIZED_CTE},
ranked AS (SELECT country, year, score, CAST(rank() OVER (PARTITION BY year ORDER BY score DESC) AS INTEGER) AS rank
           FROM scored)"""

FENCES_CTE = f"""{HARMONIZED_CTE},
q AS (SELECT year, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.75) AS q3 FROM scored GROUP BY year),
fenced AS (SELECT s.country, s.year, s.score, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence,
             q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence FROM scored s JOIN q USING (year))"""

HARMONIZED = f"WITH {HARMONIZED_CTE} SELECT * FROM harmonized"

RANKS = f"WITH {RANKED_CTE} SELECT * FROM ranked"

NORMALIZED_SCORES = f"""WITH {HARMONIZED_CTE},
mm AS (SELECT year, min(score) AS lo, max(score) AS hi FROM scored GROUP BY year)
SELECT s.country, s.year, CASE WHEN hi <> lo THEN (s.score - lo) / (hi - lo) END AS score_norm
FROM scored s JOIN mm USING (year)"""

IQR_OUTLIERS = f"""WITH {FENCES_CTE}
SELECT *, score < lower_fence OR score > upper_fence AS is_outlier FROM fenced"""

DIM_COUNTRY = f"""WITH {HARMONIZED_CTE}
SELECT CAST(row_number() OVER (ORDER BY country) AS BIGINT) AS country_id, country
FROM (SELECT DISTINCT country FROM scored)"""

DIM_YEAR = f"""WITH {HARMONIZED_CTE}
SELECT CAST(row_number() OVER (ORDER BY year) AS BIGINT) AS year_id, year FROM (SELECT DISTINCT year FROM scored)"""

STAR_FACT = f"""WITH {FENCES_CTE},
mm AS (SELECT year, min(score) AS lo, max(score) AS hi FROM scored GROUP BY year),
ranked AS (SELECT country, year, CAST(rank() OVER (PARTITION BY year ORDER BY score DESC) AS INTEGER) AS rank
           FROM scored),
dim_country AS (SELECT CAST(row_number() OVER (ORDER BY country) AS BIGINT) AS country_id, country
                FROM (SELECT DISTINCT country FROM scored)),
dim_year AS (SELECT CAST(row_number() OVER (ORDER BY year) AS BIGINT) AS year_id, year
             FROM (SELECT DISTINCT year FROM scored))
SELECT c.country_id, y.year_id, f.country, f.year, f.score,
  CASE WHEN mm.hi <> mm.lo THEN (f.score - mm.lo) / (mm.hi - mm.lo) END AS score_norm, r.rank,
  f.score < f.lower_fence OR f.score > f.upper_fence AS is_outlier
FROM fenced f JOIN mm USING (year) JOIN ranked r USING (country, year)
JOIN dim_country c USING (country) JOIN dim_year y USING (year)"""

SCORE_CHANGE = f"""WITH {RANKED_CTE}
SELECT a.country, a.score AS score_2019, b.score AS score_2020, b.score - a.score AS change,
  a.rank AS rank_2019, b.rank AS rank_2020, CAST(a.rank - b.rank AS INTEGER) AS rank_change
FROM ranked a JOIN ranked b ON a.country = b.country AND a.year = 2019 AND b.year = 2020"""

NAME_MATCHES = f"""WITH {HARMONIZED_CTE},
once AS (SELECT country, any_value(year) AS year, any_value(score) AS score FROM harmonized GROUP BY country HAVING count(*) = 1),
pairs AS (
  SELECT a.country AS country_2019, b.country AS country_2020,
    1 - levenshtein(lower(a.country), lower(b.country)) / greatest(length(a.country), length(b.country)) AS similarity,
    a.score AS score_2019, b.score AS score_2020
  FROM once a JOIN once b ON a.year = 2019 AND b.year = 2020),
ranked_pairs AS (
  SELECT *, max(similarity) OVER l AS best_l, max(similarity) OVER r AS best_r FROM pairs
  WINDOW l AS (PARTITION BY country_2019), r AS (PARTITION BY country_2020)),
best AS (SELECT *, count(*) FILTER (WHERE similarity = best_l) OVER (PARTITION BY country_2019) AS ties_l,
           count(*) FILTER (WHERE similarity = best_r) OVER (PARTITION BY country_2020) AS ties_r FROM ranked_pairs)
SELECT country_2019, country_2020, similarity, score_2019, score_2020 FROM best
WHERE similarity >= 0.8 AND similarity = best_l AND similarity = best_r AND ties_l = 1 AND ties_r = 1"""

TOP_COUNTRIES = f"WITH {RANKED_CTE} SELECT * FROM ranked WHERE rank <= 10"

ROWS_PER_YEAR = """SELECT CAST(2019 AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS "rows" FROM happiness_2019
UNION ALL SELECT CAST(2020 AS INTEGER), CAST(count(*) AS BIGINT) FROM happiness_2020"""

COLUMNS_BY_YEAR = """SELECT CAST(right(table_name, 4) AS INTEGER) AS year, CAST(ordinal_position AS INTEGER) AS position,
  column_name AS "column"
FROM information_schema.columns WHERE table_name IN ('happiness_2019', 'happiness_2020')"""

KEY_COLUMNS_BY_YEAR = """WITH cols AS (
  SELECT CAST(right(table_name, 4) AS INTEGER) AS year, column_name FROM information_schema.columns
  WHERE table_name IN ('happiness_2019', 'happiness_2020')),
years AS (SELECT DISTINCT year FROM cols),
req AS (SELECT * FROM (VALUES ('country', 1, 'country'), ('country', 2, 'country_name'),
                              ('score', 1, 'score'), ('score', 2, 'ladder_score')) v(requirement, pref, name)),
found AS (SELECT y.year, r.requirement,
            min_by(r.name, r.pref) FILTER (WHERE c.column_name IS NOT NULL) AS observed
          FROM years y CROSS JOIN req r LEFT JOIN cols c ON c.year = y.year AND c.column_name = r.name
          GROUP BY y.year, r.requirement)
SELECT year, requirement, observed, observed IS NOT NULL AS passed FROM found"""

STACKED_BY_YEAR = """SELECT CAST(2019 AS INTEGER) AS year, country, score, gdp_per_capita,
  CAST(NULL AS VARCHAR) AS country_name, CAST(NULL AS VARCHAR) AS regional_indicator,
  CAST(NULL AS DOUBLE) AS ladder_score, CAST(NULL AS DOUBLE) AS standard_error_of_ladder_score,
  CAST(NULL AS DOUBLE) AS logged_gdp_per_capita, social_support, healthy_life_expectancy,
  freedom_to_make_life_choices, generosity, perceptions_of_corruption
FROM happiness_2019
UNION ALL
SELECT 2020, NULL, NULL, NULL, country_name, regional_indicator, ladder_score, standard_error_of_ladder_score,
  logged_gdp_per_capita, social_support, healthy_life_expectancy, freedom_to_make_life_choices, generosity,
  perceptions_of_corruption
FROM happiness_2020"""

REGION_SUMMARY = f"""WITH per_country AS (
  SELECT regional_indicator, trim(country_name, {_WS}) AS country, max(ladder_score) AS score FROM happiness_2020
  WHERE ladder_score IS NOT NULL AND trim(country_name, {_WS}) <> '' GROUP BY 1, 2)
SELECT regional_indicator AS region, CAST(count(*) AS BIGINT) AS countries, avg(score) AS mean_score,
  min(score) AS min_score, max(score) AS max_score
FROM per_country GROUP BY regional_indicator"""

def _correlation(year: int, factor: str, column: str, score: str) -> str:
    return f"""SELECT CAST({year} AS INTEGER) AS year, '{factor}' AS factor, CAST(count(*) AS BIGINT) AS countries,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT DISTINCT *, {column} AS x, {score} AS y FROM happiness_{year})
WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)"""


_SHARED_FACTORS = (
    "social_support", "healthy_life_expectancy", "freedom_to_make_life_choices", "generosity", "perceptions_of_corruption",
)

FACTOR_CORRELATION = "\nUNION ALL\n".join(
    [_correlation(2019, "gdp", "gdp_per_capita", "score"), _correlation(2020, "gdp", "logged_gdp_per_capita", "ladder_score")]
    + [_correlation(year, f, f, score) for year, score in ((2019, "score"), (2020, "ladder_score")) for f in _SHARED_FACTORS]
)

BY_QUERY: dict[str, str] = {
    "happiness_factor_correlation": FACTOR_CORRELATION,
    "happiness_region_summary": REGION_SUMMARY,
    "happiness_ingest": ROWS_PER_YEAR,
    "schema_by_source": COLUMNS_BY_YEAR,
    "gate_any_of_columns": KEY_COLUMNS_BY_YEAR,
    "csv_scan_by_year": STACKED_BY_YEAR,
    "happiness_harmonize": HARMONIZED,
    "happiness_name_matches": NAME_MATCHES,
    "happiness_rank": RANKS,
    "happiness_normalize": NORMALIZED_SCORES,
    "happiness_iqr_outliers": IQR_OUTLIERS,
    "happiness_dim_country": DIM_COUNTRY,
    "happiness_dim_year": DIM_YEAR,
    "happiness_star_load": STAR_FACT,
    "happiness_score_change": SCORE_CHANGE,
    "happiness_top_countries": TOP_COUNTRIES,
}

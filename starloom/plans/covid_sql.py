"""Reference SQL (DuckDB dialect) stating what the COVID-19 queries return."""

from __future__ import annotations

# Rows with both keys, identical repeats once (a country-day's repeats are copies).
COUNTRY_DAYS_CTE = """days AS (SELECT DISTINCT * FROM covid_daily WHERE iso_code IS NOT NULL AND "date" IS NOT NULL)"""

ROLLED_CTE = f"""{COUNTRY_DAYS_CTE},
rolled AS (
  SELECT *,
    avg(new_cases) OVER w AS new_cases_7d_avg,
    avg(new_deaths) OVER w AS new_deaths_7d_avg
  FROM days
  WINDOW w AS (PARTITION BY iso_code ORDER BY "date" RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))"""


def _per_million(c: str) -> str:
    return f"CASE WHEN population <> 0 THEN {c} * 1000000.0 / population END AS {c}_per_million"


_FATALITY = "CASE WHEN total_cases <> 0 THEN total_deaths * 100.0 / total_cases END AS case_fatality_rate"

COVID_PROFILE = """SELECT CAST(count(DISTINCT iso_code) AS BIGINT) AS countries, min("date") AS first_date,
  max("date") AS last_date, CAST(count(*) AS BIGINT) AS "rows" FROM covid_daily"""

REQUIRED_COLUMNS_CHECK = """SELECT name AS "check", CAST(n AS BIGINT) AS observed, CAST(1 AS BIGINT) AS expected, n = 1 AS passed
FROM (SELECT r.pos, r.name, (SELECT count(*) FROM information_schema.columns c
                             WHERE c.table_name = 'covid_daily' AND c.column_name = r.name) AS n
      FROM (VALUES (1, 'iso_code'), (2, 'location'), (3, 'date'), (4, 'total_cases'), (5, 'new_cases'),
                   (6, 'total_deaths'), (7, 'new_deaths'), (8, 'population')) r(pos, name))
ORDER BY pos"""

PER_MILLION_RATES = f"""WITH {COUNTRY_DAYS_CTE}
SELECT iso_code, "date", {_per_million('total_cases')}, {_per_million('new_cases')},
  {_per_million('total_deaths')}, {_per_million('new_deaths')} FROM days"""

FATALITY_RATES = f"""WITH {COUNTRY_DAYS_CTE} SELECT iso_code, "date", {_FATALITY} FROM days"""

ROLLING_MEANS = f"""WITH {ROLLED_CTE} SELECT iso_code, "date", new_cases_7d_avg, new_deaths_7d_avg FROM rolled"""

DIM_COUNTRY = """SELECT CAST(row_number() OVER (ORDER BY iso_code) AS BIGINT) AS country_id, iso_code,
  arg_max(location, "date") AS location, arg_max(continent, "date") AS continent, arg_max(population, "date") AS population
FROM (SELECT DISTINCT * FROM covid_daily WHERE iso_code IS NOT NULL) GROUP BY iso_code"""

DIM_DATE = """SELECT CAST(row_number() OVER (ORDER BY "date") AS BIGINT) AS date_id, "date",
  CAST(year("date") AS INTEGER) AS year, CAST(month("date") AS INTEGER) AS month,
  CAST(isodow("date") - 1 AS INTEGER) AS day_of_week
FROM (SELECT DISTINCT "date" FROM covid_daily WHERE "date" IS NOT NULL)"""

COVID_FACT = f"""WITH {ROLLED_CTE},
dim_country AS ({DIM_COUNTRY}),
dim_date AS ({DIM_DATE})
SELECT c.country_id, d.date_id, r.iso_code, r."date", r.total_cases, r.new_cases, r.total_deaths, r.new_deaths,
  CASE WHEN r.population <> 0 THEN r.total_cases * 1000000.0 / r.population END AS total_cases_per_million,
  CASE WHEN r.population <> 0 THEN r.new_cases * 1000000.0 / r.population END AS new_cases_per_million,
  CASE WHEN r.population <> 0 THEN r.total_deaths * 1000000.0 / r.population END AS total_deaths_per_million,
  CASE WHEN r.population <> 0 THEN r.new_deaths * 1000000.0 / r.population END AS new_deaths_per_million,
  r.new_cases_7d_avg, r.new_deaths_7d_avg,
  CASE WHEN r.total_cases <> 0 THEN r.total_deaths * 100.0 / r.total_cases END AS case_fatality_rate
FROM rolled r JOIN dim_country c USING (iso_code) JOIN dim_date d USING ("date")"""

REVISION_UPSERT = """SELECT iso_code, continent, location, "date", total_cases, new_cases, total_deaths, new_deaths,
  population, revised_at
FROM (SELECT *, CAST(NULL AS TIMESTAMP) AS revised_at FROM covid_daily
      UNION ALL BY NAME SELECT * FROM covid_update)
QUALIFY row_number() OVER (PARTITION BY iso_code, "date" ORDER BY revised_at DESC NULLS LAST) = 1"""

# The star over the stored table with all revisions merged in.
_FACT_WITH_STAMPS = COVID_FACT.replace("r.total_deaths * 100.0 / r.total_cases END AS case_fatality_rate",
                                       "r.total_deaths * 100.0 / r.total_cases END AS case_fatality_rate, r.revised_at")
REFRESHED_STAR = f"""WITH merged AS ({REVISION_UPSERT})
SELECT * FROM ({_FACT_WITH_STAMPS.replace("covid_daily", "merged")})"""

COUNTRY_SUMMARY = f"""WITH {ROLLED_CTE},
peaks AS (SELECT iso_code, max(new_cases_7d_avg) AS peak FROM rolled GROUP BY iso_code)
SELECT r.iso_code, CAST(count(*) AS BIGINT) AS days, sum(new_cases) AS cases, sum(new_deaths) AS deaths,
  arg_max(total_cases, "date") FILTER (WHERE total_cases IS NOT NULL) AS last_total_cases,
  any_value(p.peak) AS peak_7d_cases,
  min("date") FILTER (WHERE new_cases_7d_avg = p.peak) AS peak_date
FROM rolled r JOIN peaks p USING (iso_code) GROUP BY r.iso_code"""

CONTINENT_DAILY = f"""WITH {COUNTRY_DAYS_CTE}
SELECT continent, "date", sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths,
  CAST(count(DISTINCT iso_code) FILTER (WHERE new_cases IS NOT NULL) AS BIGINT) AS countries
FROM days GROUP BY continent, "date\""""

WEEKLY_TOTALS = f"""WITH {COUNTRY_DAYS_CTE}
SELECT iso_code, CAST("date" - CAST(isodow("date") - 1 AS INTEGER) AS DATE) AS week_start,
  sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths, CAST(count(*) AS BIGINT) AS days
FROM days GROUP BY ALL"""

LANDED_KEYS = """SELECT nullif(iso_code, '') AS iso_code, "date" FROM covid_daily"""

REPORTING_GAPS = f"""WITH {COUNTRY_DAYS_CTE}
SELECT iso_code, min("date") AS first_date, max("date") AS last_date, CAST(count(*) AS BIGINT) AS days_reported,
  CAST(date_diff('day', min("date"), max("date")) + 1 - count(*) AS BIGINT) AS days_missing
FROM days GROUP BY iso_code"""

BY_QUERY: dict[str, str] = {
    "covid_reporting_gaps": REPORTING_GAPS,
    "covid_ingest": COVID_PROFILE,
    "gate_required_columns": REQUIRED_COLUMNS_CHECK,
    "covid_per_million": PER_MILLION_RATES,
    "covid_fatality_rate": FATALITY_RATES,
    "covid_rolling_7d": ROLLING_MEANS,
    "covid_dim_country": DIM_COUNTRY,
    "covid_dim_date": DIM_DATE,
    "covid_star_load": COVID_FACT,
    "covid_revision_upsert": REVISION_UPSERT,
    "covid_update_stream_merge": REVISION_UPSERT,
    "covid_star_refresh": REFRESHED_STAR,
    "covid_country_summary": COUNTRY_SUMMARY,
    "covid_continent_daily": CONTINENT_DAILY,
    "covid_weekly_totals": WEEKLY_TOTALS,
}

"""Reference SQL (DuckDB dialect) stating what the taxi queries return.

Each constant is a complete query over the landed tables, registered as views
under their own names (``taxi_trips``, ``happiness_2019``, ...). Tests run it
in DuckDB and compare the rows with the Spark jobs. Shared steps are built
once below as SQL fragments and common table expressions.
"""

from __future__ import annotations

# White space trimmed from raw text: space, tab, LF, CR, FF, VT.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _trim(x: str) -> str:
    return f"trim({x}, {_WS})"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {_trim(x)} IN ('', 'None', 'NaN', 'nan', 'NULL', 'null', 'NA', 'N/A'))"


def _num(x: str) -> str:
    t = _trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _ts(x: str) -> str:
    t = _trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)') "
        f"THEN try_strptime({t}, '%m/%d/%Y %I:%M:%S %p') END)"
    )


def _code(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN {x} IS NULL OR {t} IN ('', 'nan', 'None') THEN NULL ELSE split_part({t}, '.', 1) END)"


def _minutes(start: str, end: str) -> str:
    return f"(date_diff('microsecond', {start}, {end}) / 60000000.0)"


def _repaired(m: str, negative: str = "zero") -> str:
    filled = f"coalesce({m}, 0.0)"
    if negative == "zero":
        filled = f"greatest({filled}, 0.0)"
    return f"round_even(least({filled}, 240.0), 4)"


_RULE_NULLS = (
    f"NOT {_missing('tpep_pickup_datetime')} AND NOT {_missing('fare_amount')} AND NOT {_missing('trip_distance')}"
)
_RULE_FARE = f"coalesce({_num('fare_amount')} > 0 AND {_num('fare_amount')} < 500, false)"
_RULE_DISTANCE = f"coalesce({_num('trip_distance')} > 0 AND {_num('trip_distance')} < 100, false)"
_KEEP = f"({_RULE_NULLS}) AND {_RULE_FARE} AND {_RULE_DISTANCE}"

_MEASURES = (
    "fare_amount",
    "trip_distance",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)


def _measure(c: str) -> str:
    return f"coalesce({_num(c)}, 0.0) AS {c}"


# Cleaned trips, typed, with the raw duration in minutes.
TYPED_TRIPS_CTE = f"""
clean AS (SELECT * FROM taxi_trips WHERE {_KEEP}),
typed AS (
  SELECT row_id, VendorID AS vendor_id,
    {_ts('tpep_pickup_datetime')} AS pickup_datetime,
    {_ts('tpep_dropoff_datetime')} AS dropoff_datetime,
    passenger_count, {_measure('trip_distance')}, RatecodeID AS rate_code_id, store_and_fwd_flag,
    PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
    {_code('payment_type')} AS payment_type,
    {_measure('fare_amount')}, {_measure('extra')}, {_measure('mta_tax')}, {_measure('tip_amount')},
    {_measure('tolls_amount')}, {_measure('improvement_surcharge')}, {_measure('total_amount')},
    {_measure('congestion_surcharge')},
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
  FROM clean),
typed_m AS (SELECT *, {_minutes('pickup_datetime', 'dropoff_datetime')} AS raw_minutes FROM typed)"""

_TRANSFORMED_COLUMNS = """row_id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    rate_code_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra,
    mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude"""

TRANSFORMED_TRIPS_CTE = f"""{TYPED_TRIPS_CTE},
trips AS (SELECT {_TRANSFORMED_COLUMNS}, {_repaired('raw_minutes')} AS trip_duration_minutes FROM typed_m)"""

TRANSFORMED_TRIPS_DROP_CTE = f"""{TYPED_TRIPS_CTE},
trips AS (SELECT {_TRANSFORMED_COLUMNS}, {_repaired('raw_minutes', 'drop')} AS trip_duration_minutes
          FROM typed_m WHERE raw_minutes IS NULL OR raw_minutes >= 0)"""

# The star schema over the transformed trips.
STAR_CTE = f"""{TRANSFORMED_TRIPS_CTE},
parts AS (SELECT *, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
            CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS day_of_week,
            coalesce(isodow(pickup_datetime) >= 6, false) AS is_weekend FROM trips),
dim_time AS (SELECT CAST(row_number() OVER (ORDER BY first_seen) AS BIGINT) AS time_id, hour, day_of_week, is_weekend
             FROM (SELECT hour, day_of_week, is_weekend, min(row_id) AS first_seen FROM parts GROUP BY ALL)),
dim_payment AS (SELECT CAST(row_number() OVER (ORDER BY first_seen) AS BIGINT) AS payment_id, payment_type
                FROM (SELECT payment_type, min(row_id) AS first_seen FROM parts GROUP BY ALL)),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY p.row_id) AS BIGINT) AS trip_id, t.time_id, d.payment_id,
    p.fare_amount, p.trip_distance, p.trip_duration_minutes,
    CASE WHEN p.trip_duration_minutes <> 0 THEN p.trip_distance / (p.trip_duration_minutes / 60.0)
         WHEN p.trip_distance > 0 THEN CAST('inf' AS DOUBLE)
         WHEN p.trip_distance < 0 THEN CAST('-inf' AS DOUBLE) END AS speed_mph,
    CASE WHEN p.trip_distance > 0 THEN p.fare_amount / p.trip_distance ELSE p.fare_amount END AS fare_per_mile,
    TRY_CAST(trunc({_num('p.passenger_count')}) AS BIGINT) AS passenger_count
  FROM parts p
  JOIN dim_time t ON p.hour IS NOT DISTINCT FROM t.hour AND p.day_of_week IS NOT DISTINCT FROM t.day_of_week
                 AND p.is_weekend = t.is_weekend
  JOIN dim_payment d ON p.payment_type IS NOT DISTINCT FROM d.payment_type),
star AS (
  SELECT f.*, t.hour, t.day_of_week, t.is_weekend, d.payment_type
  FROM fact f JOIN dim_time t USING (time_id) JOIN dim_payment d USING (payment_id))"""

_FACT_SELECT = """trip_id, time_id, payment_id, fare_amount, trip_distance, trip_duration_minutes, speed_mph,
  fare_per_mile, passenger_count"""

RAW_TRIPS = "SELECT * FROM taxi_trips"

FIRST_TRIPS = "SELECT * FROM taxi_trips ORDER BY row_id LIMIT 1000"

CLEAN_TRIPS = f"SELECT * FROM taxi_trips WHERE {_KEEP}"

TRIPS_WITH_REQUIRED_FIELDS = f"SELECT * FROM taxi_trips WHERE {_RULE_NULLS}"

TRIPS_IN_FARE_RANGE = f"SELECT * FROM taxi_trips WHERE {_RULE_FARE}"

TRIPS_IN_DISTANCE_RANGE = f"SELECT * FROM taxi_trips WHERE {_RULE_DISTANCE}"

TRIPS_IN_BOUNDING_BOX = """SELECT * FROM taxi_trips
WHERE pickup_latitude BETWEEN 40.4 AND 41.0 AND dropoff_latitude BETWEEN 40.4 AND 41.0
  AND pickup_longitude BETWEEN -74.3 AND -73.5 AND dropoff_longitude BETWEEN -74.3 AND -73.5"""

TRIPS_CSV_TYPED = """SELECT row_id, nullif(VendorID, '') AS VendorID,
  nullif(tpep_pickup_datetime, '') AS tpep_pickup_datetime, nullif(tpep_dropoff_datetime, '') AS tpep_dropoff_datetime,
  nullif(passenger_count, '') AS passenger_count, nullif(trip_distance, '') AS trip_distance,
  nullif(RatecodeID, '') AS RatecodeID, nullif(store_and_fwd_flag, '') AS store_and_fwd_flag,
  nullif(PULocationID, '') AS PULocationID, nullif(DOLocationID, '') AS DOLocationID,
  nullif(payment_type, '') AS payment_type, nullif(fare_amount, '') AS fare_amount, nullif(extra, '') AS extra,
  nullif(mta_tax, '') AS mta_tax, nullif(tip_amount, '') AS tip_amount, nullif(tolls_amount, '') AS tolls_amount,
  nullif(improvement_surcharge, '') AS improvement_surcharge, nullif(total_amount, '') AS total_amount,
  nullif(congestion_surcharge, '') AS congestion_surcharge,
  pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
FROM taxi_trips"""

RENAME_REPORT = """SELECT source, target,
  EXISTS (SELECT 1 FROM information_schema.columns c
          WHERE c.table_name = 'taxi_trips' AND c.column_name = r.source) AS applied
FROM (VALUES (1, 'VendorID', 'vendor_id'), (2, 'tpep_pickup_datetime', 'pickup_datetime'),
             (3, 'tpep_dropoff_datetime', 'dropoff_datetime'), (4, 'PULocationID', 'pickup_location_id'),
             (5, 'DOLocationID', 'dropoff_location_id'), (6, 'RatecodeID', 'rate_code_id')) r(pos, source, target)
ORDER BY pos"""

PARSED_TIMESTAMPS = f"""SELECT row_id, {_ts('tpep_pickup_datetime')} AS pickup_datetime,
  {_ts('tpep_dropoff_datetime')} AS dropoff_datetime FROM taxi_trips"""

COERCED_MEASURES = f"SELECT row_id, {', '.join(_measure(c) for c in _MEASURES)} FROM taxi_trips"

NORMALIZED_PAYMENT_CODES = f"SELECT row_id, {_code('payment_type')} AS payment_type FROM taxi_trips"

REPAIRED_DURATIONS = f"""SELECT row_id,
  {_repaired(_minutes(_ts('tpep_pickup_datetime'), _ts('tpep_dropoff_datetime')))} AS trip_duration_minutes
FROM taxi_trips"""

PICKUP_TIME_PARTS = f"""SELECT row_id, CAST(hour(p) AS INTEGER) AS hour, CAST(isodow(p) - 1 AS INTEGER) AS day_of_week,
  coalesce(isodow(p) >= 6, false) AS is_weekend
FROM (SELECT row_id, {_ts('tpep_pickup_datetime')} AS p FROM taxi_trips)"""

TRIP_SPEEDS = f"""WITH {TRANSFORMED_TRIPS_CTE}
SELECT row_id,
  CASE WHEN trip_duration_minutes <> 0 THEN trip_distance / (trip_duration_minutes / 60.0)
       WHEN trip_distance > 0 THEN CAST('inf' AS DOUBLE)
       WHEN trip_distance < 0 THEN CAST('-inf' AS DOUBLE) END AS speed_mph
FROM trips"""

FARES_PER_MILE = f"""WITH {TRANSFORMED_TRIPS_CTE}
SELECT row_id, CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance ELSE fare_amount END AS fare_per_mile
FROM trips"""

FIRST_COPIES = """SELECT * FROM taxi_trips
QUALIFY row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
  trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
  pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude ORDER BY row_id) = 1"""

DENSE_TRIP_IDS = f"""WITH {TRANSFORMED_TRIPS_CTE}
SELECT row_id, CAST(row_number() OVER (ORDER BY row_id) AS BIGINT) AS trip_id FROM trips"""

LATE_ARRIVALS = f"""WITH {TRANSFORMED_TRIPS_CTE},
seen AS (SELECT row_id, pickup_datetime,
           max(pickup_datetime) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
         FROM trips)
SELECT row_id, pickup_datetime, max_seen, {_minutes('pickup_datetime', 'max_seen')} AS delay_minutes
FROM seen WHERE pickup_datetime IS NOT NULL AND max_seen - pickup_datetime > INTERVAL 3 HOUR"""

CLEANING_FUNNEL = f"""WITH c AS (
  SELECT count(*) AS c0, count(*) FILTER (WHERE {_RULE_NULLS}) AS c1,
         count(*) FILTER (WHERE ({_RULE_NULLS}) AND {_RULE_FARE}) AS c2,
         count(*) FILTER (WHERE {_KEEP}) AS c3
  FROM taxi_trips)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(rows_before AS BIGINT) AS rows_before,
       CAST(rows_after AS BIGINT) AS rows_after, CAST(rows_before - rows_after AS BIGINT) AS removed
FROM (SELECT 1 AS step_no, 'nulls' AS step, c0 AS rows_before, c1 AS rows_after FROM c
      UNION ALL SELECT 2, 'fare', c1, c2 FROM c
      UNION ALL SELECT 3, 'distance', c2, c3 FROM c)
ORDER BY step_no"""

CLEANING_SUMMARY = f"""SELECT CAST(n AS BIGINT) AS initial_rows, CAST(k AS BIGINT) AS final_rows,
  CAST(n - k AS BIGINT) AS removed_rows,
  CASE WHEN n = 0 THEN 0.0 ELSE (n - k) * 100.0 / n END AS pct_removed
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE {_KEEP}) AS k FROM taxi_trips)"""

COERCION_NULL_COUNTS = f"""WITH clean AS (SELECT * FROM taxi_trips WHERE {_KEEP})
SELECT 'pickup_datetime' AS "column", CAST(count(*) FILTER (WHERE NOT {_missing('tpep_pickup_datetime')}
       AND {_ts('tpep_pickup_datetime')} IS NULL) AS BIGINT) AS new_nulls FROM clean
UNION ALL
SELECT 'dropoff_datetime', CAST(count(*) FILTER (WHERE NOT {_missing('tpep_dropoff_datetime')}
       AND {_ts('tpep_dropoff_datetime')} IS NULL) AS BIGINT) FROM clean
UNION ALL
SELECT 'payment_type', CAST(count(*) FILTER (WHERE {_code('payment_type')} IS NULL) AS BIGINT) FROM clean"""

PAYMENT_CODE_COUNTS = f"""WITH {TRANSFORMED_TRIPS_CTE}
SELECT payment_type, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY payment_type"""

DURATION_STATS = f"""WITH {TRANSFORMED_TRIPS_CTE}
SELECT CAST(min(trip_duration_minutes) AS DOUBLE) AS min_minutes, CAST(max(trip_duration_minutes) AS DOUBLE) AS max_minutes,
  avg(trip_duration_minutes) AS mean_minutes, quantile_cont(trip_duration_minutes, 0.5) AS median_minutes
FROM trips"""


def _report(negative: str) -> str:
    removed = "negative_durations" if negative == "drop" else "0"
    return f"""SELECT '{negative}' AS strategy, CAST(input_rows AS BIGINT) AS input_rows,
  CAST(null_durations AS BIGINT) AS null_durations, CAST(negative_durations AS BIGINT) AS negative_durations,
  CAST(over_cap_durations AS BIGINT) AS over_cap_durations,
  CAST(input_rows - {removed} AS BIGINT) AS rows_after_duration, CAST(input_rows - {removed} AS BIGINT) AS final_rows,
  CAST({removed} AS BIGINT) AS removed_rows,
  ['VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'PULocationID', 'DOLocationID', 'RatecodeID']
    AS renamed_columns,
  CAST(9 AS INTEGER) AS measures_cast,
  CASE WHEN input_rows = 0 THEN 0.0 ELSE round((input_rows - {removed}) * 100.0 / input_rows, 2) END AS retention_pct
FROM counts"""


TRANSFORM_REPORT = f"""WITH {TYPED_TRIPS_CTE},
counts AS (SELECT count(*) AS input_rows, count(*) FILTER (WHERE raw_minutes IS NULL) AS null_durations,
             count(*) FILTER (WHERE raw_minutes < 0) AS negative_durations,
             count(*) FILTER (WHERE raw_minutes > 240) AS over_cap_durations FROM typed_m)
{_report('zero')}
UNION ALL
{_report('drop')}"""

TRANSFORMED_TRIPS = f"WITH {TRANSFORMED_TRIPS_CTE} SELECT * FROM trips"

TRANSFORMED_TRIPS_DROP_NEGATIVE = f"WITH {TRANSFORMED_TRIPS_DROP_CTE} SELECT * FROM trips"

SAMPLE_PREVIEW = f"""WITH {TRANSFORMED_TRIPS_CTE}
SELECT row_id, pickup_datetime, dropoff_datetime, trip_duration_minutes, fare_amount, trip_distance, payment_type
FROM trips ORDER BY row_id LIMIT 3"""

GATE_NON_EMPTY = f"""SELECT 'cleaned trips non-empty' AS "check", CAST(count(*) AS BIGINT) AS observed,
  CAST(1 AS BIGINT) AS expected, count(*) >= 1 AS passed FROM taxi_trips WHERE {_KEEP}"""

GATE_MIN_ROWS = """SELECT "check", CAST(n AS BIGINT) AS observed, CAST(100 AS BIGINT) AS expected, n >= 100 AS passed
FROM (SELECT 'taxi_trips rows' AS "check", count(*) AS n FROM taxi_trips
      UNION ALL SELECT 'happiness 2019 rows', count(*) FROM happiness_2019
      UNION ALL SELECT 'happiness 2020 rows', count(*) FROM happiness_2020)"""

DIM_TIME = f"WITH {STAR_CTE} SELECT * FROM dim_time"

DIM_PAYMENT = f"WITH {STAR_CTE} SELECT * FROM dim_payment"

FACT_TRIPS = f"WITH {STAR_CTE} SELECT {_FACT_SELECT} FROM fact"

FACT_TRIPS_FINITE_SPEEDS = f"""WITH {STAR_CTE}
SELECT trip_id, time_id, payment_id, fare_amount, trip_distance, trip_duration_minutes,
  CASE WHEN isinf(speed_mph) THEN NULL ELSE speed_mph END AS speed_mph, fare_per_mile, passenger_count FROM fact"""

STAR_JOINED = f"WITH {STAR_CTE} SELECT * FROM star"

TABLE_ROW_COUNTS = f"""WITH {STAR_CTE}
SELECT 'dim_time' AS name, CAST(count(*) AS BIGINT) AS "rows" FROM dim_time
UNION ALL SELECT 'dim_payment', CAST(count(*) AS BIGINT) FROM dim_payment
UNION ALL SELECT 'fact_trips', CAST(count(*) AS BIGINT) FROM fact
UNION ALL SELECT 'happiness_2019', CAST(count(*) AS BIGINT) FROM happiness_2019
UNION ALL SELECT 'happiness_2020', CAST(count(*) AS BIGINT) FROM happiness_2020"""

TRIPS_BY_HOUR_PAYMENT = f"""WITH {STAR_CTE}
SELECT hour, payment_type, CAST(count(*) AS BIGINT) AS trips, avg(fare_per_mile) AS avg_fare_per_mile
FROM star GROUP BY hour, payment_type"""

WEEKDAY_PROFILE = f"""WITH {STAR_CTE}
SELECT day_of_week, is_weekend, CAST(count(*) AS BIGINT) AS trips, avg(trip_duration_minutes) AS avg_duration_minutes,
  avg(fare_amount) AS avg_fare, sum(trip_distance) AS total_miles
FROM star GROUP BY day_of_week, is_weekend"""

PICKUP_ZONE_DEMAND = f"""WITH {TRANSFORMED_TRIPS_CTE}
SELECT pickup_location_id, CAST(count(*) AS BIGINT) AS trips,
  count(*) * 100.0 / (SELECT count(*) FROM trips) AS share_pct, avg(fare_amount) AS avg_fare
FROM trips GROUP BY pickup_location_id"""

ROUTE_SUMMARY = f"""WITH {TRANSFORMED_TRIPS_CTE}
SELECT pickup_location_id, dropoff_location_id, CAST(count(*) AS BIGINT) AS trips, avg(trip_distance) AS avg_miles,
  avg(trip_duration_minutes) AS avg_minutes, avg(fare_amount) AS avg_fare
FROM trips GROUP BY pickup_location_id, dropoff_location_id"""

FARE_OUTLIERS = f"""WITH {STAR_CTE},
q AS (SELECT payment_id, quantile_cont(fare_per_mile, 0.25) AS q1, quantile_cont(fare_per_mile, 0.75) AS q3
      FROM fact GROUP BY payment_id)
SELECT f.trip_id, f.payment_id, f.fare_per_mile,
  coalesce(f.fare_per_mile < q.q1 - 1.5 * (q.q3 - q.q1) OR f.fare_per_mile > q.q3 + 1.5 * (q.q3 - q.q1), false)
    AS is_outlier
FROM fact f JOIN q USING (payment_id)"""

PICKUP_ZONE_HEAVY_HITTERS = f"""WITH {TRANSFORMED_TRIPS_CTE}
SELECT pickup_location_id, CAST(count(*) AS BIGINT) AS trips_approx FROM trips
WHERE pickup_location_id IS NOT NULL GROUP BY pickup_location_id
HAVING count(*) >= 0.05 * (SELECT count(*) FROM trips)"""

PAYMENT_MIX_BY_ZONE = f"""WITH {TRANSFORMED_TRIPS_CTE},
pairs AS (SELECT pickup_location_id, payment_type, count(*) AS trips FROM trips GROUP BY ALL)
SELECT pickup_location_id, payment_type, CAST(trips AS BIGINT) AS trips,
  trips * 100.0 / sum(trips) OVER (PARTITION BY pickup_location_id) AS share_pct
FROM pairs"""

HOURLY_TRIPS = f"""WITH {TRANSFORMED_TRIPS_CTE}
SELECT date_trunc('hour', pickup_datetime) AS window_start, CAST(count(*) AS BIGINT) AS trips,
  sum(fare_amount) AS total_fare
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1"""

REJECTED_TRIPS = f"""SELECT * FROM (SELECT *, CASE WHEN NOT ({_RULE_NULLS}) THEN 'nulls' WHEN NOT {_RULE_FARE} THEN 'fare'
  WHEN NOT {_RULE_DISTANCE} THEN 'distance' END AS rule FROM taxi_trips) WHERE rule IS NOT NULL"""

REVENUE_REPORT = f"""WITH {TRANSFORMED_TRIPS_CTE},
t AS (SELECT *, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month FROM trips)
SELECT CASE grouping(month, vendor_id) WHEN 0 THEN 'provider' WHEN 1 THEN 'month' ELSE 'all' END AS level, month, vendor_id,
  CAST(count(*) AS BIGINT) AS trips, sum(fare_amount) AS fares, sum(tip_amount) AS tips, sum(tolls_amount) AS tolls,
  sum(total_amount) AS total
FROM t GROUP BY GROUPING SETS ((month, vendor_id), (month), ())"""

ZONE_HOURLY_BALANCE = f"""WITH {TRANSFORMED_TRIPS_CTE},
ends AS (
  SELECT pickup_location_id AS zone, date_trunc('hour', pickup_datetime) AS hour_start, 1 AS pickup FROM trips
  UNION ALL SELECT dropoff_location_id, date_trunc('hour', dropoff_datetime), 0 FROM trips),
hours AS (
  SELECT zone, hour_start, CAST(sum(pickup) AS BIGINT) AS pickups, CAST(sum(1 - pickup) AS BIGINT) AS dropoffs
  FROM ends WHERE zone IS NOT NULL AND hour_start IS NOT NULL GROUP BY ALL)
SELECT *, dropoffs - pickups AS balance,
  CAST(sum(dropoffs - pickups) OVER (PARTITION BY zone ORDER BY hour_start) AS BIGINT) AS running_balance FROM hours"""

# The number under way changes at pickups and ends; every hour that a trip reaches counts from its start.
TRIPS_UNDER_WAY = f"""WITH {TRANSFORMED_TRIPS_CTE},
timed AS (SELECT pickup_datetime AS b, least(dropoff_datetime, pickup_datetime + INTERVAL 240 MINUTE) AS e
          FROM trips WHERE dropoff_datetime > pickup_datetime),
changes AS (
  SELECT b AS moment, 1 AS change FROM timed UNION ALL SELECT e, -1 FROM timed
  UNION ALL SELECT unnest(generate_series(date_trunc('hour', b), e, INTERVAL 1 HOUR)), 0 FROM timed),
steps AS (SELECT moment, sum(change) AS change FROM changes GROUP BY moment),
counted AS (SELECT date_trunc('hour', moment) AS hour_start, CAST(sum(change) OVER (ORDER BY moment) AS BIGINT) AS peak_trips, moment AS peak_at FROM steps)
SELECT * FROM counted WHERE peak_trips > 0
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_trips DESC, peak_at) = 1"""

REDELIVERED_TRIPS = f"""WITH {TRANSFORMED_TRIPS_CTE}
SELECT a.row_id AS first_row_id, b.row_id AS later_row_id,
  CAST(date_diff('second', a.pickup_datetime, b.pickup_datetime) AS BIGINT) AS seconds_apart,
  b.fare_amount - a.fare_amount AS fare_change
FROM trips a JOIN trips b ON a.row_id < b.row_id AND a.vendor_id = b.vendor_id
  AND a.pickup_location_id = b.pickup_location_id AND a.dropoff_location_id = b.dropoff_location_id
  AND abs(date_diff('microsecond', a.pickup_datetime, b.pickup_datetime)) <= 60000000"""

_TEXT_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
)
_NUMERIC_TEXT = set(_MEASURES) | {"passenger_count"}


def _profile_row(c: str) -> str:
    not_number = (
        f"CAST(count(*) FILTER (WHERE NOT {_missing(c)} AND {_num(c)} IS NULL) AS BIGINT)"
        if c in _NUMERIC_TEXT
        else "CAST(NULL AS BIGINT)"
    )
    return (
        f"SELECT '{c}' AS \"column\", CAST(count(*) AS BIGINT) AS \"rows\", "
        f"CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS missing, {not_number} AS not_number FROM taxi_trips"
    )


COLUMN_PROFILE = "\nUNION ALL\n".join(_profile_row(c) for c in _TEXT_COLUMNS)

BY_QUERY: dict[str, str] = {
    "taxi_rejected_trips": REJECTED_TRIPS,
    "zone_hourly_balance": ZONE_HOURLY_BALANCE,
    "taxi_trips_under_way": TRIPS_UNDER_WAY,
    "taxi_redelivered_trips": REDELIVERED_TRIPS,
    "taxi_revenue_report": REVENUE_REPORT,
    "taxi_column_profile": COLUMN_PROFILE,
    "taxi_ingest": RAW_TRIPS,
    "taxi_clean": CLEAN_TRIPS,
    "taxi_transform": TRANSFORMED_TRIPS,
    "taxi_transform_drop_negative": TRANSFORMED_TRIPS_DROP_NEGATIVE,
    "taxi_star_load": STAR_JOINED,
    "taxi_dim_time": DIM_TIME,
    "taxi_dim_payment": DIM_PAYMENT,
    "taxi_fact_trips": FACT_TRIPS,
    "taxi_star_csv_export": FACT_TRIPS,
    "taxi_star_database_export": FACT_TRIPS_FINITE_SPEEDS,
    "taxi_first_n": FIRST_TRIPS,
    "taxi_late_arrivals": LATE_ARRIVALS,
    "drop_null_critical": TRIPS_WITH_REQUIRED_FIELDS,
    "filter_fare_range": TRIPS_IN_FARE_RANGE,
    "filter_distance_range": TRIPS_IN_DISTANCE_RANGE,
    "filter_bounding_box": TRIPS_IN_BOUNDING_BOX,
    "rename_columns": RENAME_REPORT,
    "coerce_timestamps": PARSED_TIMESTAMPS,
    "coerce_measures": COERCED_MEASURES,
    "normalize_payment_type": NORMALIZED_PAYMENT_CODES,
    "trip_duration_minutes": REPAIRED_DURATIONS,
    "time_features": PICKUP_TIME_PARTS,
    "speed_mph": TRIP_SPEEDS,
    "fare_per_mile": FARES_PER_MILE,
    "trip_dedupe_keep_first": FIRST_COPIES,
    "trip_dense_ids": DENSE_TRIP_IDS,
    "cleaning_funnel": CLEANING_FUNNEL,
    "cleaning_summary": CLEANING_SUMMARY,
    "coercion_null_counts": COERCION_NULL_COUNTS,
    "payment_distribution": PAYMENT_CODE_COUNTS,
    "duration_stats": DURATION_STATS,
    "transform_report": TRANSFORM_REPORT,
    "table_row_counts": TABLE_ROW_COUNTS,
    "sample_preview": SAMPLE_PREVIEW,
    "gate_min_rows": GATE_MIN_ROWS,
    "gate_non_empty": GATE_NON_EMPTY,
    "trips_by_hour_payment": TRIPS_BY_HOUR_PAYMENT,
    "trip_weekday_profile": WEEKDAY_PROFILE,
    "pickup_zone_demand": PICKUP_ZONE_DEMAND,
    "trip_route_summary": ROUTE_SUMMARY,
    "trip_payment_mix_by_zone": PAYMENT_MIX_BY_ZONE,
    "trip_fare_outliers": FARE_OUTLIERS,
    "pickup_zone_heavy_hitters": PICKUP_ZONE_HEAVY_HITTERS,
    "taxi_stream_star_load": STAR_JOINED,
    "taxi_stream_clean_funnel": CLEANING_FUNNEL,
    "taxi_stream_hourly_trips": HOURLY_TRIPS,
}

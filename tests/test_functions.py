"""Column expressions on small made-up values, including the awkward ones."""

import datetime

from pyspark.sql import functions as F

from starloom.functions import (
    is_missing,
    minutes_between,
    normalize_code,
    parse_number,
    parse_timestamp,
    per_unit,
    rate_per_hour,
    round_half_even,
)
from starloom.functions.text import number_between


def column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers_are_plain_finite_decimals(spark):
    values = [" 12.50 ", "2\t", "-2.5", "1e3", "+1", "1.", ".5", "abc", "NaN", "Infinity", "inf", "1.5d",
              "0x1p3", "1e400", "", None, "1 2", "\x017"]
    got = column(spark, values, parse_number)
    assert got == [12.5, 2.0, -2.5, 1000.0, 1.0, 1.0, 0.5, None, None, None, None, None,
                   None, None, None, None, None, None]


def test_open_ranges_drop_both_ends(spark):
    values = ["0", "0.00", "0.01", "499.99", "500", "500.00", "abc", None, "-2.5", "1e400"]
    got = column(spark, values, lambda c: number_between(c, 0.0, 500.0))
    assert got == [False, False, True, True, False, False, False, False, False, False]


def test_missing_tokens(spark):
    values = [None, "", "  ", "None", " NaN ", "nan", "NULL", "null", "NA", "N/A", "0", "abc", "none"]
    got = column(spark, values, is_missing)
    assert got == [True] * 10 + [False] * 3


def test_payment_codes(spark):
    values = ["1", "1.0", " 2 ", "2\t", "01", ".5", "None", "nan", "", None, "NaN", "3.0"]
    got = column(spark, values, normalize_code)
    assert got == ["1", "1", "2", "2", "01", "", None, None, None, None, "NaN", "3"]


def test_timestamps_in_both_layouts(spark):
    values = ["2024-01-06 23:50:00", " 2024-01-07 00:05:00\t", "01/02/2024 12:30:00 AM", "01/02/2024 12:30:00 PM",
              "01/02/2024 01:05:09 PM", "2024-02-30 10:15:00", "not-a-date", "2024-01-01 12:00:60",
              "2024-01-01T12:00:00", "00/01/2024 01:00:00 AM", "01/02/2024 00:30:00 AM", "2024-01-01 24:00:00", None]
    got = column(spark, values, parse_timestamp)
    d = datetime.datetime
    assert got == [d(2024, 1, 6, 23, 50), d(2024, 1, 7, 0, 5), d(2024, 1, 2, 0, 30), d(2024, 1, 2, 12, 30),
                   d(2024, 1, 2, 13, 5, 9), None, None, None, None, None, None, None, None]


def test_durations_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 01:30:00", "2024-03-10 03:30:00"),
                                    ("2024-03-10 02:30:00", "2024-03-10 02:45:00")], "a string, b string")
        got = [r[0] for r in df.select(minutes_between(parse_timestamp("a"), parse_timestamp("b"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [120.0, 15.0]


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    values = [0.00005, 0.00015, 0.00025, 0.00035, 10.33333333, 1.015, 2.5e-5, -0.00005, 239.99995]
    got = column(spark, values, lambda c: round_half_even(c, 4), "double")
    assert got == [float(np.round(v, 4)) for v in values]
    assert column(spark, [0.5, 1.5, 2.5, -0.5], lambda c: round_half_even(c, 0), "double") == [0.0, 2.0, 2.0, -0.0]


def test_speed_and_fare_per_mile_zero_cases(spark):
    df = spark.createDataFrame([(3.0, 15.0), (1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (0.0, 10.0)], "d double, m double")
    speeds = [r[0] for r in df.select(rate_per_hour("d", "m")).collect()]
    assert speeds == [12.0, float("inf"), float("-inf"), None, 0.0]
    fares = spark.createDataFrame([(12.0, 3.0), (5.0, 0.0), (5.0, -1.0)], "f double, d double")
    assert [r[0] for r in fares.select(per_unit("f", "d")).collect()] == [4.0, 5.0, 5.0]

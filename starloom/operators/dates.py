"""Dates like 03/04/2024, which some sources write day first and others month first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import strip_ws
from starloom.functions.time import parse_slashed_timestamp
from starloom.operators.keys import lookup


def date_orders(df: DataFrame, text: str, by) -> DataFrame:
    """Per source (columns ``by``, null a source of its own): whether its dates start with the day.

    The order in which more of the source's values are real dates wins.
    ``day_first`` is null, undecided, when both give equally many.
    """
    t = strip_ws(text)
    counts = df.groupBy(*by).agg(
        F.count(parse_slashed_timestamp(t, True)).alias("day_first_dates"),
        F.count(parse_slashed_timestamp(t, False)).alias("month_first_dates"),
    )
    difference = F.col("day_first_dates") - F.col("month_first_dates")
    return counts.withColumn("day_first", F.when(difference != 0, difference > 0))


def with_slashed_times(df: DataFrame, orders: DataFrame, text: str, by) -> DataFrame:
    """Replace ``text`` by the time it stands for in its source's order and add ``day_first``; null when undecided."""
    joined = lookup(df, orders.select(*by, "day_first"), list(by))
    t = strip_ws(text)
    time = F.when(F.col("day_first"), parse_slashed_timestamp(t, True)).when(~F.col("day_first"), parse_slashed_timestamp(t, False))
    return joined.withColumn(text, time)

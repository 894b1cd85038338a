"""Timestamp parsing and calendar parts on zone-less timestamps.

Parsing builds the value from its parts with ``try_make_timestamp_ntz`` rather
than a session-time-zone parser, so no daylight-saving shift can occur and an
impossible date such as 2024-02-30 becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import as_column
from starloom.functions.text import strip_ws

# 'YYYY-MM-DD HH:MM:SS' on a 24-hour clock.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# 'MM/DD/YYYY hh:mm:ss AM' or '... PM' on a 12-hour clock.
US_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)$"


def parse_trimmed_timestamp(t) -> Column:
    """Parse already-trimmed text in either accepted layout into TIMESTAMP_NTZ.

    Anything else, out-of-range fields and impossible dates included, is null.
    Both layouts have fixed widths, so once the pattern matches, fields are
    cut out by position.
    """
    t = as_column(t)

    def field(pos, length):
        return F.substring(t, pos, length).try_cast("int")

    second_ok = field(18, 2) < 60  # 60 would roll over into the next minute
    iso = F.when(
        t.rlike(ISO_PATTERN) & second_ok,
        F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), field(18, 2)),
    )
    hour12 = field(12, 2)
    hour24 = hour12 % 12 + F.when(F.substring(t, 21, 2) == "PM", 12).otherwise(0)
    us = F.when(
        t.rlike(US_PATTERN) & second_ok & hour12.between(1, 12),
        F.try_make_timestamp_ntz(field(7, 4), field(1, 2), field(4, 2), hour24, field(15, 2), field(18, 2)),
    )
    return F.coalesce(iso, us)


# 'DD/MM/YYYY HH:MM:SS' or 'MM/DD/YYYY HH:MM:SS' on a 24-hour clock.
SLASHED_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_slashed_timestamp(t, day_first: bool) -> Column:
    """Parse trimmed text whose date starts with the day or with the month; null if it is no real time."""
    t = as_column(t)

    def field(pos, length):
        return F.substring(t, pos, length).try_cast("int")

    day, month = (field(1, 2), field(4, 2)) if day_first else (field(4, 2), field(1, 2))
    time = F.try_make_timestamp_ntz(field(7, 4), month, day, field(12, 2), field(15, 2), field(18, 2))
    return F.when(t.rlike(SLASHED_PATTERN) & (field(18, 2) < 60), time)


def parse_timestamp(col) -> Column:
    """Trim and parse text in either accepted layout into TIMESTAMP_NTZ (see above)."""
    return parse_trimmed_timestamp(strip_ws(col))


def with_parsed_timestamps(df: DataFrame, mapping: dict) -> DataFrame:
    """Replace or add columns ``{out: source}`` with parsed timestamps.

    The trimmed text is projected once as its own column and parsed from
    there, so the trim is not repeated in every branch of the parse.
    """
    trimmed = {f"__trimmed_{out}": strip_ws(src) for out, src in mapping.items()}
    df = df.withColumns(trimmed)
    parsed = {out: parse_trimmed_timestamp(f"__trimmed_{out}") for out in mapping}
    return df.withColumns(parsed).drop(*trimmed)


def micros_between(start, end) -> Column:
    """(end - start) in whole microseconds between zone-less timestamps.

    Subtracting TIMESTAMP_NTZ values gives a day-time interval with no time
    zone involved, so no daylight-saving shift can enter.
    """
    interval = as_column(end) - as_column(start)
    return (interval.cast("decimal(24,6)") * F.lit(1_000_000)).cast("bigint")


def minutes_between(start, end) -> Column:
    """(end - start) in fractional minutes, exact to the microsecond."""
    return micros_between(start, end) / F.lit(60_000_000.0)


def hour_of(ts) -> Column:
    return F.hour(as_column(ts))


def weekday_monday0(ts) -> Column:
    """Day of week with Monday 0 ... Sunday 6."""
    return F.weekday(as_column(ts))


def is_weekend(ts) -> Column:
    """Saturday or Sunday; false (never null) when the timestamp is null."""
    return F.coalesce(F.weekday(as_column(ts)) >= 5, F.lit(False))


def week_start(date_col) -> Column:
    """The Monday on or before a date."""
    d = as_column(date_col)
    return F.date_sub(d, F.weekday(d))


def _epoch_ntz() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def ntz_to_instant(ts) -> Column:
    """Read a zone-less timestamp as UTC: the TIMESTAMP with the same wall-clock digits in UTC.

    Event-time operators (watermarks) need TIMESTAMP; this mapping is exact
    and independent of the session time zone.
    """
    return F.timestamp_micros(micros_between(_epoch_ntz(), ts))


def instant_to_ntz(ts) -> Column:
    """Inverse of ``ntz_to_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(as_column(ts)), _epoch_ntz())

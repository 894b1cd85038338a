"""Column expressions: text cleaning, strict number and time parsing, ratios."""

from starloom.functions.columns import as_column, present
from starloom.functions.numeric import (
    finite_or_null,
    per_unit,
    rate_per_hour,
    rate_per_hour_or_null,
    round_half_even,
    scaled_ratio,
)
from starloom.functions.text import (
    MISSING_TOKENS,
    is_missing,
    normalize_code,
    null_if_empty,
    null_if_missing,
    parse_number,
    parse_whole_number,
    strip_ws,
)
from starloom.functions.time import (
    hour_of,
    is_weekend,
    minutes_between,
    parse_timestamp,
    week_start,
    weekday_monday0,
)

__all__ = [
    "MISSING_TOKENS",
    "as_column",
    "finite_or_null",
    "hour_of",
    "is_missing",
    "is_weekend",
    "minutes_between",
    "normalize_code",
    "null_if_empty",
    "null_if_missing",
    "parse_number",
    "parse_timestamp",
    "parse_whole_number",
    "per_unit",
    "present",
    "rate_per_hour",
    "rate_per_hour_or_null",
    "round_half_even",
    "scaled_ratio",
    "strip_ws",
    "week_start",
    "weekday_monday0",
]

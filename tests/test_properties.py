"""Random text against plain-Python statements of the number and time rules."""

import datetime
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions import parse_number, parse_timestamp
from starloom.functions.text import DECIMAL_PATTERN, WHITESPACE

NUMBER_CHARS = "0123456789+-.eEdDfFxXnNaIiy \t\n"
TIME_CHARS = "0123456789-/: APM\t"


def python_number(text):
    if text is None:
        return None
    t = text.strip(WHITESPACE)
    if not re.match(DECIMAL_PATTERN, t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def python_timestamp(text):
    if text is None:
        return None
    t = text.strip(WHITESPACE)
    layouts = (
        (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
        (r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)", "%m/%d/%Y %I:%M:%S %p"),
    )
    for pattern, fmt in layouts:
        if re.fullmatch(pattern, t):
            try:
                return datetime.datetime.strptime(t, fmt)
            except ValueError:
                return None
    return None


SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=NUMBER_CHARS, max_size=8)), min_size=50, max_size=200))
def test_number_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_number(F.col("v"))).collect()]
    assert got == [python_number(t) for t in texts]


def digits(n, lo, hi):
    return st.integers(lo, hi).map(lambda v: str(v).zfill(n))


iso_like = st.builds(
    lambda y, mo, d, h, mi, s: f"{y}-{mo}-{d} {h}:{mi}:{s}",
    digits(4, 1990, 2030), digits(2, 0, 13), digits(2, 0, 32), digits(2, 0, 25), digits(2, 0, 61), digits(2, 0, 61),
)
us_like = st.builds(
    lambda mo, d, y, h, mi, s, ap: f"{mo}/{d}/{y} {h}:{mi}:{s} {ap}",
    digits(2, 0, 13), digits(2, 0, 32), digits(4, 1990, 2030), digits(2, 0, 13), digits(2, 0, 61), digits(2, 0, 61),
    st.sampled_from(["AM", "PM", "am", "XM"]),
)
noise = st.text(alphabet=TIME_CHARS, max_size=22)


@SETTINGS
@given(st.lists(st.one_of(st.none(), iso_like, us_like, noise), min_size=50, max_size=200))
def test_timestamp_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("v"))).collect()]
    assert got == [python_timestamp(t) for t in texts]

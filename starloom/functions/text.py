"""Text cleaning expressions for raw, landed columns.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import as_column

# Characters stripped from both ends of raw text: space, tab, line feed,
# carriage return, form feed and vertical tab (Java's \s class).
WHITESPACE = " \t\n\r\f\x0b"

# Every character Unicode treats as white space, for trimming names: the ASCII
# ones above, the information separators U+001C-U+001F, next line U+0085,
# no-break space U+00A0, ogham space U+1680, the spaces U+2000-U+200A, line
# and paragraph separators U+2028-U+2029, narrow no-break space U+202F,
# medium mathematical space U+205F and ideographic space U+3000.
UNICODE_WHITESPACE = (
    WHITESPACE
    + "\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Spellings that mean "no value" in landed CSV exports, compared after trimming.
MISSING_TOKENS = ("", "None", "NaN", "nan", "NULL", "null", "NA", "N/A")

# Spellings a payment code may take that mean "no code", compared after trimming.
MISSING_CODE_TOKENS = ("", "nan", "None")

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Spark's cast alone would also accept
# "1.5d", hexadecimal floats, "Infinity" and "NaN", which are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# The only characters of a plain decimal number. Every non-decimal form the
# cast accepts (suffixes, hexadecimal, Infinity, NaN) holds another letter, so
# "no other character, and the cast succeeds" equals DECIMAL_PATTERN on the
# trimmed text, at the cost of a character scan rather than a regular
# expression. The cast itself trims surrounding white space.
DECIMAL_CHARS = "0123456789+-.eE"

_INF = float("inf")


def strip_ws(col, chars: str = WHITESPACE) -> Column:
    """Remove white space (by default spaces, tabs, line breaks) from both ends."""
    return F.btrim(as_column(col), F.lit(chars))


def is_missing(col, tokens=MISSING_TOKENS) -> Column:
    """True when the text is null or, trimmed, one of the missing-value tokens."""
    c = as_column(col)
    return c.isNull() | strip_ws(c).isin(list(tokens))


def null_if_missing(col, tokens=MISSING_TOKENS) -> Column:
    """The text unchanged, or null when it is a missing-value token."""
    c = as_column(col)
    return F.when(~is_missing(c, tokens), c)


def null_if_empty(col) -> Column:
    """The text unchanged, or null when it is the empty string."""
    c = as_column(col)
    return F.when(c != F.lit(""), c)


def is_decimal_text(col) -> Column:
    """True when the text, trimmed, holds only the characters of a decimal number."""
    return F.translate(as_column(col), DECIMAL_CHARS + WHITESPACE, "") == F.lit("")


def number_between(col, lo: float, hi: float, closed: str = "neither") -> Column:
    """The text is a number within lo..hi (``closed``: 'neither', 'left', 'right', 'both').

    Never null. Finite bounds exclude infinities, so no finiteness test is
    needed, and the text is scanned once rather than once per comparison.
    """
    c = as_column(col)
    v = c.try_cast("double")
    lower = v >= lo if closed in ("left", "both") else v > lo
    upper = v <= hi if closed in ("right", "both") else v < hi
    # The explicit null check also reaches the parquet scan as a pushed filter.
    return c.isNotNull() & is_decimal_text(c) & F.coalesce(lower & upper, F.lit(False))


def parse_number(col) -> Column:
    """Read trimmed text as a finite double; anything else is null.

    NaN, infinities, overflowing exponents and suffixed or hexadecimal forms
    are not numbers.
    """
    c = as_column(col)
    value = F.when(is_decimal_text(c), c.try_cast("double"))
    # nullif evaluates its argument once; a CASE on the value would evaluate it twice.
    return F.nullif(F.nullif(value, F.lit(_INF)), F.lit(-_INF))


def parse_whole_number(col) -> Column:
    """Read trimmed text as a number and truncate it toward zero to a bigint."""
    return parse_number(col).try_cast("bigint")


def normalize_code(col, missing=MISSING_CODE_TOKENS) -> Column:
    """Normalise a categorical code held as text.

    Null stays null; otherwise the text is trimmed, the tokens '', 'nan' and
    'None' become null, and only the text before the first '.' is kept
    ('1.0' -> '1', '.5' -> '', '01' stays '01'). Case is kept.
    """
    t = strip_ws(col)
    return F.when(t.isNull() | t.isin(list(missing)), F.lit(None).cast("string")).otherwise(
        F.substring_index(t, ".", 1)
    )

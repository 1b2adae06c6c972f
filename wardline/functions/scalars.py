"""Scalar Column helpers.

Every helper returns a ``Column`` made of built-in expressions, so it stays inside
whole-stage codegen and is safe under ANSI mode (no throwing casts or divisions).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# White space removed when a value is trimmed "as text": ASCII white space plus the
# no-break space, which pasted identifiers often carry.
_WS = r"[\s\u00A0]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"

# Feed fields are trimmed of spaces, tabs and carriage returns only.
_FIELD_EDGE = r"^[ \t\r]+|[ \t\r]+$"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Text whose integer part (optional plus sign, leading zeros) equals 1, as a lenient
# integer parse reads it: '1', '01', '1.0', '+1' and '1abc' all qualify, '2' and '-1' do not.
_LEADING_ONE = r"^\+?0*1([^0-9].*)?$"

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove white space at both ends (``trim`` only strips ASCII spaces)."""
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def is_blank(col: Column | str) -> Column:
    """True when the value is null or only white space."""
    c = _c(col)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def field_trim(col: Column | str) -> Column:
    """Trim spaces, tabs and carriage returns from a feed field; empty becomes null."""
    return F.nullif(F.regexp_replace(_c(col), _FIELD_EDGE, ""), F.lit(""))


def decimal_lit(value: str | Decimal) -> Column:
    """An exact decimal literal, so sums of weights do not pick up binary rounding."""
    d = Decimal(str(value))
    exponent = d.as_tuple().exponent
    scale = max(0, -exponent) if isinstance(exponent, int) else 0
    return F.lit(d).cast(DecimalType(18, scale))


def round_half_even(col: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties to even."""
    return F.bround(_c(col), places)


def clip(col: Column | str, lo: Column, hi: Column) -> Column:
    """Clamp into [lo, hi]; null stays null (``greatest`` alone would skip the null)."""
    c = _c(col)
    return F.when(c.isNotNull(), F.least(F.greatest(c, lo), hi))


def nan_to_null(col: Column | str) -> Column:
    """Turn NaN into null, so that NaN never compares as larger than a threshold."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def is_decimal_text(col: Column | str) -> Column:
    return _c(col).rlike(_DECIMAL_TEXT)


def parse_double_text(col: Column | str) -> Column:
    """Read text as a decimal number; anything else (junk, NaN, Infinity) is null."""
    c = _c(col)
    return F.when(is_decimal_text(c), c.try_cast("double"))


def decimal_of_text(col: Column | str) -> Column:
    """Read text as a decimal number of at most ten places (null for anything else)."""
    c = _c(col)
    finer = c.rlike(r"\.\d{10}\d*[1-9]")  # the type would round these digits away
    return F.when(is_decimal_text(c) & ~finer, c.try_cast(DecimalType(38, 10)))


def int_of_decimal(col: Column | str) -> Column:
    """Keep a decimal only if it is a whole number in int range."""
    d = _c(col)
    whole = (d == F.floor(d)) & d.between(-2147483648, 2147483647)
    return F.when(whole, d.cast("int"))


def parse_int_text(col: Column | str) -> Column:
    """Read text as a decimal number and keep it only if it is a whole number in int range."""
    return int_of_decimal(decimal_of_text(col))


def parse_date_text(col: Column | str) -> Column:
    """A ``yyyy-MM-dd`` calendar date, else null (also for impossible days)."""
    c = _c(col)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def leading_int_is_one(col: Column | str) -> Column:
    """True when a lenient integer parse of the text gives 1; null text is False."""
    return F.coalesce(_c(col).rlike(_LEADING_ONE), F.lit(False))


def utc_date(col: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    seconds = F.unix_seconds(_c(col))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def first_sentence(col: Column | str) -> Column:
    """Text up to the first '. ' plus the full stop (the whole text if it has none)."""
    c = _c(col)
    return F.concat(F.substring_index(c, ". ", 1), F.lit("."))


def morning_run_after(day_col: Column | str, seconds_utc: int) -> Column:
    """The instant ``seconds_utc`` after midnight UTC on the day after ``day_col``."""
    day = F.unix_date(_c(day_col)).cast("bigint")
    return F.timestamp_seconds((day + F.lit(1)) * F.lit(86400) + F.lit(seconds_utc))

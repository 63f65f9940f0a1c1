"""Parse numbers from strings and clamp them to a range.

Each cast is guarded by a regex, because Spark's cast alone would also accept ``21f`` and ``0x1p3``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnan, least, when

from quayside.functions.text import strip

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INFINITY_PATTERN = r"\A[+-]?(?i:inf|infinity)\z"
_NAN = r"\A[+-]?(?i:nan)\z"


def to_int(text: Column | str) -> Column:
    """Parse trimmed text as a 32-bit integer. Return null for anything else, including ``7.0`` and ``1e3``."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "int")


def parse_double(text: Column | str) -> Column:
    """Parse trimmed text as a double; null unless it is digits with an optional sign, decimal point and exponent."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, "double")


def to_double(text: Column | str) -> Column:
    """Parse like ``parse_double``, but also accept ``nan``, ``inf`` and ``infinity``, signed or not, in any case."""
    return _cast_if_matches(
        text, f"{_DECIMAL_PATTERN}|{_INFINITY_PATTERN}", "double"
    ).when(strip(text).rlike(_NAN), float("nan"))


def to_rounded_int(text: Column | str) -> Column:
    """Parse a decimal number and round half away from zero; null if it is invalid or overflows a 32-bit integer."""
    return F.round(parse_double(text)).try_cast("int")


def is_finite(number: Column | str) -> Column:
    """Return whether a number is neither NaN nor infinite, or null for null input."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def clamp(number: Column, lower_bound: Column, upper_bound: Column) -> Column:
    """Clamp a number to the bounds. Null and NaN return null, and a null bound is ignored."""
    return when(
        number.isNotNull() & ~isnan(number),
        least(greatest(number, lower_bound), upper_bound),
    )


def _cast_if_matches(text: Column | str, pattern: str, sql_type: str) -> Column:
    text = col(text) if isinstance(text, str) else text
    trimmed = strip(text)
    # Try the untrimmed text first: few values are padded, and trimming doubles the cost.
    return when(text.rlike(pattern), text.try_cast(sql_type)).when(
        trimmed.rlike(pattern), trimmed.try_cast(sql_type)
    )

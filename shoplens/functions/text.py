"""Text cleaning and strict number parsing as Spark column expressions.

Everything here stays inside Catalyst (no Python UDFs), so it is code-generated
and runs on the executors next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around city names: space, tab and the ideographic space.
NAME_WHITESPACE = " \t\u3000"
# White space removed around fields of delivered text files: the above plus CR and LF.
FIELD_WHITESPACE = " \t\r\n\u3000"
# White space removed around a message's shop id: space and tab only.
MESSAGE_WHITESPACE = " \t"

BYTE_ORDER_MARK = "\ufeff"

# An optionally signed run of decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number without exponent: 12, 12.5, 12., .5
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove any of ``chars`` from both ends of a string column."""
    return F.btrim(_col(c), F.lit(chars))


def strip_name(c: Column | str) -> Column:
    """Trim a city or category name of spaces, tabs and U+3000."""
    return strip_chars(c, NAME_WHITESPACE)


def strip_field(c: Column | str) -> Column:
    """Trim a delivered-file field of spaces, tabs, CR, LF and U+3000."""
    return strip_chars(c, FIELD_WHITESPACE)


def drop_leading_bom(c: Column | str) -> Column:
    """Drop one byte-order mark at the start of a line."""
    return F.regexp_replace(_col(c), "^" + BYTE_ORDER_MARK, "")


def remove_single_quotes(c: Column | str) -> Column:
    """Remove every ASCII single quote (U+0027), at the ends and inside."""
    return F.regexp_replace(_col(c), "'", "")


def split_fields(c: Column | str) -> Column:
    """Split on every comma, keeping trailing empty fields."""
    return F.split(_col(c), ",", -1)


def field(fields: Column, index: int, strip: bool = True) -> Column:
    """0-based field of a split line; NULL past the end instead of an error."""
    value = F.get(fields, index)
    return strip_field(value) if strip else value


def parse_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Decimal integer text to an integer type; NULL when not an integer or out of range."""
    c = _col(c)
    return F.when(F.regexp_like(c, F.lit(INTEGER_PATTERN)), c.try_cast(type_name))


def parse_number(c: Column | str) -> Column:
    """Decimal number text (no exponent, NaN or infinity) to double; NULL otherwise."""
    c = _col(c)
    return F.when(F.regexp_like(c, F.lit(NUMBER_PATTERN)), c.try_cast("double"))

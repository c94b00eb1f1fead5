"""Time parsing and the bucket labels of the view series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly yyyy-MM-dd HH:mm:ss, digits only.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

DAY = "day"
WEEK = "week"
MONTH = "month"
ISO_WEEK = "iso_week"

# Numeric grains accepted by the view-by-time request: 1 day, 2 week, 3 month.
GRAIN_CODES = {1: DAY, 2: WEEK, 3: MONTH}


def strict_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text naming a real calendar time, as timestamp_ntz.

    The pattern check rejects every other layout (``2016/03/01 12:00``,
    single-digit months, ISO ``T``); the cast rejects impossible dates such as
    ``2016-02-30``. Anything else gives NULL. No time zone is involved.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.regexp_like(c, F.lit(TIMESTAMP_PATTERN)), c.try_cast("timestamp_ntz"))


# Labels are cut from the ISO text of a date or a zone-less timestamp, which
# involves no time zone: formatting through the session zone could move a
# wall-clock time that falls in a daylight-saving gap.


def day_label(d: Column) -> Column:
    """``yyyy-MM-dd`` of a date or a zone-less timestamp."""
    return F.to_date(d).cast("string")


def month_label(d: Column) -> Column:
    """``yyyy-MM`` of a date or a zone-less timestamp."""
    return F.substring(F.to_date(d).cast("string"), 1, 7)


def second_label(t: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a zone-less timestamp (fractions of a second dropped)."""
    return F.substring(t.cast("timestamp_ntz").cast("string"), 1, 19)


def week_label(d: Column) -> Column:
    """Calendar year, '-', unpadded ISO week number: 2016-01-01 is '2016-53'.

    Dates of different ISO years can share a label and labels sort as text
    ('2016-10' before '2016-2'); this is the label the view charts have always used.
    """
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.weekofyear(d).cast("string"))


def iso_week_label(d: Column) -> Column:
    """ISO week-based year, '-W', two-digit ISO week: 2016-01-01 is '2015-W53'."""
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
        F.lit("-W"),
        F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
    )


def resolve_grain(grain: int | str) -> str:
    """Map 1/2/3 or a grain name to a grain name; anything else is an error."""
    if isinstance(grain, bool):
        raise ValueError(f"unknown grain: {grain!r}")
    if isinstance(grain, int):
        if grain not in GRAIN_CODES:
            raise ValueError(f"unknown grain: {grain!r}; use 1 (day), 2 (week) or 3 (month)")
        return GRAIN_CODES[grain]
    if grain in (DAY, WEEK, MONTH, ISO_WEEK):
        return grain
    raise ValueError(f"unknown grain: {grain!r}")


def bucket_label(d: Column, grain: int | str) -> Column:
    """The bucket label of a date for a grain (see :func:`resolve_grain`)."""
    name = resolve_grain(grain)
    return {DAY: day_label, WEEK: week_label, MONTH: month_label, ISO_WEEK: iso_week_label}[name](d)

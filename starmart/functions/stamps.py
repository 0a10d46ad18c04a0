"""Time stamps, date keys and calendar parts.

Raw stamps are wall-clock text ``YYYY-MM-DD HH:MM:SS`` without a time zone.
They are parsed to ``TIMESTAMP_NTZ`` so that no session time zone or daylight
saving rule can shift them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact shape a stamp must have before it is read as a date and time.
STAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# The key used for a missing or unreadable date (it has no calendar row).
UNKNOWN_DATE_KEY = 19000101
MICROS_PER_DAY = 86_400_000_000


def parse_stamp(c: Column) -> Column:
    """Parse a stamp; NULL, blank or invalid text (bad shape or field) gives NULL."""
    return F.when(c.rlike(STAMP_SHAPE), c.try_cast("timestamp_ntz"))


def parse_stamp_strict(c: Column, what: str) -> Column:
    """Parse a stamp and fail the job on any value that does not parse."""
    parsed = parse_stamp(c)
    message = F.concat(F.lit(f"unparseable {what}: "), F.coalesce(c, F.lit("NULL")))
    return F.when(parsed.isNull(), F.raise_error(message).cast("timestamp_ntz")).otherwise(parsed)


def date_key(ts: Column, unknown: int | None = UNKNOWN_DATE_KEY) -> Column:
    """The ddMMyyyy integer key: day*1000000 + month*10000 + year."""
    key = (F.dayofmonth(ts) * 1_000_000 + F.month(ts) * 10_000 + F.year(ts)).cast("int")
    if unknown is None:
        return key
    return F.coalesce(key, F.lit(unknown))


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end)


def floor_div(c: Column, unit: int) -> Column:
    """Integer division rounding toward minus infinity, exact on longs."""
    u = F.lit(unit)
    return ((c - F.pmod(c, u)) / u).cast("bigint")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored (minus 2 hours is -1)."""
    return floor_div(elapsed_micros(start, end), MICROS_PER_DAY)


def calendar_parts(d: Column) -> dict[str, Column]:
    """Calendar attributes of a date, in warehouse column order."""
    return {
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "day_of_week": F.date_format(d, "EEEE"),
        "is_weekend": F.dayofweek(d).isin(1, 7),
    }


def validity_dates(as_of: _dt.date, days: int = 3650) -> dict[str, Column]:
    """Validity stamps of a dimension row loaded on ``as_of``, as dd/MM/yyyy text."""
    start = F.lit(as_of)
    return {
        "effective_date": F.date_format(start, "dd/MM/yyyy"),
        "end_date": F.date_format(F.date_add(start, days), "dd/MM/yyyy"),
        "is_current": F.lit(True),
    }

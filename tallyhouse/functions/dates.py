"""Strict date parsing and calendar arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    lit,
    make_date,
    month,
    trim,
    trunc,
    weekday,
    when,
    year,
)

# Spark's casts also accept strings such as "2026" or "2026-1-5 noon", so validate the format first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"
_SATURDAY = 5


def parse_date(text: Column | str) -> Column:
    """Trim and parse a ``yyyy-MM-dd`` string, returning null for invalid input."""
    text = trim(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Trim and parse an ISO timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    text = trim(text)
    return (
        when(text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            text,
        )
        .try_cast("timestamp")
    )


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key that sorts chronologically."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: Column) -> Column:
    """Convert a :func:`date_key` back to a date, including dates outside the reporting calendar."""
    return make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def week_key(date_col: Column | str) -> Column:
    """Return the :func:`date_key` of the Monday on or before the date."""
    return date_key(week_start(date_col))


def month_start(date_col: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date_col, "month")


def is_weekend(date_col: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(date_col) >= _SATURDAY

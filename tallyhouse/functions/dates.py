"""Calendar arithmetic and strict date parsing, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    datediff,
    expr,
    floor,
    lit,
    make_date,
    month,
    pmod,
    trunc,
    weekday,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
ISO_DATE_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_DAYS_IN_400_YEARS = 146_097


def _full_match_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return ``text`` on a full regex match, else null. Spark casts alone accept partial dates."""
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text)


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` as a date, returning null if invalid."""
    return _full_match_or_null(text, ISO_DATE_PATTERN).try_cast("date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a ``timestamp_ntz``, returning null if invalid."""
    return _full_match_or_null(text, f"{ISO_DATE_PATTERN} {_TIME_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def parse_month(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM`` as the first day of the month, returning null if invalid."""
    return _full_match_or_null(text, _YEAR_PATTERN + r"-[0-9]{2}").try_cast("date")


def parse_quarter(text: ColumnOrName) -> Column:
    """Parse ``yyyy-Q1`` to ``yyyy-Q4`` as the quarter's first day, returning null if invalid."""
    text = as_column(text)
    year = text.substr(1, 4).try_cast("int")
    quarter = text.substr(7, 1).try_cast("int")
    quarter_start = make_date(year, quarter * 3 - 2, lit(1))
    return when(text.rlike(rf"\A{_YEAR_PATTERN}-Q[1-4]\z"), quarter_start)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would shift it by the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or Sunday. Returns null for null input."""
    return weekday(day) >= 5


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(as_column(timestamp).cast("date"), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + month(end) - month(start)


def month_after_days(day: ColumnOrName, offset_days: ColumnOrName) -> Column:
    """Return the calendar month (1 to 12) after adding ``offset_days`` to the start of ``day``.

    The offset is taken modulo the 400-year Gregorian cycle, so very large values cannot overflow.
    """
    whole_days = pmod(floor(offset_days), lit(_DAYS_IN_400_YEARS)).cast("int")
    return month(date_add(day, whole_days))


def date_midpoint(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return the timestamp halfway between two dates (noon if the difference in days is odd)."""
    start_ts = as_column(start_date).cast("timestamp_ntz")
    return start_ts + expr("INTERVAL 12 HOURS") * datediff(end_date, start_date)

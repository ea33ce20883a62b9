"""Column expressions for date parsing, calendar features and monthly periods.

A *period* is ``year * 12 + month``, so that consecutive months differ by one.
"""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_sub,
    dayofmonth,
    floor,
    get,
    lit,
    make_date,
    month,
    quarter,
    substring_index,
    try_to_date,
    weekofyear,
    when,
    year,
)

PAYDAY = 3
LAST_DAY_OF_MONTH_START = 3
FIRST_DAY_OF_MONTH_END = 28
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def parse_date(text: Column) -> Column:
    """Parse a date such as ``3 Mar 2026``, ignoring case; return null for invalid dates."""
    return when(~text.endswith(" 0000"), try_to_date(text, "d MMM yyyy"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal unaffected by the session or system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def year_and_month(date: Column | str) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date."""
    return [year(date).alias("year"), month(date).alias("month")]


def date_to_period(date: Column | str) -> Column:
    """Convert a date to its period."""
    return year(date) * 12 + month(date)


@cache
def row_period() -> Column:
    """Compute the period from a row's ``year`` and ``month`` columns."""
    return col("year") * 12 + col("month")


def period_start(period: Column) -> Column:
    """Return the first day of a period."""
    return make_date(
        floor((period - 1) / 12).cast("int"), (period - 1) % 12 + 1, lit(1)
    )


def period_label(period: Column) -> Column:
    """Format a period as ``2026-04``."""
    return substring_index(period_start(period).cast("string"), "-", 2)


def month_label(period: Column) -> Column:
    """Format a period as ``Apr 2026``."""
    return date_format(period_start(period), "MMM yyyy")


def day_name(day_of_week: Column) -> Column:
    """Return the English name of a weekday index (Monday = 0)."""
    return get(lit(list(DAY_NAMES)), day_of_week)


def days_since_payday(date: Column | str, payday: int = PAYDAY) -> Column:
    """Return the days since the latest ``payday`` (day of month, 1 to 28) on or before the date."""
    return dayofmonth(date_sub(date, payday - 1)) - 1


def calendar_columns(date: Column | str) -> dict[str, Column]:
    """Return a date's calendar features, using Monday = 0, ISO weeks and 0/1 flags."""
    day, weekday = dayofmonth(date), F.weekday(date)
    return {
        "year": year(date),
        "month": month(date),
        "day": day,
        "day_of_week": weekday,
        "week_of_year": weekofyear(date),
        "quarter": quarter(date),
        "is_weekend": (weekday >= 5).cast("int"),
        "is_month_start": (day <= LAST_DAY_OF_MONTH_START).cast("int"),
        "is_month_end": (day >= FIRST_DAY_OF_MONTH_END).cast("int"),
    }

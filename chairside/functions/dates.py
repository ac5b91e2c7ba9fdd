"""Calendar arithmetic on dates and timezone-naive timestamps. Weeks run from Monday to Sunday."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(end, start).cast("bigint")


def trunc_to_week(date_col: Column | str) -> Column:
    """Truncate to the Monday of the week."""
    return F.trunc(date_col, "week")


def trunc_to_month(date_col: Column | str) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(date_col, "month")


def year_of(date_col: Column | str) -> Column:
    """Extract the year as a bigint."""
    return F.year(date_col).cast("bigint")


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(date_col) + 1).cast("bigint")


def is_weekend(date_col: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return iso_weekday(date_col) >= 6


def window_has_elapsed(start: Column | str, days: Column | int, as_of: date) -> Column:
    """Return whether the observation window of ``days`` days from ``start`` has fully elapsed by ``as_of``."""
    return F.to_date(start) <= F.date_sub(F.lit(as_of), days)


def monday_on_or_before(day: date) -> date:
    """Return the start of the week containing ``day``."""
    return day - timedelta(days=day.weekday())


def monday_on_or_after(day: date) -> date:
    """Return the first Monday on or after ``day``."""
    return monday_on_or_before(day + timedelta(days=6))

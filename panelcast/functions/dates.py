"""Weekday arithmetic, date part extraction, and date parsing and formatting.

Two weekday encodings are used. The input's ``day_of_week`` runs from 1 (Monday) to 7 (Sunday), and
the model feature ``dow`` from 0 (Monday) to 6 (Sunday).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DASHED_DATE = r"\A(19|[2-9][0-9])[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}\z"


def day_of_week(date: Column | str) -> Column:
    """Return the ISO weekday of a date, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def is_weekend(weekday: Column) -> Column:
    """Return whether a ``day_of_week`` is Saturday or Sunday."""
    return weekday >= 6


def weekday_step(weekday: Column, prev_weekday: Column) -> Column:
    """Return the number of days (1 to 7) from ``prev_weekday`` to the next ``weekday``."""
    return F.pmod(weekday - prev_weekday - 1, F.lit(7)) + 1


def date_parts(date: Column | str) -> dict[str, Column]:
    """Extract year, month, day, weekday (Monday = 0), day of year and ISO week, by column name."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "dow": F.weekday(date),
        "doy": F.dayofyear(date),
        "week": F.weekofyear(date),
    }


def month_number(year: Column | int, month: Column | int) -> Column:
    """Return the months since January of year 0, so that months can be ordered and subtracted."""
    return F.lit(year * 12 + month - 1)


def parse_date(text: Column) -> Column:
    """Parse year-month-day with optional zero padding. Return null if invalid or before 1900."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DASHED_DATE), trimmed.try_cast("date"))


def format_slash_date(date: Column | str) -> Column:
    """Format a date for chart axes, e.g. ``2013/01/05``."""
    return F.date_format(date, "yyyy/MM/dd")

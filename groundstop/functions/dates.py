"""Date expressions. Invalid date parts produce null instead of raising an error."""

from __future__ import annotations

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column
from pyspark.sql import functions as F

SATURDAY = 5


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts. An invalid date such as 31 April is null and does not roll over into May."""
    # The guards are nested because make_date raises on parts that are out of range.
    days_in_month = F.day(F.last_day(F.make_date(year, month, F.lit(1))))
    date = F.when((day >= 1) & (day <= days_in_month), F.make_date(year, month, day))
    return F.when(year.between(MINYEAR, MAXYEAR) & month.between(1, 12), date)


def day_of_week(date: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(date)


def is_weekend(date: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (day_of_week(date) >= SATURDAY).cast("int")


def season(month: Column) -> Column:
    """Map a month to its season: 1 for Dec-Feb, 2 for Mar-May, 3 for Jun-Aug and 4 for Sep-Nov."""
    return (
        F.when(month.isin(12, 1, 2), 1)
        .when(month.between(3, 5), 2)
        .when(month.between(6, 8), 3)
        .when(month.between(9, 11), 4)
    )


def month_name(month: Column) -> Column:
    """Return the full English name of a month."""
    placeholder_year = F.lit(2000)
    first_day = F.lit(1)
    return F.date_format(date_from_parts(placeholder_year, month, first_day), "MMMM")


def year_month(date: Column) -> Column:
    """Return the year and month as a YYYYMM integer, such as 202003."""
    return F.year(date) * 100 + F.month(date)

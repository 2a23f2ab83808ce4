"""September-to-August fiscal calendar.

A fiscal year is named by the calendar year it ends in: 2020-09-01 through
2021-08-31 is fiscal 2021. The year of a date is the calendar year of the date
four months later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months the fiscal year runs ahead of the calendar year (September starts it).
FISCAL_SHIFT_MONTHS = 4


def fiscal_year(date: Column | str) -> Column:
    """Fiscal year of ``date`` as an int column; a null date gives null."""
    d = F.col(date) if isinstance(date, str) else date
    return F.year(F.add_months(d, FISCAL_SHIFT_MONTHS))


def fiscal_year_bounds(year: int) -> tuple[dt.date, dt.date]:
    """First day of fiscal ``year`` and the first day after it."""
    return dt.date(year - 1, 9, 1), dt.date(year, 9, 1)


def in_fiscal_year(date: Column | str, year: int) -> Column:
    """Whether ``date`` falls in fiscal ``year``, as a range Parquet can push down.

    Equivalent to ``fiscal_year(date) == year`` but written on the raw column
    so the scan skips row groups and partitions outside the year.
    """
    d = F.col(date) if isinstance(date, str) else date
    start, end = fiscal_year_bounds(year)
    return (d >= F.lit(start)) & (d < F.lit(end))


def fiscal_quarter(date: Column | str) -> Column:
    """Fiscal quarter 1 to 4: Sep-Nov, Dec-Feb, Mar-May, Jun-Aug."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.pmod(F.month(d) + 3, F.lit(12)) / 3).cast("int") + 1


def month_start(date: Column | str) -> Column:
    """First day of the calendar month of ``date``."""
    d = F.col(date) if isinstance(date, str) else date
    return F.trunc(d, "month")


def last_complete_year(date: Column | str = "date") -> Column:
    """Aggregate: the last fiscal year up to whose final month, August, there are dates; null without dates.

    A year that is still running would look like a slump next to full years.
    """
    latest = F.max(date)
    return (F.year(F.add_months(latest, 5)) - 1).cast("int")

"""Calendar periods relative to a reference day.

Periods are half-open date ranges, ``start <= d < end``, rather than ``year(d) = k``: Spark pushes
a range on the raw column down to the Parquet reader, where it skips row groups and files, and
it cannot do that with a function of the column.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_of(day: date | None) -> int:
    """The calendar year of the reference day, today when it is not given."""
    return (day or date.today()).year


def year_range(day: Column, year: int) -> Column:
    """True when ``day`` falls in calendar ``year``."""
    return (day >= F.lit(date(year, 1, 1))) & (day < F.lit(date(year + 1, 1, 1)))


def month_of_year_range(day: Column, year: int, month: int) -> Column:
    """True when ``day`` falls in ``month`` of calendar ``year``."""
    start = date(year, month, 1)
    end = date(year + 1, 1, 1) if month == 12 else date(year, month + 1, 1)
    return (day >= F.lit(start)) & (day < F.lit(end))

"""Helpers for calendar periods and date ranges."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period codes for calendar months. Excludes M13 (annual average) and Q01 to Q04 (quarters).
MONTH_CODES = tuple(f"M{month:02d}" for month in range(1, 13))


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col, "month")


def parse_period_month(year_col: str, period_col: str) -> Column:
    """Parse a pair like (2020, 'M03') to the first day of the month; null if not a valid month."""
    is_valid = F.col(period_col).isin(*MONTH_CODES) & F.col(year_col).between(1, 9999)
    return F.when(
        is_valid,
        F.make_date(year_col, F.substring(period_col, 2, 2).cast("int"), F.lit(1)),
    )


def is_in_date_range(
    date_col: str, first: date | None = None, last: date | None = None
) -> Column:
    """Check whether a date or timestamp falls on the days `first` through `last`, inclusive.

    A bound of None leaves that end open. The column is compared without a cast to allow predicate
    pushdown.
    """
    start_filter = F.lit(True) if first is None else F.col(date_col) >= first
    return (
        start_filter
        if last is None
        else start_filter & (F.col(date_col) < F.date_add(F.lit(last), 1))
    )

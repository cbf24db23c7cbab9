"""Calendar month helpers. A month is represented by the date of its first day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"

# SQL for the number of days from the end of a transaction's month to its warehouse load date.
DAYS_AFTER_MONTH_END = "datediff(loaded_on, last_day(transaction_date))"


def month_of(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, or ``undated`` if it is null."""
    return F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit(UNDATED))


def shift_month(month: date, offset: int) -> date:
    """Return the first day of the month ``offset`` months after the given date."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


def before_month(date_col: str, month: date) -> Column:
    """Return a predicate for dates before the start of ``month``."""
    return F.col(date_col) < _first_day(month)


def in_month(date_col: str, month: date) -> Column:
    """Return a predicate for dates in ``month``, using a range to allow predicate pushdown."""
    return ~before_month(date_col, month) & (
        F.col(date_col) < F.add_months(_first_day(month), 1)
    )


def _first_day(month: date) -> Column:
    return F.lit(month.replace(day=1).isoformat()).cast("date")

"""Exact sums and means of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from cashtide.schema import AMOUNT_COLUMN, MONEY_TOTAL_TYPE


def money_sum(condition: str = "true") -> Column:
    """Return the exact sum of amounts over rows matching a SQL condition, or 0 if none match.

    ``FILTER`` skips non-matching rows, whereas a conditional value costs a decimal update per row.
    """
    sum_sql = f"sum({AMOUNT_COLUMN}) FILTER (WHERE {condition})"
    return F.expr(f"CAST(coalesce({sum_sql}, 0) AS {MONEY_TOTAL_TYPE.simpleString()})")


def money_mean(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Return the mean over a group or window frame as a double; null if there are no amounts.

    ``avg`` rounds a decimal mean to six places and depends on row order for doubles. Summing
    exactly and dividing once avoids both problems.
    """
    total, count = F.sum(amount), F.count(amount)
    if window is not None:
        total = total.over(window)
        count = count.over(window)
    return total.cast("double") / count

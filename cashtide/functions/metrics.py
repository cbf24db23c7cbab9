"""Evaluation metrics over the ``target``, ``pred``, ``pred_lo`` and ``pred_hi`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def residual() -> Column:
    """Return the prediction minus the target."""
    return F.col("pred") - F.col("target")


def bound_size() -> Column:
    """Return the prediction interval width: negative if the bounds cross, null if either is null."""
    return F.col("pred_hi") - F.col("pred_lo")


def distance_outside_bounds() -> Column:
    """Return the target's distance outside the prediction interval; at most 0 if it is inside."""
    return F.greatest(
        F.col("pred_lo") - F.col("target"), F.col("target") - F.col("pred_hi")
    )


def case_count() -> Column:
    """Return the number of evaluation cases."""
    return F.count("*").alias("n")


def rmse() -> Column:
    """Return the root mean squared error."""
    return F.sqrt(F.avg(residual() ** 2)).alias("rmse")


def mae() -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(residual())).alias("mae")


def r2() -> Column:
    """Return R-squared: null for a single row; for a constant target, 1 if perfect, else 0."""
    unexplained_ratio = F.try_divide(F.avg(residual() ** 2), F.var_pop("target"))
    is_perfect = F.bool_and(residual() == 0)
    return (
        F.when(F.count("*") < 2, None)
        .when(F.min("target") == F.max("target"), is_perfect.cast("double"))
        .otherwise(1 - unexplained_ratio)
        .alias("r2")
    )


def bound_coverage() -> Column:
    """Return the fraction of targets within their inclusive bounds; null bounds count as misses."""
    is_covered = F.col("target").between(F.col("pred_lo"), F.col("pred_hi"))
    return (F.count_if(is_covered) / F.count("*")).alias("bound_coverage")


def pinball_loss(prediction_col: str, quantile: float) -> Column:
    """Return the mean pinball loss at the given quantile."""
    error = F.col("target") - F.col(prediction_col)
    return F.avg(F.greatest(quantile * error, (quantile - 1) * error))

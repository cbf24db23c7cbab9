"""Measure how scoring less often than monthly would affect coverage, freshness and accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashtide.functions import metrics
from cashtide.functions.sql_text import int_array
from cashtide.operators.evaluation import to_cases
from cashtide.operators.rows import latest_per_key
from cashtide.schema import PREDICTION_COLUMNS, TOTAL_COLUMNS


def compare_refresh_schedules(
    archive: DataFrame, month_intervals: Sequence[int]
) -> DataFrame:
    """Count cases without a stored prediction and evaluate the rest, per schedule and flow.

    A schedule scores every n-th calendar month, starting from the archive's first month. Each later
    customer-month is a case. It is served the latest prediction from that customer's most recent
    prior scored month; ``mean_age`` is the mean number of months since then.
    """
    if min(month_intervals, default=1) < 1:
        raise ValueError("a schedule must score every 1 or more months")
    indexed = archive.withColumn(
        "month", F.year("run_month") * 12 + F.month("run_month")
    )
    first_month = indexed.agg(F.min("month")).scalar()
    window = Window.partitionBy("user_id", "every_months").orderBy("month")
    scheduled_prediction = F.when(
        F.col("month") % F.col("every_months") == 0,
        F.struct("month", *PREDICTION_COLUMNS),
    )
    served_prediction = F.last(scheduled_prediction, True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    predictions = (
        latest_per_key(indexed, ["user_id", "month"], ["scored_at"])
        .withColumn("month", F.col("month") - first_month)
        .repartition("user_id")
        .withColumn(
            "every_months", F.explode(F.expr(int_array(sorted(set(month_intervals)))))
        )
        .withColumn("served", served_prediction)
        .filter("month > 0")
        .selectExpr(
            "every_months", "month - served.month AS age", "served.*", *TOTAL_COLUMNS
        )
    )
    within_bounds = F.col("target").between(F.col("pred_lo"), F.col("pred_hi"))
    return (
        to_cases(predictions)
        .groupBy("every_months", "flow")
        .agg(
            metrics.case_count(),
            F.count_if(F.isnull("age")).alias("unserved"),
            F.avg("age").alias("mean_age"),
            metrics.rmse(),
            metrics.mae(),
            F.try_divide(F.count_if(within_bounds), F.count("age")).alias(
                "bound_coverage"
            ),
        )
    )

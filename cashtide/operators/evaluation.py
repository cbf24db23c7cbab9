"""Accuracy metrics and source tables for the diagnostic charts.

Predictions are in wide format, with one row per customer and columns for both flows. Evaluation
uses long-format *cases*: one row per prediction and flow, labeled with the customer's segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashtide.functions import metrics
from cashtide.functions.statistics import approx_quartiles
from cashtide.operators import ranks
from cashtide.operators.history import segment_label
from cashtide.operators.rows import latest_per_key
from cashtide.operators.small_tables import join_lookup
from cashtide.schema import FLOWS, TOTAL_COLUMNS

SEGMENT_KEYS = ("flow", "segment")

# Maps each estimate type to its column in the cases DataFrame.
CASE_ESTIMATES = {"point": "pred", "lo": "pred_lo", "hi": "pred_hi"}

# Interval widths more than this many IQRs below Q1 or above Q3 are outliers.
WHISKER_IQR_FACTOR = 1.5


def attach_targets(predictions_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Left join each customer's actual totals onto predictions that were scored without them."""
    return predictions_df.join(
        targets_df.select("user_id", *TOTAL_COLUMNS), "user_id", "left"
    )


def to_cases(predictions_df: DataFrame) -> DataFrame:
    """Unpivot to one row per prediction and flow: ``flow``, ``segment``, ``target`` and estimates.

    Estimates missing from the input are omitted, as is ``segment`` if there is no
    ``is_new_customer`` column. All other columns are preserved.
    """
    input_cols = set(predictions_df.columns)
    unpivoted_cols, case_structs = [], []
    for flow in FLOWS:
        column_mapping = {flow.total: "target"} | {
            flow.prediction(estimate): name
            for estimate, name in CASE_ESTIMATES.items()
            if flow.prediction(estimate) in input_cols
        }
        fields = (F.col(source).alias(name) for source, name in column_mapping.items())
        case_structs.append(F.struct(F.lit(flow.name).alias("flow"), *fields))
        unpivoted_cols += column_mapping
    if "is_new_customer" in input_cols:
        predictions_df = predictions_df.withColumn(
            "segment", segment_label(F.col("is_new_customer"))
        )
    return predictions_df.select("*", F.inline(F.array(*case_structs))).drop(
        *unpivoted_cols
    )


def latest_predictions(archive_df: DataFrame) -> DataFrame:
    """Return the latest archived prediction for each customer and ``run_month``."""
    return latest_per_key(archive_df, ["user_id", "run_month"], ["scored_at"])


def compute_accuracy_metrics(cases_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``rmse``, ``r2``, ``mae`` and, if bounds exist, coverage per flow and segment."""
    agg_exprs = [metrics.case_count(), metrics.rmse(), metrics.r2(), metrics.mae()]
    if {"pred_lo", "pred_hi"} <= set(cases_df.columns):
        agg_exprs.append(metrics.bound_coverage())
    return cases_df.groupBy(*by, *SEGMENT_KEYS).agg(*agg_exprs)


def summarize_interval_outcomes(cases_df: DataFrame) -> DataFrame:
    """Summarize prediction interval outcomes and miss distances per flow and segment.

    ``outcome`` is the first match among ``missing``, ``crossed``, ``below``, ``above`` and
    ``covered``. ``mean_miss`` is the mean distance from the target to the violated bound for the
    ``below`` and ``above`` outcomes.
    """
    target = F.col("target")
    lo = F.col("pred_lo")
    hi = F.col("pred_hi")
    outcome = (
        F.when(lo.isNull() | hi.isNull(), "missing")
        .when(lo > hi, "crossed")
        .when(target < lo, "below")
        .when(target > hi, "above")
        .otherwise("covered")
    )
    distance = F.when(outcome.isin("below", "above"), metrics.distance_outside_bounds())
    share = F.col("n") / F.sum("n").over(Window.partitionBy(*SEGMENT_KEYS))
    return (
        cases_df.groupBy(*SEGMENT_KEYS, outcome.alias("outcome"))
        .agg(metrics.case_count(), F.avg(distance).alias("mean_miss"))
        .withColumn("share", share)
    )


def compute_prediction_diagnostics(
    cases_df: DataFrame, keep: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return each case's target, estimates, residual and interval width for plotting."""
    return cases_df.select(
        *keep,
        *SEGMENT_KEYS,
        "target",
        *CASE_ESTIMATES.values(),
        metrics.residual().alias("residual"),
        metrics.bound_size().alias("bound_size"),
    )


def actual_vs_predicted_grid(cases_df: DataFrame, cell_size: int) -> DataFrame:
    """Build a 2D histogram of actual versus predicted values, counting cases per square cell."""
    return cases_df.groupBy(
        *SEGMENT_KEYS,
        F.floor(F.col("target") / cell_size).cast("bigint").alias("actual_cell"),
        F.floor(F.col("pred") / cell_size).alias("predicted_cell"),
    ).agg(metrics.case_count())


def residuals_by_target_decile(cases_df: DataFrame) -> DataFrame:
    """Compute the mean residual and MAE per target decile. Equal targets share a decile."""
    errors_by_target_df = cases_df.groupBy(
        *SEGMENT_KEYS, F.col("target").alias("value")
    ).agg(
        metrics.case_count(),
        F.sum(metrics.residual()).alias("signed_errors"),
        F.sum(F.abs(metrics.residual())).alias("errors"),
    )
    return (
        ranks.running_totals(errors_by_target_df, SEGMENT_KEYS, ["n"])
        .groupBy(*SEGMENT_KEYS, F.expr("int(1 + 10 * n_below DIV n_total) AS decile"))
        .agg(
            F.sum("n").alias("n"),
            F.min("value").alias("target_min"),
            F.max("value").alias("target_max"),
            (F.sum("signed_errors") / F.sum("n")).alias("mean_residual"),
            (F.sum("errors") / F.sum("n")).alias("mae"),
        )
    )


def compute_interval_widths(cases_df: DataFrame) -> DataFrame:
    """Add the interval width as ``bound_size`` and drop cases missing either bound."""
    return cases_df.withColumn("bound_size", metrics.bound_size()).filter(
        F.isnotnull("bound_size")
    )


def attach_width_quartiles(cases_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join each interval width to the exact width quartiles for its flow and segment."""
    widths_df = compute_interval_widths(cases_df)
    group_keys = [*by, *SEGMENT_KEYS]
    levels = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles_df = (
        ranks.ranked_values(widths_df, group_keys, "bound_size")
        .groupBy(*group_keys)
        .agg(*(ranks.quantile(level).alias(name) for name, level in levels.items()))
    )
    return join_lookup(widths_df, quartiles_df, group_keys)


def compute_width_boxplot_stats(
    widths_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute box plot statistics per flow and segment from ``attach_width_quartiles`` output."""
    inlier_width = F.when(_within_fences(), F.col("bound_size"))
    return widths_df.groupBy(*by, *SEGMENT_KEYS).agg(
        metrics.case_count(),
        *(F.max(name).alias(name) for name in ("q1", "median", "q3")),
        F.min(F.least(inlier_width, "q1")).alias("whisker_lo"),
        F.max(F.greatest(inlier_width, "q3")).alias("whisker_hi"),
        F.count_if(~_within_fences()).alias("outliers"),
    )


def find_width_outliers(widths_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the widths outside the IQR fences from ``attach_width_quartiles`` output."""
    return widths_df.filter(~_within_fences()).select(
        *by, *SEGMENT_KEYS, "user_id", "bound_size"
    )


def _within_fences() -> Column:
    margin = WHISKER_IQR_FACTOR * (F.col("q3") - F.col("q1"))
    return F.col("bound_size").between(F.col("q1") - margin, F.col("q3") + margin)


def approx_width_quartiles(cases_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute approximate width quartiles per flow and segment in a single pass.

    The result also includes the counts of all intervals and of crossed intervals.
    """
    return (
        compute_interval_widths(cases_df)
        .groupBy(*by, *SEGMENT_KEYS)
        .agg(
            metrics.case_count(),
            F.count_if(F.col("bound_size") < 0).alias("crossed"),
            *approx_quartiles("bound_size"),
        )
    )


def calibrate_intervals(archive_df: DataFrame, coverage_percent: int) -> DataFrame:
    """Compute the interval margin needed for the target coverage and test it on the latest month.

    Uses conformalized quantile regression (Romano et al., 2019): the margin is an order statistic
    of the earlier months' nonconformity scores, the distances of targets outside their bounds.
    """
    latest_month = archive_df.agg(F.max(F.unix_date("run_month"))).first()[0]
    is_test = F.unix_date("run_month") == F.lit(latest_month)
    score_counts_df = (
        compute_interval_widths(to_cases(latest_predictions(archive_df)))
        .groupBy(*SEGMENT_KEYS, metrics.distance_outside_bounds().alias("value"))
        .agg(F.count_if(~is_test).alias("n"), F.count_if(is_test).alias("tests"))
    )
    margin_rank = F.expr(
        f"least(({coverage_percent:d} * (n_total + 1) + 99) DIV 100, n_total)"
    )

    def compute_test_coverage(is_covered: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(is_covered, F.col("tests")).otherwise(0)), F.sum("tests")
        )

    return (
        ranks.running_totals(score_counts_df, SEGMENT_KEYS, ["n"])
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.sum("n").alias("n_calibration"),
            F.sum("tests").alias("n_test"),
            ranks.value_at(margin_rank - 1).alias("margin"),
            compute_test_coverage(F.col("value") <= 0).alias("coverage_before"),
            # A score is within the margin iff fewer than margin_rank calibration scores are lower.
            compute_test_coverage(F.col("n_below") < margin_rank).alias(
                "coverage_after"
            ),
        )
        .filter("n_calibration > 0 AND n_test > 0")
    )

"""Queries that evaluate the accuracy of archived predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cashtide.execution import new_scratch_folder
from cashtide.jobs import reporting
from cashtide.operators import evaluation, refresh
from cashtide.plans.settings import REFRESH_SCHEDULES
from cashtide.sources.warehouse import Warehouse


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predictions to CSV, build the report from the saved data, and return the metrics."""
    output_dir = new_scratch_folder(spark, "evaluation")
    saved_predictions = reporting.write_predictions(
        Warehouse(spark, data_dir).past_predictions, output_dir
    )
    return reporting.write_report(saved_predictions, output_dir)


def accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and coverage per scored month from each customer's latest prediction."""
    latest_predictions = evaluation.latest_predictions(
        Warehouse(spark, data_dir).past_predictions
    )
    return evaluation.compute_accuracy_metrics(
        evaluation.to_cases(latest_predictions), by=["run_month"]
    )


def bound_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize interval outcomes (covered, missing, crossed, below, above) and miss distances."""
    return evaluation.summarize_interval_outcomes(
        _load_evaluation_cases(spark, data_dir)
    )


def prediction_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return targets, predictions, residuals and interval widths for the diagnostic charts."""
    return evaluation.compute_prediction_diagnostics(
        _load_evaluation_cases(spark, data_dir), keep=["user_id", "run_month"]
    )


def actual_vs_predicted_grid(
    spark: SparkSession, data_dir: str, cell_size: int = 100
) -> DataFrame:
    """Bin actual and predicted values into a 2D histogram."""
    return evaluation.actual_vs_predicted_grid(
        _load_evaluation_cases(spark, data_dir), cell_size
    )


def residuals_by_target_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residuals by target decile to show prediction bias for small or large flows."""
    return evaluation.residuals_by_target_decile(
        _load_evaluation_cases(spark, data_dir)
    )


def interval_width_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for interval widths and write the outliers alongside them."""
    return reporting.write_width_boxplot(
        _load_evaluation_cases(spark, data_dir), new_scratch_folder(spark, "boxplot")
    )


def approx_interval_width_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of interval widths per month using approximate quartiles."""
    return evaluation.approx_width_quartiles(
        _load_evaluation_cases(spark, data_dir), by=["run_month"]
    )


def calibrate_intervals(
    spark: SparkSession, data_dir: str, coverage_percent: int = 90
) -> DataFrame:
    """Compute the interval margin needed for the target coverage and test it on the latest month."""
    predictions = Warehouse(spark, data_dir).past_predictions
    return evaluation.calibrate_intervals(predictions, coverage_percent)


def compare_refresh_schedules(
    spark: SparkSession, data_dir: str, every_months: Sequence[int] = REFRESH_SCHEDULES
) -> DataFrame:
    """Compare scoring schedules by prediction staleness and customers left without a prediction."""
    predictions = Warehouse(spark, data_dir).past_predictions
    return refresh.compare_refresh_schedules(predictions, every_months)


def _load_evaluation_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.to_cases(Warehouse(spark, data_dir).past_predictions)

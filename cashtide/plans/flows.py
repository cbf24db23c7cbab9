"""Queries for flow totals and the history features derived from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashtide.execution import new_scratch_folder
from cashtide.operators import flows, history, history_checks
from cashtide.plans import settings
from cashtide.schema import BASE_TRANSACTION_COLUMNS
from cashtide.sources.model_folder import ModelFolder
from cashtide.sources.warehouse import Warehouse


def transaction_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its direction, month, and amount as inflow or outflow."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.transactions.select(*BASE_TRANSACTION_COLUMNS)
        .transform(flows.attach_direction, warehouse.directions)
        .transform(flows.month_bucket)
        .transform(flows.split_flows)
    )


def user_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's total inflow and outflow, the ground truth for predictions."""
    warehouse = Warehouse(spark, data_dir)
    return flows.compute_user_targets(warehouse.transactions, warehouse.directions)


def monthly_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels: inflow and outflow totals per customer and active month."""
    return Warehouse(spark, data_dir).monthly_totals


def trailing_flow_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the mean of the previous five active months and a new-customer flag to monthly totals."""
    return history.trailing_flow_average(Warehouse(spark, data_dir).monthly_totals)


def weighted_trailing_flow_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a trailing average that weights recent months more heavily."""
    return history.weighted_trailing_flow_average(
        Warehouse(spark, data_dir).monthly_totals
    )


def returning_user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each known customer's mean monthly flows to a model folder and read them back."""
    model_folder = ModelFolder(spark, new_scratch_folder(spark, "model"))
    monthly = Warehouse(spark, data_dir).monthly_totals
    model_folder.save_parts(lookup=history.returning_user_lookup(monthly))
    return model_folder.load_lookup()


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate history-only monthly predictions, the baseline the models must outperform."""
    return history_checks.baseline_accuracy(Warehouse(spark, data_dir).monthly_totals)


def history_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly skew between the history averages used in training and scoring."""
    return history_checks.history_definition_gap(
        Warehouse(spark, data_dir).monthly_totals
    )


def restate_late_history(
    spark: SparkSession, data_dir: str, cut_off: date = settings.RESTATEMENT_CUT_OFF
) -> DataFrame:
    """Return the labels and history features changed by transactions loaded after ``cut_off``."""
    warehouse = Warehouse(spark, data_dir)
    return history_checks.restate_late_history(
        warehouse.transactions, warehouse.directions, cut_off
    )

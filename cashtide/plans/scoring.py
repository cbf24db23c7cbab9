"""Queries that package, apply and examine the deployed models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashtide.execution import run_concurrently, new_scratch_folder
from cashtide.jobs import backtesting
from cashtide.jobs import scoring as scoring_job
from cashtide.models import explanation, scoring
from cashtide.operators.features import build_scoring_table
from cashtide.operators.history import returning_user_lookup
from cashtide.plans.files import restore_inbox
from cashtide.plans.settings import SCORING_MONTH
from cashtide.sources.model_folder import ModelFolder, ScoringAssets
from cashtide.sources.warehouse import Warehouse


def load_deployed_assets(warehouse: Warehouse) -> ScoringAssets:
    """Load the dictionaries and models, and build the returning-user lookup from all history."""
    return ScoringAssets(
        warehouse.dictionaries,
        returning_user_lookup(warehouse.monthly_totals),
        warehouse.models,
    )


def package_deployed_assets(warehouse: Warehouse) -> ModelFolder:
    """Save the deployed assets to a scratch model folder."""
    model_folder = ModelFolder(
        warehouse.spark, new_scratch_folder(warehouse.spark, "model")
    )
    model_folder.save(load_deployed_assets(warehouse))
    return model_folder


def package_model_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all scoring assets to a model folder, reload it and return its inventory."""
    return package_deployed_assets(Warehouse(spark, data_dir)).load().describe()


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the inbox files with the deployed models."""
    warehouse = Warehouse(spark, data_dir)
    inbox_dir, model_folder = run_concurrently(
        spark,
        lambda: restore_inbox(warehouse),
        lambda: package_deployed_assets(warehouse),
    )
    return scoring_job.batch_score(
        spark, inbox_dir, model_folder.path, new_scratch_folder(spark, "scoring")
    )


def predict_flows(
    spark: SparkSession, data_dir: str, month: date = SCORING_MONTH
) -> DataFrame:
    """Predict each customer's inflow and outflow, with bounds, for one historical month."""
    warehouse = Warehouse(spark, data_dir)
    return scoring.predict_flows(
        _build_month_scoring_table(warehouse, month), warehouse.models
    )


def prediction_attributions(
    spark: SparkSession, data_dir: str, month: date = SCORING_MONTH
) -> DataFrame:
    """Return feature attributions for each customer's inflow and outflow point predictions."""
    warehouse = Warehouse(spark, data_dir)
    return explanation.prediction_attributions(
        _build_month_scoring_table(warehouse, month), warehouse.models
    )


def feature_importance(
    spark: SparkSession, data_dir: str, month: date = SCORING_MONTH
) -> DataFrame:
    """Rank each point model's features by their contribution to the month's predictions."""
    return explanation.feature_importance(
        prediction_attributions(spark, data_dir, month)
    )


def model_stage_errors(
    spark: SparkSession, data_dir: str, month: date = SCORING_MONTH
) -> DataFrame:
    """Return the point models' error at each boosting stage, to help choose the tree count."""
    warehouse = Warehouse(spark, data_dir)
    return explanation.stage_errors(
        _build_month_scoring_table(warehouse, month), warehouse.models
    )


def backtest_deployed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the deployed models and return their accuracy for every historical month."""
    warehouse = Warehouse(spark, data_dir)
    scratch_dir = new_scratch_folder(spark, "backtest")
    return backtesting.backtest_models(
        warehouse.transactions, warehouse.dictionaries, warehouse.models, scratch_dir
    )


def _build_month_scoring_table(warehouse: Warehouse, month: date) -> DataFrame:
    return build_scoring_table(
        warehouse.transactions,
        month,
        warehouse.dictionaries.vocabulary,
        warehouse.directions,
    )

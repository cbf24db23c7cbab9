"""Queries that train models and evaluate them on holdout months."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.execution import run_concurrently, new_scratch_folder
from cashtide.jobs import backtesting, preparation, training, tuning
from cashtide.jobs.scoring import score_transactions
from cashtide.models.scoring import model_features
from cashtide.operators.features import training_table
from cashtide.operators.line_parsing import parse_numbered_lines
from cashtide.plans import settings
from cashtide.plans.features import build_training_table
from cashtide.sources.warehouse import Warehouse


def prepare_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pruned training table and lookup assets, and return the table's control totals."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_scratch_folder(spark, "preparation")
    training_df = preparation.prepare_training(
        warehouse.transactions, warehouse.dictionaries, output_dir
    )
    return preparation.column_totals(training_df)


def train_flow_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models on the full history, save them to a model folder and score the inbox files."""
    warehouse = Warehouse(spark, data_dir)
    model_dir = new_scratch_folder(spark, "model")
    assets, parsed_inbox = run_concurrently(
        spark,
        lambda: training.train_model_folder(
            warehouse.transactions, warehouse.dictionaries, model_dir
        ),
        lambda: parse_numbered_lines(warehouse.inbox_lines),
    )
    return score_transactions(
        parsed_inbox.accepted, assets, warehouse.inbox_lines.count()
    )


def release_tuned_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the training table, tune and fit the models on it, and score the inbox files."""
    warehouse = Warehouse(spark, data_dir)
    output_dirs = new_scratch_folder(spark, "model"), new_scratch_folder(
        spark, "release"
    )
    assets = tuning.release_models(
        warehouse.transactions, warehouse.dictionaries, *output_dirs
    )
    parsed_inbox = parse_numbered_lines(warehouse.inbox_lines)
    predictions_df = score_transactions(
        parsed_inbox.accepted, assets, warehouse.inbox_lines.count()
    )
    feature_count = F.lit(len(model_features(assets.models))).alias("feature_count")
    return predictions_df.select("user_id", feature_count, *predictions_df.columns[1:])


def fit_point_models(
    spark: SparkSession, data_dir: str, month: date = settings.SCORING_MONTH
) -> DataFrame:
    """Fit point models and return predicted and actual flow totals for the holdout month."""
    training_df = build_training_table(spark, data_dir)
    model_dir = new_scratch_folder(spark, "model")
    predictions_df = training.fit_and_predict_holdout(
        training_df, month, ["point"], model_dir
    )
    return predictions_df.select("user_id", "flow", "is_new_customer", "target", "pred")


def fit_quantile_models(
    spark: SparkSession, data_dir: str, month: date = settings.SCORING_MONTH
) -> DataFrame:
    """Fit quantile models and return prediction bounds and actual totals for the holdout month."""
    training_df = build_training_table(spark, data_dir)
    model_dir = new_scratch_folder(spark, "model")
    predictions_df = training.fit_and_predict_holdout(
        training_df, month, ["lo", "hi"], model_dir
    )
    return predictions_df.select(
        "user_id", "flow", "is_new_customer", "target", "pred_lo", "pred_hi"
    )


def select_flow_features(
    spark: SparkSession,
    data_dir: str,
    month: date = settings.SCORING_MONTH,
    limit: int = 10,
) -> DataFrame:
    """Select up to ``limit`` features per flow and predict the holdout month using only those."""
    training_df = build_training_table(spark, data_dir)
    model_dir = new_scratch_folder(spark, "model")
    predictions_df = training.fit_and_predict_holdout(
        training_df, month, ["point"], model_dir, max_features=limit
    )
    return predictions_df.select("user_id", "flow", "feature_names", "target", "pred")


def tune_flow_models(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] = settings.VALIDATION_MONTHS,
) -> DataFrame:
    """Tune hyperparameters per flow and estimate type, saving the best candidates.

    Return the validation loss of every candidate.
    """
    warehouse = Warehouse(spark, data_dir)
    model_dir = new_scratch_folder(spark, "model")
    training_df = training_table(
        warehouse.transactions, warehouse.dictionaries.vocabulary, warehouse.directions
    )
    return tuning.tune_models(
        training_df, months, model_dir, dictionaries=warehouse.dictionaries
    )


def rolling_retrain_backtest(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] = settings.RETRAINING_MONTHS,
) -> DataFrame:
    """Return walk-forward backtest predictions, retraining before each of the given months."""
    training_df = build_training_table(spark, data_dir)
    predictions_df = backtesting.backtest_retraining(
        training_df, months, new_scratch_folder(spark, "backtest")
    )
    return predictions_df.select(
        "user_id", "month_year", "flow", "training_rows", "target", "pred"
    )


def challenge_deployed_models(
    spark: SparkSession, data_dir: str, month: date = settings.SCORING_MONTH
) -> DataFrame:
    """Compare deployed and retrained model accuracy on one month to assess if retraining helps."""
    warehouse = Warehouse(spark, data_dir)
    return backtesting.compare_deployed_and_retrained(
        warehouse.transactions, warehouse.dictionaries, warehouse.models, month
    )


def forecast_next_month(
    spark: SparkSession, data_dir: str, month: date = settings.FORECAST_FROM_MONTH
) -> DataFrame:
    """Return next month's forecast and actual flows for customers active in ``month``."""
    predictions_df = training.forecast_next_month(
        build_training_table(spark, data_dir), month
    )
    return predictions_df.select("user_id", "flow", "target", "pred")

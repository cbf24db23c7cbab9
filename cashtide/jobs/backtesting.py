"""Monthly backtests of deployed and retrained models on historical data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.execution import checkpoint, map_concurrently, run_concurrently
from cashtide.functions.months import before_month
from cashtide.jobs.training import (
    all_feature_columns,
    predict_month_cases,
    training_rows_before,
)
from cashtide.models.scoring import Models, predict_flows
from cashtide.models.training import fit_models, repartition_deterministically
from cashtide.operators.evaluation import compute_accuracy_metrics, to_cases
from cashtide.operators.features import build_scoring_table, training_table
from cashtide.operators.rows import union_all
from cashtide.schema import TOTAL_COLUMNS, USER_MONTH_KEYS
from cashtide.sources.csv_tables import write_csv
from cashtide.sources.dictionaries import Dictionaries
from cashtide.sources.parquet_tables import write_table


def backtest_models(
    transactions: DataFrame,
    dictionaries: Dictionaries,
    models: Models,
    output_folder: str,
) -> DataFrame:
    """Score each month using only earlier months as history and return monthly accuracy metrics.

    All months are scored in one pass and written to ``predictions/``, partitioned by month.
    """
    features_df = training_table(
        transactions,
        dictionaries.vocabulary,
        dictionaries.directions,
        history_months=None,
    )
    predictions = predict_flows(
        features_df, models, [*USER_MONTH_KEYS, "is_new_customer", *TOTAL_COLUMNS]
    )
    saved_predictions = write_table(
        predictions, join(output_folder, "predictions"), ["month_year"]
    )
    return compute_accuracy_metrics(to_cases(saved_predictions), by=["month_year"])


def backtest_retraining(
    features_df: DataFrame, months: Sequence[date], output_folder: str
) -> DataFrame:
    """Run an expanding-window backtest of the point models and return the evaluation cases.

    Writes the cases to ``cases/`` and metrics per month, flow and segment to ``accuracy/``.
    """
    features_df = checkpoint(features_df)

    def backtest_month(month: date) -> DataFrame:
        train_df = training_rows_before(features_df, month)
        cases = predict_month_cases(
            features_df,
            fit_models(train_df, all_feature_columns(features_df), ["point"]),
            month,
        )
        return cases.withColumn("training_rows", F.lit(train_df.count()).cast("bigint"))

    monthly_cases = map_concurrently(
        features_df.sparkSession, backtest_month, months
    ).values()
    cases = write_table(union_all(monthly_cases), join(output_folder, "cases"))
    write_csv(
        compute_accuracy_metrics(cases, by=["month_year"]),
        join(output_folder, "accuracy"),
    )
    return cases


def compare_deployed_and_retrained(
    transactions: DataFrame,
    dictionaries: Dictionaries,
    deployed_models: Models,
    month: date,
) -> DataFrame:
    """Compare the accuracy of the ``deployed`` and ``retrained`` models on one month.

    Retraining uses only earlier months. Both model sets are evaluated on scoring-time features.
    """
    feature_args = (dictionaries.vocabulary, dictionaries.directions)
    history = transactions.filter(before_month("transaction_date", month))
    train_df, test_df = run_concurrently(
        transactions.sparkSession,
        lambda: repartition_deterministically(
            checkpoint(training_table(history, *feature_args))
        ),
        lambda: checkpoint(build_scoring_table(transactions, month, *feature_args)),
    )
    model_sets = {
        "deployed": deployed_models,
        "retrained": fit_models(train_df, all_feature_columns(train_df)),
    }
    passthrough_cols = ["is_new_customer", *TOTAL_COLUMNS]
    predictions = union_all(
        predict_flows(test_df, models, passthrough_cols).withColumn(
            "models", F.lit(name)
        )
        for name, models in model_sets.items()
    )
    return compute_accuracy_metrics(to_cases(predictions), by=["models"])

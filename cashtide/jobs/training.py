"""Training jobs: build deployable model folders and evaluate models on a holdout month."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.execution import checkpoint
from cashtide.functions.months import before_month, in_month
from cashtide.functions.sql_text import string_array
from cashtide.models.scoring import Models, predict_flows
from cashtide.models.training import (
    ForestSettings,
    fit_models,
    repartition_deterministically,
    select_top_features,
    training_partitions,
)
from cashtide.operators.evaluation import to_cases
from cashtide.operators.features import training_table
from cashtide.operators.flows import filter_rows_with_user_month
from cashtide.operators.history import user_month_window, returning_user_lookup
from cashtide.operators.inputs import get_feature_columns
from cashtide.schema import FLOWS, TOTAL_COLUMNS, USER_MONTH_KEYS, Flow
from cashtide.sources.dictionaries import Dictionaries
from cashtide.sources.model_folder import ModelFolder, ScoringAssets


def all_feature_columns(df: DataFrame) -> dict[Flow, list[str]]:
    """Map each flow to all columns of the training table except the keys and totals."""
    return dict.fromkeys(FLOWS, get_feature_columns(df))


def training_rows_before(df: DataFrame, month: date) -> DataFrame:
    """Return a materialized training table's rows before ``month``, repartitioned for fitting."""
    return repartition_deterministically(df.filter(before_month("month_year", month)))


def predict_month_cases(df: DataFrame, models: Models, *months: date) -> DataFrame:
    """Score the given months of a training table and return them as evaluation cases."""
    eval_df = df.filter(
        reduce(operator.or_, (in_month("month_year", month) for month in months))
    )
    return to_cases(
        predict_flows(
            eval_df, models, [*USER_MONTH_KEYS, "is_new_customer", *TOTAL_COLUMNS]
        )
    )


def require_history(transactions: DataFrame) -> DataFrame:
    """Return the transactions, or raise ``ValueError`` if none has both a customer and a date."""
    if filter_rows_with_user_month(transactions).isEmpty():
        raise ValueError("the history has no readable row with a customer and a date")
    return transactions


def train_model_folder(
    transactions: DataFrame,
    dictionaries: Dictionaries,
    model_folder: str,
    settings: ForestSettings = ForestSettings(),
) -> ScoringAssets:
    """Fit all six models on the history, save a complete model folder, and load it back.

    The training table's size is estimated with a two-column scan, so it is materialized only once.
    """
    approx_key_count = F.approx_count_distinct(F.xxhash64(*USER_MONTH_KEYS))
    num_partitions = training_partitions(
        filter_rows_with_user_month(transactions).agg(approx_key_count).first()[0]
    )
    train_df = training_table(
        transactions, dictionaries.vocabulary, dictionaries.directions
    )
    train_df, folder = repartition_deterministically(
        train_df, num_partitions
    ), ModelFolder(train_df.sparkSession, model_folder)
    models = fit_models(train_df, all_feature_columns(train_df), settings=settings)
    folder.save(ScoringAssets(dictionaries, returning_user_lookup(train_df), models))
    return folder.load()


def fit_and_predict_holdout(
    df: DataFrame,
    month: date,
    estimate_types: Sequence[str],
    model_folder: str,
    max_features: int | None = None,
) -> DataFrame:
    """Fit on the months before ``month``, save the models, and reload them to score that month.

    With ``max_features``, each flow uses only its most important features, also selected on the
    training months. The returned cases list each flow's features in ``feature_names``.
    """
    df, folder = checkpoint(df), ModelFolder(df.sparkSession, model_folder)
    train_df = training_rows_before(df, month)
    feature_columns = all_feature_columns(df)
    if max_features is not None:
        feature_columns = select_top_features(train_df, feature_columns, max_features)
    folder.save_parts(models=fit_models(train_df, feature_columns, estimate_types))
    cases = predict_month_cases(df, folder.load_models(estimate_types), month)
    map_entries = ", ".join(
        f"'{flow.name}', {string_array(names)}"
        for flow, names in feature_columns.items()
    )
    return cases.withColumn("feature_names", F.expr(f"map({map_entries})[flow]"))


def forecast_next_month(df: DataFrame, month: date) -> DataFrame:
    """Forecast the next calendar month's totals for the customers active in ``month``.

    The models are trained on earlier months, whose labels are all known by the end of ``month``.
    """
    df = checkpoint(_with_next_totals(df))
    train_df = training_rows_before(df, month)
    return predict_month_cases(
        df, fit_models(train_df, all_feature_columns(df), ["point"]), month
    )


def _with_next_totals(df: DataFrame) -> DataFrame:
    """Use the next calendar month's totals as labels and the current month's totals as features."""
    window = user_month_window()
    has_next_month = F.lead("month_year").over(window) == F.add_months("month_year", 1)
    return df.withColumns(
        {f"current_{total}": F.col(total) for total in TOTAL_COLUMNS}
    ).withColumns(
        {
            total: F.when(has_next_month, F.lead(total).over(window)).otherwise(0)
            for total in TOTAL_COLUMNS
        }
    )

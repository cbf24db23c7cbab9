"""Batch scoring job: apply saved models to transaction files and write predictions and a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashtide.execution import run_concurrently, new_scratch_folder
from cashtide.jobs.ingestion import write_parsed_lines, write_quarantine
from cashtide.jobs.reporting import write_predictions, write_report
from cashtide.models.scoring import predict_flows
from cashtide.operators.features import category_cells, build_features_from_aggregates
from cashtide.operators.flows import filter_rows_with_user
from cashtide.operators.history import join_history_features
from cashtide.schema import INTEGER_IDS, PREDICTION_COLUMNS, TOTAL_COLUMNS, USER_KEYS
from cashtide.sources.model_folder import ModelFolder, ScoringAssets
from cashtide.sources.transaction_files import read_transaction_files


def batch_score(
    spark: SparkSession,
    input_path: str,
    model_folder: str,
    output_folder: str,
    id_type: str = INTEGER_IDS,
) -> DataFrame:
    """Score a CSV file or a folder of CSV files as one batch, and return the predictions.

    Overwrites ``predictions/``, ``quarantine/`` and ``report/``. The models predict monthly
    totals and transaction dates are ignored, so the input should span one month.
    ``id_type`` is the data type of the customer ids and must match the model's lookup table.
    """
    assets = ModelFolder(spark, model_folder).load()
    if (lookup_id_type := dict(assets.lookup.dtypes)["user_id"]) != id_type:
        raise ValueError(
            f"the lookup in {model_folder} has {lookup_id_type} ids, not {id_type} ones"
        )
    parsed = read_transaction_files(spark, input_path, id_type)
    parsed = write_parsed_lines(parsed, new_scratch_folder(spark, "lines"))
    predictions, _ = run_concurrently(
        spark,
        lambda: write_predictions(
            score_transactions(parsed.accepted, assets), output_folder
        ),
        lambda: write_quarantine(parsed, output_folder),
    )
    write_report(predictions, output_folder)
    return predictions


def scoring_features(transactions: DataFrame, assets: ScoringAssets) -> DataFrame:
    """Build each customer's model features from all their transactions and the history lookup."""
    transaction_count = transactions.count()
    aggregates = category_cells(
        filter_rows_with_user(transactions), USER_KEYS, transaction_count
    )
    return _build_scoring_table(aggregates, assets, transaction_count).drop(
        *TOTAL_COLUMNS, "row_count"
    )


def score_transactions(
    transactions: DataFrame, assets: ScoringAssets, transaction_count: int | None = None
) -> DataFrame:
    """Return the six predictions and the actual totals per customer, using all their transactions.

    Triggers a count to size the tasks, unless ``transaction_count`` provides an upper bound.
    """
    if transaction_count is None:
        transaction_count = transactions.count()
    aggregates = category_cells(
        filter_rows_with_user(transactions), USER_KEYS, transaction_count
    )
    return score_cells(aggregates, assets, transaction_count).drop("row_count")


def score_cells(
    aggregates: DataFrame, assets: ScoringAssets, transaction_count: int = 0
) -> DataFrame:
    """Score per-customer category aggregates like ``score_transactions``, keeping ``row_count``."""
    leading_columns = ("user_id", "row_count", "is_new_customer")
    features = _build_scoring_table(aggregates, assets, transaction_count)
    predictions = predict_flows(
        features, assets.models, [*leading_columns, *TOTAL_COLUMNS]
    )
    return predictions.select(*leading_columns, *PREDICTION_COLUMNS, *TOTAL_COLUMNS)


def _build_scoring_table(
    aggregates: DataFrame, assets: ScoringAssets, transaction_count: int
) -> DataFrame:
    """Build features and totals in one aggregation to avoid joining the totals back later."""
    dictionary_args = (assets.dictionaries.vocabulary, assets.dictionaries.directions)
    features = build_features_from_aggregates(
        aggregates, USER_KEYS, *dictionary_args, transaction_count
    )
    return join_history_features(features, assets.lookup)

"""Queries for category features and the training and scoring input tables."""

from __future__ import annotations

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from cashtide.execution import new_scratch_folder
from cashtide.operators import category_mix, features
from cashtide.operators.features import Vocabulary
from cashtide.operators.inputs import require_features
from cashtide.plans.settings import SCORING_MONTH, VOCABULARY
from cashtide.schema import TOTAL_COLUMNS
from cashtide.sources.parquet_tables import write_table
from cashtide.sources.warehouse import Warehouse


def type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count and volume share per customer and transaction type, including unknown types."""
    warehouse = Warehouse(spark, data_dir)
    return category_mix.type_mix(warehouse.transactions, warehouse.directions)


def mcc_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count and volume share per customer and merchant category, including null."""
    warehouse = Warehouse(spark, data_dir)
    return category_mix.mcc_mix(warehouse.transactions, warehouse.mcc_groups)


def user_features(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Build a wide table of category counts and shares per customer over the full history."""
    return features.build_user_features(
        Warehouse(spark, data_dir).transactions, vocabulary
    )


def monthly_features(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Build a wide table of category counts and shares per customer and active month."""
    return features.build_monthly_features(
        Warehouse(spark, data_dir).transactions, vocabulary
    )


def build_training_table(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Build the training DataFrame for downstream queries without writing it."""
    warehouse = Warehouse(spark, data_dir)
    return features.training_table(
        warehouse.transactions, vocabulary, warehouse.directions
    )


def training_table(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Write and return the training table of monthly features, totals and trailing averages."""
    training_df = build_training_table(spark, data_dir, vocabulary)
    return write_table(training_df, new_scratch_folder(spark, "training-table"))


def scoring_features(
    spark: SparkSession,
    data_dir: str,
    month: date = SCORING_MONTH,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Build one month's model inputs; fail if a deployed model requires an unavailable feature."""
    warehouse = Warehouse(spark, data_dir)
    require_features(chain(*warehouse.feature_lists.values()), vocabulary.model_inputs)
    scoring_df = features.build_scoring_table(
        warehouse.transactions, month, vocabulary, warehouse.directions
    )
    return scoring_df.drop(*TOTAL_COLUMNS)

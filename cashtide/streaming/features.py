"""Incrementally update month-to-date features from a transaction stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType

from cashtide.operators.features import (
    CATEGORY_COLUMNS,
    Vocabulary,
    category_cells,
    build_features_from_aggregates,
)
from cashtide.operators.flows import filter_rows_with_user_month
from cashtide.schema import (
    AMOUNT_COLUMN,
    BASE_TRANSACTION_SCHEMA,
    MONEY_TOTAL_TYPE,
    MONTHLY_TOTALS_SCHEMA,
    TOTAL_COLUMNS,
    USER_MONTH_KEYS,
    build_schema,
)
from cashtide.sources.keyed_table import KeyedTable, sum_values
from cashtide.streaming.job import StreamJob


def open_category_aggregates_table(
    spark: SparkSession, table_dir: str, keys: Sequence[str]
) -> KeyedTable:
    """Open the table of per-category counts and amounts accumulated across batches.

    Shares and distinct code counts are not additive across batches, but they can be derived
    exactly from these additive aggregates.
    """
    schema = build_schema(
        *(MONTHLY_TOTALS_SCHEMA[key] for key in keys),
        *(BASE_TRANSACTION_SCHEMA[column] for column in CATEGORY_COLUMNS),
        row_count=LongType(),
        **{AMOUNT_COLUMN: MONEY_TOTAL_TYPE},
    )
    return KeyedTable(
        spark, table_dir, schema, [*keys, *CATEGORY_COLUMNS], sum_values()
    )


class MonthlyFeaturesJob(StreamJob):
    """Recomputes category features for each customer and month affected by a batch."""

    def __init__(
        self, spark: SparkSession, job_dir: str, vocabulary: Vocabulary
    ) -> None:
        super().__init__(spark, job_dir)
        feature_types = {
            name: DoubleType() if name.endswith("_share") else LongType()
            for name in vocabulary.category_features
        }
        schema = build_schema(
            *(MONTHLY_TOTALS_SCHEMA[key] for key in USER_MONTH_KEYS), **feature_types
        )
        self.table = KeyedTable(spark, self.path("features"), schema, USER_MONTH_KEYS)
        self.cells = open_category_aggregates_table(
            spark, self.path("cells"), USER_MONTH_KEYS
        )
        self._vocabulary = vocabulary

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_rows_with_user_month(stream_df).select(
            *USER_MONTH_KEYS, *CATEGORY_COLUMNS, AMOUNT_COLUMN
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.cells.upsert(label, category_cells(batch_df, USER_MONTH_KEYS))
        aggregates_df = self.cells.touched_by(label, USER_MONTH_KEYS)
        features_df = build_features_from_aggregates(
            aggregates_df, USER_MONTH_KEYS, self._vocabulary
        )
        self.table.upsert(label, features_df.drop(*TOTAL_COLUMNS, "row_count"))

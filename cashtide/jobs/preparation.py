"""Build the pruned training table and lookup assets from the transaction history."""

from __future__ import annotations

from posixpath import join

from pyspark.sql import DataFrame

from cashtide.execution import run_concurrently, new_scratch_folder
from cashtide.functions.sql_text import named_struct, string_literal
from cashtide.operators.correlation import (
    DUPLICATE_THRESHOLD,
    AbsoluteCorrelations,
    redundant_columns,
)
from cashtide.operators.features import training_table
from cashtide.operators.history import returning_user_lookup
from cashtide.operators.inputs import get_value_columns
from cashtide.schema import OUTFLOW, TOTAL_COLUMNS, USER_MONTH_KEYS
from cashtide.sources.csv_tables import export_columns
from cashtide.sources.dictionaries import Dictionaries
from cashtide.sources.model_folder import ModelFolder
from cashtide.sources.parquet_tables import write_table


def prepare_training(
    transactions: DataFrame,
    dictionaries: Dictionaries,
    output_folder: str,
    threshold: float = DUPLICATE_THRESHOLD,
) -> DataFrame:
    """Write ``training_table/`` as CSV, save the dictionaries and lookup to ``model/``.

    Among columns correlated above ``threshold``, only the one most correlated with outflow is kept.
    Both total columns are always kept. Overwrites existing output and returns the table as read back.
    """
    spark = transactions.sparkSession
    train_df = training_table(
        transactions, dictionaries.vocabulary, dictionaries.directions
    )
    names_by_alias = {f"c{index}": name for index, name in enumerate(train_df.columns)}
    staging_path = new_scratch_folder(spark, "training-table")
    train_df = write_table(train_df.toDF(*names_by_alias), staging_path).toDF(
        *names_by_alias.values()
    )

    def export_pruned() -> DataFrame:
        correlations = AbsoluteCorrelations.of(train_df, get_value_columns(train_df))
        dropped_cols = set(
            redundant_columns(correlations, OUTFLOW.total, threshold, TOTAL_COLUMNS)
        )
        selected_cols = {
            alias: name
            for alias, name in names_by_alias.items()
            if name not in dropped_cols
        }
        return export_columns(
            spark, staging_path, selected_cols, join(output_folder, "training_table")
        )

    model_folder = ModelFolder(spark, join(output_folder, "model"))
    pruned_df, _ = run_concurrently(
        spark,
        export_pruned,
        lambda: model_folder.save_parts(dictionaries, returning_user_lookup(train_df)),
    )
    return pruned_df


def column_totals(train_df: DataFrame) -> DataFrame:
    """Compute control totals for a training table: row count, non-null count and sum per column."""
    values_df = train_df.drop(*USER_MONTH_KEYS)
    struct_exprs = []
    for index, (name, data_type) in enumerate(values_df.dtypes):
        numeric_expr = f"int(c{index})" if data_type == "boolean" else f"c{index}"
        fields = {
            "column_name": string_literal(name),
            "row_count": "count(*)",
            "non_null": f"count({numeric_expr})",
            "total": f"coalesce(double(sum({numeric_expr})), 0D)",
        }
        struct_exprs.append(named_struct(fields))
    return (
        values_df.toDF(*(f"c{index}" for index in range(len(struct_exprs))))
        .selectExpr(f"array({', '.join(struct_exprs)}) AS totals")
        .selectExpr("inline_outer(totals)")
    )

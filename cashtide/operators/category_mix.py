"""Category features in long format, including codes missing from the lookup tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashtide.functions.money import money_sum
from cashtide.functions.sql_text import is_one_of, string_array
from cashtide.operators.features import MISSING_MCC
from cashtide.operators.flows import filter_rows_with_user


def type_mix(transactions_df: DataFrame, known_types: Iterable[str]) -> DataFrame:
    """Return each customer's count and volume share per known or observed type, excluding nulls."""
    mix_df = _category_mix(
        transactions_df, F.col("transaction_type"), list(known_types)
    )
    return mix_df.toDF(
        "user_id", "transaction_type", "type_count", "type_share", "num_ttypes_seen"
    )


def mcc_mix(transactions_df: DataFrame, mcc_groups: Iterable[int]) -> DataFrame:
    """Return each customer's count and volume share per known or observed MCC group.

    Null is treated as its own group.
    """
    code_col = F.coalesce(F.col("mcc_group").cast("string"), F.lit(MISSING_MCC))
    mix_df = _category_mix(
        transactions_df, code_col, [*map(str, mcc_groups), MISSING_MCC]
    )
    return mix_df.toDF(
        "user_id", "mcc", "mcc_count", "mcc_share", "num_mcc_groups_seen"
    )


def _category_mix(
    transactions_df: DataFrame, code_col: Column, known_codes: list[str]
) -> DataFrame:
    """Return customer, code, count, share and distinct code count; zero-fill unused known codes."""
    code_totals_df = (
        filter_rows_with_user(transactions_df)
        .groupBy("user_id", code_col.alias("code"))
        .agg(F.count("*").alias("n"), money_sum().alias("amount"))
    )
    ordered_window = Window.partitionBy("user_id").orderBy("code")
    user_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_amount = F.sum(F.when(F.isnotnull("code"), F.col("amount"))).over(user_window)
    used_codes = F.collect_set(
        F.when(F.expr(is_one_of("code", known_codes)), F.col("code"))
    ).over(user_window)
    unused_codes = F.array_except(F.expr(string_array(known_codes)), used_codes)

    # Attach unused codes to each customer's first row to avoid cross joining customers and codes.
    codes_to_add = F.when(
        F.row_number().over(ordered_window) == 1, unused_codes
    ).otherwise(F.array())
    exploded_df = code_totals_df.withColumns(
        {
            "share": F.try_divide(
                F.col("amount").cast("double"), total_amount.cast("double")
            ),
            "seen": F.count("code").over(user_window),
            "codes": F.concat(F.array("code"), codes_to_add),
        }
    ).withColumn("listed", F.explode_outer("codes"))
    is_used = F.col("listed") == F.col("code")
    return exploded_df.filter(F.isnotnull("listed")).select(
        "user_id",
        "listed",
        F.when(is_used, F.col("n")).otherwise(0),
        F.when(is_used, F.col("share")).otherwise(0.0),
        "seen",
    )

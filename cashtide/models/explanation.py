"""Explain the point models with feature attributions and error metrics per boosting stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashtide.functions import metrics
from cashtide.functions.sql_text import string_array
from cashtide.models.scoring import Models, apply_to_batches, model_inputs
from cashtide.schema import TOTAL_COLUMNS, USER_KEYS, Flow


def prediction_attributions(df: DataFrame, models: Models) -> DataFrame:
    """Compute exact Shapley values for the point estimate per customer, flow and feature.

    A flow's ``base_value`` plus a customer's contributions equals that customer's estimate.
    """
    inputs, feature_arrays = model_inputs(df, models, USER_KEYS)

    def explain_flow(flow: Flow) -> Column:
        point_model = models[flow].ensembles["point"]
        return F.struct(
            F.lit(flow.name).alias("flow"),
            F.expr(string_array(models[flow].features)).alias("names"),
            apply_to_batches(point_model.shapley_values, feature_arrays[flow]).alias(
                "contributions"
            ),
            F.lit(point_model.expected_value).alias("base_value"),
        )

    return (
        inputs.select("user_id", F.inline(F.array(*map(explain_flow, models))))
        .selectExpr("*", "posexplode(contributions) AS (position, contribution)")
        .selectExpr(
            "user_id",
            "flow",
            "names[position] AS feature",
            "contribution",
            "base_value",
        )
    )


def feature_importance(attributions: DataFrame) -> DataFrame:
    """Rank each flow's features by mean absolute contribution, with min and max contributions."""
    rank_window = Window.partitionBy("flow").orderBy(
        F.desc("mean_abs_contribution"), "feature"
    )
    return (
        attributions.groupBy("flow", "feature")
        .agg(
            F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
            F.min("contribution").alias("min_contribution"),
            F.max("contribution").alias("max_contribution"),
        )
        .withColumn("position", F.row_number().over(rank_window))
    )


def stage_errors(df: DataFrame, models: Models) -> DataFrame:
    """Evaluate each flow's point model against the actual totals after each boosting stage."""
    inputs, feature_arrays = model_inputs(df, models, TOTAL_COLUMNS)

    def predict_stages(flow: Flow) -> Column:
        point_model = models[flow].ensembles["point"]
        return F.struct(
            F.lit(flow.name).alias("flow"),
            F.col(flow.total).cast("double").alias("target"),
            apply_to_batches(
                point_model.staged_predictions, feature_arrays[flow]
            ).alias("stages"),
        )

    return (
        inputs.select(F.inline(F.array(*map(predict_stages, models))))
        .select("flow", "target", F.posexplode("stages").alias("position", "pred"))
        .groupBy("flow", (F.col("position") + 1).alias("trees_used"))
        .agg(metrics.case_count(), metrics.rmse(), metrics.mae())
    )

"""Evaluation report: accuracy metrics per flow and segment, plus data for the diagnostic charts."""

from __future__ import annotations

from collections.abc import Sequence
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.execution import cached, checkpoint, run_concurrently
from cashtide.operators import evaluation
from cashtide.operators.evaluation import SEGMENT_KEYS
from cashtide.schema import (
    FLOWS,
    SCORED_CUSTOMERS_SCHEMA,
    TEXT_IDS,
    TOTAL_COLUMNS,
    build_schema,
)
from cashtide.sources.csv_tables import export_table, read_csv, write_csv
from cashtide.sources.prediction_files import read_prediction_files

_REQUIRED = (
    "is_new_customer",
    *TOTAL_COLUMNS,
    *(flow.prediction("point") for flow in FLOWS),
)


def write_predictions(predictions: DataFrame, output_folder: str) -> DataFrame:
    """Write predictions and actual totals to ``predictions/`` as CSV and read them back."""
    folder = join(output_folder, "predictions")
    write_csv(predictions.select(*SCORED_CUSTOMERS_SCHEMA.names), folder)
    schema = build_schema(predictions.schema["user_id"], *SCORED_CUSTOMERS_SCHEMA[1:])
    return read_csv(predictions.sparkSession, folder, schema)


def write_report(
    predictions: DataFrame, output_folder: str, by: Sequence[str] = ()
) -> DataFrame:
    """Write the evaluation report, overwriting any existing one, and return its metrics.

    Writes these CSV tables under ``report/``: ``eval_metrics`` (partitioned by flow), ``points``
    (target, prediction and residual per customer, partitioned by flow and segment),
    ``bound_size_boxplot`` and ``bound_size_outliers``. Each is also partitioned by the ``by``
    columns. Nothing is written if a new-customer flag, target or point prediction is null.
    """
    folder = join(output_folder, "report")
    with cached(predictions):
        _require_complete(predictions)
        cases = evaluation.to_cases(predictions)
        accuracy = evaluation.compute_accuracy_metrics(cases, by)
        diagnostics = evaluation.compute_prediction_diagnostics(cases, [*by, "user_id"])
        diagnostics = diagnostics.drop("pred_lo", "pred_hi", "bound_size")
        metrics, *_ = run_concurrently(
            predictions.sparkSession,
            lambda: export_table(accuracy, join(folder, "eval_metrics"), [*by, "flow"]),
            lambda: write_csv(
                diagnostics, join(folder, "points"), [*by, *SEGMENT_KEYS]
            ),
            lambda: write_width_boxplot(cases, folder, by),
        )
    return metrics


def evaluate_deliveries(
    spark: SparkSession, input_path: str, output_folder: str
) -> DataFrame:
    """Write a report for each delivered prediction file, and return the metrics by ``file_name``.

    All files are evaluated in one batch. The output is partitioned as ``delivery=<label>``, and
    ``report/deliveries`` maps each file name to its label.
    """
    sanitized_name = F.left(
        F.regexp_replace("file_name", "[^A-Za-z0-9.]+", "-"), F.lit(60)
    )
    label = F.concat_ws(
        "-", sanitized_name, F.left(F.sha2("file_name", 256), F.lit(24))
    )
    predictions = read_prediction_files(spark, input_path, TEXT_IDS).withColumn(
        "delivery", label
    )
    with cached(predictions):
        metrics = write_report(predictions, output_folder, by=["delivery"])
        file_labels = checkpoint(predictions.select("file_name", "delivery").distinct())
    write_csv(file_labels, join(output_folder, "report", "deliveries"))
    return file_labels.join(metrics, "delivery").drop("delivery")


def write_width_boxplot(
    cases: DataFrame, report_folder: str, by: Sequence[str] = ()
) -> DataFrame:
    """Write box plot statistics and outliers for the interval widths, and return the statistics."""
    with_quartiles = evaluation.attach_width_quartiles(cases, by)
    stats, outliers = evaluation.compute_width_boxplot_stats(
        with_quartiles, by
    ), evaluation.find_width_outliers(with_quartiles, by)
    stats, _ = run_concurrently(
        cases.sparkSession,
        lambda: export_table(stats, join(report_folder, "bound_size_boxplot"), by),
        lambda: write_csv(outliers, join(report_folder, "bound_size_outliers"), by),
    )
    return stats


def _require_complete(predictions: DataFrame) -> None:
    null_counts = predictions.selectExpr(
        *(f"count_if({name} IS NULL)" for name in _REQUIRED)
    ).first()
    incomplete = [
        f"{name} in {count} rows"
        for name, count in zip(_REQUIRED, null_counts)
        if count
    ]
    if incomplete:
        raise ValueError(
            f"cannot evaluate predictions that lack {', '.join(incomplete)}"
        )

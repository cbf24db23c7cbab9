"""Monthly production schedule: extraction, point-in-time scoring and serving."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField

from cashtide.execution import run_concurrently
from cashtide.functions.months import month_of
from cashtide.models.scoring import Models, predict_flows
from cashtide.operators.evaluation import (
    SEGMENT_KEYS,
    compute_accuracy_metrics,
    to_cases,
)
from cashtide.operators.features import (
    by_customer,
    category_cells,
    build_features_from_aggregates,
)
from cashtide.operators.flows import (
    Directions,
    aggregate_flow_totals,
    filter_rows_with_user_month,
)
from cashtide.operators.history import flag_new_customers
from cashtide.operators.rows import latest_per_key
from cashtide.operators.small_tables import collect_bounded
from cashtide.schema import (
    BASE_TRANSACTION_SCHEMA,
    FLOWS,
    SCORED_CUSTOMERS_SCHEMA,
    TOTAL_COLUMNS,
    USER_KEYS,
    USER_MONTH_KEYS,
    build_schema,
)
from cashtide.sources.dictionaries import Dictionaries
from cashtide.sources.keyed_table import KeyedTable, keep_latest

# Each month is scored on this day of the following month.
RUN_DAY = 5

_RUN_MONTH = StructField("run_month", DateType())
_PREDICTIONS = build_schema(
    SCORED_CUSTOMERS_SCHEMA[0], _RUN_MONTH, *SCORED_CUSTOMERS_SCHEMA[1:]
)
_SERVED = build_schema(
    *(field for field in _PREDICTIONS if field.name not in TOTAL_COLUMNS)
)
_OUTPUTS = {
    "extracts": build_schema(_RUN_MONTH, *BASE_TRANSACTION_SCHEMA),
    "predictions": _PREDICTIONS,
    "metrics": build_schema(
        _RUN_MONTH,
        **dict.fromkeys(SEGMENT_KEYS, StringType()),
        n=LongType(),
        **dict.fromkeys(("rmse", "r2", "mae", "bound_coverage"), DoubleType()),
    ),
}


class ScoringSchedule:
    """Runs scoring once per calendar month, using only the rows loaded by each run date.

    All due runs are processed in one batch, so a backfill needs no more history scans than a
    single run. Each batch writes to its own folder. The upsert into the ``serving`` table then
    records the batch id, which commits all of its outputs atomically.
    """

    def __init__(
        self, spark: SparkSession, folder: str, run_day: int = RUN_DAY
    ) -> None:
        if not 1 <= run_day <= 28:
            raise ValueError("the day of the run must occur in every month")
        self.spark = spark
        self.folder = folder
        self._run_day = run_day
        merge_strategy = keep_latest("run_month")
        self.serving = KeyedTable(
            spark, join(folder, "serving"), _SERVED, USER_KEYS, merge_strategy
        )

    def run_due(
        self,
        transactions: DataFrame,
        dictionaries: Dictionaries,
        models: Models,
        as_of_date: date | None = None,
    ) -> int:
        """Execute the pending runs due by ``as_of_date`` (all if None) and return their count."""
        committed = self.serving.note() or {}
        due_months = self._due_months(
            transactions,
            as_of_date,
            (m for months in committed.values() for m in months),
        )
        if not due_months:
            return 0
        month = month_of("transaction_date")
        first_run = month_of(F.date_sub("loaded_on", self._run_day))
        history = transactions.withColumn("first_run", first_run)
        current = history.filter(
            F.unix_date(month).isin(due_months) & (F.col("first_run") <= month)
        )
        batch_id = uuid.uuid4().hex

        def score() -> DataFrame:
            features = _build_scoring_tables(
                filter_rows_with_user_month(current),
                filter_rows_with_user_month(history),
                dictionaries,
            )
            passthrough_columns = [
                "user_id",
                "run_month",
                "is_new_customer",
                *TOTAL_COLUMNS,
            ]
            predictions = self._write(
                "predictions",
                predict_flows(features, models, passthrough_columns),
                batch_id,
            )
            self._write(
                "metrics",
                compute_accuracy_metrics(to_cases(predictions), by=["run_month"]),
                batch_id,
            )
            return predictions

        extract = current.withColumn("run_month", month)
        predictions, _ = run_concurrently(
            self.spark, score, lambda: self._write("extracts", extract, batch_id)
        )
        latest_predictions = latest_per_key(
            predictions.select(*_SERVED.names), USER_KEYS, ["run_month"]
        )
        self.serving.upsert(
            batch_id, latest_predictions, note=committed | {batch_id: due_months}
        )
        return len(due_months)

    def output(self, name: str) -> DataFrame:
        """Read the ``extracts``, ``predictions`` or ``metrics`` of all committed runs."""
        return self._read(name, self.serving.note() or {})

    def predictions(self) -> DataFrame:
        """Return the stored predictions, with ``is_current`` marking those in the serving table."""
        served = self.serving.read().select(
            "user_id", "run_month", F.lit(True).alias("is_current")
        )
        predictions = self.output("predictions").join(
            served, ["user_id", "run_month"], "left"
        )
        return predictions.fillna({"is_current": False})

    def _due_months(
        self,
        transactions: DataFrame,
        as_of_date: date | None,
        completed_months: Iterable[int],
    ) -> list[int]:
        """Return the start date of each month to run, as days since the Unix epoch."""
        months = transactions.select(
            month_of("transaction_date").alias("month")
        ).dropna()
        if as_of_date is not None:
            cutoff_date = F.lit(as_of_date.isoformat()).cast("date")
            months = months.filter(
                F.date_add(F.last_day("month"), self._run_day) <= cutoff_date
            )
        month_rows = collect_bounded(
            months.select(F.unix_date("month")).distinct(), "calendar months"
        )
        return sorted({month for (month,) in month_rows} - set(completed_months))

    def _write(self, name: str, df: DataFrame, batch_id: str) -> DataFrame:
        writer = df.select(*_OUTPUTS[name].names).write.partitionBy("run_month")
        writer.parquet(join(self.folder, name, f"batch={batch_id}"))
        return self._read(name, [batch_id])

    def _read(self, name: str, batch_ids: Iterable[str]) -> DataFrame:
        paths = [join(self.folder, name, f"batch={batch_id}") for batch_id in batch_ids]
        reader = self.spark.read.schema(
            build_schema(*_OUTPUTS[name], batch=StringType())
        )
        if paths:
            reader = reader.option("basePath", join(self.folder, name))
        return reader.parquet(*paths).select(*_OUTPUTS[name].names)


def _build_scoring_tables(
    current: DataFrame, history: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Build monthly features and point-in-time history features per customer and ``run_month``."""
    transaction_count = current.count()
    aggregates = category_cells(current, USER_MONTH_KEYS, transaction_count)
    dictionary_args = (dictionaries.vocabulary, dictionaries.directions)
    monthly_features = build_features_from_aggregates(
        aggregates, USER_MONTH_KEYS, *dictionary_args, transaction_count
    )
    visible_increments = F.filter(
        "steps", lambda x: x["known_from"] <= F.col("month_year")
    )

    def sum_increments(field: str, zero_expr: str) -> Column:
        return F.aggregate(
            visible_increments, F.expr(zero_expr), lambda acc, x: acc + x[field]
        ).cast("double")

    month_count = sum_increments("opens_month", "0L")
    averages = {
        flow.history: F.try_divide(
            sum_increments(flow.total, "CAST(0 AS DECIMAL(38, 2))"), month_count
        )
        for flow in FLOWS
    }
    features = monthly_features.join(
        _history_increments(history, dictionaries.directions, transaction_count),
        "user_id",
        "left",
    )
    features = flag_new_customers(features.withColumns(averages)).drop(
        "steps", "row_count"
    )
    return features.withColumnRenamed("month_year", "run_month")


def _history_increments(
    df: DataFrame, directions: Directions, transaction_count: int
) -> DataFrame:
    """Collect each customer's increments in totals and month count, by first visible run month."""
    df = df.withColumn(
        "known_from", F.greatest("first_run", F.add_months("month_year", 1))
    )
    partial_totals = aggregate_flow_totals(
        df, [*USER_MONTH_KEYS, "known_from"], directions
    )
    is_new_month = F.col("known_from") == F.min("known_from").over(
        Window.partitionBy(*USER_MONTH_KEYS)
    )
    return (
        by_customer(partial_totals, transaction_count)
        .withColumn("opens", is_new_month)
        .groupBy("user_id", "known_from")
        .agg(
            F.count_if("opens").alias("opens_month"),
            *(F.sum(x).alias(x) for x in TOTAL_COLUMNS),
        )
        .groupBy("user_id")
        .agg(
            F.collect_list(F.struct("known_from", "opens_month", *TOTAL_COLUMNS)).alias(
                "steps"
            )
        )
    )

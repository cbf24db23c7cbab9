"""Queries that apply incremental, idempotent updates to stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashtide.execution import new_scratch_folder
from cashtide.jobs.archiving import TransactionHistory
from cashtide.jobs.load_merging import merge_loads
from cashtide.jobs.lookup_refresh import RefreshableLookup
from cashtide.jobs.publishing import publish_runs
from cashtide.jobs.scheduling import RUN_DAY, ScoringSchedule
from cashtide.operators.line_parsing import parse_numbered_lines
from cashtide.sources.warehouse import Warehouse


def publish_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every archived scoring run into the serving table and return the result."""
    past_predictions = Warehouse(spark, data_dir).past_predictions
    return publish_runs(past_predictions, new_scratch_folder(spark, "serving"))


def merge_monthly_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every warehouse load into the stored monthly totals and return the result."""
    warehouse = Warehouse(spark, data_dir)
    return merge_loads(
        warehouse.transactions,
        warehouse.directions,
        new_scratch_folder(spark, "totals"),
    )


def append_files_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history partitioned by month, append the inbox files and return monthly totals."""
    warehouse = Warehouse(spark, data_dir)
    history = TransactionHistory(spark, new_scratch_folder(spark, "history"))
    history.start_with(warehouse.transactions)
    history.add_files(
        parse_numbered_lines(warehouse.inbox_lines), loaded_on=date.today()
    )
    return history.month_summary()


def refresh_returning_user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the inbox files into the returning-user lookup and return the result."""
    warehouse = Warehouse(spark, data_dir)
    lookup_store = RefreshableLookup(
        spark, new_scratch_folder(spark, "lookup"), warehouse.directions
    )
    lookup_store.start_with(warehouse.transactions)
    lookup_store.add_files(parse_numbered_lines(warehouse.inbox_lines))
    return lookup_store.lookup.read()


def run_scoring_schedule(
    spark: SparkSession, data_dir: str, run_day: int = RUN_DAY
) -> DataFrame:
    """Score each month as of its run day and flag the predictions served after the last run."""
    warehouse = Warehouse(spark, data_dir)
    schedule = ScoringSchedule(spark, new_scratch_folder(spark, "schedule"), run_day)
    schedule.run_due(warehouse.transactions, warehouse.dictionaries, warehouse.models)
    return schedule.predictions()

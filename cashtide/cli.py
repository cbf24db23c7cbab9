"""Command-line interface with one subcommand per job. Paths may use any Spark-supported file system."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.execution import new_scratch_folder
from cashtide.jobs import (
    exploration,
    extracts,
    ingestion,
    preparation,
    reporting,
    scoring,
    training,
    tuning,
)
from cashtide.jobs.archiving import TransactionHistory
from cashtide.jobs.load_merging import merge_loads
from cashtide.jobs.publishing import publish_runs
from cashtide.jobs.scheduling import ScoringSchedule
from cashtide.plans import settings
from cashtide.plans.scoring import load_deployed_assets
from cashtide.schema import INTEGER_IDS, TEXT_IDS
from cashtide.session import build_session
from cashtide.sources.dictionaries import read_dictionaries, read_directions
from cashtide.sources.model_folder import ModelFolder
from cashtide.sources.parquet_tables import is_parquet, read_parquet_in_splits
from cashtide.sources.prediction_files import read_prediction_files
from cashtide.sources.transaction_files import read_transaction_files
from cashtide.sources.warehouse import Warehouse
from cashtide.streaming.scoring import FileScoringJob


class _Option(NamedTuple):
    meaning: str
    short: str | None = None
    parse: Callable[[str], object] = str
    default: str | None = None


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


_OPTIONS = {
    "input": _Option("a CSV file or a folder of them", "-i"),
    "model": _Option("the model folder", "-m"),
    "output": _Option("the folder to write to", "-o"),
    "history": _Option(
        "the transactions: a .parquet table, or CSV files to be ingested first"
    ),
    "loads": _Option("a Parquet table of whole days of loads, with loaded_on"),
    "types": _Option("the type dictionary: a CSV file or a .parquet table"),
    "mcc-groups": _Option(
        "the merchant category dictionary: a CSV file or a .parquet table"
    ),
    "warehouse": _Option("the folder of the warehouse tables"),
    "month": _Option("the calendar month, as yyyy-MM", parse=_month),
    "today": _Option(
        "the day up to which runs are due, as yyyy-MM-dd", parse=date.fromisoformat
    ),
    "id-type": _Option(
        f"the customer ids: {INTEGER_IDS} or {TEXT_IDS}", default=INTEGER_IDS
    ),
    "scored-at": _Option(
        "the time of the run, in ISO format", parse=datetime.fromisoformat
    ),
}


def score(spark: SparkSession, args: Namespace) -> None:
    """Predict each customer's cash flows from transaction files and report accuracy."""
    scoring.batch_score(spark, args.input, args.model, args.output, args.id_type)


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Write an accuracy report for saved predictions."""
    reporting.write_report(
        read_prediction_files(spark, args.input, TEXT_IDS), args.output
    ).show()


def compare(spark: SparkSession, args: Namespace) -> None:
    """Write an accuracy report for each prediction file in a folder."""
    reporting.evaluate_deliveries(spark, args.input, args.output).show()


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest transaction files into a typed table and quarantine malformed lines."""
    ingestion.ingest_files(spark, args.input, args.output, args.id_type)


def explore(spark: SparkSession, args: Namespace) -> None:
    """Profile the transaction history and summarize cash-flow autocorrelation and volatility."""
    directions = read_directions(spark, args.types)
    sample_args = (settings.TRAJECTORY_SAMPLE_SIZE, settings.SAMPLE_SEED)
    exploration.explore(
        _load_history(spark, args), directions, args.output, *sample_args
    ).show()


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the transaction history as CSV files partitioned by month."""
    extracts.export_months(_load_history(spark, args), args.output)


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Write the pruned training table, the dictionaries and the history lookup."""
    dictionaries = read_dictionaries(spark, args.types, args.mcc_groups)
    history = training.require_history(_load_history(spark, args))
    preparation.prepare_training(history, dictionaries, args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the six models on the transaction history and write a complete model folder."""
    dictionaries = read_dictionaries(spark, args.types, args.mcc_groups)
    history = training.require_history(
        _load_history(spark, args, new_scratch_folder(spark, "history"))
    )
    training.train_model_folder(history, dictionaries, args.output)


def release(spark: SparkSession, args: Namespace) -> None:
    """Prune the training table, tune and train the models, and overwrite the model folder."""
    dictionaries = read_dictionaries(spark, args.types, args.mcc_groups)
    history = training.require_history(_load_history(spark, args))
    tuning.release_models(history, dictionaries, args.model, args.output)


def schedule(spark: SparkSession, args: Namespace) -> None:
    """Execute the monthly scoring runs that are due and update their serving table."""
    model_folder = ModelFolder(spark, args.model)
    loads = spark.read.parquet(args.loads)
    deployed_assets = model_folder.load_dictionaries(), model_folder.load_models()
    ScoringSchedule(spark, args.output).run_due(loads, *deployed_assets, args.today)


def package(spark: SparkSession, args: Namespace) -> None:
    """Export a warehouse's deployed models to a model folder and verify that it loads."""
    model_folder = ModelFolder(spark, args.output)
    model_folder.save(load_deployed_assets(Warehouse(spark, args.warehouse)))
    model_folder.load()


def sample(spark: SparkSession, args: Namespace) -> None:
    """Write a sample scoring input: one month of transactions for randomly sampled customers."""
    transactions = _load_history(spark, args)
    directions = read_directions(spark, args.types)
    sample_args = (settings.EXTRACT_SAMPLE_SIZE, settings.SAMPLE_SEED)
    extracts.write_sample_extract(
        transactions, directions, args.output, args.month, *sample_args
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Upsert the saved predictions of a scoring run into the serving table."""
    run_metadata = {"run_month": F.lit(args.month), "scored_at": F.lit(args.scored_at)}
    publish_runs(
        read_prediction_files(spark, args.input).withColumns(run_metadata), args.output
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Append new transaction files, identified by name, to the month-partitioned history."""
    parsed = read_transaction_files(spark, args.input)
    TransactionHistory(spark, args.output).add_files(parsed, loaded_on=date.today())


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new warehouse loads into the stored monthly totals."""
    merge_loads(
        spark.read.parquet(args.loads), read_directions(spark, args.types), args.output
    )


def rescore(spark: SparkSession, args: Namespace) -> None:
    """Update the stored predictions from files that have arrived since the last run."""
    job = FileScoringJob(spark, args.output, ModelFolder(spark, args.model).load())
    job.score_folder(args.input)


_COMMANDS = {
    score: ("input", "model", "output", "id-type"),
    evaluate: ("input", "output"),
    compare: ("input", "output"),
    ingest: ("input", "output", "id-type"),
    explore: ("history", "types", "output"),
    export: ("history", "output"),
    prepare: ("history", "types", "mcc-groups", "output", "id-type"),
    train: ("history", "types", "mcc-groups", "output", "id-type"),
    release: ("history", "types", "mcc-groups", "model", "output", "id-type"),
    schedule: ("loads", "model", "today", "output"),
    package: ("warehouse", "output"),
    sample: ("history", "types", "month", "output"),
    publish: ("input", "month", "scored-at", "output"),
    archive: ("input", "output"),
    merge: ("loads", "types", "output"),
    rescore: ("input", "model", "output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(prog="cashtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for command, option_names in _COMMANDS.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(run=command, id_type=INTEGER_IDS)
        for name in option_names:
            option = _OPTIONS[name]
            flags = filter(None, (option.short, f"--{name}"))
            kwargs = (
                {"default": option.default} if option.default else {"required": True}
            )
            subparser.add_argument(
                *flags, type=option.parse, help=option.meaning, **kwargs
            )
    args = parser.parse_args(argv)
    args.run(build_session(f"cashtide {args.name}"), args)


def _load_history(
    spark: SparkSession, args: Namespace, folder: str | None = None
) -> DataFrame:
    """Load the history, first ingesting CSV input into ``folder`` (default: the output folder)."""
    if is_parquet(args.history):
        return read_parquet_in_splits(spark, args.history)
    accepted_df = ingestion.ingest_files(
        spark, args.history, folder or args.output, args.id_type
    )
    print(
        f"Unreadable lines of the history are listed in {folder or args.output}/quarantine."
    )
    return accepted_df.drop("file_name")

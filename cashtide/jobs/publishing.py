"""Publish each customer's latest predictions to the serving table read by the live app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.operators.rows import latest_per_key
from cashtide.schema import (
    PAST_PREDICTIONS_SCHEMA,
    TOTAL_COLUMNS,
    USER_KEYS,
    build_schema,
)
from cashtide.sources.keyed_table import KeyedTable, keep_latest

# Order by run month first so that rerunning an old month never overwrites a newer one.
_FRESHNESS = ("run_month", "scored_at")

_SCHEMA = build_schema(
    *(field for field in PAST_PREDICTIONS_SCHEMA if field.name not in TOTAL_COLUMNS)
)


def serving_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each customer's latest predictions."""
    return KeyedTable(spark, folder, _SCHEMA, USER_KEYS, keep_latest(*_FRESHNESS))


def publish_runs(predictions: DataFrame, folder: str) -> DataFrame:
    """Upsert each new scoring run, identified by ``scored_at``, and return the serving table.

    The table is read-heavy, so it is compacted into a single snapshot.
    """
    table = serving_table(predictions.sparkSession, folder)
    deduplicated_df = latest_per_key(
        predictions.select(*_SCHEMA.names), ["scored_at", *USER_KEYS], ["run_month"]
    )
    table.upsert_each(
        deduplicated_df.withColumn("run", F.unix_micros("scored_at")), "run"
    )
    table.compact()
    return table.read()

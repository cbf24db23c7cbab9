"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cashtide import schema
from cashtide.operators.small_tables import create_local_relation
from cashtide.sources.warehouse import TABLE_SCHEMAS

DIRECTIONS = {"wag": "In", "pos": "Out", "dbt": "Out", "hld": "out", "adj": None}
HEADER = ",".join(schema.BASE_TRANSACTION_COLUMNS)


def to_money(amount) -> Decimal | None:
    """Convert an amount to a ``Decimal`` with two decimal places, matching the table schemas."""
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def day(text: str | None) -> date | None:
    """Parse a ``yyyy-MM-dd`` or ``yyyy-MM`` date, defaulting to the first of the month."""
    return None if text is None else date.fromisoformat((text + "-01")[:10])


def make_booking(
    user=1, on="2016-07-05", code="pos", mcc=None, amount=1, loaded=None, memo=None
):
    """Build a transaction row. The load date defaults to the transaction date."""
    return (
        user,
        day(on),
        code,
        mcc,
        to_money(amount),
        memo,
        day(loaded or on or "2016-07-31"),
    )


def transactions(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a transactions DataFrame from ``make_booking`` rows."""
    return create_local_relation(spark, rows, schema.TRANSACTIONS_SCHEMA.toDDL())


def monthly_totals(
    spark: SparkSession, inflows_by_user: dict[int, dict[str, float]]
) -> DataFrame:
    """Build monthly totals from each customer's monthly inflows, with outflow set to twice the inflow."""
    rows = [
        (user, day(month), to_money(inflow), 2 * to_money(inflow))
        for user, inflows in inflows_by_user.items()
        for month, inflow in inflows.items()
    ]
    return create_local_relation(spark, rows, schema.MONTHLY_TOTALS_SCHEMA.toDDL())


def make_inbox(spark: SparkSession, files: dict[str, Sequence[str]]) -> DataFrame:
    """Build an inbox DataFrame with one row per line, numbered from 1 within each file."""
    rows = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    return create_local_relation(spark, rows, schema.INBOX_LINES_SCHEMA.toDDL())


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read the records of all CSV files under ``folder`` in path order. The folder must exist."""
    assert folder.is_dir(), f"{folder} was not written"
    records = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def run_duckdb_query(warehouse_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a warehouse directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{warehouse_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return sorted row tuples, comparing floats last so the order is robust to rounding errors."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (index, str(value))
            for index, value in enumerate(row)
            if not _is_float_or_null(value)
        ]
        return exact_values, [
            (value is None, value or 0.0) for value in row if _is_float_or_null(value)
        ]

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, warehouse_dir: str | Path, sql: str) -> None:
    """Assert that ``result`` has the same schema and rows as a DuckDB query on the warehouse."""
    actual = result.toArrow()
    expected = run_duckdb_query(warehouse_dir, sql)
    assert _get_normalized_schema(actual) == _get_normalized_schema(
        expected
    ), f"{_get_normalized_schema(actual)} != {_get_normalized_schema(expected)}"
    assert_same_rows(actual, expected)


def _is_float_or_null(value) -> bool:
    return value is None or isinstance(value, float)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _get_normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, omitting details such as time zones and list item fields."""
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]

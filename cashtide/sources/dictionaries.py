"""Manually maintained dictionaries of transaction types and merchant categories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.operators.features import Vocabulary
from cashtide.operators.small_tables import collect_bounded
from cashtide.sources.parquet_tables import is_parquet

# Each code becomes two feature columns, so a file over this limit is treated as invalid input.
MAX_DICTIONARY_LINES = 20_000


def load_dictionary(lines: DataFrame, code_col: str, value_col: str) -> dict:
    """Map each code to the value on its last line, ordering codes by first occurrence."""
    entries = lines.filter(F.isnotnull(code_col)).select("line_no", code_col, value_col)
    rows = collect_bounded(entries, f"dictionary of {code_col}", MAX_DICTIONARY_LINES)
    return {
        row[code_col]: row[value_col]
        for row in sorted(rows, key=lambda row: row.line_no)
    }


@dataclass(frozen=True)
class Dictionaries:
    """Mappings from transaction type to direction and from merchant category to explanation."""

    directions: dict[str, str | None]
    mcc_groups: dict[int, str | None]

    @property
    def vocabulary(self) -> Vocabulary:
        """The codes from both dictionaries."""
        return Vocabulary(tuple(self.directions), tuple(self.mcc_groups))


def read_dictionaries(
    spark: SparkSession, types_path: str, mcc_groups_path: str
) -> Dictionaries:
    """Read each dictionary from a CSV with a header or a ``.parquet`` table with ``line_no``."""
    mcc_groups = _read_numbered_lines(spark, mcc_groups_path)
    mcc_groups = mcc_groups.withColumn("mcc_group", F.expr("int(double(mcc_group))"))
    return Dictionaries(
        read_directions(spark, types_path),
        load_dictionary(mcc_groups, "mcc_group", "explanation"),
    )


def read_directions(spark: SparkSession, path: str) -> dict[str, str | None]:
    """Read only the transaction type dictionary. See ``read_dictionaries`` for the formats."""
    return load_dictionary(_read_numbered_lines(spark, path), "type", "direction")


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    if is_parquet(path):
        return spark.read.parquet(path)
    lines = spark.read.csv(path, header=True, escape='"', multiLine=True)
    return lines.withColumn("line_no", F.monotonically_increasing_id())

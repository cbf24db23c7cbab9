"""Helpers for building document keys and joining per-document results back to the input rows."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def document_key() -> Column:
    """Build the non-null ``doc`` key used to identify and sort documents."""
    fields = F.col("doc_id").cast("long").alias("id"), F.xxhash64(
        text_or_empty()
    ).alias("text_hash")
    return F.struct(*fields).alias("doc")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``doc`` key and ``text``, both non-null."""
    return docs.select(document_key(), text_or_empty().alias("text"))


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s+"), "")


def in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes (CRC32) to the given fold of five; null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(fold)


def join_doc_attributes(
    docs: DataFrame, attributes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join attributes on ``doc``, nesting input columns in a ``row`` struct to avoid collisions."""
    return docs.select(document_key(), F.struct("*").alias("row")).join(
        attributes, "doc", how
    )


def unpack_row(joined: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, replacing any with the same name."""
    names = joined.schema["row"].dataType.names
    row_columns = [results.pop(name.lower(), F.col("row")[name]) for name in names]
    # Apply the final names last, or Spark could resolve a result against an input column ``row``.
    aliased = (
        column.alias(f"c{i}")
        for i, column in enumerate([*row_columns, *results.values()])
    )
    return joined.select(*aliased).toDF(*names, *results)


def or_empty(array: Column | str) -> Column:
    """Return the array column with nulls replaced by empty arrays."""
    return F.coalesce(array, F.array())

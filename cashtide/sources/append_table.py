"""Append-only Parquet table with exactly-once ingestion of batches and delivered files."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cashtide.execution import cached, run_concurrently
from cashtide.operators.line_parsing import (
    FILE_COUNTS_SCHEMA,
    REJECTED_LINES_SCHEMA,
    ParsedLines,
)
from cashtide.operators.small_tables import join_lookup
from cashtide.sources.commits import Commit, CommitLog, read_commits
from cashtide.sources.deliveries import deduplicate_deliveries

_ROWS, _FILES = "rows", "files"


class AppendTable:
    """A table that commits rows, source file metadata and rejected lines atomically.

    An instance sees a snapshot of the table from when it was opened, plus its own appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._partition_by = partition_by
        self._log = CommitLog(spark, folder)

    @property
    def commits(self) -> list[Commit]:
        """The committed appends, oldest first."""
        return list(self._log)

    def append(self, label: str, df: DataFrame) -> bool:
        """Append ``df`` unless ``label`` is already committed. Return whether it was appended."""
        if self._log.find(_ROWS, label):
            return False
        with self._log.commit(_ROWS, label) as commit:
            self._write_rows(df, commit)
        return True

    def append_files(
        self, parsed: ParsedLines, to_rows: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Ingest files whose names have not been seen before. Return whether there were any.

        Deliveries are deduplicated by name, keeping all chunks of the one whose path sorts first.
        ``to_rows`` transforms the accepted lines into rows of this table.
        """
        with cached(parsed.verdicts) as validated_lines:
            incoming_files = deduplicate_deliveries(
                validated_lines.select("source", "file_name").distinct()
            )
            new_files = incoming_files.join(
                self.files(), "file_name", "left_anti"
            ).select("source")
            validated_lines = join_lookup(
                validated_lines, new_files, ["source"], "left_semi"
            )
            if validated_lines.isEmpty():
                return False
            new_lines = ParsedLines(validated_lines)
            with self._log.commit(_FILES, "delivery") as commit:
                run_concurrently(
                    self.spark,
                    lambda: self._write_rows(to_rows(new_lines.accepted), commit),
                    lambda: new_lines.file_counts.write.parquet(
                        self._path("files", commit)
                    ),
                    lambda: new_lines.rejected.write.parquet(
                        self._path("quarantine", commit)
                    ),
                )
        return True

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the rows from the given commits, or from all commits by default."""
        return self._read(
            "rows", self.schema, self.commits if commits is None else commits
        )

    def files(self) -> DataFrame:
        """Return the ingested files with their accepted and rejected line counts."""
        return self._read("files", FILE_COUNTS_SCHEMA, self._file_commits())

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from all ingested files."""
        return self._read("quarantine", REJECTED_LINES_SCHEMA, self._file_commits())

    def _file_commits(self) -> list[Commit]:
        return [commit for commit in self.commits if commit.kind == _FILES]

    def _write_rows(self, df: DataFrame, commit: Commit) -> None:
        writer = df.to(self.schema).write.partitionBy(*self._partition_by)
        writer.parquet(self._path("rows", commit))

    def _read(
        self, dataset: str, schema: StructType, commits: Sequence[Commit]
    ) -> DataFrame:
        df = read_commits(
            self.spark, posixpath.join(self.folder, dataset), schema, commits
        )
        return df.select(*schema.names)

    def _path(self, dataset: str, commit: Commit) -> str:
        return commit.path_in(posixpath.join(self.folder, dataset))

"""Parquet table with one row per key and idempotent upserts."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cashtide.execution import cached
from cashtide.operators.rows import latest_per_key
from cashtide.operators.small_tables import collect_bounded
from cashtide.sources import filesystem
from cashtide.sources.commits import COMMIT_COLUMN, Commit, CommitLog, read_commits

# Reduces the versions of each key to one row. The ``commit`` column increases with each upsert.
MergeRule = Callable[[DataFrame, Sequence[str]], DataFrame]

_MERGED, _CHANGES = "merged", "changes"
_MONTH_COLUMN = "month_year"

# Compaction includes an older run if it is at most this many times the total size of newer runs.
_TIER_RATIO = 2

# Maximum number of key ranges pushed down to a scan.
_MAX_RANGES = 32


def keep_latest(*order_by: str) -> MergeRule:
    """Build a merge rule that keeps the last row by ``order_by``; ties go to the latest upsert."""

    def merge(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Keys are unique within a file, so deduplicating before the shuffle would not help.
        return latest_per_key(
            versions.repartition(*keys), keys, [*order_by, COMMIT_COLUMN]
        )

    return merge


def sum_values(*, largest: Sequence[str] = ()) -> MergeRule:
    """Build a merge rule that sums values per key, but takes the maximum of ``largest`` columns."""

    def merge(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
        return versions.groupBy(*keys).agg(
            *(
                (F.max if name in largest else F.sum)(name).cast(data_type).alias(name)
                for name, data_type in versions.drop(*keys, COMMIT_COLUMN).dtypes
            )
        )

    return merge


class KeyedTable:
    """A merge-on-read table whose leading columns form its primary key.

    Each upsert writes only its own rows, as a run sorted by month and key, and reads merge the runs
    by key. Once more than ``max_pending`` runs are pending, size-tiered compaction merges the newest
    runs of similar size. A large run is thus only rewritten after a comparable amount of new data.

    An instance sees a snapshot of the table from when it was opened, plus its own upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        merge: MergeRule = keep_latest(),
        max_pending: int = 16,
    ) -> None:
        if schema.names[: len(keys)] != list(keys):
            raise ValueError(f"the schema must start with the keys {', '.join(keys)}")
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self._merge = merge
        self._max_pending = max_pending
        self._log = CommitLog(spark, folder)

    def holds(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return self._log.find(_CHANGES, label) is not None

    def upsert(self, label: str, df: DataFrame, note: Any = None) -> bool:
        """Atomically upsert rows with unique keys, unless ``label`` is already committed.

        ``note`` is stored as JSON metadata in the same commit. Return whether the table changed.
        """
        if df.schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"expected {self.schema.toDDL()}, but got {df.schema.toDDL()}"
            )
        if self.holds(label):
            return False
        self._write(_CHANGES, label, df, note)
        if len(runs := self._runs()) - 1 > self._max_pending:
            self._fold(self._newest_tier(runs))
        return True

    def note(self) -> Any:
        """Return the metadata of the latest upsert, or None if the table has no commits."""
        return self._log.note(self._log[-1]) if self._log else None

    def upsert_each(self, df: DataFrame, batch_col: str) -> None:
        """Run one upsert per distinct value of the extra column ``batch_col``, in ascending order.

        The input is computed once and cached in sorted order, so each upsert reads only its batch.
        """
        with cached(df.sortWithinPartitions(batch_col)) as backlog:
            for (value,) in sorted(
                collect_bounded(
                    backlog.select(batch_col).distinct(), f"values of {batch_col}"
                )
            ):
                self.upsert(
                    f"{batch_col}-{value}",
                    backlog.filter(F.col(batch_col) == value).drop(batch_col),
                )

    def compact(self) -> None:
        """Compact all runs into one, so that reads do not need to merge."""
        if len(runs := self._runs()) > 1:
            self._fold(runs)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        runs = self._runs()
        return self._current(self._stored(runs), runs)

    def touched_by(self, label: str, join_keys: Sequence[str]) -> DataFrame:
        """Return the current rows that match a committed upsert on the key columns ``join_keys``.

        Only versions of matching rows are merged. Each affected month's key range is pushed down
        to the scan; because runs are sorted, Parquet's page index skips data outside those ranges.
        """
        commit = self._log.find(_CHANGES, label)
        runs = self._runs()
        if runs == [commit]:
            return self.read()
        changed_keys = self._stored([commit]).select(*join_keys)
        versions = self._stored(runs).filter(_key_range_predicate(changed_keys))
        return self._current(
            versions.join(changed_keys.distinct(), list(join_keys), "left_semi"), runs
        )

    def superseded_folders(self) -> list[str]:
        """List folders superseded by compaction, which can be deleted once no job reads them."""
        runs = self._runs()
        return [
            commit.path_in(self.folder) for commit in self._log if commit not in runs
        ]

    def _runs(self) -> list[Commit]:
        """Return the commits that make up the current snapshot, oldest first."""
        runs, end = [], len(self._log)
        while end:
            runs.append(self._log[end - 1])
            end = _first_upsert_index(runs[-1])
        return runs[::-1]

    def _newest_tier(self, runs: list[Commit]) -> list[Commit]:
        sizes = [
            filesystem.get_size_bytes(self.spark, run.path_in(self.folder))
            for run in runs
        ]
        start = len(runs) - 2
        while start > 0 and sizes[start - 1] <= _TIER_RATIO * sum(sizes[start:]):
            start -= 1
        return runs[start:]

    def _fold(self, latest_runs: list[Commit]) -> None:
        merged_df = self._current(self._stored(latest_runs), latest_runs)
        self._write(
            _MERGED, str(_first_upsert_index(latest_runs[0])), merged_df, self.note()
        )

    def _write(self, kind: str, label: str, df: DataFrame, note: Any) -> None:
        sort_cols = (
            [_MONTH_COLUMN, self.keys[0]]
            if _MONTH_COLUMN in self.keys
            else self.keys[:1]
        )
        with self._log.commit(kind, label, note) as commit:
            df.sortWithinPartitions(*sort_cols).write.parquet(
                commit.path_in(self.folder)
            )

    def _stored(self, commits: Sequence[Commit]) -> DataFrame:
        return read_commits(self.spark, self.folder, self.schema, commits)

    def _current(self, versions: DataFrame, runs: Sequence[Commit]) -> DataFrame:
        return (self._merge(versions, self.keys) if len(runs) > 1 else versions).drop(
            COMMIT_COLUMN
        )


def _first_upsert_index(run: Commit) -> int:
    """Return the commit log index of the oldest upsert in a run."""
    return int(run.label if run.kind == _MERGED else run.number)


def _key_range_predicate(keys_df: DataFrame) -> Column:
    """Build a pushdown predicate from the keys' min/max ranges, per month if they include one."""
    month_bucket = F.pmod(
        F.year(_MONTH_COLUMN) * 12 + F.month(_MONTH_COLUMN), F.lit(_MAX_RANGES)
    )
    min_max_exprs = (
        F.array(F.min(name), F.max(name)).cast("array<string>")
        for name in keys_df.columns
    )
    ranges_df = keys_df.groupBy(
        month_bucket if _MONTH_COLUMN in keys_df.columns else F.lit("all")
    ).agg(*min_max_exprs)

    def build_predicate(key_range: Sequence) -> Column:
        conditions = (
            F.col(name).between(*(F.lit(bound).cast(data_type) for bound in bounds))
            for (name, data_type), bounds in zip(
                keys_df.dtypes, key_range[1:], strict=True
            )
        )
        return reduce(operator.and_, conditions)

    key_ranges = collect_bounded(ranges_df, "ranges of keys", _MAX_RANGES + 1)
    return reduce(operator.or_, map(build_predicate, key_ranges), F.lit(False))

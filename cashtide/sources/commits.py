"""Commit log for atomic, at-most-once writes to a plain folder."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from cashtide.schema import build_schema
from cashtide.sources import filesystem

COMMIT_COLUMN = "commit"

# Commit markers per folder. Paging keeps each listing bounded as a table's history grows.
PAGE_SIZE = 256


class Commit(NamedTuple):
    """A completed write. Names sort in commit order."""

    number: str
    kind: str
    attempt: str
    label: str

    @property
    def name(self) -> str:
        """The name of the commit's marker file."""
        return "_".join(self)

    def path_in(self, folder: str) -> str:
        """Return the path of this commit's partition in a Parquet table."""
        return posixpath.join(folder, f"{COMMIT_COLUMN}={self.name}")


def read_commits(
    spark: SparkSession, folder: str, schema: StructType, commits: Sequence[Commit]
) -> DataFrame:
    """Read the given commits in a single scan, including the ``commit`` partition column."""
    schema = build_schema(*schema, **{COMMIT_COLUMN: StringType()})
    reader = spark.read.schema(schema)
    if commits:
        reader = reader.option("basePath", folder)
    return reader.parquet(*(commit.path_in(folder) for commit in commits))


class CommitLog(Sequence[Commit]):
    """A snapshot of a folder's commits at open time, plus those made through this instance.

    Each attempt writes to a unique path and commits by creating an empty marker file. Readers only
    see data that has a marker, so partial output from failed attempts is never visible, and nothing
    is renamed or overwritten. Concurrent writers to the same folder are not supported.

    Opening the log lists one page of markers; other pages are loaded lazily.
    Label lookups use an index file that each attempt writes under its label.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._page_number, self._page = -1, []
        last_page = self._last_page_number()
        self._length = last_page * PAGE_SIZE + len(self._load_page(last_page))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> Commit:
        page_number, offset = divmod(range(self._length)[index], PAGE_SIZE)
        if page_number != self._page_number or offset >= len(self._page):
            return self._load_page(page_number)[offset]
        return self._page[offset]

    def find(self, kind: str, label: str) -> Commit | None:
        """Return the latest commit with this kind and label, or None if there is none."""
        attempts = self._list(self._label_folder(kind, label))
        committed = (
            c
            for c in attempts
            if int(c.number) < len(self) and self[int(c.number)] == c
        )
        return max(committed, default=None)

    def note(self, commit: Commit) -> Any:
        """Return the metadata stored with a commit."""
        folder = self._label_folder(commit.kind, commit.label)
        return filesystem.read_json(self._spark, posixpath.join(folder, commit.name))

    @contextmanager
    def commit(self, kind: str, label: str, note: Any = None) -> Iterator[Commit]:
        """Yield a new commit to write to, and publish it if the block exits without an error."""
        label_folder = self._label_folder(kind, label)
        page_folder = self._page_folder(len(self) // PAGE_SIZE)
        commit = Commit(f"{len(self):09d}", kind, uuid.uuid4().hex[:12], label)
        yield commit
        if filesystem.count_files(self._spark, page_folder, f"{commit.number}_*"):
            raise RuntimeError(
                f"another writer has committed to {self._folder}; open it anew"
            )
        filesystem.write_json(
            self._spark, posixpath.join(label_folder, commit.name), note
        )
        filesystem.create_marker(self._spark, posixpath.join(page_folder, commit.name))
        self._length += 1

    def _last_page_number(self) -> int:
        """Find the last page by exponential search, relying on contiguous page numbers."""
        last_page, step = 0, 1
        while step:
            if filesystem.exists(self._spark, self._page_folder(last_page + step)):
                last_page, step = last_page + step, step * 2
            else:
                step //= 2
        return last_page

    def _load_page(self, page_number: int) -> list[Commit]:
        page = self._list(self._page_folder(page_number))
        self._page_number, self._page = page_number, page
        return page

    def _list(self, folder: str) -> list[Commit]:
        names = filesystem.list_names(self._spark, folder)
        return [Commit(*name.split("_", maxsplit=3)) for name in names]

    def _page_folder(self, page_number: int) -> str:
        return posixpath.join(self._folder, "_commits", str(page_number))

    def _label_folder(self, kind: str, label: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9._-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, '.', '_' and '-': {label!r}"
            )
        return posixpath.join(self._folder, "_labels", f"{kind}_{label}")

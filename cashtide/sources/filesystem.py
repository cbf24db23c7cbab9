"""Small-file I/O and listing helpers for any Hadoop file system available to the Spark session."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of an existing file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_hidden_names(spark: SparkSession, path: str) -> list[str]:
    """List names starting with ``_`` or ``.`` under a folder, or a hidden file's own name.

    Hidden folders are not traversed. Each level is filtered in the JVM, so only hidden names
    need to be fetched individually over Py4J.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        return [name for name in [hadoop_path.getName()] if name.startswith(("_", "."))]

    def glob_status(*segments: str) -> Sequence[JavaObject]:
        return (
            fs.globStatus(_resolve_hadoop_path(spark, posixpath.join(*segments))[1])
            or []
        )

    names = []
    while glob_status(path):
        names += [status.getPath().getName() for status in glob_status(path, "[_.]*")]
        path = posixpath.join(path, "[!_.]*")
    return sorted(names)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_files(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths under a folder that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, posixpath.join(folder, pattern))
    return len(fs.globStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which becomes visible atomically on every file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file, raising ``FileNotFoundError`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""Helpers for small metadata files on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``, or of all files under it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    folder = posixpath.join(parent, f"temporary-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


class Journal:
    """An append-only log of numbered JSON files. Entries are immutable and written atomically.

    Supports a single writer and any number of concurrent readers.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._known = 0
        self._latest: dict[str, Any] | None = None

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or None. Uses exponential search because listing cost grows with the history."""
        latest_number, stride = self._known, 1
        while stride:
            if exists(self._spark, self._entry_path(latest_number + stride)):
                latest_number = latest_number + stride
                stride = stride * 2
            else:
                stride //= 2
        if latest_number != self._known:
            self._known, self._latest = latest_number, read_json(
                self._spark, self._entry_path(latest_number)
            )
        return self._latest

    def add(self, entry: dict[str, Any]) -> None:
        """Append ``entry`` after the last one read or written. Raise ``FileExistsError`` on a write conflict."""
        write_json(self._spark, self._entry_path(self._known + 1), entry)
        self._known, self._latest = self._known + 1, entry

    def _entry_path(self, number: int) -> str:
        return posixpath.join(self._folder, f"{number:010d}.json")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file by renaming a hidden temporary file, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job in the meantime")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

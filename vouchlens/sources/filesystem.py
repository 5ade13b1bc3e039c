"""File system operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so they accept any path that Spark does. They operate on paths and
marker files only, never on table rows.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int


def join(base_path: str, *parts: str) -> str:
    """Join path components onto `base_path`, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._class("org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def find(self, base_path: str, pattern: str) -> list[FileInfo]:
        """List the entries under `base_path` that match a glob pattern, sorted by path."""
        fs, hadoop_path = self._resolve(join(base_path, pattern))
        statuses = fs.globStatus(hadoop_path) or []
        return sorted(
            FileInfo(f.getPath().toString(), f.getLen(), f.getModificationTime())
            for f in statuses
        )

    def touch(self, path: str) -> None:
        """Create an empty marker file. It has no content, so a partial write is impossible."""
        fs, hadoop_path = self._resolve(path)
        fs.createNewFile(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        fs, hadoop_path = self._resolve(destination)
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not move {source} to {destination}.")

    def _class(self, name: str):
        return getattr(self._jvm, name)

    def _resolve(self, path):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


class ManagedFolder:
    """A new, uniquely named directory. These are the only paths this library ever deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str) -> None:
        self._spark = spark
        self.path = join(parent_dir, f"{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        fs, hadoop_path = HadoopFileSystem(self._spark)._resolve(self.path)
        fs.delete(hadoop_path, True)

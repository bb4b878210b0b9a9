"""A versioned JSON commit log on any Hadoop-compatible file system, for job state that must survive a restart."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def to_absolute_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` if it is absolute, otherwise the fully qualified path that Spark would resolve it to."""
    fs, path = _resolve_hadoop_path(spark, location)
    return location if path.isAbsolute() else fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move the ``source`` directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{source} cannot be moved to {target}")


class CommitLog:
    """An append-only directory of JSON commits, versioned from 1. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark._jvm
        self._files, self._folder = _resolve_hadoop_path(spark, folder)

    def _note_path(self, version: int) -> Any:
        return self._folder.suffix(f"/{version:08d}.json")

    def _is_missing(self, version: int) -> bool:
        return not self._files.exists(self._note_path(version))

    def latest_version(self) -> int:
        """Return the latest version, or 0 if the log is empty.

        Versions are contiguous, so a binary search avoids listing the directory.
        """
        upper_bound = 1
        while not self._is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_missing
            )
            - 1
        )

    def read(self, version: int | None = None) -> dict[str, Any] | None:
        """Return the commit at ``version`` (the latest by default), or None if it does not exist."""
        version = self.latest_version() if version is None else version
        if version < 1 or self._is_missing(version):
            return None
        stream = self._files.open(self._note_path(version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add(self, commit: dict[str, Any]) -> dict[str, Any]:
        """Atomically append a commit and return it with its assigned ``version``."""
        commit = {**commit, "version": self.latest_version() + 1}
        temp_path = self._folder.suffix(f"/_draft-{uuid.uuid4().hex}")
        final_path = self._note_path(commit["version"])
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(commit).encode()))
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(
                f"Another writer has already written {final_path.toString()}"
            )
        return commit

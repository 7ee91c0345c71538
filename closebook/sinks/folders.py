"""Folder utilities and a commit log for any Hadoop-compatible file system."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API, so it works with any path that Spark supports."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._to_path = self._hadoop.Path
        self.location = self._to_path(path)
        self.files = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def is_local(self) -> bool:
        return self.files.getUri().getScheme() == "file"

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob pattern, or an empty list if the folder does not exist."""
        if not self.files.exists(self.location):
            return []
        names = (
            status.getPath().getName()
            for status in self.files.listStatus(self.location)
        )
        return sorted(name for name in names if fnmatchcase(name, pattern))

    def has(self, name: str) -> bool:
        return self.files.exists(self._to_path(self.location, name))

    def read(self, name: str) -> str:
        stream = self.files.open(self._to_path(self.location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> None:
        """Create a file atomically; an existing file is never overwritten."""
        temp_path = self._to_path(self.location, f".draft-{uuid.uuid4().hex}")
        stream = self.files.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.has(name) or not self.files.rename(
            temp_path, self._to_path(self.location, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def move(self, name: str, target: str) -> None:
        """Move an entry (``.`` for the folder itself) to ``target``, overwriting any existing file."""
        destination = self._to_path(target)
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        self.files.mkdirs(destination.getParent())
        self._hadoop.FileUtil.rename(
            self.files, self._to_path(self.location, name), destination, options
        )


@contextmanager
def draft_in(spark: SparkSession, parent: str) -> Iterator[HadoopFolder]:
    """Yield a new hidden staging folder. Anything not moved out of it is deleted on exit."""
    staging_root = HadoopFolder(spark, f"{parent}/_draft-{uuid.uuid4().hex}")
    try:
        yield HadoopFolder(spark, f"{staging_root.path}/unfinished")
    finally:
        staging_root.files.delete(staging_root.location, True)


class CommitLog:
    """Append-only log of versioned JSON records. Each record is a commit, and the latest is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopFolder(spark, path)
        self._number = self._count_records()
        self.latest: dict | None = (
            json.loads(self._folder.read(self._name(self._number)))
            if self._number
            else None
        )

    def add(self, record: dict) -> None:
        """Commit a record; fails if another writer has committed since this log was opened.

        Simultaneous commits are detected only on file systems where rename does not overwrite, such as HDFS.
        """
        self._folder.publish(self._name(self._number + 1), json.dumps(record, indent=1))
        self._number += 1
        self.latest = record

    def _count_records(self) -> int:
        """Return the commit count. Versions are contiguous, so a binary search avoids listing the folder."""
        upper = 1
        while self._folder.has(self._name(upper)):
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            upper // 2,
            key=lambda n: not self._folder.has(self._name(n)),
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

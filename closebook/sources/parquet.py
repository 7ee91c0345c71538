"""Source tables stored as Parquet."""

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from closebook.sources.base import Source
from closebook.sources.schemas import SCHEMAS

SourceLike = Source | str | os.PathLike

# Caps the micro-batch size, which limits how much a stream reprocesses after a failure.
BYTES_PER_BATCH = 64 * 1024**3

# By default Spark skips files a week older than the newest one; raise the limit so late files are always processed.
MAX_FILE_AGE = "36500d"


class ParquetSource(Source):
    """A folder with one ``<table>.parquet`` per table, each a single file or a folder of files."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        files_per_batch: int | None = None,
    ):
        super().__init__(spark)
        self._files_per_batch = files_per_batch
        self.folder = os.fspath(folder).rstrip("/")

    def _load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str) -> DataFrame:
        """Return the table's files as a stream, oldest first, with the declared schema."""
        self.table(name)
        max_files = self._files_per_batch
        rate_limit = (
            {"maxFilesPerTrigger": max_files}
            if max_files
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )
        # Use a glob so that the path can match either a single file or a folder.
        path = f"{self.folder}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(maxFileAge=MAX_FILE_AGE, **rate_limit)
            .parquet(path)
        )


def open_source(
    spark: SparkSession, source: SourceLike, required_tables: Iterable[str] = ()
) -> Source:
    """Return ``source``, wrapped in a ``ParquetSource`` if it is a path, after validating ``required_tables``."""
    tables = source if isinstance(source, Source) else ParquetSource(spark, source)
    tables.check(required_tables)
    return tables

"""A month-partitioned Parquet table that supports atomic updates without a table format library."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from closebook.functions.months import Month, Period, format_month
from closebook.operators.joins import prefilter_by_ids
from closebook.sinks.folders import HadoopFolder, CommitLog

PARTITION_COLUMN = "stored_month"
NULL_MONTH_PARTITION = "none"
WRITE_TIME_FORMAT = "%Y%m%dT%H%M%S"

# A month with this many folders is compacted into one by the next append.
MAX_FOLDERS_PER_MONTH = 200


class MonthlyTable:
    """A table partitioned by the month of one column; every write is atomic and rewrites only the affected months.

    A write creates new Parquet folders and then commits a manifest of the folders that make up the table.
    An interrupted run leaves the last committed state readable. ``notes`` holds metadata committed with
    the data, which lets a job checkpoint its progress. Only one writer at a time is supported.

    Files are never deleted: ``superseded_folders`` lists the folders that a retention job may expire.
    """

    def __init__(self, spark: SparkSession, path: str, month_from: str | None = None):
        """``month_from`` is a date, timestamp or ``yyyy-MM`` column; if omitted, all rows go to one partition."""
        self.spark = spark
        self.path = path
        self._month_from = month_from
        self._journal = CommitLog(spark, f"{path}/_commits")

    @property
    def exists(self) -> bool:
        return self._journal.latest is not None

    @property
    def notes(self) -> dict[str, Any]:
        return self._journal.latest["notes"] if self.exists else {}

    @property
    def folders(self) -> dict[str, list[str]]:
        """The data folders of each month partition, relative to the table's path."""
        return self._journal.latest["folders"] if self.exists else {}

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        return StructType.fromJson(self._journal.latest["schema"])

    def paths(self, months: Iterable[str] | None = None) -> list[str]:
        selected_months = sorted(self.folders if months is None else set(months))
        return [
            f"{self.path}/{folder}"
            for month in selected_months
            for folder in self.folders.get(month, ())
        ]

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given month partitions."""
        return self.spark.read.schema(self.schema).parquet(*self.paths(months))

    def read_from(self, rows: DataFrame) -> DataFrame:
        """Read all partitions from the earliest month in ``rows`` onward."""
        start_month = min(self.months_of(rows), default=None) if self.folders else None
        return self.read(
            month for month in self.folders if start_month and month >= start_month
        )

    def months_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct month partition values of ``rows``."""
        return {row[0] for row in rows.select(self._month(rows)).distinct().collect()}

    def months_in(self, period: Period) -> list[str]:
        """Return the stored month partitions that fall within ``period``."""
        return [
            month
            for month in self.folders
            if month != NULL_MONTH_PARTITION and Month.parse(month) in period
        ]

    def missing(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the ``rows`` whose id in column ``key`` is not yet stored in their month partitions."""
        if not self.folders:
            return rows
        existing_ids = prefilter_by_ids(
            self.read(self.months_of(rows)).select(key), key, rows.select(key)
        )
        return rows.join(existing_ids, key, "left_anti")

    def create(self, schema: StructType | str) -> "MonthlyTable":
        """Create an empty table if it does not exist."""
        if not self.exists:
            self.commit(
                StructType.fromDDL(schema) if isinstance(schema, str) else schema, {}
            )
        return self

    def append(self, rows: DataFrame, **notes: Any) -> None:
        to_compact = [
            month
            for month, folders in self.folders.items()
            if len(folders) >= MAX_FOLDERS_PER_MONTH
        ]
        self.replace_months(
            rows.unionByName(self.read(to_compact)) if to_compact else rows,
            to_compact,
            **notes,
        )

    def append_missing(self, rows: DataFrame, key: str) -> None:
        """Append only the rows that are not yet stored, so reruns are idempotent."""
        self.append(self.missing(rows, key))

    def overwrite(self, rows: DataFrame, **notes: Any) -> None:
        self.replace_months(rows, self.folders, **notes)

    def replace_months(
        self, rows: DataFrame, months: Iterable[str], **notes: Any
    ) -> None:
        """Drop the ``months`` partitions and append ``rows`` in one commit."""
        self.commit(rows.schema, self._write(rows, self.new_folder()), months, **notes)

    def new_folder(self) -> str:
        """Return an unused folder, relative to the table's path, that readers ignore until it is committed."""
        return f"data/{datetime.now(UTC):{WRITE_TIME_FORMAT}}-{uuid.uuid4().hex[:12]}"

    def commit(
        self,
        schema: StructType,
        new_folders: Mapping[str, str],
        replaced_months: Iterable[str] = (),
        **notes: Any,
    ) -> None:
        """Atomically drop ``replaced_months`` and add each month's folder from ``new_folders``."""
        replaced_months = set(replaced_months)
        folders = {
            month: existing
            for month, existing in self.folders.items()
            if month not in replaced_months
        }
        if folders:
            self._check_columns(schema)
        table_schema = self.schema if folders else schema
        for month, folder in new_folders.items():
            folders[month] = [*folders.get(month, ()), folder]
        self._journal.add(
            {
                "schema": table_schema.jsonValue(),
                "folders": folders,
                "notes": {**self.notes, **notes},
            }
        )

    def superseded_folders(self, min_age: timedelta = timedelta(days=7)) -> list[str]:
        """Return data folders not in the latest commit; ``min_age`` must exceed the duration of any running write."""
        cutoff = f"{datetime.now(UTC) - min_age:{WRITE_TIME_FORMAT}}"
        old_writes = [
            folder
            for name, folder in self._subfolders("data").items()
            if name.partition("-")[0] <= cutoff
        ]
        candidates = {
            f"{self.path}/{folder}"
            for write in old_writes
            for folder in self._subfolders(write).values()
        }
        return sorted(candidates - set(self.paths()))

    def _check_columns(self, schema: StructType) -> None:
        if _column_types(schema) != _column_types(self.schema):
            raise ValueError(
                f"{self.path} holds {self.schema.simpleString()}, not {schema.simpleString()}"
            )

    def _write(self, rows: DataFrame, folder: str) -> dict[str, str]:
        """Write ``rows`` partitioned by month, rebalanced for even file sizes, and return each month's folder.

        Files are sorted by the first column, usually an id, so that id range filters skip most Parquet pages.
        """
        rebalanced_df = rows.withColumn(PARTITION_COLUMN, self._month(rows)).hint(
            "rebalance", PARTITION_COLUMN
        )
        sorted_df = rebalanced_df.sortWithinPartitions(
            PARTITION_COLUMN, rows.columns[0]
        )
        sorted_df.write.partitionBy(PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
        return self._subfolders(folder)

    def _month(self, rows: DataFrame) -> Column:
        if self._month_from is None:
            return lit(NULL_MONTH_PARTITION)
        is_string = dict(rows.dtypes)[self._month_from] == "string"
        return coalesce(
            self._month_from if is_string else format_month(self._month_from),
            lit(NULL_MONTH_PARTITION),
        )

    def _subfolders(self, folder: str) -> dict[str, str]:
        """Return the subfolders of ``folder``, keyed by name or, for partition folders, by partition value."""
        names = HadoopFolder(self.spark, f"{self.path}/{folder}").names()
        return {
            name.rpartition("=")[2]: f"{folder}/{name}"
            for name in names
            if not name.startswith(("_", "."))
        }


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}

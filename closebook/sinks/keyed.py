"""A month-partitioned table with upserts whose cost scales with the size of the change, not of the table."""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit

from closebook.operators.grouping import top_n_per_group
from closebook.operators.joins import broadcast_if_small, null_safe_join_condition
from closebook.sinks.table import PARTITION_COLUMN, MonthlyTable

PATCH_SUFFIX = "-patch"
VERSION, WITHDRAWN = "_version", "_withdrawn"

# A month with this many patches is compacted before the next upsert to limit read amplification.
MAX_PATCHES_PER_MONTH = 32


class KeyedTable(MonthlyTable):
    """A merge-on-read table with one row per ``key`` and month; key comparison is null-safe.

    Changes are appended as patches, and ``read`` returns the latest version of each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        month_from: str | None = None,
    ):
        super().__init__(spark, path, month_from)
        self.key = list(key)

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        paths = self.paths(months)
        patches = [path for path in paths if path.split("/")[-2].endswith(PATCH_SUFFIX)]
        base_df = self.spark.read.schema(self.schema).parquet(
            *sorted(set(paths) - set(patches))
        )
        if not patches:
            return base_df
        patch_df = self.spark.read.schema(
            self.schema.add(VERSION, "long").add(WITHDRAWN, "boolean")
        ).parquet(*patches)
        base_df, patch_df = (
            df.withColumn(PARTITION_COLUMN, self._month(df))
            for df in (base_df, patch_df)
        )
        merge_key = [PARTITION_COLUMN, *self.key]
        latest_df = top_n_per_group(
            patch_df, merge_key, [desc(VERSION), asc(WITHDRAWN)], 1, "_rank"
        ).filter(~col(WITHDRAWN))
        unchanged_df = _join_on_key(base_df, patch_df, merge_key, "left_anti")
        return unchanged_df.select(self.schema.names).union(
            latest_df.select(self.schema.names)
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``, scanning only the months present in ``rows``."""
        if not self.folders:
            return self.read()
        return _join_on_key(
            self.read(self.months_of(rows)), rows, self.key, "left_semi"
        )

    def upsert(
        self, rows: DataFrame, withdrawn: DataFrame | None = None, **notes: Any
    ) -> None:
        """Delete the ``withdrawn`` rows and upsert ``rows`` by key and month.

        ``withdrawn`` needs only the key columns and the ``month_from`` column. A row that moves to another month must
        be deleted from its old partition through ``withdrawn``.
        """
        if not self.folders:
            self.append(rows, **notes)
            return
        self._check_columns(rows.schema)
        if to_compact := [
            month
            for month, folders in self.folders.items()
            if len(folders) > MAX_PATCHES_PER_MONTH
        ]:
            self.replace_months(self.read(to_compact), to_compact)
        patch_df = rows.withColumn(WITHDRAWN, lit(False))
        version = self.notes.get(VERSION, 0) + 1
        if withdrawn is not None:
            patch_df = patch_df.unionByName(
                withdrawn.withColumn(WITHDRAWN, lit(True)), allowMissingColumns=True
            )
        written = self._write(
            patch_df.withColumn(VERSION, lit(version).cast("long")),
            self.new_folder() + PATCH_SUFFIX,
        )
        self.commit(self.schema, written, **notes, **{VERSION: version})


def _join_on_key(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.select(*(col(name).alias(f"_other_{name}") for name in key))
    return rows.join(
        broadcast_if_small(keys_df), null_safe_join_condition(key, "_other_"), how
    )

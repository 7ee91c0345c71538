"""Detect hot keys that are too large for one task and split their rows across tasks.

Sampling only affects how the work is partitioned. Every row is still processed, and results are the same
whichever keys the sample finds. A row's split is determined by its values alone, so the assignment is
deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    collect_set,
    desc,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from closebook.functions.columns import ColumnOrName, column
from closebook.session import get_int_setting, get_shuffle_parallelism

# Keys with fewer rows than this are never split.
MIN_HOT_ROWS_SETTING = "spark.closebook.skew.minHotRows"
DEFAULT_MIN_HOT_ROWS = 50_000

# Keys that reach this multiple of the minimum are always split, regardless of table size.
ALWAYS_HOT_FACTOR = 40
MAX_HOT_KEYS = 100_000

# Splits are hash-partitioned, so many small splits are needed to balance the load across tasks.
SPLITS_PER_TASK = 16
MAX_SPLITS = 8192

MIN_SAMPLED_ROWS_PER_HOT_KEY = 64
SAMPLED_ROWS_PER_SLICE = 16
SAMPLE_SEED, CUT_SEED = 1, 2

# Slice boundaries are serialized to JSON, whose default timestamp format would drop microseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table, identified by their ``hashes``; falsy when there are none.

    ``rows`` is their estimated total row count, and ``pieces`` is the target number of splits.
    """

    hashes: tuple[int, ...] = ()
    rows: int = 0
    pieces: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def covers(self, key: Sequence[ColumnOrName]) -> Column:
        """Return a boolean column that is true where the ``key`` columns hold a hot key."""
        return key_hash(key).isin(list(self.hashes))


def key_hash(key: Sequence[ColumnOrName]) -> Column:
    """Hash the key columns. An empty key hashes to 0, so all rows share one global key."""
    return xxhash64(*key) if key else lit(0).cast("bigint")


def _sample(
    rows: DataFrame, hash_columns: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample rows by hash. Unlike ``DataFrame.sample``, this can be pushed below a ``distinct`` or a union."""
    return rows.filter(xxhash64(lit(seed), *hash_columns) / 2.0**64 + 0.5 <= fraction)


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], row_id: Sequence[str] | None = ("id",)
) -> HotKeys:
    """Estimate the hot values of ``key`` from a sample.

    ``row_id`` identifies the rows within a key; pass None if duplicates should count as separate rows. A key is
    hot if it has at least half the average row count per task, or is too large for a task's memory regardless.
    """
    spark = rows.sparkSession
    min_rows = get_int_setting(spark, MIN_HOT_ROWS_SETTING, DEFAULT_MIN_HOT_ROWS)
    n_tasks = get_shuffle_parallelism(spark)
    fraction = min(1.0, MIN_SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sampled = (
        _sample(rows, [*key, *row_id], fraction, SAMPLE_SEED)
        if row_id
        else rows.sample(fraction, SAMPLE_SEED)
    )
    counts = (
        sampled.select(key_hash(key).alias("hash"))
        .rollup("hash")
        .agg((F.count("*") / fraction).alias("rows"))
    )
    candidates = counts.filter(col("rows") >= min_rows)
    always_hot_rows = ALWAYS_HOT_FACTOR * min_rows
    top_counts = candidates.orderBy(desc("rows"), asc_nulls_first("hash")).take(
        1 + max(2 * n_tasks, MAX_HOT_KEYS)
    )
    if not top_counts:
        return HotKeys()
    grand_total, *key_counts = top_counts
    hot = [
        count
        for count in key_counts
        if count.rows >= min(grand_total.rows / n_tasks / 2, always_hot_rows)
    ]
    hot_rows = round(sum(count.rows for count in hot))
    n_splits = min(
        SPLITS_PER_TASK
        * max(min(n_tasks, hot_rows // min_rows), hot_rows // always_hot_rows),
        MAX_SPLITS,
    )
    return HotKeys(tuple(count.hash for count in hot), hot_rows, max(1, n_splits))


def global_hot_key(rows: DataFrame, row_id: Sequence[str]) -> HotKeys:
    """Treat all rows as one global key, which is always hot because it would otherwise run in a single task."""
    return find_hot_keys(rows, [], row_id) or HotKeys(
        (0,), DEFAULT_MIN_HOT_ROWS, SPLITS_PER_TASK
    )


class HotKeySlicer:
    """Range-partitions the rows of each hot key into contiguous slices of roughly equal size.

    The boundaries are at most ``hot.pieces`` evenly spaced rows of a sorted sample. Slices therefore stay
    balanced under skew, even if all rows share one timestamp, provided that ``order`` is unique within a key.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], order: Sequence[str], hot: HotKeys
    ):
        self._key, self._hot = key, hot
        fraction = hot.pieces * SAMPLED_ROWS_PER_SLICE / hot.rows
        stride = ceil(size("sample") / hot.pieces)
        boundaries = (
            _sample(rows.filter(hot.covers(key)), [*key, *order], fraction, CUT_SEED)
            .agg(sort_array(collect_set(self._position(order))).alias("sample"))
            .select(
                F.filter("sample", lambda _, index: index % stride == 0).alias("cuts")
            )
        )
        boundaries_json, self._cut_count = boundaries.select(
            to_json("cuts", JSON_OPTIONS), size("cuts")
        ).first()
        self._cuts = sort_array(
            from_json(
                lit(boundaries_json), boundaries.schema["cuts"].dataType, JSON_OPTIONS
            )
        )

    def _position(self, order: Sequence[ColumnOrName]) -> Column:
        sort_fields = [key_hash(self._key), *map(column, order)]
        return struct(
            *(field.alias(f"part{index}") for index, field in enumerate(sort_fields))
        )

    def number(
        self, rows: DataFrame, output_column: str, order: Sequence[ColumnOrName]
    ) -> DataFrame:
        """Add the slice number as ``output_column``: non-decreasing in ``order`` within a hot key, 0 for other keys.

        The lookup is a binary search, unrolled so that it stays in Spark's generated code.
        """
        position = when(self._hot.covers(self._key), self._position(order))
        rows = rows.withColumns({"_position": position, output_column: lit(0)})
        for power in reversed(range(self._cut_count.bit_length())):
            candidate = col(output_column) + 2**power
            reaches_boundary = col("_position") >= get(self._cuts, candidate - 1)
            rows = rows.withColumn(
                output_column,
                when(reaches_boundary, candidate).otherwise(col(output_column)),
            )
        return rows.drop("_position")

"""Apply numpy functions to a DataFrame, one block of documents at a time.

Vectorized code needs tens of bytes of memory per byte of text, so Arrow batches are split into blocks by text size.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.functions.columns import ColumnOrName, column
from closebook.llm.arrays import slice_by_size
from closebook.workspace import ship_package

BLOCK_BYTES = 1 << 20

# Transferring a batch to Python keeps several copies of it in memory, all outside the executor heap.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

Columns = Mapping[str, Any]


def split_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), block_bytes)


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors, and limit the Arrow batch size unless it is already configured."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory. Spark reuses workers, so Arrow and numpy would each retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each partition's Arrow batches; it yields output batches as name-to-column mappings."""
    prepare_session(rows.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in compute(batches)
        )
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_blocks(
    docs_df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each block of documents to zero or more rows. The ``text`` column must not contain nulls."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            compute(batch[block])
            for batch in batches
            for block in split_text_blocks(batch["text"], block_bytes)
        )

    return map_batches(docs_df, process_blocks, schema)


def map_groups(
    rows: DataFrame, key: list[str], compute: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Map each group to zero or more rows. The caller must ensure that each group fits in memory.

    Repartitions by the full key, since Spark would otherwise reuse an existing partitioning on a subset of it.
    """
    prepare_session(rows.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(compute(group), arrow_schema)

    return rows.repartition(*key).groupBy(*key).applyInArrow(process_group, schema)


def stream_groups(
    rows: DataFrame,
    key: list[str],
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but stream each group in batches, so only the state of ``compute`` must fit in memory."""
    prepare_session(rows.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in compute(batches)
        )

    return rows.repartition(*key).groupBy(*key).applyInArrow(process_group, schema)


def map_text_column(
    text: ColumnOrName, compute: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply ``compute`` to a text column in blocks as a scalar Arrow UDF; nulls are passed as empty strings."""
    prepare_session(SparkSession.active())

    @arrow_udf(data_type)
    def process_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[block]) for block in split_text_blocks(texts)]
        )

    return process_blocks(coalesce(column(text).cast("string"), lit("")))

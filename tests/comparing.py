"""Test helpers for comparing a job's result with expected rows or with its reference SQL run in DuckDB."""

import os
from collections import Counter
from collections.abc import Iterable
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from closebook.session import overridden
from closebook.sources.schemas import SCHEMAS
from closebook.specs import load_spec_sql


def run_sql(source: os.PathLike, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(query))


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return rows as a multiset of tuples, with doubles rounded to twelve significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its values in ``columns``, as a tuple if there are several. Keys must be unique."""
    records = df.toArrow().to_pylist()
    values_by_key = {row[key]: itemgetter(*columns)(row) for row in records}
    assert len(values_by_key) == len(records)
    return values_by_key


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE disabled to prevent partition coalescing."""
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    unexpected = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (unexpected.most_common(3), missing.most_common(3)) == ([], [])


def assert_matches_statement(
    result_df: DataFrame, job_name: str, source: os.PathLike
) -> int:
    """Assert that column names, types and rows match the job's reference SQL, and return the row count."""
    expected = run_sql(source, load_spec_sql(job_name))
    assert_same_table(result_df.toArrow(), expected)
    return expected.num_rows

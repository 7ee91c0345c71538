"""Helpers shared by the other column functions."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, struct, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; a Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def classify(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the label of the first matching rule; a null condition does not match."""
    case_expr = None
    for condition, label in rules:
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def typed_literal(value: list, data_type: str) -> Column:
    """Return a list of scalars or dicts as a single typed literal, regardless of its length."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers; omitted columns are null."""
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias columns by their keys."""
    return [column(value).alias(name) for name, value in columns.items()]


def build_struct(**fields: ColumnOrName) -> Column:
    return struct(*alias_columns(fields))


def explode_records(*records: Column) -> Column:
    """Explode each row into one row per struct, with the struct fields as columns."""
    return inline(array(*records))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(and_, (column(value).isNotNull() for value in columns))

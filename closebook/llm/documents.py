"""Helpers for reading, normalizing and filtering the document tables that the operators consume."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    max_by,
    struct,
    to_json,
)

from closebook.operators.joins import broadcast_if_small
from closebook.workspace import materialize


def read_table(
    spark: SparkSession, directory: str | os.PathLike, name: str
) -> DataFrame:
    return spark.read.parquet(f"{os.fspath(directory).rstrip('/')}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` value for each key.

    The duplicate check reads only the keys, so text is not shuffled when they are already unique.
    """
    keyed_df = df.filter(col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter("count > 1").isEmpty():
        return keyed_df
    max_row = max_by("row", struct(col("row")[order_by], to_json("row")))
    struct_df = keyed_df.select(col(key).alias("key"), struct("*").alias("row"))
    return materialize(struct_df.groupBy("key").agg(max_row.alias("row"))).select(
        "row.*"
    )


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated by ``doc_id``."""
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, preserving column order."""
    rejected_ids = broadcast_if_small(rejected.select("doc_id").alias("rejected"))
    return docs.alias("judged").join(
        rejected_ids, expr("judged.doc_id = rejected.doc_id"), "left_anti"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for membership in ``fold``. Fold assignment depends only on a hash of ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold

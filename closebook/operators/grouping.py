"""Aggregations that reduce each group before the shuffle, so that no single task receives an entire group."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when

from closebook.functions.columns import alias_columns
from closebook.functions.money import from_cents, to_cents
from closebook.operators.skew import find_hot_keys


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], last: bool = False
) -> DataFrame:
    """Keep the first row per key by ``order_by``, or the last if ``last`` is set; null keys form one group.

    Ties are broken by the remaining columns, so the result is deterministic regardless of partitioning.
    """
    other_cols = [name for name in df.columns if name not in {*keys, *order_by}]
    agg_func = F.max if last else F.min
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_row")
    )
    return deduplicated.selectExpr(
        *(f"`{name}`" if name in keys else f"_row.`{name}`" for name in df.columns)
    )


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    buckets: Iterable[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Sum ``value_col`` per key into one column for each bucket of ``pivot_col``, alongside any ``extra_aggs``.

    Rows in other buckets contribute zero, so a sum is null only if all of the key's rows are in that
    bucket and have a null value.
    """
    sums = {
        name: from_cents(
            F.sum(when(col(pivot_col) == name, to_cents(value_col)).otherwise(0))
        )
        for name in buckets
    }
    return df.groupBy(*keys).agg(*alias_columns({**sums, **extra_aggs}))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition first, so a large group is never shuffled in full.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def distinct_for_join(df: DataFrame, join_key: str) -> DataFrame:
    """Return distinct rows partitioned and sorted by ``join_key``, so that joining on it needs no further shuffle.

    Only hot-key rows are shuffled twice: they are deduplicated first to avoid sending all duplicates to one task.
    """
    if hot := find_hot_keys(df, [join_key], row_id=None):
        is_hot = hot.covers([join_key])
        df = df.filter(~is_hot).union(df.filter(is_hot).distinct())
    # Deduplicate using the sort that the join already needs; ``distinct`` would also hold hash tables in memory.
    all_cols = [join_key, *(name for name in df.columns if name != join_key)]
    return top_n_per_group(
        df.repartition(join_key), all_cols, [col(join_key)], 1, "_copy"
    ).drop("_copy")

"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from closebook.operators.sequences import (
    UNBOUNDED_FRAME,
    order_within_groups,
    running_sum,
)


def exact_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return each key's ``median`` and total weight from a histogram of distinct decimal values and their counts.

    For an even count, the median is the mean of the two middle values. Unlike Spark's built-in ``median``, this
    never collects a group's values in one task.
    """
    cumulative = order_within_groups(histogram, keys, [value_col]).running(
        _through=running_sum(weight_col), _all=running_sum(weight_col, UNBOUNDED_FRAME)
    )
    cumulative_weight = col("_through")
    preceding_weight = col("_through") - col(weight_col)
    is_middle_value = (preceding_weight * 2 <= col("_all")) & (
        cumulative_weight * 2 >= col("_all")
    )
    return (
        cumulative.rows.filter(is_middle_value)
        .groupBy(*keys)
        .agg(
            ((F.min(value_col) + F.max(value_col)) * expr("0.5")).alias("median"),
            F.max("_all").alias(weight_col),
        )
    )

"""Count the events in a time window around each probe row, without a range join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from closebook.functions.months import (
    time_bucket_start,
    epoch_micros,
    timedelta_to_micros,
)
from closebook.operators.sequences import order_within_groups, running_min, running_sum


def count_nearby_events(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_probe_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Return each probe with the count (``n_nearby``) and ``smallest_id`` of same-key events at most ``tolerance`` away.

    ``df`` contains both probes and events, with ``id`` unique within each type. Time is split into buckets as
    wide as a probe's full window. Each window then spans the end of one bucket and the start of the next, so two
    running aggregates, one backwards and one forwards, cover it exactly.
    """
    if tolerance <= timedelta(0):
        raise ValueError("the distance in time must be positive")
    direction = col("_direction")
    event_id = when(~col(is_probe_col), col("id"))
    shifted_time = epoch_micros(time_col) + when(
        col(is_probe_col), direction * timedelta_to_micros(tolerance)
    ).otherwise(0)
    bucketed = (
        df.withColumn(
            "_direction", explode(array(lit(1), lit(-1)).cast("array<bigint>"))
        )
        .withColumn("_reaches", shifted_time)
        .withColumns(
            {
                "_block": time_bucket_start("_reaches", 2 * tolerance),
                "_step": direction * col("_reaches"),
            }
        )
    )
    cumulative = order_within_groups(
        bucketed, [*keys, "_direction", "_block"], ["_step", is_probe_col, "id"]
    ).running(
        n_nearby=running_sum(event_id.isNotNull().cast("int")),
        smallest_id=running_min(event_id),
    )
    return (
        cumulative.rows.filter(col(is_probe_col))
        .groupBy("id", *keys, time_col)
        .agg(
            F.sum("n_nearby").alias("n_nearby"),
            F.min("smallest_id").alias("smallest_id"),
        )
    )

"""Compare operators over ordered groups with plain window functions or brute-force results."""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, last, row_number

from closebook.operators.medians import exact_median
from closebook.operators.nearby import count_nearby_events
from closebook.operators.sequences import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    order_within_groups,
    latest,
    previous_non_null,
    running_count,
    running_min,
    running_sum,
)
from tests.comparing import to_multiset, collect_by_key, largest_task_share


@pytest.fixture
def events(spark):
    """Return events with two hot keys (one null), mostly tied timestamps and long runs of nulls in ``mark``."""
    return spark.range(3000).select(
        "id",
        expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 END").alias("key"),
        expr(
            "TIMESTAMP_NTZ '2021-03-01' + make_dt_interval(0, 0, 0, IF(id % 10 = 0, -id / 1e6, 0))"
        ).alias("at"),
        expr("nullif(hash(id) % 9, 4)").alias("value"),
        expr("IF(id % 701 = 0, id, NULL)").alias("mark"),
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("key", [["key"], []])
def test_sliced_running_aggregates_match_plain_window(
    events, as_if_large, key, descending
):
    sliced = (
        order_within_groups(events, key, ["at", "id"], descending)
        .running(
            n=running_count(),
            sum=running_sum("value"),
            all=running_sum("value", UNBOUNDED_FRAME),
            last=latest("mark"),
        )
        .running(
            low=running_min("sum", PRECEDING_FRAME), before=previous_non_null("mark")
        )
    )
    window = Window.partitionBy(*key).orderBy(
        *map(desc if descending else asc, ["at", "id"])
    )
    plain_df = events.select(
        "*",
        row_number().over(window),
        F.sum("value").over(window).alias("sum"),
        F.sum("value").over(window.rowsBetween(*UNBOUNDED_FRAME)),
        last("mark", ignorenulls=True).over(window),
    ).select(
        "*",
        F.min("sum").over(window.rowsBetween(*PRECEDING_FRAME)),
        last("mark", ignorenulls=True).over(window.rowsBetween(*PRECEDING_FRAME)),
    )
    assert to_multiset(sliced.rows) == to_multiset(plain_df)
    assert largest_task_share(sliced.rows) < 0.25 < largest_task_share(plain_df)


def test_medians_are_exact(spark, at_any_size):
    rng = Random(2)
    groups = {
        size: [Decimal(rng.randint(1, 150)) / 100 for _ in range(size)]
        for size in (1, 2, 3, 4, 400, 401)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    histogram_df = (
        spark.createDataFrame(rows, "key int, value decimal(14,2)")
        .groupBy("key", "value")
        .count()
    )
    medians_df = exact_median(histogram_df, ["key"], "value", "count")
    assert collect_by_key(medians_df, "key", "median", "count") == {
        key: (median(values), key) for key, values in groups.items()
    }


def test_nearby_event_counts_match_brute_force(spark, at_any_size):
    rng, tolerance = Random(3), timedelta(minutes=10)

    def random_timestamp() -> datetime:
        return datetime(1970, 1, 1) + timedelta(
            minutes=5 * rng.randint(-9, 9), microseconds=rng.randint(-1, 1)
        )

    rows = [
        (i, rng.choice([0, i]), random_timestamp(), is_probe)
        for i in range(300)
        for is_probe in (True, False)
    ]
    expected = {}
    for event_id, key, ts, _ in (row for row in rows if row[3]):
        nearby_ids = [
            other[0]
            for other in rows
            if not other[3] and other[1] == key and abs(other[2] - ts) <= tolerance
        ]
        expected[event_id] = (len(nearby_ids), min(nearby_ids, default=None))
    df = spark.createDataFrame(
        rows, "id bigint, key int, at timestamp_ntz, is_probe boolean"
    )
    assert (
        collect_by_key(
            count_nearby_events(df, ["key"], "at", "is_probe", tolerance),
            "id",
            "n_nearby",
            "smallest_id",
        )
        == expected
    )

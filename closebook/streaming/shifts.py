"""Sessionization of collectors' cash payments into shifts, which late payments may extend or merge."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from closebook.functions.columns import all_not_null
from closebook.functions.methods import is_cash
from closebook.functions.money import TOTAL_TYPE, total
from closebook.functions.months import time_bucket_start, epoch_micros
from closebook.functions.text import normalize_collector_name
from closebook.sinks.keyed import KeyedTable
from closebook.sources import SourceLike, open_source
from closebook.sources.schemas import PAYMENTS
from closebook.streaming.batches import MicroBatch
from closebook.streaming.repeats import run_deduplicated_stream
from closebook.workspace import resolve_output_folder

SHIFTS_SCHEMA = f"collector string, shift_start timestamp_ntz, shift_end timestamp_ntz, n_payments bigint, amount {TOTAL_TYPE}"


def aggregate_work_intervals(
    payments_df: DataFrame, longest_break: timedelta
) -> DataFrame:
    """Pre-aggregate each collector's payments into time buckets of length ``longest_break``.

    Payments in one bucket always belong to the same shift. Even the busiest collector is reduced to a few rows per day.
    """
    intervals_df = payments_df.groupBy(
        "collector",
        time_bucket_start(epoch_micros("created_at"), longest_break).alias("block"),
    ).agg(
        F.min("created_at").alias("shift_start"),
        F.max("created_at").alias("shift_end"),
        count("*").alias("n_payments"),
        total("amount").alias("amount"),
    )
    return intervals_df.drop("block")


def merge_intervals_into_shifts(
    intervals_df: DataFrame, longest_break: timedelta
) -> DataFrame:
    """Merge each collector's work intervals that overlap or are at most ``longest_break`` apart."""
    collector_window = Window.partitionBy("collector").orderBy("shift_start")
    previous_end = F.max("shift_end").over(
        collector_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_break", col("shift_start") - previous_end > lit(longest_break)
        )
        .withColumn("shift", count_if("after_break").over(collector_window))
        .groupBy("collector", "shift")
        .agg(
            F.min("shift_start").alias("shift_start"),
            F.max("shift_end").alias("shift_end"),
            F.sum("n_payments").alias("n_payments"),
            total("amount").alias("amount"),
        )
        .drop("shift")
    )


def _find_affected_shifts(
    shifts_table: KeyedTable, payments_df: DataFrame, longest_break: timedelta
) -> DataFrame:
    """Return the stored shifts that ``payments_df`` might extend or merge."""
    lower_bound, upper_bound = (
        col("created_at") + lit(sign * longest_break) for sign in (-1, 1)
    )
    bounds_df = payments_df.groupBy("collector").agg(
        F.min(lower_bound).alias("earliest"), F.max(upper_bound).alias("latest")
    )
    return (
        shifts_table.read_from(payments_df.select(lower_bound.alias("shift_end")))
        .join(bounds_df, "collector")
        .filter(
            (col("shift_end") >= col("earliest"))
            & (col("shift_start") <= col("latest"))
        )
        .select(shifts_table.schema.names)
    )


def stream_collector_shifts(
    spark: SparkSession,
    source: SourceLike,
    *,
    longest_break: timedelta = timedelta(hours=4),
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Sessionize each collector's incoming cash payments into shifts, with the total cash due after each shift.

    Spark's session windows emit a session only after the watermark has closed it. This job emits a shift while
    it is still open and replaces it whenever a payment changes it.
    """
    if longest_break <= timedelta(0):
        raise ValueError("the longest break must be positive")
    folder = f"{resolve_output_folder(spark, output)}/live_shifts"
    shifts_table = KeyedTable(
        spark, f"{folder}/table", ["collector", "shift_start"], "shift_end"
    ).create(SHIFTS_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        affected_df = _find_affected_shifts(shifts_table, batch.rows, longest_break)
        merged_df = merge_intervals_into_shifts(
            aggregate_work_intervals(batch.rows, longest_break).union(affected_df),
            longest_break,
        )
        batch.upsert(shifts_table, merged_df, withdrawn=affected_df)

    valid_df = (
        open_source(spark, source)
        .stream(PAYMENTS)
        .filter(is_cash() & all_not_null("created_at", normalize_collector_name()))
    )
    payments_df = valid_df.select(
        "id", "created_at", normalize_collector_name().alias("collector"), "amount"
    )
    run_deduplicated_stream(payments_df, folder, process_batch, every)
    return shifts_table.read()

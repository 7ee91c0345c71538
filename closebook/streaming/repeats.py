"""Stream deduplication with no limit on how late a duplicate may arrive."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, lit

from closebook.sinks.table import MonthlyTable
from closebook.streaming.batches import MicroBatch, run_stream


def run_deduplicated_stream(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[MicroBatch], None],
    every: timedelta | None,
) -> None:
    """Like ``run_stream``, but ``process_batch`` receives each row, identified by ``id``, only once.

    Seen ids are partitioned by the month of ``created_at``, so a batch scans only its own months and id range.
    Duplicates within a batch are dropped before the shuffle. The ids are committed last, so that a retried batch
    still sees the same rows as new.
    """
    state_columns = ["id", "created_at"]
    seen_ids_table = MonthlyTable(
        stream_df.sparkSession, f"{folder}/seen", "created_at"
    ).create(stream_df.select(state_columns).schema)

    def deduplicate_and_process(batch: MicroBatch) -> None:
        new_df = batch.scratch.materialize(
            seen_ids_table.missing(batch.rows.distinct(), "id")
        )
        process_batch(replace(batch, rows=new_df))
        batch.append(seen_ids_table, new_df.select(state_columns))

    run_stream(stream_df, folder, deduplicate_and_process, every)


def merge_with_stored(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the distinct union of both DataFrames, with ``is_new`` true for rows not in ``stored_df``.

    Jobs that already read their own ledger use this to detect duplicates.
    """
    combined_df = batch_df.withColumn("is_new", lit(True)).unionByName(
        stored_df.withColumn("is_new", lit(False))
    )
    return combined_df.groupBy(batch_df.columns).agg(bool_and("is_new").alias("is_new"))

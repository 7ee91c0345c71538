"""Exactly-once micro-batch writes from a stream to persisted tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.session import overridden
from closebook.sinks.folders import HadoopFolder
from closebook.sinks.keyed import KeyedTable
from closebook.sinks.table import MonthlyTable
from closebook.workspace import ScratchSpace

# On a local filesystem, Spark's default checkpoint file manager spawns several subprocesses for every rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch materialized to shared storage so that it can be read repeatedly as a regular table.

    Writes are idempotent: a table commits the stream id and batch number with the rows, and skips a replayed batch.
    """

    stream_id: str
    number: int
    rows: DataFrame
    scratch: ScratchSpace

    def append(self, table: MonthlyTable, rows: DataFrame) -> None:
        if self._is_due(table):
            table.append(rows, **self._notes)

    def upsert(
        self, table: KeyedTable, rows: DataFrame, withdrawn: DataFrame | None = None
    ) -> None:
        if self._is_due(table):
            table.upsert(rows, withdrawn, **self._notes)

    @property
    def _notes(self) -> dict[str, str | int]:
        return {"stream": self.stream_id, "batch": self.number}

    def _is_due(self, table: MonthlyTable) -> bool:
        last_committed = table.notes.get("batch", -1)
        if table.notes.get(
            "stream", self.stream_id
        ) != self.stream_id or self.number not in (last_committed, last_committed + 1):
            raise RuntimeError(
                f"{table.path} does not belong with this checkpoint; start again in a new output folder"
            )
        return self.number > last_committed


def run_stream(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[MicroBatch], None],
    every: timedelta | None,
) -> None:
    """Call ``process_batch`` on each micro-batch.

    ``every`` is the trigger interval. If it is None, process all available data and stop.
    """
    spark = stream_df.sparkSession

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with ScratchSpace(spark) as scratch:
            process_batch(
                MicroBatch(stream_id, batch_id, scratch.materialize(rows), scratch)
            )

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
    defaults = LOCAL_DISK_SETTINGS if HadoopFolder(spark, folder).is_local else {}
    with overridden(
        spark,
        {name: spark.conf.get(name, None) or value for name, value in defaults.items()},
    ):
        query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def increment_totals(totals_table: KeyedTable, increments_df: DataFrame) -> DataFrame:
    """Return the updated totals for the keys in ``increments_df``, summing each of its non-key columns."""
    sum_exprs = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in increments_df.dtypes
        if name not in totals_table.key
    )
    return (
        increments_df.union(
            totals_table.matching(increments_df).select(increments_df.columns)
        )
        .groupBy(totals_table.key)
        .agg(*sum_exprs)
    )

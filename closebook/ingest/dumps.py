"""Ingest the daily payment dumps and merge them into the payments table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from closebook.operators.grouping import deduplicate_by_key
from closebook.operators.joins import prefilter_by_ids
from closebook.session import run_all
from closebook.sinks.keyed import KeyedTable
from closebook.sinks.table import MonthlyTable
from closebook.sources import Source, SourceLike, open_source
from closebook.sources.dumps import DUMP_FIELDS, parse_dump_lines
from closebook.sources.schemas import DUMP_LINES, PAYMENTS
from closebook.workspace import ScratchSpace, resolve_output_folder

SNAPSHOT = "snapshot"
UPDATED = "updated"
INSERTED = "inserted"


def get_quarantine_table(spark: SparkSession, folder: str) -> MonthlyTable:
    """Return the table of rejected lines, each with its file name, raw text and reject reason."""
    return MonthlyTable(spark, f"{folder}/dump_quarantine")


def stored_payments(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the target table for payment merges; ``line_id`` identifies the dump line that last wrote a row."""
    return KeyedTable(spark, f"{folder}/payments", ["id"], "created_at")


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reject_reason").isNull()).select(
        "line_id", *DUMP_FIELDS
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reject_reason").isNotNull()).select(
        "line_id", "file_name", "line", "reject_reason"
    )


def get_latest_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate valid lines, keeping the most recently delivered one for each payment."""
    return deduplicate_by_key(lines_df, ["id"], order_by=["line_id"], last=True)


def _parse_and_materialize(tables: Source, scratch: ScratchSpace) -> DataFrame:
    """Parse and materialize the dump lines, retaining the raw text only for rejected lines."""
    parsed_df = parse_dump_lines(
        tables.table(DUMP_LINES).select("line_id", "file_name", "line")
    )
    return scratch.materialize(
        parsed_df.withColumn(
            "line", when(col("reject_reason").isNotNull(), col("line"))
        )
    )


def payment_dump_ingest(
    spark: SparkSession, source: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Parse raw dump lines into typed rows partitioned by month, and quarantine invalid lines with a reject reason.

    Lines ingested by an earlier run are skipped. Returns all stored lines, both valid and rejected.
    """
    folder = resolve_output_folder(spark, output)
    tables = open_source(spark, source)
    valid_table = MonthlyTable(spark, f"{folder}/dump_payments", "created_at")
    quarantine_table = get_quarantine_table(spark, folder)
    with ScratchSpace(spark) as scratch:
        parsed_df = _parse_and_materialize(tables, scratch)
        run_all(
            spark,
            good=lambda: valid_table.append_missing(
                filter_valid_lines(parsed_df), "line_id"
            ),
            bad=lambda: quarantine_table.append_missing(rejected(parsed_df), "line_id"),
        )
    stored_df = valid_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    return stored_df.select("line_id", "reject_reason", *DUMP_FIELDS)


def merge_lines(target: KeyedTable, lines_df: DataFrame, scratch: ScratchSpace) -> None:
    """Upsert the latest line for each payment, unless that line or a later one has already been merged."""
    existing_df = prefilter_by_ids(target.read(), "id", lines_df.select("id")).select(
        "id",
        "recorded_at",
        "origin",
        col("line_id").alias("merged_line"),
        struct("id", "created_at").alias("old"),
    )
    upserts_df = scratch.materialize(
        get_latest_lines(lines_df)
        .join(existing_df, "id", "left")
        .filter(col("merged_line").isNull() | (col("merged_line") < col("line_id")))
        .withColumn(
            "origin",
            when(col("origin").isin(SNAPSHOT, UPDATED), UPDATED).otherwise(INSERTED),
        )
    )
    target.upsert(
        upserts_df.select(target.schema.names),
        withdrawn=upserts_df.dropna(subset="old").select("old.*"),
    )


def merge_dumps(tables: Source, folder: str) -> DataFrame:
    """Merge the dumps into the payments table in ``folder``, quarantine invalid lines, and return the payments."""
    spark = tables.spark
    target = stored_payments(spark, folder)

    def write_initial_snapshot() -> None:
        if not target.exists:
            snapshot_df = tables.payments(*DUMP_FIELDS[1:], "recorded_at")
            target.overwrite(
                snapshot_df.withColumns(
                    {"origin": lit(SNAPSHOT), "line_id": lit(None).cast("bigint")}
                )
            )

    def validate_and_quarantine(scratch: ScratchSpace) -> DataFrame:
        parsed_df = _parse_and_materialize(tables, scratch)
        get_quarantine_table(spark, folder).append_missing(
            rejected(parsed_df), "line_id"
        )
        return filter_valid_lines(parsed_df)

    with ScratchSpace(spark) as scratch:
        results = run_all(
            spark,
            snapshot=write_initial_snapshot,
            lines=lambda: validate_and_quarantine(scratch),
        )
        merge_lines(target, results["lines"], scratch)
    return target.read()


def payment_dump_merge(
    spark: SparkSession, source: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected payments from the dumps into the payments table, and return that table.

    The first run loads the snapshot, and each merge writes only changed payments. The merge is idempotent, and
    lines may arrive in any order.
    """
    folder = resolve_output_folder(spark, output)
    tables = open_source(spark, source, [PAYMENTS, DUMP_LINES])
    return merge_dumps(tables, folder).select(*DUMP_FIELDS, "origin")

"""Streaming jobs over the credit log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, window

from closebook.functions.columns import all_not_null
from closebook.functions.money import TOTAL_TYPE, negative_part, positive_part, total
from closebook.functions.months import to_credit_month, format_month
from closebook.functions.text import sanitize_text
from closebook.reports.credit import with_contact
from closebook.sinks.keyed import KeyedTable
from closebook.sources import SourceLike, open_source
from closebook.sources.schemas import CREDIT_LOGS, CUSTOMERS, PROFILES
from closebook.streaming.batches import MicroBatch, increment_totals
from closebook.streaming.repeats import run_deduplicated_stream
from closebook.workspace import resolve_output_folder

BURST_WINDOW = "1 hour"
BURST_WINDOW_STEP = "15 minutes"

LOG_COLUMNS = ("id", "created_at", "user_id", "amount")
CUSTOMER_MONTHS_SCHEMA = f"month string, user_id bigint, n_logs bigint, granted {TOTAL_TYPE}, spent {TOTAL_TYPE}, name string, mobile string"
GRANT_WINDOWS_SCHEMA = (
    f"user_id bigint, window_start timestamp_ntz, n_grants bigint, granted {TOTAL_TYPE}"
)


def stream_credit_disbursements(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain credit granted and spent per customer and credit month, enriched with name and mobile number."""
    folder = f"{resolve_output_folder(spark, output)}/live_credit"
    tables = open_source(spark, source, [CREDIT_LOGS, CUSTOMERS, PROFILES])
    totals_table = KeyedTable(
        spark, f"{folder}/table", ["month", "user_id"], "month"
    ).create(CUSTOMER_MONTHS_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        increments_df = batch.rows.groupBy(
            format_month(to_credit_month("created_at")).alias("month"), "user_id"
        ).agg(
            count("*").alias("n_logs"),
            total(positive_part("amount")).alias("granted"),
            total(negative_part("amount")).alias("spent"),
        )
        totals_df = batch.scratch.materialize(
            increment_totals(totals_table, increments_df)
        )
        batch.upsert(
            totals_table,
            sanitize_text(
                with_contact(tables, totals_df, keep=batch.scratch.materialize)
            ),
        )

    logs_df = tables.stream(CREDIT_LOGS).filter(all_not_null("created_at"))
    run_deduplicated_stream(logs_df.select(*LOG_COLUMNS), folder, process_batch, every)
    return totals_table.read()


def stream_credit_burst_alerts(
    spark: SparkSession,
    source: SourceLike,
    *,
    min_grants: int = 5,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Flag customers with at least ``min_grants`` credit grants in an hour, a sign of abuse or a faulty campaign."""
    folder = f"{resolve_output_folder(spark, output)}/live_credit_bursts"
    windows_table = KeyedTable(
        spark, f"{folder}/table", ["user_id", "window_start"], "window_start"
    ).create(GRANT_WINDOWS_SCHEMA)
    window_start = window("created_at", BURST_WINDOW, BURST_WINDOW_STEP)["start"].alias(
        "window_start"
    )

    def process_batch(batch: MicroBatch) -> None:
        agg_exprs = count("*").alias("n_grants"), total("amount").alias("granted")
        batch.upsert(
            windows_table,
            increment_totals(
                windows_table,
                batch.rows.groupBy("user_id", window_start).agg(*agg_exprs),
            ),
        )

    is_grant = all_not_null("user_id", "created_at") & (col("amount") > 0)
    grants_df = open_source(spark, source).stream(CREDIT_LOGS).filter(is_grant)
    run_deduplicated_stream(
        grants_df.select(*LOG_COLUMNS), folder, process_batch, every
    )
    return windows_table.read().filter(col("n_grants") >= min_grants)

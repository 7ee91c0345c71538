"""Streaming jobs for the collection report and daily collection totals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from closebook.functions.columns import all_not_null
from closebook.functions.methods import method_bucket
from closebook.functions.money import AMOUNT, TOTAL_TYPE, total
from closebook.functions.months import format_month
from closebook.functions.text import sanitize_text
from closebook.operators.classification import (
    DivisionRules,
    division_or_default,
    orders_with_division,
)
from closebook.operators.joins import salted_join, prefilter_by_ids
from closebook.operators.skew import find_hot_keys
from closebook.sinks.keyed import KeyedTable
from closebook.sinks.table import MonthlyTable
from closebook.sources import SourceLike, open_source
from closebook.sources.schemas import DIVISION_RULES, LOCATIONS, ORDERS, PAYMENTS
from closebook.streaming.batches import MicroBatch, increment_totals, run_stream
from closebook.streaming.repeats import run_deduplicated_stream
from closebook.workspace import resolve_output_folder

COLLECTIONS_SCHEMA = (
    "payment_id bigint, report_month string, order_code string, sp_id bigint, divisions string,"
    f" collected_by string, method string, amount {AMOUNT}"
)
DAILY_TOTALS_SCHEMA = (
    f"day date, method_bucket string, n_payments bigint, amount {TOTAL_TYPE}"
)


def stream_collection_report(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Build the collection report incrementally from the payment stream, partitioned by payment month.

    Payments are deduplicated against the report itself, so the stream needs no other state.
    """
    folder = f"{resolve_output_folder(spark, output)}/live_collections"
    tables = open_source(spark, source, [PAYMENTS, ORDERS, DIVISION_RULES, LOCATIONS])
    report_table = MonthlyTable(spark, f"{folder}/table", "report_month").create(
        COLLECTIONS_SCHEMA
    )
    rules = DivisionRules.of(tables)

    def process_batch(batch: MicroBatch) -> None:
        paid_orders_df = prefilter_by_ids(
            tables.table(ORDERS), "id", batch.rows.select("partner_order_id")
        )
        report_df = salted_join(
            report_table.missing(batch.rows.distinct(), "payment_id"),
            orders_with_division(rules, paid_orders_df, "order_code", "sp_id"),
            "partner_order_id",
            row_id="payment_id",
            hot=find_hot_keys(batch.rows, ["partner_order_id"], ["payment_id"]),
        )
        report_df = report_df.withColumn("divisions", division_or_default()).select(
            report_table.schema.names
        )
        batch.append(report_table, sanitize_text(report_df))

    payments_df = (
        tables.stream(PAYMENTS)
        .filter(all_not_null("created_at"))
        .select(
            col("id").alias("payment_id"),
            format_month("created_at").alias("report_month"),
            "partner_order_id",
            col("created_by_name").alias("collected_by"),
            "method",
            "amount",
        )
    )
    run_stream(payments_df, folder, process_batch, every)
    return report_table.read()


def stream_daily_collections(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain collection totals per day and method bucket, including late-arriving payments."""
    folder = f"{resolve_output_folder(spark, output)}/live_daily_collections"
    totals_table = KeyedTable(
        spark, f"{folder}/table", ["day", "method_bucket"], "day"
    ).create(DAILY_TOTALS_SCHEMA)
    day = col("created_at").cast("date").alias("day")
    bucket = method_bucket().alias("method_bucket")

    def process_batch(batch: MicroBatch) -> None:
        agg_exprs = count("*").alias("n_payments"), total("amount").alias("amount")
        batch.upsert(
            totals_table,
            increment_totals(
                totals_table, batch.rows.groupBy(day, bucket).agg(*agg_exprs)
            ),
        )

    payments_df = (
        open_source(spark, source).stream(PAYMENTS).filter(all_not_null("created_at"))
    )
    run_deduplicated_stream(
        payments_df.select("id", "created_at", "method", "amount"),
        folder,
        process_batch,
        every,
    )
    return totals_table.read()

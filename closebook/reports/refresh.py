"""Incremental refresh of the stored collection report for new and backdated payments."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, xxhash64

from closebook.functions.columns import all_not_null
from closebook.functions.money import total_if
from closebook.functions.months import Month, Period, truncate_to_month, format_month
from closebook.functions.text import sanitize_text
from closebook.operators.classification import DivisionRules
from closebook.operators.joins import prefilter_by_ids
from closebook.reports.collection import (
    COLLECTIONS,
    PAYMENT_COLUMNS,
    collection_rows,
    payments_of,
)
from closebook.sinks.reports import MONTH, ReportStore
from closebook.sources import Source, SourceLike, open_source
from closebook.sources.schemas import ORDERS, PAYMENTS
from closebook.workspace import ScratchSpace, resolve_output_folder

# Key in the report's commit metadata that holds the per-month checksums of the payment rows already processed.
CHECKSUMS_KEY = "seen"


def refresh_collections(tables: Source, store: ReportStore) -> list[Month]:
    """Overwrite only the collection report's month partitions that have new payments, and return those months.

    Neither ids nor insert timestamps work as a high-water mark, because a database may commit payments out of order.
    Instead, each month's ids are checksummed in one pass without shuffling rows, and only the months whose checksum
    changed are compared with the stored report.
    """
    report = store.table(COLLECTIONS.name)
    checksums = _compute_monthly_checksums(tables.table(PAYMENTS))
    changed = [
        Month.parse(month)
        for month, _ in checksums.items() - report.notes.get(CHECKSUMS_KEY, {}).items()
    ]
    if report.exists and not changed:
        return []
    with ScratchSpace(tables.spark) as scratch:
        empty_df = tables.table(PAYMENTS).limit(0).select("id", *PAYMENT_COLUMNS)
        period_dfs = (payments_of(tables, period) for period in Period.runs_of(changed))
        payments = scratch.materialize(
            reduce(DataFrame.union, period_dfs, empty_df).withColumn(
                MONTH, format_month("created_at")
            )
        )
        stale_months = report.months_of(
            report.missing(payments.withColumnRenamed("id", "payment_id"), "payment_id")
        )
        affected_payments = payments.filter(col(MONTH).isin(stale_months))
        orders = prefilter_by_ids(
            tables.table(ORDERS), "id", affected_payments.select("partner_order_id")
        )
        report_df = collection_rows(
            affected_payments, orders, DivisionRules.of(tables), col(MONTH)
        )
        report.replace_months(
            sanitize_text(report_df), stale_months, **{CHECKSUMS_KEY: checksums}
        )
    return sorted(map(Month.parse, stale_months))


def _compute_monthly_checksums(payments: DataFrame) -> dict[str, str]:
    by_month = payments.filter(all_not_null("created_at")).groupBy(
        truncate_to_month("created_at").alias("month")
    )
    checksums_df = by_month.agg(
        F.sum(xxhash64("id").cast("decimal(38, 0)")).cast("string").alias("checksum")
    )
    return dict(checksums_df.select(format_month("month"), "checksum").collect())


def refresh_collection_report(
    spark: SparkSession, source: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Refresh the stored collection report and return each month's row counts before and after.

    Months without new payments are not rewritten; the first run builds every month.
    """
    store = ReportStore(spark, resolve_output_folder(spark, output))
    table_before = store.table(COLLECTIONS.name)
    rewritten_months = refresh_collections(
        open_source(spark, source, COLLECTIONS.tables), store
    )
    table_after = store.table(COLLECTIONS.name)
    before_df = (
        table_before.read() if table_before.exists else table_after.read(months=())
    )
    is_after = col("is_after")
    return (
        before_df.withColumn("is_after", lit(False))
        .unionByName(table_after.read().withColumn("is_after", lit(True)))
        .groupBy(MONTH)
        .agg(
            count_if(~is_after).alias("rows_before"),
            count_if(is_after).alias("rows_after"),
            total_if(is_after, "amount").alias("amount_after"),
        )
        .withColumn(
            "rewritten", col(MONTH).isin([str(month) for month in rewritten_months])
        )
    )

"""Reissue a month's reports after payments and orders have been corrected."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from closebook.defaults import AS_OF
from closebook.functions.columns import classify
from closebook.functions.months import NO_SHIFT, Month, Period
from closebook.functions.pricing import PromoWindow
from closebook.ingest.dumps import merge_dumps, stored_payments
from closebook.ingest.order_changes import merge_change_log, stored_orders
from closebook.reports.batch import run_reports
from closebook.reports.collection import COLLECTIONS
from closebook.reports.definition import Report
from closebook.reports.served_orders import served_orders
from closebook.session import run_all
from closebook.sinks.reports import MONTH, ReportStore
from closebook.sources import FrameSource, Source, SourceLike, open_source
from closebook.sources.schemas import (
    DUMP_LINES,
    ORDER_CHANGES,
    ORDERS,
    PAYMENTS,
    SCHEMAS,
)
from closebook.workspace import resolve_output_folder

DIFFERENCES_REPORT = "Reissue_Differences"


class _MergedSource(FrameSource):
    """Source for the merged payments and orders in ``folder``, with month partition pruning on period reads."""

    def __init__(self, frames: Mapping[str, DataFrame], folder: str, fallback: Source):
        super().__init__(fallback.spark, frames, fallback)
        self._payments, self._orders = stored_payments(
            self.spark, folder
        ), stored_orders(self.spark, folder)

    def within(
        self, name: str, time_column: str, period: Period, shift: timedelta = NO_SHIFT
    ) -> DataFrame:
        if (name, time_column, shift) == (PAYMENTS, "created_at", NO_SHIFT):
            df = self._payments.read(self._payments.months_in(period))
        elif (name, time_column, shift) == (ORDERS, "closed_date", NO_SHIFT):
            df = self._orders.read(self._orders.months_in(period)).filter(
                ~col("deleted")
            )
        else:
            return super().within(name, time_column, period, shift)
        return df.filter(period.covers(time_column)).select(SCHEMAS[name].names)


def build_corrected_source(tables: Source, folder: str) -> Source:
    """Merge the dumps and the change log into the tables in ``folder``, and return a source backed by those tables."""
    merged = run_all(
        tables.spark,
        payments=partial(merge_dumps, tables, folder),
        orders=partial(merge_change_log, tables, folder),
    )
    frames = {PAYMENTS: merged["payments"], ORDERS: merged["orders"]}
    return _MergedSource(
        {name: df.select(SCHEMAS[name].names) for name, df in frames.items()},
        folder,
        tables,
    )


def diff_reports(
    before_df: DataFrame, after_df: DataFrame, key: str, amount_column: str
) -> DataFrame:
    """Return one row per ``key`` (including null) that was added, removed or changed between two report versions."""
    before, after = col("before"), col("after")
    joined_df = before_df.select(struct("*").alias("before")).join(
        after_df.select(struct("*").alias("after")),
        before[key].eqNullSafe(after[key]),
        "full",
    )
    diff_cols = concat_ws(
        ",",
        *(
            when(~before[name].eqNullSafe(after[name]), name)
            for name in before_df.columns
        ),
    )
    change_type = classify(
        [
            (before.isNull(), "added"),
            (after.isNull(), "removed"),
            (diff_cols != "", "changed"),
        ]
    )
    return joined_df.select(
        coalesce(before[key], after[key]).alias("row_key"),
        change_type.alias("change"),
        when(before.isNotNull() & after.isNotNull(), diff_cols).alias(
            "changed_columns"
        ),
        before[amount_column].alias("value_before"),
        after[amount_column].alias("value_after"),
    ).filter(col("change").isNotNull())


def corrected_month_reissue(
    spark: SparkSession,
    source: SourceLike,
    *,
    as_of: date = AS_OF,
    output: str | None = None,
    promo: PromoWindow | None = None,
) -> DataFrame:
    """Reissue last month's collection and served-orders reports with all corrections, and return the row-level diff.

    The original reports are recomputed from the uncorrected source, so a rerun returns the same diff. Both reports
    overwrite their month partition in ``output`` and are published together; the diff is written alongside them.
    """
    store = ReportStore(spark, resolve_output_folder(spark, output))
    month = Month.before(as_of)
    served = served_orders(promo)
    tables = open_source(
        spark, source, [*COLLECTIONS.tables, *served.tables, DUMP_LINES, ORDER_CHANGES]
    )
    run_reports(
        build_corrected_source(tables, store.root), store, month, [COLLECTIONS, served]
    )

    def diff_against_original(report: Report, key: str) -> DataFrame:
        original_df = report.rows(tables, Period.of(month)).drop(MONTH)
        report_diff_df = diff_reports(
            original_df, store.read(report.name, month), key, report.amount
        )
        return report_diff_df.select(lit(report.name).alias("report"), "*")

    diff_df = diff_against_original(COLLECTIONS, "payment_id").union(
        diff_against_original(served, "order_unique_id")
    )
    store.write_month(
        DIFFERENCES_REPORT,
        diff_df.withColumn(MONTH, lit(str(month))),
        month,
        "value_after",
    )
    return store.read(DIFFERENCES_REPORT, month)

"""Revenue totals maintained incrementally from the order change stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from closebook.functions.money import net_revenue, total
from closebook.functions.months import truncate_to_month, format_month
from closebook.ingest.order_changes import CHANGE_ORDER, get_latest_changes
from closebook.operators.classification import BusinessUnits
from closebook.operators.joins import prefilter_by_ids
from closebook.sinks.keyed import KeyedTable
from closebook.sinks.table import MonthlyTable
from closebook.sources import SourceLike, open_source
from closebook.sources.schemas import BUSINESS_UNITS, ORDER_CHANGES, ORDERS
from closebook.streaming.batches import MicroBatch, increment_totals, run_stream
from closebook.workspace import resolve_output_folder

REVENUE_COLUMNS = ("closed_date", "master_category_id", "revenue")

# An order version: the change that produced it (null for the snapshot) and its contribution to the totals.
VERSION_COLUMNS = (*CHANGE_ORDER, "month", "sbu", "revenue")


def _build_order_versions(orders_df: DataFrame, units: BusinessUnits) -> DataFrame:
    revenue_month = when(~col("deleted"), truncate_to_month("closed_date"))
    return (
        units.assign(orders_df)
        .withColumn("month", revenue_month)
        .select("id", *VERSION_COLUMNS)
    )


def _signed_contributions(versions_df: DataFrame, sign: int = 1) -> DataFrame:
    return versions_df.filter(col("month").isNotNull()).select(
        format_month("month").alias("month"),
        "sbu",
        lit(sign).alias("n_orders"),
        (col("revenue") * sign).alias("gr"),
        (coalesce(net_revenue(), lit(0)) * sign).alias("nr"),
    )


def _sum_contributions(contributions_df: DataFrame) -> DataFrame:
    return contributions_df.groupBy("month", "sbu").agg(
        F.sum("n_orders").alias("n_orders"),
        total("gr").alias("gr"),
        F.sum("nr").alias("nr"),
    )


def stream_unit_revenue(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain served revenue per month and business unit from the order change stream.

    A change newer than the order's latest version retracts that version's contribution and adds its own;
    stale changes are ignored. The versions table is append-only, so no order data is rewritten.
    """
    folder = f"{resolve_output_folder(spark, output)}/live_unit_revenue"
    tables = open_source(spark, source, [ORDER_CHANGES, ORDERS, BUSINESS_UNITS])
    units = BusinessUnits.of(tables)
    versions_table = MonthlyTable(spark, f"{folder}/versions", "changed_at")
    totals_table = KeyedTable(spark, f"{folder}/table", ["month", "sbu"])
    if not versions_table.exists:
        snapshot_defaults = {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "change_id": lit(None).cast("bigint"),
            "deleted": lit(False),
        }
        versions_table.overwrite(
            _build_order_versions(
                tables.orders(*REVENUE_COLUMNS).withColumns(snapshot_defaults), units
            )
        )
    if not totals_table.exists:
        totals_table.overwrite(
            _sum_contributions(_signed_contributions(versions_table.read()))
        )

    def process_batch(batch: MicroBatch) -> None:
        """Commit the totals before the versions, so that a retried batch still sees the same changes as new."""
        current_df = (
            prefilter_by_ids(
                versions_table.read(), "id", batch.rows.select("partner_order_id")
            )
            .groupBy("id")
            .agg(F.max(struct(*VERSION_COLUMNS)).alias("old"))
        )
        is_newer = struct(*CHANGE_ORDER) > struct(
            *(f"old.{name}" for name in CHANGE_ORDER)
        )
        changed_df = batch.scratch.materialize(
            _build_order_versions(
                get_latest_changes(batch.rows, *REVENUE_COLUMNS), units
            )
            .join(current_df, "id", "left")
            .filter(is_newer)
        )
        retractions_df = _signed_contributions(changed_df.select("old.*"), sign=-1)
        totals_df = batch.scratch.materialize(
            increment_totals(
                totals_table,
                _sum_contributions(
                    _signed_contributions(changed_df).union(retractions_df)
                ),
            )
        )
        batch.upsert(
            totals_table,
            totals_df.filter("n_orders > 0"),
            withdrawn=totals_df.filter("n_orders = 0"),
        )
        batch.append(versions_table, changed_df.drop("old"))

    order_changes_df = tables.stream(ORDER_CHANGES).select(
        "partner_order_id", "op", *CHANGE_ORDER, *REVENUE_COLUMNS
    )
    run_stream(order_changes_df, folder, process_batch, every)
    return totals_table.read()

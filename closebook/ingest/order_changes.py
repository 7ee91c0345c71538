"""Change data capture (CDC) for orders: merge the change log into the orders table and build a state history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from closebook.defaults import LOOKBACK_AT, SNAPSHOT_AT
from closebook.functions.columns import explode_records, build_struct
from closebook.functions.months import timestamp_literal
from closebook.functions.text import lower_or_unknown
from closebook.operators.grouping import distinct_for_join, deduplicate_by_key
from closebook.operators.joins import prefilter_by_ids
from closebook.operators.sequences import (
    order_within_groups,
    previous_non_null,
    running_sum,
)
from closebook.sinks.keyed import KeyedTable
from closebook.sinks.table import MonthlyTable
from closebook.sources import Source, SourceLike, open_source
from closebook.sources.schemas import ORDER_CHANGES, ORDERS
from closebook.workspace import ScratchSpace, resolve_output_folder

# The order columns that a change updates, and the sort key that sequences an order's changes.
CHANGED_COLUMNS = (
    "status",
    "master_category_id",
    "closed_date",
    "billed_amount",
    "revenue",
)
CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    return col("op") == "delete"


def get_latest_changes(changes_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest change for each order, with the order's ``id``, a ``deleted`` flag and ``columns``."""
    projected_df = changes_df.select(
        col("partner_order_id").alias("id"),
        *CHANGE_ORDER,
        is_delete().alias("deleted"),
        *columns,
    )
    return deduplicate_by_key(projected_df, ["id"], CHANGE_ORDER, last=True)


def stored_orders(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the target table for order merges.

    Orders are soft-deleted with the ``deleted`` flag. The tombstone prevents an older change from restoring the
    order, and lets a newer one restore it with its other columns intact.
    """
    return KeyedTable(spark, f"{folder}/orders", ["id"], "closed_date")


def merge_changes(target: KeyedTable, changes_df: DataFrame) -> None:
    """Upsert the latest change for each order, unless that change or a later one has already been applied."""
    existing_df = prefilter_by_ids(
        target.read(), "id", changes_df.select("partner_order_id")
    )
    last_applied = build_struct(
        changed_at="last_changed_at", change_id="last_change_id"
    )
    upserts_df = (
        get_latest_changes(changes_df, *CHANGED_COLUMNS)
        .join(
            existing_df.withColumn("old", struct("id", "closed_date")).drop(
                "deleted", *CHANGED_COLUMNS
            ),
            "id",
            "left",
        )
        .filter(col("last_change_id").isNull() | (last_applied < struct(*CHANGE_ORDER)))
        .withColumns(
            {"last_changed_at": col("changed_at"), "last_change_id": col("change_id")}
        )
    )
    with ScratchSpace(target.spark) as scratch:
        upserts_df = scratch.materialize(upserts_df)
        target.upsert(
            upserts_df.select(target.schema.names),
            withdrawn=upserts_df.dropna(subset="old").select("old.*"),
        )


def merge_change_log(tables: Source, folder: str) -> DataFrame:
    """Merge the change log into the orders table in ``folder``, and return the non-deleted orders."""
    target = stored_orders(tables.spark, folder)
    if not target.exists:
        cdc_defaults = {
            "last_changed_at": lit(None).cast("timestamp_ntz"),
            "last_change_id": lit(None).cast("bigint"),
            "deleted": lit(False),
        }
        target.overwrite(tables.table(ORDERS).distinct().withColumns(cdc_defaults))
    merge_changes(target, tables.table(ORDER_CHANGES))
    return target.read().filter(~col("deleted"))


def order_changes_upsert(
    spark: SparkSession, source: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Apply the change log's inserts, updates and deletes to the orders table, and return the non-deleted orders.

    The first run loads the snapshot, and each merge writes only changed orders. The merge is idempotent, and
    changes may arrive in any order.
    """
    orders_df = merge_change_log(
        open_source(spark, source, [ORDERS, ORDER_CHANGES]),
        resolve_output_folder(spark, output),
    )
    return orders_df.select(
        "id", "order_code", "sp_id", *CHANGED_COLUMNS, "last_change_id"
    )


def orders_as_of(
    spark: SparkSession,
    source: SourceLike,
    *,
    at: datetime = LOOKBACK_AT,
    snapshot_at: datetime = SNAPSHOT_AT,
) -> DataFrame:
    """Reconstruct the orders table ``at`` a point in time, so that a past report can be reproduced.

    The source orders are a snapshot taken at ``snapshot_at``, so earlier states cannot be reconstructed. Nothing is
    written. To run reports on the result, use it as the orders table of a ``FrameSource``.
    """
    if at < snapshot_at:
        raise ValueError(f"{at} lies before the snapshot of {snapshot_at}")
    tables = open_source(spark, source, [ORDERS, ORDER_CHANGES])
    changes_df = tables.table(ORDER_CHANGES).filter(
        col("changed_at") <= timestamp_literal(at)
    )
    latest_changes_df = get_latest_changes(changes_df, *CHANGED_COLUMNS).select(
        "id", struct("*").alias("change")
    )
    change = col("change")
    snapshot_df = distinct_for_join(tables.table(ORDERS), "id")
    return (
        snapshot_df.join(latest_changes_df, "id", "full")
        .filter(change.isNull() | ~change["deleted"])
        .withColumns(
            {
                name: when(change.isNull(), col(name)).otherwise(change[name])
                for name in CHANGED_COLUMNS
            }
        )
        .select(*snapshot_df.columns, change["change_id"].alias("last_change_id"))
    )


def build_state_periods(changes_df: DataFrame) -> DataFrame:
    """Collapse each order's deduplicated changes into one row per contiguous period with the same ``state``.

    Each change counts toward its own period. A change that starts a period also sets the previous one's ``valid_to``.
    """
    is_period_start = ~col("state").eqNullSafe(col("state_before"))
    versioned_df = (
        order_within_groups(changes_df, ["partner_order_id"], CHANGE_ORDER)
        .running(state_before=previous_non_null("state"))
        .running(version=running_sum(is_period_start.cast("int")))
        .rows
    )
    current_period = build_struct(version="version", state="state", ends=lit(False))
    previous_period = build_struct(
        version=when(is_period_start, col("version") - 1),
        state="state_before",
        ends=lit(True),
    )
    return (
        versioned_df.select(
            "partner_order_id",
            "changed_at",
            explode_records(current_period, previous_period),
        )
        .filter(col("version") > 0)
        .groupBy(
            "partner_order_id", col("version").cast("int").alias("version"), "state"
        )
        .agg(
            F.min("changed_at").alias("valid_from"),
            F.max(when(col("ends"), col("changed_at"))).alias("valid_to"),
            count_if(~col("ends")).alias("n_changes"),
        )
    )


def order_status_history(
    spark: SparkSession, source: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Write each order's state history as an SCD Type 2 table for point-in-time lookups."""
    state = when(is_delete(), "deleted").otherwise(lower_or_unknown("status"))
    changes_df = open_source(spark, source).order_changes(
        "partner_order_id", "changed_at", state.alias("state")
    )
    history_table = MonthlyTable(
        spark, f"{resolve_output_folder(spark, output)}/order_states", "valid_from"
    )
    history_table.overwrite(build_state_periods(changes_df))
    return history_table.read()

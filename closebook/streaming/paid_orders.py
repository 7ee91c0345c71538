"""Streaming detection of when each order becomes paid in full, handling out-of-order payments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    when,
)

from closebook.functions.columns import all_not_null, build_struct
from closebook.functions.money import to_cents
from closebook.functions.months import truncate_to_month
from closebook.operators.joins import salted_join, prefilter_by_ids
from closebook.operators.sequences import (
    UNBOUNDED_FRAME,
    order_within_groups,
    running_sum,
)
from closebook.operators.skew import find_hot_keys
from closebook.sinks.keyed import KeyedTable
from closebook.sinks.table import MonthlyTable
from closebook.sources import Source, SourceLike, open_source
from closebook.sources.schemas import ORDERS, PAYMENTS
from closebook.streaming.batches import MicroBatch, run_stream
from closebook.streaming.repeats import merge_with_stored
from closebook.workspace import resolve_output_folder

ORDER_KEY = "partner_order_id"
LEDGER_SCHEMA = f"id bigint, {ORDER_KEY} bigint, created_at timestamp_ntz, cents bigint"

# Per-order state: the billed and total paid amounts in cents, the payment that first covered the bill, and
# the monthly ledger partitions that contain the order's payments.
PROGRESS_SCHEMA = (
    f"{ORDER_KEY} bigint, order_month date, billed bigint, paid bigint, payment_id bigint, paid_at timestamp_ntz,"
    " months array<date>"
)


def update_order_progress(payments_df: DataFrame) -> DataFrame:
    """Return each order's updated progress (``PROGRESS_SCHEMA``) from its payments made at or after ``since``.

    Each payment row carries its order's previous progress, which already includes the rows where ``is_new`` is false.
    Progress before ``since`` is unaffected, so earlier payments are not needed.
    """
    counted_cents = when(col("is_new"), 0).otherwise(col("cents"))
    ordered_payments = order_within_groups(
        payments_df, [ORDER_KEY], ["created_at", "id"]
    ).running(
        through=running_sum("cents"),
        counted=running_sum(counted_cents, UNBOUNDED_FRAME),
    )
    opening_balance = coalesce("paid", lit(0)) - col("counted")
    previous_covering_payment = when(
        col("paid_at") < col("since"), build_struct(at="paid_at", id="payment_id")
    )
    covering_payment = when(
        opening_balance + col("through") >= col("billed"),
        build_struct(at="created_at", id="id"),
    )
    first_covering_payment = F.min(
        coalesce(previous_covering_payment, covering_payment)
    )
    return ordered_payments.rows.groupBy(ORDER_KEY, "order_month", "billed").agg(
        (F.max(opening_balance) + F.sum("cents")).alias("paid"),
        first_covering_payment["id"].alias("payment_id"),
        first_covering_payment["at"].alias("paid_at"),
        array_union(
            coalesce(F.max("months"), array()),
            collect_set(truncate_to_month("created_at")),
        ).alias("months"),
    )


def _read_payments_to_replay(ledger: MonthlyTable, orders_df: DataFrame) -> DataFrame:
    """Return a superset of the orders' stored payments from ``since`` on, reading only partitions that contain them."""
    if not ledger.folders:
        return ledger.read()
    payment_months_df = orders_df.select(
        ORDER_KEY, "since", explode("months").alias("created_at")
    )
    replay_months_df = payment_months_df.filter(
        col("created_at") >= truncate_to_month("since")
    )
    return prefilter_by_ids(
        ledger.read(ledger.months_of(replay_months_df)),
        ORDER_KEY,
        replay_months_df.select(ORDER_KEY),
    )


def _find_orders_with_new_payments(tables: Source, batch_df: DataFrame) -> DataFrame:
    """Return the billed orders with payments in ``batch_df``, with the earliest payment's timestamp as ``since``."""
    billed_orders_df = (
        tables.table(ORDERS)
        .filter(col("billed_amount") > 0)
        .select(
            col("id").alias(ORDER_KEY),
            truncate_to_month("created_date").alias("order_month"),
            to_cents("billed_amount").alias("billed"),
        )
    )
    earliest_payments_df = batch_df.groupBy(ORDER_KEY).agg(
        F.min("created_at").alias("since")
    )
    return (
        prefilter_by_ids(billed_orders_df, ORDER_KEY, batch_df.select(ORDER_KEY))
        .dropDuplicates([ORDER_KEY])
        .join(earliest_payments_df, ORDER_KEY)
    )


def stream_order_paid_in_full(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Detect from the payment stream when each order becomes paid in full.

    A late payment or refund can change that timestamp, so payments are stored in a ledger. Each batch recomputes
    the affected orders starting at their earliest incoming payment, spreading skewed orders across many tasks.
    """
    folder = f"{resolve_output_folder(spark, output)}/live_paid_orders"
    tables = open_source(spark, source, [PAYMENTS, ORDERS])
    ledger = MonthlyTable(spark, f"{folder}/ledger", "created_at").create(LEDGER_SCHEMA)
    progress_table = KeyedTable(
        spark, f"{folder}/table", [ORDER_KEY], "order_month"
    ).create(PROGRESS_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        """Commit order progress before the ledger, so that a retried batch still sees the same payments as new."""
        affected_orders_df = batch.scratch.materialize(
            _find_orders_with_new_payments(tables, batch.rows)
        )
        previous_progress_df = batch.scratch.materialize(
            progress_table.matching(affected_orders_df).drop("order_month", "billed")
        )
        orders_df = affected_orders_df.join(previous_progress_df, ORDER_KEY, "left")
        stored_df = _read_payments_to_replay(ledger, orders_df)
        hot_keys = find_hot_keys(batch.rows.unionByName(stored_df), [ORDER_KEY])
        payments_df = salted_join(
            merge_with_stored(batch.rows, stored_df),
            orders_df,
            ORDER_KEY,
            "inner",
            hot=hot_keys,
        )
        replay_df = batch.scratch.materialize(
            payments_df.filter(col("created_at") >= col("since"))
        )
        batch.upsert(progress_table, update_order_progress(replay_df))
        batch.append(ledger, replay_df.filter("is_new").select(ledger.schema.names))

    valid_df = tables.stream(PAYMENTS).filter(
        all_not_null(ORDER_KEY, "created_at", "amount")
    )
    run_stream(
        valid_df.select(
            "id", ORDER_KEY, "created_at", to_cents("amount").alias("cents")
        ),
        folder,
        process_batch,
        every,
    )
    still_paid = (col("paid") >= col("billed")).alias("still_paid")
    return (
        progress_table.read()
        .filter(all_not_null("payment_id"))
        .select(ORDER_KEY, "payment_id", "paid_at", still_paid)
    )

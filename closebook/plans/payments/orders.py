"""Payment totals and running balances per order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from closebook.functions.columns import alias_columns, all_not_null
from closebook.functions.methods import METHOD_BUCKETS, OTHER_BUCKET, method_bucket
from closebook.functions.money import from_cents, to_cents, total, total_if
from closebook.operators.joins import salted_join
from closebook.operators.sequences import (
    order_within_groups,
    previous_non_null,
    running_count,
    running_sum,
)
from closebook.sources import SourceLike, open_source
from closebook.sources.schemas import ORDERS, PAYMENTS


def order_payment_split(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Pivot each order's payments into the five method buckets, plus ``other_methods`` for the remainder."""
    tables = open_source(spark, source, [ORDERS, PAYMENTS])
    column_buckets = {
        **{bucket: bucket for bucket in METHOD_BUCKETS},
        "other_methods": OTHER_BUCKET,
    }
    bucket_totals = {
        name: total_if(col("bucket") == bucket, "amount")
        for name, bucket in column_buckets.items()
    }
    order_totals = (
        tables.payments("partner_order_id", method_bucket().alias("bucket"), "amount")
        .groupBy(col("partner_order_id").alias("id"))
        .agg(
            count("*").alias("n_payments"),
            *alias_columns(bucket_totals),
            total("amount").alias("total")
        )
    )
    return tables.orders().join(order_totals, "id", "left").fillna(0)


def order_running_balance(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each payment with its order's running total and the outstanding balance after it."""
    tables = open_source(spark, source, [PAYMENTS, ORDERS])
    payments = tables.payments(
        "partner_order_id",
        "created_at",
        to_cents("amount").alias("cents"),
        where=all_not_null("partner_order_id", "created_at", "amount"),
    )
    ordered_payments = order_within_groups(
        payments, ["partner_order_id"], ["created_at", "id"]
    ).running(
        seq_no=running_count(),
        paid=running_sum("cents"),
        previous_at=previous_non_null("created_at"),
    )
    orders = tables.orders_for_payments("billed_amount")
    return salted_join(
        ordered_payments.rows,
        orders,
        "partner_order_id",
        "inner",
        hot=ordered_payments.hot,
    ).select(
        col("id").alias("payment_id"),
        "partner_order_id",
        "seq_no",
        from_cents("paid").alias("paid_so_far"),
        from_cents(to_cents("billed_amount") - col("paid")).alias("balance"),
        (col("created_at") - col("previous_at"))
        .cast("bigint")
        .alias("seconds_since_previous"),
    )

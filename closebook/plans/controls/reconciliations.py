"""Order-level reconciliations of records that should agree.

Each side is aggregated to one row per order before joining, so high-volume orders do not skew the join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from closebook.functions.columns import classify, alias_columns, all_not_null
from closebook.functions.methods import is_bonus
from closebook.functions.money import (
    TOTAL_TYPE,
    cast_to_total,
    negative_part,
    positive_part,
    total,
)
from closebook.functions.months import truncate_to_month, format_month
from closebook.operators.joins import salted_join, prefilter_by_ids
from closebook.operators.skew import find_hot_keys
from closebook.sources import SourceLike, open_source
from closebook.sources.schemas import CREDIT_LOGS, ORDERS, PAYMENTS

# Order total column -> SQL expression for its expected value.
ORDER_TOTALS = {
    "discount": "discount_platform + discount_partner",
    "collection": "collected_sp + collected_platform",
    "due": "billed_amount - collection",
    "sp_cost": "sp_cost_service + sp_cost_additional + sp_cost_delivery",
}


def order_total_checks(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Validate each order total against its component columns, by served month.

    The served-orders report shows both, so mismatches are visible to its readers. ``gap`` sums the absolute
    differences; an order with a null on either side is counted in ``n_incomplete``.
    """
    gaps = {
        name: expr(f"abs({name} - ({formula}))").cast(TOTAL_TYPE)
        for name, formula in ORDER_TOTALS.items()
    }
    month = truncate_to_month("closed_date").alias("month")
    gap = col("gap")
    return (
        open_source(spark, source)
        .orders(month, *alias_columns(gaps), where=all_not_null("closed_date"))
        .unpivot("month", list(ORDER_TOTALS), "total_name", "gap")
        .groupBy("month", "total_name")
        .agg(
            count_if(gap == 0).alias("n_agreeing"),
            count_if(gap > 0).alias("n_differing"),
            count_if(gap.isNull()).alias("n_incomplete"),
            total(gap).alias("gap"),
        )
        .withColumn("month", format_month("month"))
    )


def order_collection_reconciliation(
    spark: SparkSession, source: SourceLike
) -> DataFrame:
    """Find orders whose recorded collection differs from their payments, and payments with no matching order."""
    tables = open_source(spark, source, [ORDERS, PAYMENTS])
    orders = tables.orders_for_payments(col("collection").alias("recorded")).withColumn(
        "is_order", lit(True)
    )
    payment_totals = (
        tables.payments("partner_order_id", "amount")
        .groupBy("partner_order_id")
        .agg(count("*").alias("n_payments"), total("amount").alias("paid"))
    )
    is_orphan = col("is_order").isNull()
    issue = classify(
        [
            (is_orphan, "no_order"),
            (~all_not_null("recorded"), "not_recorded"),
            (col("n_payments") == 0, "no_payments"),
        ],
        "different",
    )
    return (
        orders.join(payment_totals, "partner_order_id", "full")
        .fillna(0, ["n_payments", "paid"])
        .withColumn(
            "difference", cast_to_total(cast_to_total("recorded") - col("paid"))
        )
        .filter(is_orphan | (col("difference") != 0))
        .select(
            "partner_order_id",
            issue.alias("issue"),
            "recorded",
            "n_payments",
            "paid",
            "difference",
        )
    )


def bonus_payment_reconciliation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find orders whose credit payments differ from the amount spent in the credit log."""
    tables = open_source(spark, source, [PAYMENTS, CREDIT_LOGS])
    has_order = all_not_null("partner_order_id")
    amount = col("amount")
    payment_totals = (
        tables.payments(
            "partner_order_id", "amount", where=has_order & is_bonus() & (amount > 0)
        )
        .groupBy("partner_order_id")
        .agg(count("*").alias("n_payments"), total(amount).alias("paid"))
    )
    spend_totals = (
        tables.credit_logs("partner_order_id", "amount", where=has_order & (amount < 0))
        .groupBy("partner_order_id")
        .agg(count("*").alias("n_spends"), total(-amount).alias("spent"))
    )
    issue = classify(
        [(col("n_spends") == 0, "no_spend"), (col("n_payments") == 0, "no_payment")],
        "different",
    )
    return (
        payment_totals.join(spend_totals, "partner_order_id", "full")
        .fillna(0)
        .withColumn("difference", cast_to_total(col("paid") - col("spent")))
        .filter(col("difference") != 0)
        .select(
            "partner_order_id",
            issue.alias("issue"),
            "n_payments",
            "paid",
            "n_spends",
            "spent",
            "difference",
        )
    )


def cancelled_orders_unrefunded(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List cancelled orders that have not been fully refunded.

    ``served_as_id`` identifies a served order for the same booking, if one exists.
    """
    tables = open_source(spark, source, [ORDERS, PAYMENTS])
    is_cancelled = all_not_null("cancelled_date") & col("closed_date").isNull()
    cancelled = tables.table(ORDERS).filter(is_cancelled)
    balances = (
        prefilter_by_ids(
            tables.table(PAYMENTS), "partner_order_id", cancelled.select("id")
        )
        .select("id", "partner_order_id", "amount")
        .distinct()
        .groupBy(col("partner_order_id").alias("id"))
        .agg(
            total(positive_part("amount")).alias("received"),
            total(negative_part("amount")).alias("refunded"),
            total("amount").alias("held"),
        )
        .filter(col("held") > 0)
    )
    served = (
        tables.table(ORDERS)
        .filter(all_not_null("closed_date"))
        .groupBy("order_unique_id")
        .agg(F.min("id").alias("served_as_id"))
    )
    unrefunded = tables.orders(
        "order_unique_id", "cancelled_date", where=is_cancelled
    ).join(balances, "id")
    return salted_join(
        unrefunded,
        served,
        "order_unique_id",
        hot=find_hot_keys(cancelled, ["order_unique_id"]),
    ).select("id", "cancelled_date", "received", "refunded", "held", "served_as_id")

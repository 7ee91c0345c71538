"""Conversion of credit grants into orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from closebook.functions.columns import all_not_null
from closebook.functions.money import total
from closebook.functions.months import to_credit_month, format_month
from closebook.functions.text import lower_or_unknown
from closebook.operators.sequences import order_within_groups, latest
from closebook.sources import Source, SourceLike, open_source
from closebook.sources.schemas import CREDIT_LOGS, ORDERS


def grants_with_next_order(tables: Source) -> DataFrame:
    """Return each grant with the customer's ``next_order``: a struct of ``id``, ``created_at`` and ``amount`` (GMV).

    Grants and orders are unioned and sorted newest first per customer, so the nearest preceding order row
    is a grant's next order. An order with the same timestamp as a grant sorts after it and does not count.
    """
    grants = tables.table(CREDIT_LOGS).filter(col("amount") > 0)
    grants = grants.select(
        "id", "user_id", "created_at", "amount", "reason", lit(True).alias("is_grant")
    )
    orders = tables.table(ORDERS).select(
        "id", "customer_id", "created_date", "gmv", lit(None), lit(False)
    )
    events = (
        grants.union(orders).filter(all_not_null("user_id", "created_at")).distinct()
    )
    ordered_events = order_within_groups(
        events, ["user_id"], ["created_at", "is_grant", "id"], descending=True
    ).running(
        next_order=latest(when(~col("is_grant"), struct("id", "created_at", "amount")))
    )
    return ordered_events.rows.filter("is_grant").drop("is_grant")


def credit_to_order_conversion(
    spark: SparkSession, source: SourceLike, *, within: timedelta = timedelta(days=30)
) -> DataFrame:
    """Measure grant-to-order conversion by credit month and reason, using ``within`` as the conversion window.

    An order attributed to multiple grants in a group counts once in ``n_orders`` and ``gmv``.
    """
    is_converted = col("next_order.created_at") - col("created_at") <= lit(within)
    grants_by_order = (
        grants_with_next_order(open_source(spark, source, [CREDIT_LOGS, ORDERS]))
        .groupBy(
            to_credit_month("created_at").alias("month"),
            lower_or_unknown("reason").alias("reason"),
            when(is_converted, col("next_order.id")).alias("order_id"),
            when(is_converted, col("next_order.amount")).alias("gmv"),
        )
        .agg(count("*").alias("n_grants"), total("amount").alias("granted"))
    )
    return (
        grants_by_order.groupBy("month", "reason")
        .agg(
            F.sum("n_grants").alias("n_grants"),
            total("granted").alias("granted"),
            F.sum(when(all_not_null("order_id"), col("n_grants")).otherwise(0)).alias(
                "n_converted"
            ),
            count("order_id").alias("n_orders"),
            total("gmv").alias("gmv"),
        )
        .withColumn("month", format_month("month"))
    )

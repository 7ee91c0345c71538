"""Accounts receivable on served orders: aging, roll-forward and collection curves."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    greatest,
    inline,
    lit,
    struct,
)

from closebook.defaults import AS_OF, BOOKS_START_DATE
from closebook.functions.columns import classify, all_not_null, build_struct
from closebook.functions.money import cast_to_total, safe_divide, total
from closebook.functions.months import (
    Month,
    timestamp_literal,
    truncate_to_month,
    format_month,
    calendar_month_diff,
)
from closebook.operators.balances import roll_forward_balances
from closebook.operators.classification import (
    BusinessUnits,
    DivisionRules,
    orders_with_division,
)
from closebook.sources import Source, SourceLike, open_source
from closebook.sources.schemas import (
    BUSINESS_UNITS,
    DIVISION_RULES,
    LOCATIONS,
    ORDERS,
    PAYMENTS,
)

# Age bucket -> maximum age in days (inclusive).
AGE_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BUCKET = "91+"


def receivables_aging(
    spark: SparkSession, source: SourceLike, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarize receivables on served orders by division and age bucket at the end of the month before ``as_of``."""
    tables = open_source(spark, source, [ORDERS, PAYMENTS, DIVISION_RULES, LOCATIONS])
    cutoff = Month.of(as_of).first_day
    billed_orders = tables.table(ORDERS).filter(
        (col("closed_date") < timestamp_literal(cutoff)) & all_not_null("billed_amount")
    )
    payment_totals = (
        tables.payments(
            "partner_order_id",
            "amount",
            where=col("created_at") < timestamp_literal(cutoff),
        )
        .groupBy("partner_order_id")
        .agg(total("amount").alias("paid"))
    )
    age_days = datediff(lit(cutoff), col("closed_date").cast("date")) - 1
    age_bucket = classify(
        ((age_days <= max_days, name) for name, max_days in AGE_BUCKETS.items()),
        OLDEST_BUCKET,
    )
    return (
        orders_with_division(
            DivisionRules.of(tables),
            billed_orders,
            "customer_id",
            "closed_date",
            "billed_amount",
        )
        .join(payment_totals, "partner_order_id", "left")
        .withColumn("outstanding", col("billed_amount") - cast_to_total("paid"))
        .filter(col("outstanding") > 0)
        .groupBy("division", age_bucket.alias("age_bucket"))
        .agg(
            count("*").alias("n_orders"),
            count_distinct("customer_id").alias("n_customers"),
            total("outstanding").alias("outstanding"),
            F.min("closed_date").alias("oldest_closed"),
        )
    )


def _served_month() -> Column:
    return truncate_to_month("closed_date").alias("served_month")


def _build_order_movements(tables: Source, orders: DataFrame) -> DataFrame:
    """Explode each order into one ``billed`` row, plus one ``collected`` row per ``month`` with payments.

    Payments are pre-aggregated by month, so each order's movements array is bounded by the number of months.
    """
    month = truncate_to_month("created_at").alias("month")
    zero = cast_to_total(lit(0))
    monthly_collections = (
        tables.payments(
            "partner_order_id",
            month,
            "amount",
            where=all_not_null("created_at", "amount"),
        )
        .groupBy("partner_order_id", "month")
        .agg(
            zero.alias("billed"),
            total("amount").alias("collected"),
            count("*").alias("n_payments"),
        )
        .groupBy("partner_order_id")
        .agg(
            collect_list(struct("month", "billed", "collected", "n_payments")).alias(
                "months"
            )
        )
    )
    billing = build_struct(
        month="served_month",
        billed=cast_to_total("billed_amount"),
        collected=zero,
        n_payments=lit(0).cast("bigint"),
    )
    movements = array_append(coalesce("months", array()), billing)
    return orders.join(monthly_collections, "partner_order_id", "left").select(
        *orders.columns, inline(movements)
    )


def receivables_roll_forward(
    spark: SparkSession,
    source: SourceLike,
    *,
    since: date = BOOKS_START_DATE,
    as_of: date = AS_OF
) -> DataFrame:
    """Roll forward each business unit's month-end receivables and customer advances."""
    tables = open_source(spark, source, [ORDERS, PAYMENTS, BUSINESS_UNITS])
    orders = tables.orders_for_payments(
        "master_category_id", _served_month(), "billed_amount"
    )
    movements = BusinessUnits.of(tables).assign(_build_order_movements(tables, orders))
    first_month = Month.of(since)
    last_month = Month.before(as_of)
    balances = roll_forward_balances(
        movements,
        "partner_order_id",
        ["sbu"],
        "billed",
        "collected",
        first_month,
        last_month,
    )
    return balances.withColumnsRenamed(
        {"positive": "receivable", "n_positive": "n_owing", "negative": "advances"}
    )


def served_month_collection_curve(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute cumulative collections against each served month's billing, by lag in months.

    This reconciles the served-orders report, which is grouped by served month, with the collection report.
    """
    tables = open_source(spark, source, [ORDERS, PAYMENTS])
    served_orders = tables.orders_for_payments(
        _served_month(), "billed_amount", where=all_not_null("closed_date")
    )
    totals_by_lag = (
        _build_order_movements(tables, served_orders)
        .groupBy(
            "served_month",
            greatest(calendar_month_diff("month", "served_month"), lit(0)).alias(
                "lag_months"
            ),
        )
        .agg(
            F.sum("n_payments").alias("n_payments"),
            *(total(name).alias(name) for name in ("collected", "billed"))
        )
    )
    month_window = Window.partitionBy("served_month")
    return (
        totals_by_lag.select(
            format_month("served_month").alias("served_month"),
            "lag_months",
            "n_payments",
            "collected",
            cast_to_total(
                F.sum("collected").over(month_window.orderBy("lag_months"))
            ).alias("cumulative"),
            cast_to_total(F.sum("billed").over(month_window)).alias("billed"),
        )
        .filter(col("n_payments") > 0)
        .withColumn("collected_share", safe_divide("cumulative", "billed"))
    )

"""Monthly bridges that explain why a report's total differs from another view of the same data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    min_by,
    when,
)

from closebook.defaults import AS_OF
from closebook.functions.channels import is_reported_media
from closebook.functions.columns import (
    classify,
    explode_records,
    all_not_null,
    build_struct,
)
from closebook.functions.methods import OTHER_BUCKET, method_bucket
from closebook.functions.money import cast_to_total, safe_divide, total, total_if
from closebook.functions.months import (
    Month,
    Period,
    to_credit_month,
    truncate_to_month,
    format_month,
)
from closebook.operators.classification import BusinessUnits
from closebook.reports.served_orders import reported_orders
from closebook.sources import SourceLike, open_source
from closebook.sources.schemas import BUSINESS_UNITS, CREDIT_LOGS, ORDERS, PAYMENTS


def served_orders_exclusions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the order count and revenue excluded by each filter of the served-orders report.

    Among orders that pass the filters, the first per booking is labelled ``reported`` and the rest ``merged``.
    """
    tables = open_source(spark, source, [ORDERS, BUSINESS_UNITS])
    passes_filters = col("outcome") == "reported"
    outcome = classify(
        [
            (~col("reported"), "category"),
            (~all_not_null("order_media"), "no_media"),
            (~is_reported_media(), "media"),
        ],
        "reported",
    )
    served_orders = (
        BusinessUnits.of(tables)
        .assign(tables.table(ORDERS).filter(all_not_null("closed_date")))
        .withColumns({"month": truncate_to_month("closed_date"), "outcome": outcome})
        .select("id", "order_unique_id", "month", "outcome", "gmv", "revenue")
        .distinct()
    )
    groups = served_orders.groupBy(
        "month",
        "outcome",
        when(passes_filters, col("order_unique_id")).alias("booking"),
    ).agg(
        count("*").alias("n_orders"),
        total("gmv").alias("gmv"),
        total("revenue").alias("revenue"),
        cast_to_total(min_by("gmv", "id")).alias("first_gmv"),
        cast_to_total(min_by("revenue", "id")).alias("first_revenue"),
    )
    first_order = build_struct(
        outcome="outcome", n_orders=lit(1), gmv="first_gmv", revenue="first_revenue"
    )
    remaining_orders = build_struct(
        outcome=when(passes_filters, "merged").otherwise(col("outcome")),
        n_orders=col("n_orders") - 1,
        gmv=col("gmv") - col("first_gmv"),
        revenue=col("revenue") - col("first_revenue"),
    )
    return (
        groups.select("month", explode_records(first_order, remaining_orders))
        .filter(col("n_orders") > 0)
        .groupBy("month", "outcome")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            total("gmv").alias("gmv"),
            total("revenue").alias("revenue"),
        )
        .withColumn("month", format_month("month"))
    )


def credit_cutoff_bridge(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Reconcile calendar-month credit totals with the credit report, whose month starts at 06:00.

    Duplicate log rows are counted, to match that report.
    """
    credit_totals = (
        open_source(spark, source)
        .table(CREDIT_LOGS)
        .filter(all_not_null("created_at"))
        .groupBy(
            truncate_to_month("created_at").alias("calendar_month"),
            to_credit_month("created_at").alias("credit_month"),
        )
        .agg(count("*").alias("n"), total("amount").alias("amount"))
    )
    in_calendar_month = col("month") == col("calendar_month")
    in_credit_month = col("month") == col("credit_month")
    return (
        credit_totals.withColumn(
            "month", explode(array_distinct(array("calendar_month", "credit_month")))
        )
        .groupBy("month")
        .agg(
            total_if(in_calendar_month, "amount").alias("calendar_amount"),
            F.sum(when(in_credit_month, 0).otherwise(col("n"))).alias("n_moved_out"),
            total_if(~in_credit_month, "amount").alias("moved_out"),
            F.sum(when(in_calendar_month, 0).otherwise(col("n"))).alias("n_moved_in"),
            total_if(~in_calendar_month, "amount").alias("moved_in"),
            total_if(in_credit_month, "amount").alias("credit_amount"),
        )
        .withColumn("month", format_month("month"))
    )


def late_payment_entries(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize late-arriving payments recorded after month end, which a report run on the 1st would have missed."""
    payments = open_source(spark, source).payments(
        col("created_at").cast("date").alias("paid_on"),
        col("recorded_at").cast("date").alias("recorded_on"),
        "amount",
        where=all_not_null("created_at", "recorded_at"),
    )
    monthly_totals = payments.groupBy(
        truncate_to_month("paid_on").alias("payment_month"),
        truncate_to_month("recorded_on").alias("recorded_month"),
    ).agg(
        count("*").alias("n_payments"),
        total("amount").alias("amount"),
        F.max(datediff("recorded_on", "paid_on")).alias("max_delay_days"),
    )
    n_in_month = F.sum("n_payments").over(Window.partitionBy("payment_month"))
    return (
        monthly_totals.withColumn("month_share", safe_divide("n_payments", n_in_month))
        .filter(col("recorded_month") > col("payment_month"))
        .withColumns(
            {
                "payment_month": format_month("payment_month"),
                "recorded_month": format_month("recorded_month"),
            }
        )
    )


def served_orders_overstatement(
    spark: SparkSession, source: SourceLike, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute how much duplicate rows inflate each payment column of the served-orders report, by month.

    That report counts duplicate payments and orders, matching what finance has always received. ``actual`` is
    the deduplicated amount, and ``n_orders_affected`` is the number of orders on which the two differ.
    """
    tables = open_source(spark, source, [ORDERS, PAYMENTS, BUSINESS_UNITS])
    orders = (
        reported_orders(tables, Period(None, Month.before(as_of)))
        .groupBy(col("id").alias("partner_order_id"))
        .agg(
            truncate_to_month(F.max("closed_date")).alias("month"),
            count("*").alias("order_copies"),
        )
    )
    payment_totals = (
        tables.table(PAYMENTS)
        .filter(method_bucket() != OTHER_BUCKET)
        .groupBy(
            "id", "partner_order_id", method_bucket().alias("method_bucket"), "amount"
        )
        .agg(total("amount").alias("with_copies"))
        .groupBy("partner_order_id", "method_bucket")
        .agg(total("with_copies").alias("with_copies"), total("amount").alias("actual"))
    )
    reported_amount = col("with_copies") * col("order_copies")
    return (
        payment_totals.join(orders, "partner_order_id")
        .groupBy("month", "method_bucket")
        .agg(
            total(reported_amount).alias("reported"),
            total("actual").alias("actual"),
            total(reported_amount - col("actual")).alias("overstated"),
            count_if(reported_amount != col("actual")).alias("n_orders_affected"),
        )
        .withColumn("month", format_month("month"))
    )

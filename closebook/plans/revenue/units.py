"""Monthly business unit results and promotion costs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    trim,
    upper,
    when,
)

from closebook.functions.columns import all_not_null
from closebook.functions.money import TOTAL_TYPE, net_revenue, safe_divide, total
from closebook.functions.months import truncate_to_month, format_month
from closebook.functions.pricing import partner_share, standard_share_rule
from closebook.operators.classification import (
    BusinessUnits,
    DivisionRules,
    orders_with_division,
)
from closebook.operators.grouping import deduplicate_by_key
from closebook.sources import SourceLike, open_source
from closebook.sources.schemas import BUSINESS_UNITS, DIVISION_RULES, LOCATIONS, ORDERS


def business_unit_profit_and_loss(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each business unit's monthly gross and net revenue, partner share, margin and growth.

    Orders with a null revenue or partner share are excluded from the margin and counted in ``n_incomplete``.
    """
    tables = open_source(spark, source, [ORDERS, BUSINESS_UNITS])
    served_orders = tables.orders(
        "master_category_id",
        truncate_to_month("closed_date").alias("month"),
        "gmv",
        "revenue",
        partner_share(standard_share_rule(), decimals=2)
        .cast(TOTAL_TYPE)
        .alias("share"),
        where=all_not_null("closed_date"),
    )
    monthly_totals = (
        BusinessUnits.of(tables)
        .assign(served_orders)
        .groupBy("month", "sbu")
        .agg(
            count("*").alias("n_orders"),
            total("gmv").alias("gmv"),
            total("revenue").alias("gr"),
            coalesce(F.sum(net_revenue()), lit(0)).alias("nr"),
            total("share").alias("partner_share"),
            total(net_revenue() - col("share")).alias("margin"),
            count_if(~all_not_null("revenue", "share")).alias("n_incomplete"),
        )
    )
    unit_window = Window.partitionBy("sbu").orderBy("month")
    is_consecutive = lag("month").over(unit_window) == add_months("month", -1)
    with_growth = monthly_totals.withColumn(
        "nr_change", when(is_consecutive, col("nr") - lag("nr").over(unit_window))
    )
    return with_growth.withColumn("month", format_month("month"))


def division_unit_bridge(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate monthly served-order revenue by division and business unit, with each division's share of the unit.

    Collections are reported by division and revenue by business unit; this table maps between the two.
    """
    tables = open_source(
        spark, source, [ORDERS, DIVISION_RULES, LOCATIONS, BUSINESS_UNITS]
    )
    served_orders = (
        tables.table(ORDERS)
        .filter(all_not_null("closed_date"))
        .withColumn("month", truncate_to_month("closed_date"))
    )
    totals = (
        BusinessUnits.of(tables)
        .assign(
            orders_with_division(
                DivisionRules.of(tables),
                served_orders,
                "month",
                "master_category_id",
                "revenue",
            )
        )
        .groupBy("month", "sbu", "division")
        .agg(count("*").alias("n_orders"), total("revenue").alias("revenue"))
    )
    unit_revenue = F.sum("revenue").over(Window.partitionBy("month", "sbu"))
    return totals.withColumns(
        {
            "month": format_month("month"),
            "share_of_unit": safe_divide("revenue", unit_revenue),
        }
    )


def promo_discount_cost(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each promo code's monthly discount cost to the platform and partners, and its first-order count."""
    tables = open_source(spark, source)
    month = truncate_to_month("closed_date").alias("month")
    promo_code = upper(trim("promo"))
    amount_columns = ("gmv", "discount_platform", "discount_partner")
    usage = (
        tables.orders(
            month,
            promo_code.alias("promo"),
            "customer_id",
            *amount_columns,
            where=all_not_null("closed_date") & (promo_code != ""),
        )
        .groupBy("month", "promo")
        .agg(
            count("*").alias("n_orders"),
            count_distinct("customer_id").alias("n_customers"),
            *(total(name).alias(name) for name in amount_columns),
        )
    )
    served_orders = (
        tables.table(ORDERS)
        .filter(all_not_null("closed_date", "customer_id"))
        .withColumn("promo", promo_code)
    )
    first_orders = (
        deduplicate_by_key(
            served_orders.select("customer_id", "closed_date", "id", "promo"),
            ["customer_id"],
            ["closed_date", "id"],
        )
        .groupBy(month, "promo")
        .agg(count("*").alias("n_first_orders"))
    )
    return usage.join(first_orders, ["month", "promo"], "left").select(
        format_month("month").alias("month"),
        "promo",
        "n_orders",
        "n_customers",
        coalesce("n_first_orders", lit(0)).alias("n_first_orders"),
        *amount_columns,
        safe_divide(col("discount_platform") + col("discount_partner"), "gmv").alias(
            "discount_rate"
        ),
    )

"""Customer cohort revenue and distinct counts of served customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from closebook.functions.columns import all_not_null
from closebook.functions.money import safe_divide, total
from closebook.functions.months import (
    Month,
    timestamp_literal,
    truncate_to_month,
    format_month,
    calendar_month_diff,
)
from closebook.operators.classification import BusinessUnits
from closebook.sinks.table import MonthlyTable
from closebook.sources import SourceLike, open_source
from closebook.sources.schemas import BUSINESS_UNITS, ORDERS
from closebook.workspace import resolve_output_folder

# HyperLogLog sketches of 2**14 registers take 8 KB each and have a standard error of 0.8%.
SKETCH_BITS = 14


def customer_cohort_revenue(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute monthly revenue and retention by cohort, defined as the month of a customer's first served order."""
    month = truncate_to_month("closed_date").alias("month")
    monthly_revenue = (
        open_source(spark, source)
        .orders(
            "customer_id",
            month,
            "revenue",
            where=all_not_null("closed_date", "customer_id"),
        )
        .groupBy("customer_id", "month")
        .agg(total("revenue").alias("revenue"))
    )
    cohort_totals = (
        monthly_revenue.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", calendar_month_diff("month", "cohort").alias("months_since"))
        .agg(count("*").alias("n_customers"), total("revenue").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    cohort_size = first("n_customers").over(cohort_window)
    return cohort_totals.select(
        format_month("cohort").alias("cohort_month"),
        "months_since",
        cohort_size.alias("cohort_size"),
        "n_customers",
        "revenue",
        safe_divide(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "revenue_per_customer"
        ),
    )


def approx_served_customers(
    spark: SparkSession,
    source: SourceLike,
    *,
    since: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per business unit and overall (null ``sbu``).

    One sketch is stored per month and unit, and the sketches are merged to produce the estimates. With ``since``,
    the run is incremental: only orders from that month on are read, and earlier months reuse stored sketches.
    """
    sketch_table = MonthlyTable(
        spark, f"{resolve_output_folder(spark, output)}/customer_sketches", "month"
    )
    tables = open_source(spark, source, [ORDERS, BUSINESS_UNITS])
    served_orders, months_to_replace = tables.table(ORDERS).filter(
        all_not_null("closed_date", "customer_id")
    ), list(sketch_table.folders)
    if since:
        served_orders = served_orders.filter(
            col("closed_date") >= timestamp_literal(Month.of(since).start)
        )
        months_to_replace = [
            month
            for month in months_to_replace
            if Month.parse(month) >= Month.of(since)
        ]
    monthly_sketches = (
        BusinessUnits.of(tables)
        .assign(served_orders)
        .groupBy(truncate_to_month("closed_date").alias("month"), "sbu")
        .agg(hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )
    sketch_table.replace_months(monthly_sketches, months_to_replace)

    merged_sketches = (
        sketch_table.read()
        .groupingSets([["month", "sbu"], ["month"]], "month", "sbu")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("sbu").orderBy("month")
    )
    return merged_sketches.select(
        format_month("month").alias("month"),
        "sbu",
        hll_sketch_estimate("sketch").alias("n_customers"),
        hll_sketch_estimate(cumulative_sketch).alias("n_customers_to_date"),
    )

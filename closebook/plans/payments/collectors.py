"""Payment metrics by collector (worker, agent or gateway), keyed on the normalized collector name."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    inline,
    length,
    lit,
    min_by,
    spark_partition_id,
)

from closebook.functions.columns import all_not_null
from closebook.functions.methods import is_cash
from closebook.functions.money import cast_to_total, total
from closebook.functions.months import truncate_to_month, format_month
from closebook.functions.text import normalize_collector_name
from closebook.operators.classification import (
    DivisionRules,
    division_or_default,
    orders_with_division,
)
from closebook.operators.grouping import top_n_per_group
from closebook.operators.joins import salted_join
from closebook.operators.skew import find_hot_keys
from closebook.operators.spelling import suggest_spellings
from closebook.session import get_shuffle_parallelism
from closebook.sources import SourceLike, open_source
from closebook.sources.schemas import DIVISION_RULES, LOCATIONS, ORDERS, PAYMENTS
from closebook.workspace import materialize

# Shorter names cause false matches: they are too often within one edit of another person's name.
MIN_COMPARED_NAME_LENGTH = 6

# A frequent-items sketch with n counters has a maximum error of 3.5 / n of the total row count.
SKETCH_ERROR_FACTOR = 3.5
# Allowed error in a collector's estimate, as a fraction of the reporting threshold.
HEAVY_HITTER_TOLERANCE = 0.1


def collector_daily_cash_sheet(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each collector's daily and month-to-date cash totals for cash reconciliation."""
    cash_payments = open_source(spark, source).payments(
        normalize_collector_name().alias("collector"),
        "partner_order_id",
        "created_at",
        "amount",
        where=all_not_null("created_at") & is_cash(),
    )
    daily_totals = cash_payments.groupBy(
        "collector", col("created_at").cast("date").alias("day")
    ).agg(
        F.count("*").alias("n_payments"),
        count_distinct("partner_order_id").alias("n_orders"),
        total("amount").alias("amount"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    month_to_date_window = Window.partitionBy(
        "collector", truncate_to_month("day")
    ).orderBy("day")
    return daily_totals.withColumn(
        "month_to_date", cast_to_total(F.sum("amount").over(month_to_date_window))
    )


def top_collectors_by_division(
    spark: SparkSession, source: SourceLike, *, count: int = 5
) -> DataFrame:
    """Return the top ``count`` collectors by amount collected in each division and month.

    The division total is an extra subtotal row that sorts before its collectors, so only the top rows of
    each division need to be shuffled to the same partition.
    """
    tables = open_source(spark, source, [PAYMENTS, ORDERS, DIVISION_RULES, LOCATIONS])
    keys = ["month", "division"]
    payments = tables.payments(
        "partner_order_id",
        truncate_to_month("created_at").alias("month"),
        normalize_collector_name().alias("collector"),
        "amount",
        where=all_not_null("created_at", "amount", normalize_collector_name()),
    )
    orders = orders_with_division(DivisionRules.of(tables), tables.table(ORDERS))
    totals = (
        salted_join(
            payments,
            orders,
            "partner_order_id",
            hot=find_hot_keys(tables.table(PAYMENTS), ["partner_order_id"]),
        )
        .withColumn("division", division_or_default())
        .groupingSets([[*keys, "collector"], keys], *keys, "collector")
        .agg(F.count("*").alias("n_payments"), total("amount").alias("amount"))
    )
    top_rows = top_n_per_group(
        totals,
        keys,
        [all_not_null("collector"), desc("amount"), col("collector")],
        count + 1,
        "row",
    )
    return (
        top_rows.withColumn(
            "group_amount", min_by("amount", "row").over(Window.partitionBy(*keys))
        )
        .filter(all_not_null("collector"))
        .withColumns({"month": format_month("month"), "position": col("row") - 1})
        .select(*keys, "position", "collector", "n_payments", "amount", "group_amount")
    )


def collector_name_variants(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find misspelled collector names and suggest the more frequent spelling, so cash is attributed correctly."""
    name_counts = (
        open_source(spark, source)
        .payments(normalize_collector_name().alias("collector"), where=is_cash())
        .groupBy("collector")
        .agg(F.count("*").alias("n_payments"))
        .filter(length("collector") >= MIN_COMPARED_NAME_LENGTH)
    )
    suggestions = suggest_spellings(materialize(name_counts), "collector", "n_payments")
    return suggestions.withColumnRenamed("suggested_count", "suggested_payments")


def approx_heavy_collectors(
    spark: SparkSession, source: SourceLike, *, min_share: float = 0.005
) -> DataFrame:
    """Find collectors with at least ``min_share`` of payment rows (heavy hitters), using approximate counts.

    A single scan builds fixed-size frequent-items sketches, and only the sketches are shuffled. There are
    no false negatives, and no collector below 80% of ``min_share`` is reported.
    """
    if not 0 < min_share <= 1:
        raise ValueError("the share must lie above 0 and at most at 1")
    threshold = min_share * (1 - HEAVY_HITTER_TOLERANCE)
    n_counters = math.ceil(SKETCH_ERROR_FACTOR / (min_share * HEAVY_HITTER_TOLERANCE))
    max_results = math.ceil(1 / (min_share * (1 - 2 * HEAVY_HITTER_TOLERANCE)))
    names = (
        open_source(spark, source)
        .table(PAYMENTS)
        .select(normalize_collector_name().alias("collector"))
        .dropna()
    )
    sketches = names.groupBy(spark_partition_id() % get_shuffle_parallelism(spark)).agg(
        expr(f"approx_top_k_accumulate(collector, {n_counters})").alias("sketch"),
        F.count("*").alias("n"),
    )
    return (
        # Group by a constant so empty input yields no rows; a global aggregate would fail on zero sketches.
        sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
            F.sum("n").alias("n_total"),
        )
        .select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_results})")), "n_total"
        )
        .filter(col("count") >= col("n_total") * threshold)
        .toDF("collector", "estimated_rows", "n_total")
    )

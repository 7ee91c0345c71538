"""Collection summaries by month, day, division and payment method."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    grouping_id,
    lag,
    lead,
    lit,
    percentile_approx,
    sequence,
    when,
)

from closebook.functions.columns import (
    classify,
    explode_records,
    all_not_null,
    build_struct,
)
from closebook.functions.methods import METHOD_BUCKETS, is_cash
from closebook.functions.money import (
    cast_to_total,
    negative_part,
    positive_part,
    total,
    total_if,
)
from closebook.functions.months import truncate_to_month, format_month
from closebook.functions.text import in_ci, lower_or_unknown
from closebook.operators.classification import (
    DivisionRules,
    division_or_default,
    orders_with_division,
)
from closebook.sources import Source, SourceLike, open_source
from closebook.sources.schemas import DIVISION_RULES, LOCATIONS, ORDERS, PAYMENTS

CHANNELS = ("cash", "credit", "other")

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _collection_aggregates() -> list[Column]:
    return [
        F.sum("n_payments").alias("n_payments"),
        *(total(name).alias(name) for name in ("received", "refunded")),
    ]


def _aggregate_collections(tables: Source) -> DataFrame:
    """Aggregate payments by month, division and method, with three additive order counts.

    Payments are pre-aggregated by order, month and method before the join to orders. Flagging each order's
    first row, overall and per month, then gives distinct order counts without another shuffle.
    """
    month = truncate_to_month("created_at").alias("month")
    method = lower_or_unknown("method").alias("method")
    has_order_id = all_not_null("partner_order_id")
    previous_row_month = col("month_before")
    return (
        tables.payments(
            "partner_order_id",
            month,
            method,
            "amount",
            where=all_not_null("created_at"),
        )
        .groupBy("partner_order_id", "month", "method")
        .agg(
            count("*").alias("n_payments"),
            total(positive_part("amount")).alias("received"),
            total(negative_part("amount")).alias("refunded"),
        )
        .withColumn(
            "month_before",
            lag("month").over(Window.partitionBy("partner_order_id").orderBy("month")),
        )
        .join(
            orders_with_division(DivisionRules.of(tables), tables.table(ORDERS)),
            "partner_order_id",
            "left",
        )
        .groupBy("month", division_or_default().alias("division"), "method")
        .agg(
            *_collection_aggregates(),
            count_if(has_order_id).alias("orders"),
            count_if(has_order_id & ~previous_row_month.eqNullSafe(col("month"))).alias(
                "new_in_month"
            ),
            count_if(has_order_id & previous_row_month.isNull()).alias("new_overall"),
        )
    )


def division_collection_rollup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Roll up collections by month, division and method (level 3), with subtotals and a grand total (level 0)."""
    totals = _aggregate_collections(
        open_source(spark, source, [PAYMENTS, ORDERS, DIVISION_RULES, LOCATIONS])
    )
    level = col("level")
    n_orders = classify(
        [(level == 3, col("orders")), (level > 0, col("new_in_month"))],
        col("new_overall"),
    )
    net = cast_to_total(col("received") - col("refunded"))
    return (
        totals.rollup("month", "division", "method")
        .agg(
            (3 - bit_count(grouping_id())).alias("level"),
            *_collection_aggregates(),
            *(
                F.sum(name).alias(name)
                for name in ("orders", "new_in_month", "new_overall")
            ),
        )
        .withColumns({"month": format_month("month"), "n_orders": n_orders, "net": net})
        .select(
            "level",
            "month",
            "division",
            "method",
            "n_payments",
            "n_orders",
            "received",
            "refunded",
            "net",
        )
    )


def _compute_daily_amounts(tables: Source) -> DataFrame:
    """Return each channel's daily ``amount`` from the first payment date to the last, zero-filling missing days."""
    channel = classify(
        [
            (is_cash(), "cash"),
            (in_ci("method", METHOD_BUCKETS["platform_credit"]), "credit"),
        ],
        "other",
    )
    paid_on = col("created_at").cast("date").alias("paid_on")
    gap_end_date = date_sub(
        lead("paid_on").over(Window.partitionBy("channel").orderBy("paid_on")), 1
    )
    return (
        tables.payments(
            paid_on,
            channel.alias("channel"),
            "amount",
            where=all_not_null("created_at", "amount"),
        )
        .groupBy("paid_on")
        .agg(
            *(
                total_if(col("channel") == name, "amount").alias(name)
                for name in CHANNELS
            )
        )
        .select(
            "paid_on",
            explode_records(
                *(build_struct(channel=lit(name), amount=name) for name in CHANNELS)
            ),
        )
        .withColumn("quiet_until", coalesce(gap_end_date, "paid_on"))
        .withColumn("day", explode(sequence("paid_on", "quiet_until")))
        .select(
            "day",
            "channel",
            cast_to_total(when(col("day") == col("paid_on"), col("amount"))).alias(
                "amount"
            ),
        )
    )


def daily_collection_trend(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute daily collections per channel, with rolling, month-to-date and previous month-to-date totals.

    Days without payments are included. Window functions run over daily totals rather than individual payments.
    """
    daily_totals = _compute_daily_amounts(open_source(spark, source))

    def rolling_sum(n_days: int) -> Column:
        return cast_to_total(
            F.sum("amount").over(
                Window.partitionBy("channel").orderBy("day").rowsBetween(1 - n_days, 0)
            )
        )

    month_to_date = cast_to_total(
        F.sum("amount").over(
            Window.partitionBy("channel", truncate_to_month("day")).orderBy("day")
        )
    )
    trend = daily_totals.withColumns(
        {
            "sum_7d": rolling_sum(7),
            "sum_28d": rolling_sum(28),
            "month_to_date": month_to_date,
        }
    )
    previous_totals = daily_totals.select(
        "channel",
        col("day").alias("month_ago"),
        month_to_date.alias("previous_month_to_date"),
    )
    return (
        trend.withColumn("month_ago", add_months("day", -1))
        .join(previous_totals, ["channel", "month_ago"], "left")
        .select(
            *trend.columns,
            cast_to_total("previous_month_to_date").alias("previous_month_to_date"),
        )
    )


def approx_payment_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the median and upper percentiles of payment amount per month and method, using mergeable sketches."""
    payments = open_source(spark, source).payments(
        truncate_to_month("created_at").alias("month"),
        lower_or_unknown("method").alias("method"),
        "amount",
        where=all_not_null("created_at") & (col("amount") > 0),
    )
    return (
        payments.groupBy("month", "method")
        .agg(
            count("*").alias("n_payments"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            percentile_approx(
                "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .withColumn("month", format_month("month"))
        .drop("quantiles")
    )

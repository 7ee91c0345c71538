"""Payment-level controls: double postings, refund matching, amount outliers and audit sampling."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, lit, lower, when

from closebook.functions.columns import (
    ColumnOrName,
    classify,
    all_not_null,
    build_struct,
)
from closebook.functions.money import from_cents, safe_divide, to_cents, parse_cents
from closebook.functions.months import truncate_to_month
from closebook.operators.joins import broadcast_if_small, salted_join, prefilter_by_ids
from closebook.operators.medians import exact_median
from closebook.operators.sequences import (
    order_within_groups,
    latest,
    previous_non_null,
    running_sum,
)
from closebook.sources import Source, SourceLike, open_source
from closebook.sources.schemas import ORDERS, PAYMENTS
from closebook.workspace import materialize

DOUBLE_POSTING_GAP = timedelta(minutes=10)


def double_postings(
    tables: Source, *columns: ColumnOrName, within: timedelta = DOUBLE_POSTING_GAP
) -> DataFrame:
    """Return payments made at most ``within`` after another with the same order, amount and method.

    Each row includes any extra ``columns``, the preceding payment as ``previous_id`` and its chain's ``first_id``.
    """
    payments = tables.payments(
        "partner_order_id",
        "amount",
        lower("method").alias("method"),
        "created_at",
        *columns,
        where=all_not_null("partner_order_id", "created_at", "method")
        & (col("amount") > 0),
    )
    is_double_posting = coalesce(
        col("created_at") - col("previous_at") <= lit(within), lit(False)
    )
    return (
        order_within_groups(
            payments, ["partner_order_id", "amount", "method"], ["created_at", "id"]
        )
        .running(
            previous_id=previous_non_null("id"),
            previous_at=previous_non_null("created_at"),
        )
        .running(first_id=latest(when(~is_double_posting, col("id"))))
        .rows.filter(is_double_posting)
    )


def double_posted_payments(
    spark: SparkSession, source: SourceLike, *, within: timedelta = DOUBLE_POSTING_GAP
) -> DataFrame:
    """Flag likely duplicate payments posted under different ids, with the id of the first payment in each chain."""
    return double_postings(open_source(spark, source), within=within).select(
        col("id").alias("payment_id"),
        "previous_id",
        "first_id",
        "partner_order_id",
        "amount",
    )


def refund_matching(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Match each refund to the earlier payment it most likely reverses, and flag matches that cross a month end.

    Prefer the order's latest payment of the same amount, falling back to its latest payment of any amount.
    Refunds and payments are sorted into one sequence, which avoids a many-to-many join.
    """
    tables = open_source(spark, source)
    is_refund = col("amount") < 0
    can_match = all_not_null("partner_order_id", "created_at")
    payments = tables.table(PAYMENTS)
    refunded_orders = payments.filter(is_refund).select("partner_order_id")
    transactions = materialize(
        prefilter_by_ids(
            payments.filter(can_match & (col("amount") != 0)),
            "partner_order_id",
            refunded_orders,
        )
        .select(
            "id",
            "partner_order_id",
            "created_at",
            is_refund.alias("is_refund"),
            F.abs("amount").alias("refunded"),
        )
        .distinct()
    )

    def match_latest_payment(key: Sequence[str], is_exact: bool) -> DataFrame:
        payment = when(
            ~col("is_refund"),
            build_struct(is_exact=lit(is_exact), id="id", paid_at="created_at"),
        )
        sequence = order_within_groups(
            transactions, key, ["created_at", "is_refund", "id"]
        ).running(match=latest(payment))
        return sequence.rows.filter("is_refund").select(
            "id", "refunded", "created_at", "match"
        )

    unmatchable = tables.payments(
        (-col("amount")).alias("refunded"), "created_at", where=is_refund & ~can_match
    )
    refunds = (
        match_latest_payment(["partner_order_id", "refunded"], is_exact=True)
        .union(match_latest_payment(["partner_order_id"], is_exact=False))
        .unionByName(unmatchable, allowMissingColumns=True)
        .groupBy("id", "refunded", "created_at")
        .agg(F.max("match").alias("match"))
    )
    return refunds.select(
        col("id").alias("refund_id"),
        "refunded",
        classify(
            [(col("match.is_exact"), "exact"), (all_not_null("match"), "latest")],
            "none",
        ).alias("match_kind"),
        col("match.id").alias("payment_id"),
        (truncate_to_month("match.paid_at") != truncate_to_month("created_at")).alias(
            "crosses_month"
        ),
    )


def payment_amount_outliers(
    spark: SparkSession,
    source: SourceLike,
    *,
    min_score: int = 10,
    min_payments: int = 20,
) -> DataFrame:
    """Flag payments that are unusually large for their order's category, such as amounts with an extra zero.

    The score is the deviation from the category's exact median divided by the median absolute deviation (MAD),
    which is robust to outliers. Both medians are computed from a histogram of amounts.
    """
    tables = open_source(spark, source, [PAYMENTS, ORDERS])
    category = "master_category_id"
    payments = tables.payments("partner_order_id", "amount", where=col("amount") > 0)
    orders = tables.orders_for_payments(category, where=all_not_null(category))
    categorized = materialize(
        salted_join(payments, orders, "partner_order_id", "inner").select(
            "id", category, "amount"
        )
    )
    histogram = materialize(
        categorized.groupBy(category, "amount").agg(count("*").alias("n"))
    )
    medians = exact_median(histogram, [category], "amount", "n").filter(
        col("n") >= min_payments
    )
    category_medians = medians.select(category, col("median").alias("centre"))
    deviations = (
        salted_join(histogram, category_medians, category, "inner", row_id="amount")
        .groupBy(
            category, "centre", F.abs(col("amount") - col("centre")).alias("distance")
        )
        .agg(F.sum("n").alias("n"))
    )
    category_mads = exact_median(
        materialize(deviations), [category, "centre"], "distance", "n"
    ).filter(col("median") > 0)
    deviation = col("amount") - col("centre")
    mad = col("median")
    return (
        categorized.join(broadcast_if_small(materialize(category_mads)), category)
        .filter(deviation > mad * min_score)
        .select(
            col("id").alias("payment_id"),
            category,
            "amount",
            col("centre").cast("double").alias("median_amount"),
            mad.cast("double").alias("mad"),
            safe_divide(deviation, mad).alias("score"),
        )
    )


def monetary_unit_audit_sample(
    spark: SparkSession,
    source: SourceLike,
    *,
    start: Decimal = Decimal(12_500),
    interval: Decimal = Decimal(25_000),
) -> DataFrame:
    """Draw a systematic audit sample with selection probability proportional to payment amount.

    Amounts are accumulated in time order, and a payment is selected if its range of the running total contains
    ``start``, ``start + interval`` and so on. The global running total is computed in parallel slices.
    """
    start_cents = parse_cents(start)
    interval_cents = parse_cents(interval)
    if start_cents <= 0 or interval_cents <= 0:
        raise ValueError("the start and the interval of a sample must be positive")
    is_received = all_not_null("created_at") & (col("amount") > 0)
    payments = open_source(spark, source).payments(
        "created_at", "amount", where=is_received
    )

    def count_points_up_to(cents: Column) -> Column:
        return when(
            cents >= start_cents,
            call_function("div", cents - start_cents, lit(interval_cents)) + 1,
        ).otherwise(0)

    running_total = col("through")
    return (
        order_within_groups(payments, [], ["created_at", "id"])
        .running(through=running_sum(to_cents("amount")))
        .rows.withColumn(
            "n_points",
            count_points_up_to(running_total)
            - count_points_up_to(running_total - to_cents("amount")),
        )
        .filter(col("n_points") > 0)
        .withColumn("cumulative", from_cents(running_total))
        .select(
            col("id").alias("payment_id"),
            "created_at",
            "amount",
            "cumulative",
            "n_points",
        )
    )

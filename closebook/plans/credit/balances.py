"""Customer credit balances and the platform's credit liability."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, least, lit, when

from closebook.defaults import AS_OF, BOOKS_START_DATE
from closebook.functions.columns import all_not_null
from closebook.functions.money import (
    AMOUNT,
    from_cents,
    negative_part,
    positive_part,
    to_cents,
)
from closebook.functions.months import (
    Month,
    to_credit_month,
    epoch_micros,
    timestamp_literal,
)
from closebook.operators.allocation import NO_EXPIRY, allocate_spends
from closebook.operators.balances import roll_forward_balances
from closebook.operators.sequences import (
    PRECEDING_FRAME,
    order_within_groups,
    running_min,
    running_sum,
)
from closebook.sources import SourceLike, open_source

MOVEMENT_COLUMNS = ("user_id", "created_at", "amount")


def customer_credit_ledger(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each customer's running credit balance and the uncovered amount of each spend.

    A balance floored at zero equals the raw balance minus its running minimum (capped at zero), so two
    running aggregates are enough and no row-by-row replay is needed.
    """
    movements = open_source(spark, source).credit_logs(
        "user_id",
        "created_at",
        to_cents("amount").alias("cents"),
        where=all_not_null(*MOVEMENT_COLUMNS),
    )
    ledger = (
        order_within_groups(movements, ["user_id"], ["created_at", "id"])
        .running(balance=running_sum("cents"))
        .running(lowest_before=running_min("balance", PRECEDING_FRAME))
    )
    previous_min_balance = least("lowest_before", lit(0))
    min_balance = least(previous_min_balance, "balance")
    return ledger.rows.select(
        "id",
        "user_id",
        from_cents("balance").alias("balance"),
        from_cents(col("balance") - min_balance).alias("covered_balance"),
        from_cents(previous_min_balance - min_balance).alias("uncovered"),
    )


def credit_liability_roll_forward(
    spark: SparkSession,
    source: SourceLike,
    *,
    since: date = BOOKS_START_DATE,
    as_of: date = AS_OF
) -> DataFrame:
    """Roll forward the platform's liability for unspent customer credit by credit month."""
    month = to_credit_month("created_at").alias("month")
    movements = (
        open_source(spark, source)
        .credit_logs("user_id", month, "amount", where=all_not_null(*MOVEMENT_COLUMNS))
        .withColumns(
            {"granted": positive_part("amount"), "spent": negative_part("amount")}
        )
    )
    balances = roll_forward_balances(
        movements,
        "user_id",
        [],
        "granted",
        "spent",
        Month.of(since),
        Month.before(as_of),
    )
    return balances.withColumnsRenamed(
        {"positive": "liability", "n_positive": "n_holders", "negative": "overdrawn"}
    )


def credit_expiry_breakage(
    spark: SparkSession, source: SourceLike, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the used, expired and remaining amounts of each credit grant at ``as_of``.

    Spends are allocated to the earliest-expiring grant first. The liability for expired credit can be released.
    """
    cutoff = timestamp_literal(as_of)
    movements = open_source(spark, source).credit_logs(
        col("user_id").alias("account"),
        epoch_micros("created_at").alias("at"),
        coalesce(epoch_micros("valid_till"), lit(NO_EXPIRY)).alias("lapses"),
        to_cents("amount").alias("cents"),
        where=all_not_null(*MOVEMENT_COLUMNS) & (col("created_at") < cutoff),
    )
    unused = col("granted") - col("used")
    is_expired = col("lapses") <= epoch_micros(cutoff)
    return allocate_spends(movements).select(
        "id",
        col("account").alias("user_id"),
        from_cents("granted").cast(AMOUNT).alias("amount"),
        from_cents("used").alias("used"),
        from_cents(when(is_expired, unused).otherwise(0)).alias("expired"),
        from_cents(when(is_expired, 0).otherwise(unused)).alias("remaining"),
    )

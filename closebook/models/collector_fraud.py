"""Rank collectors by anomaly score for internal audit."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, sqrt, when

from closebook.functions.columns import all_not_null, build_struct
from closebook.functions.methods import is_cash, method_bucket
from closebook.functions.money import total
from closebook.functions.text import normalize_collector_name
from closebook.operators.joins import salted_join
from closebook.operators.sequences import order_within_groups, running_count
from closebook.operators.skew import find_hot_keys
from closebook.plans.controls.payments import double_postings
from closebook.sources import Source, SourceLike, open_source
from closebook.sources.schemas import ORDERS, PAYMENTS
from closebook.workspace import materialize

SIGNALS = ("refunds", "double_postings", "late_entries", "night_cash")
PEER_GROUP = ["bucket", "category"]
NO_CATEGORY = -1

LATE_ENTRY_THRESHOLD = timedelta(days=1)
NIGHT_STARTS, NIGHT_ENDS = 23, 6


def _count_signals(tables: Source) -> DataFrame:
    """Count payments and signals per collector and peer group; double postings are unioned in as extra rows."""
    hour = F.hour("created_at")
    group_columns = (
        normalize_collector_name().alias("collector"),
        method_bucket().alias("bucket"),
    )
    payments = tables.payments(
        "partner_order_id",
        *group_columns,
        "amount",
        (col("amount") < 0).alias("refunds"),
        (col("recorded_at") - col("created_at") > lit(LATE_ENTRY_THRESHOLD)).alias(
            "late_entries"
        ),
        (is_cash() & ((hour >= NIGHT_STARTS) | (hour < NIGHT_ENDS))).alias(
            "night_cash"
        ),
    )
    duplicates = double_postings(tables, "created_by_name").select(
        "id", "partner_order_id", *group_columns, lit(True).alias("double_postings")
    )
    events = payments.unionByName(duplicates, allowMissingColumns=True).filter(
        all_not_null("collector")
    )
    hot_keys = find_hot_keys(tables.table(PAYMENTS), ["partner_order_id"])
    return (
        salted_join(
            events,
            tables.orders_for_payments("master_category_id"),
            "partner_order_id",
            hot=hot_keys,
        )
        .groupBy(
            "collector",
            "bucket",
            coalesce("master_category_id", lit(NO_CATEGORY)).alias("category"),
        )
        .agg(
            count_if(col("double_postings").isNull()).alias("n_payments"),
            total("amount").alias("amount"),
            *(count_if(name).alias(name) for name in SIGNALS),
        )
    )


def _peer_z_score(signal: str) -> Column:
    """Return the z-score of a signal count against the count expected from peer rates, floored at zero.

    One is added to the variance, so that a single rare event does not make a collector an outlier.
    """
    expected = col("n_payments") * col(f"{signal}_rate")
    stddev = sqrt(F.sum(expected * (1 - col(f"{signal}_rate"))) + 1)
    return greatest((F.sum(signal) - F.sum(expected)) / stddev, lit(0.0))


def collector_fraud_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank collectors by how unusual their refunds, double postings, late entries and night-time cash are.

    Each count is compared against all payments with the same method bucket and order category, to control for
    the collector's type of work. The ``score`` is the L2 norm of the four z-scores, each floored at zero, and
    ``main_signal`` names the largest. A high score warrants review but is not proof of fraud.
    """
    counts = materialize(_count_signals(open_source(spark, source, [PAYMENTS, ORDERS])))
    peer_rates = counts.groupBy(PEER_GROUP).agg(
        *((F.sum(name) / F.sum("n_payments")).alias(f"{name}_rate") for name in SIGNALS)
    )
    top_signal = greatest(
        *(
            build_struct(excess=F.round(_peer_z_score(name), 4), signal=lit(name))
            for name in SIGNALS
        )
    )
    collectors = materialize(
        salted_join(counts, peer_rates, PEER_GROUP, "inner", row_id="collector")
        .groupBy("collector")
        .agg(
            F.round(sqrt(sum(_peer_z_score(name) ** 2 for name in SIGNALS)), 4).alias(
                "score"
            ),
            when(top_signal["excess"] > 0, top_signal["signal"]).alias("main_signal"),
            F.sum("n_payments").alias("n_payments"),
            total("amount").alias("amount"),
            *(F.sum(name).alias(f"n_{name}") for name in SIGNALS),
        )
    )
    ranked = order_within_groups(
        collectors.withColumn("highest_first", -col("score")),
        [],
        ["highest_first", "collector"],
    )
    return ranked.running(position=running_count()).rows.select(
        "position", *collectors.columns
    )

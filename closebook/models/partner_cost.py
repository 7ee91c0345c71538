"""Impute missing service costs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    lit,
    log,
    percentile,
)

from closebook.defaults import CHECK_START_DATE
from closebook.functions.columns import all_not_null
from closebook.functions.money import safe_divide
from closebook.functions.months import timestamp_literal
from closebook.operators.joins import broadcast_if_small
from closebook.sources import SourceLike, open_source
from closebook.workspace import materialize

COMMISSION = "service_charge_percentage"
CATEGORY = "master_category_id"

# Grouping keys for comparable orders, from global to most specific.
PEER_GROUPS = ((), (CATEGORY,), (COMMISSION,), (COMMISSION, CATEGORY))
LEVELS = range(len(PEER_GROUPS))

# Pseudo-count given to the broader groups' estimate when blending it with a more specific group's median.
PRIOR_WEIGHT = 3

# Cost ratios are binned in steps of 0.1%, so a median needs only a few thousand bins for any number of orders.
LOG_RATIO_DIGITS = 3


def _peer_key(level: int) -> Column:
    columns = PEER_GROUPS[level]
    return concat(
        lit(str(level)),
        *(concat(lit("/"), col(name).cast("string")) for name in columns)
    )


def compute_cost_ratios(training_df: DataFrame) -> DataFrame:
    """Return the median cost-to-price ``log_ratio`` and the sample size ``n`` for each ``peers`` group."""
    log_ratio = F.round(
        log(safe_divide("sp_cost_service", "gmv_service")), LOG_RATIO_DIGITS
    )
    return (
        training_df.groupBy(COMMISSION, CATEGORY, log_ratio.alias("log_ratio"))
        .agg(count("*").alias("n"))
        .withColumn("peers", explode(array_compact(array(*map(_peer_key, LEVELS)))))
        .groupBy("peers")
        .agg(
            percentile("log_ratio", 0.5, col("n")).alias("log_ratio"),
            F.sum("n").alias("n"),
        )
    )


def partner_cost_imputation(
    spark: SparkSession, source: SourceLike, *, checked_from: date = CHECK_START_DATE
) -> DataFrame:
    """Impute the missing service cost that leaves an order's partner share null, so that it can be accrued.

    The estimate is the service price times the median cost-to-price ratio among comparable orders
    closed before ``checked_from``. Smaller groups are shrunk more towards broader ones. Later orders with a
    recorded cost are also estimated, as a holdout set.
    """
    tables = open_source(spark, source)
    cost = col("sp_cost_service")
    columns = (COMMISSION, CATEGORY, "gmv_service", cost)
    is_priced = all_not_null("closed_date") & (col("gmv_service") > 0)
    is_before_cutoff = col("closed_date") < timestamp_literal(checked_from)
    training_df = tables.orders(
        *columns, where=is_priced & is_before_cutoff & (cost > 0)
    )
    ratios = broadcast_if_small(materialize(compute_cost_ratios(training_df)))
    orders = tables.orders(
        *columns, where=is_priced & (cost.isNull() | (~is_before_cutoff & (cost > 0)))
    )
    orders = orders.withColumn("blend", lit(None).cast("double"))
    prior = col("blend")
    median = col("log_ratio")
    smoothed_log_ratio = coalesce(
        median + (prior - median) * PRIOR_WEIGHT / (col("n") + PRIOR_WEIGHT),
        median,
        prior,
    )
    for level in LEVELS:
        with_peers = orders.withColumn("peers", _peer_key(level)).join(
            ratios, "peers", "left"
        )
        orders = with_peers.withColumn("blend", smoothed_log_ratio).drop(
            *ratios.columns
        )
    estimate = col("gmv_service") * exp(coalesce("blend", lit(0.0)))
    return orders.select("id", cost.alias("actual"), estimate.alias("estimate"))

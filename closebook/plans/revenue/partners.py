"""Partner revenue shares, settlements, payouts and revenue concentration per business unit."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    count,
    element_at,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from closebook.defaults import SHOP_PROMO
from closebook.functions.columns import classify, all_not_null
from closebook.functions.money import (
    cast_to_total,
    from_cents,
    safe_divide,
    to_cents,
    total,
    parse_cents,
)
from closebook.functions.months import truncate_to_month, format_month
from closebook.functions.pricing import PromoWindow, partner_share, share_rule
from closebook.functions.text import strip_control
from closebook.operators.classification import BusinessUnits
from closebook.operators.sequences import (
    UNBOUNDED_FRAME,
    order_within_groups,
    running_count,
    running_sum,
)
from closebook.sources import SourceLike, open_source
from closebook.sources.schemas import BUSINESS_UNITS, ORDERS
from closebook.workspace import materialize

# ABC class -> exclusive upper bound on the cumulative percentage of unit revenue from higher-ranked partners.
ABC_LIMITS = {"A": 80, "B": 95}


def partner_share_promo_window(
    spark: SparkSession, source: SourceLike, *, promo: PromoWindow = SHOP_PROMO
) -> DataFrame:
    """Return the partner share and applied pricing rule for each served order, with the promotional rate enabled."""
    if not isinstance(promo, PromoWindow):
        raise ValueError(f"the promo window must be a PromoWindow, not {promo!r}")
    served_orders = (
        open_source(spark, source).table(ORDERS).filter(all_not_null("closed_date"))
    )
    share = partner_share(col("rule_no")).cast("double").alias("sp_share")
    return (
        served_orders.withColumn("rule_no", share_rule(promo))
        .select("id", "rule_no", share)
        .distinct()
    )


def partner_settlement_statement(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build each partner's monthly statement of earnings, retained cash and balance payable."""
    served_orders = open_source(spark, source).orders(
        "sp_id",
        "sp_name",
        "closed_date",
        "sp_cost",
        "collected_sp",
        where=all_not_null("closed_date", "sp_id"),
    )
    monthly_totals = served_orders.groupBy(
        "sp_id", truncate_to_month("closed_date").alias("month")
    ).agg(
        max_by("sp_name", struct("closed_date", "id")).alias("sp_name"),
        count("*").alias("n_orders"),
        total("sp_cost").alias("earned"),
        total("collected_sp").alias("kept"),
    )
    net = col("earned") - col("kept")
    partner_window = Window.partitionBy("sp_id").orderBy("month")
    return monthly_totals.withColumn(
        "closing_balance", cast_to_total(F.sum(net).over(partner_window))
    ).select(
        "sp_id",
        format_month("month").alias("month"),
        strip_control("sp_name").alias("sp_name"),
        "n_orders",
        cast_to_total(col("closing_balance") - net).alias("opening_balance"),
        "earned",
        "kept",
        "closing_balance",
    )


def partner_revenue_concentration(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Assign partners an ABC class by cumulative share of business unit revenue, to show concentration risk."""
    tables = open_source(spark, source, [ORDERS, BUSINESS_UNITS])
    served_orders = tables.orders(
        "sp_id",
        "master_category_id",
        "revenue",
        where=all_not_null("closed_date", "sp_id"),
    )
    cents = col("cents")
    cumulative_cents = col("through")
    total_cents = col("whole")
    partner_revenue = (
        BusinessUnits.of(tables)
        .assign(served_orders)
        .groupBy("sbu", "sp_id")
        .agg(F.sum(to_cents("revenue")).alias("cents"))
        .filter(cents > 0)
        .withColumn("largest_first", -cents)
    )
    ranked = order_within_groups(
        materialize(partner_revenue), ["sbu"], ["largest_first", "sp_id"]
    ).running(
        position=running_count(),
        through=running_sum(cents),
        whole=running_sum(cents, UNBOUNDED_FRAME),
    )
    preceding_revenue = from_cents(cumulative_cents - cents)
    class_rules = (
        (preceding_revenue * 100 < from_cents(total_cents) * limit, name)
        for name, limit in ABC_LIMITS.items()
    )
    return ranked.rows.select(
        "sbu",
        "sp_id",
        from_cents(cents).alias("revenue"),
        "position",
        safe_divide(cumulative_cents, total_cents).alias("cumulative_share"),
        classify(class_rules, "C").alias("abc_class"),
    )


def partner_weekly_payouts(
    spark: SparkSession, source: SourceLike, *, minimum: Decimal = Decimal(5000)
) -> DataFrame:
    """Schedule weekly payouts, carrying a partner's balance forward until it reaches the ``minimum``.

    The carryover depends on all previous weeks, so it is computed by folding over each partner's sorted array
    of weekly totals. The array has at most 53 entries per year, regardless of order volume.
    """
    min_payout_cents = parse_cents(minimum)
    week_start = trunc(col("closed_date").cast("date"), "week").alias("week_start")
    net_payable = to_cents(
        cast_to_total("sp_cost") - cast_to_total("collected_sp")
    ).alias("net")
    weekly_totals = (
        open_source(spark, source)
        .orders(
            "sp_id", week_start, net_payable, where=all_not_null("closed_date", "sp_id")
        )
        .groupBy("sp_id", "week_start")
        .agg(F.sum("net").alias("net"))
        .groupBy("sp_id")
        .agg(sort_array(collect_list(struct("week_start", "net"))).alias("week"))
    )

    def compute_carryover(amount_due: Column) -> Column:
        return when(amount_due < min_payout_cents, amount_due).otherwise(0)

    def append_carryover(acc: Column, week: Column) -> Column:
        return array_append(acc, compute_carryover(element_at(acc, -1) + week["net"]))

    carried_in = F.slice(
        aggregate("week", array(lit(0).cast("bigint")), append_carryover),
        1,
        size("week"),
    )
    amount_due = col("carried_in") + col("week.net")
    return (
        weekly_totals.withColumn("carried_in", carried_in)
        .select("sp_id", inline(arrays_zip("week", "carried_in")))
        .select(
            "sp_id",
            "week.week_start",
            from_cents("carried_in").alias("carried_in"),
            from_cents("week.net").alias("net"),
            from_cents(amount_due - compute_carryover(amount_due)).alias("payout"),
            from_cents(compute_carryover(amount_due)).alias("carried_out"),
        )
    )

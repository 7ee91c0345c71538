"""Audits of the reports' classification rules: the labels assigned to each order and gaps in rule coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, when

from closebook.functions.channels import recode_media
from closebook.functions.columns import classify
from closebook.functions.methods import OTHER_BUCKET, normalize_method, method_bucket
from closebook.functions.money import cast_to_total, total, total_if
from closebook.functions.months import truncate_to_month, format_month
from closebook.operators.classification import RULE_INPUTS, BusinessUnits, DivisionRules
from closebook.operators.joins import with_membership_flag, prefilter_by_ids
from closebook.sources import SourceLike, open_source
from closebook.sources.schemas import (
    BUSINESS_UNITS,
    DIVISION_RULES,
    LOCATIONS,
    ORDERS,
    PAYMENTS,
)


def order_classification(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Tag every order with its division, business unit and sales channel, without the reports' filters."""
    tables = open_source(
        spark, source, [ORDERS, DIVISION_RULES, LOCATIONS, BUSINESS_UNITS]
    )
    classified = BusinessUnits.of(tables).assign(
        DivisionRules.of(tables).classify(tables.table(ORDERS))
    )
    return classified.select(
        "id", "rule_id", "division", "sbu", recode_media().alias("media_recoded")
    ).distinct()


def division_rule_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the orders matched by and assigned to each division rule, to detect unused and shadowed rules.

    Orders are pre-aggregated by rule inputs, so each distinct combination is matched once.
    """
    tables = open_source(spark, source, [ORDERS, DIVISION_RULES, LOCATIONS])
    rules = DivisionRules.of(tables)
    orders = tables.orders(*RULE_INPUTS, "gmv")
    order_groups = orders.groupBy(*RULE_INPUTS).agg(
        count("*").alias("n"), total("gmv").alias("gmv")
    )
    classified = (
        rules.classify(order_groups)
        .withColumnRenamed("rule_id", "winner")
        .drop("division")
    )
    is_winning_rule = col("rule_id") == col("winner")
    coverage = (
        rules.matches(classified)
        .groupBy("rule_id")
        .agg(
            F.sum("n").alias("n_matched"),
            F.sum(when(is_winning_rule, col("n"))).alias("n_won"),
            total_if(is_winning_rule, "gmv").alias("gmv_won"),
        )
    )
    state = classify(
        [(col("n_matched") == 0, "unused"), (col("n_won") == 0, "shadowed")], "active"
    )
    return (
        tables.table(DIVISION_RULES)
        .join(coverage, "rule_id", "left")
        .fillna(0, ["n_matched", "n_won"])
        .select(
            "rule_id",
            "division",
            "n_matched",
            "n_won",
            cast_to_total("gmv_won").alias("gmv_won"),
            state.alias("state"),
        )
    )


def unidentified_collections(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the groups of orders that match no division rule, with the amount collected for each.

    Each row is a candidate rule for finance to add. If ``location_known`` is false, the order's location is
    null or missing from the locations table, so no location rule can match it.
    """
    tables = open_source(spark, source, [ORDERS, PAYMENTS, DIVISION_RULES, LOCATIONS])
    group_columns = ("master_category_id", "order_media", "location_known")
    unmatched = (
        DivisionRules.of(tables)
        .classify(tables.table(ORDERS))
        .filter(col("rule_id").isNull())
    )
    orders = (
        with_membership_flag(
            unmatched,
            "location",
            tables.table(LOCATIONS).select("name"),
            "location_known",
        )
        .withColumns(
            {"partner_order_id": col("id"), "order_media": lower("order_media")}
        )
        .select("partner_order_id", *group_columns)
    )
    payment_totals = (
        prefilter_by_ids(
            tables.table(PAYMENTS), "partner_order_id", unmatched.select("id")
        )
        .select("id", "partner_order_id", "created_at", "amount")
        .distinct()
        .groupBy("partner_order_id")
        .agg(
            count("*").alias("n_payments"),
            total("amount").alias("amount"),
            F.max("created_at").alias("last_at"),
        )
    )
    return (
        orders.dropDuplicates(["partner_order_id"])
        .join(payment_totals, "partner_order_id")
        .groupBy(*group_columns)
        .agg(
            count("*").alias("n_orders"),
            F.sum("n_payments").alias("n_payments"),
            total("amount").alias("amount"),
            F.max("last_at").alias("last_paid_at"),
        )
    )


def unbucketed_payment_methods(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List, by month, the payment methods not mapped to any report column, with the likely intended method."""
    payments = open_source(spark, source).payments(
        truncate_to_month("created_at").alias("month"),
        lower("method").alias("method"),
        "amount",
        where=method_bucket() == OTHER_BUCKET,
    )
    return (
        payments.groupBy("month", "method")
        .agg(count("*").alias("n_payments"), total("amount").alias("amount"))
        .withColumns(
            {"month": format_month("month"), "likely_method": normalize_method()}
        )
    )

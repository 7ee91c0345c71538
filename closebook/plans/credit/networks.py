"""Credit analysis over customer graphs: linked accounts and referral trees."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    right,
    trim,
    when,
)

from closebook.functions.columns import all_not_null
from closebook.functions.money import from_cents, to_cents, total
from closebook.operators.graphs import connected_components, compute_subtree_totals
from closebook.operators.joins import salted_join
from closebook.sources import Source, SourceLike, open_source
from closebook.sources.schemas import CREDIT_LOGS, CUSTOMERS, ORDERS, PROFILES
from closebook.workspace import materialize

# Number of trailing digits used to match mobile numbers, which excludes country and trunk prefixes.
MOBILE_DIGITS = 10


def _sum_grants_by_customer(tables: Source) -> DataFrame:
    grants = tables.credit_logs("user_id", "amount", where=col("amount") > 0)
    return grants.groupBy(col("user_id").alias("id")).agg(
        total("amount").alias("granted")
    )


def _contact_keys() -> Column:
    """Build normalized match keys. Mobile keys (digits only) cannot collide with email keys (containing ``@``)."""
    digits = regexp_replace("mobile", "[^0-9]", "")
    email = trim(lower("email"))
    mobile = when(length(digits) >= MOBILE_DIGITS, right(digits, lit(MOBILE_DIGITS)))
    return array(mobile, when(email.contains("@"), email))


def _links(profiles: DataFrame) -> DataFrame:
    """Build edges from each profile to the smallest node sharing its key, so n profiles need only n edges."""
    keys = profiles.select("node", explode("keys").alias("key")).dropna()
    key_stats = keys.groupBy("key").agg(
        F.min("node").alias("first"), count("*").alias("holders")
    )
    return salted_join(
        keys, key_stats.filter(col("holders") > 1), "key", "inner", row_id="node"
    ).select("node", "first")


def find_linked_customers(tables: Source) -> DataFrame:
    """Return the ``id`` and ``group_id`` of every customer that is linked to another.

    Accounts that share a profile are collapsed into one graph node, identified by the smallest account ID.
    """
    customers = tables.table(CUSTOMERS).select("id", "profile_id").dropna()
    contacts = tables.table(PROFILES).select(
        col("id").alias("profile_id"), _contact_keys().alias("keys")
    )
    profiles = materialize(
        customers.groupBy("profile_id")
        .agg(F.min("id").alias("node"), count("*").alias("accounts"))
        .join(contacts, "profile_id")
    )
    components = connected_components(_links(profiles))
    component_roots = components.select(
        col("component").alias("node"), "component"
    ).distinct()
    linked_profiles = (
        profiles.join(components.union(component_roots), "node", "left")
        .filter(all_not_null("component") | (col("accounts") > 1))
        .select("profile_id", coalesce("component", "node").alias("group_id"))
    )
    return salted_join(customers, linked_profiles, "profile_id", "inner").select(
        "id", "group_id"
    )


def linked_customer_accounts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group accounts linked directly or transitively by profile, mobile or email, and sum their granted credit.

    These groups help detect one person claiming sign-up credit multiple times.
    """
    tables = open_source(spark, source, [CUSTOMERS, PROFILES, CREDIT_LOGS])
    members = materialize(find_linked_customers(tables))
    group_totals = (
        members.join(_sum_grants_by_customer(tables), "id", "left")
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), total("granted").alias("group_granted"))
    )
    return salted_join(members, group_totals, "group_id", "inner").select(
        col("id").alias("customer_id"), "group_id", "group_size", "group_granted"
    )


def referral_tree_value(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Sum the revenue and granted credit of each customer's direct and indirect referrals.

    Customers whose referrer chain contains a cycle belong to no tree and get nulls.
    """
    tables = open_source(spark, source, [CUSTOMERS, ORDERS, CREDIT_LOGS])
    customers = tables.table(CUSTOMERS).select("id", "referrer_id")
    revenue = (
        tables.orders(
            "customer_id", "revenue", where=all_not_null("closed_date", "customer_id")
        )
        .groupBy(col("customer_id").alias("id"))
        .agg(total("revenue").alias("revenue"))
    )
    referrers = customers.select(
        col("id").alias("referrer_id"), col("id").alias("parent")
    )
    nodes = (
        salted_join(customers, referrers, "referrer_id")
        .join(revenue, "id", "left")
        .join(_sum_grants_by_customer(tables), "id", "left")
        .fillna(0, ["revenue", "granted"])
        .withColumns(
            {
                "size": lit(1).cast("bigint"),
                "revenue": to_cents("revenue"),
                "granted": to_cents("granted"),
            }
        )
    )
    return compute_subtree_totals(nodes, ["size", "revenue", "granted"]).select(
        col("id").alias("customer_id"),
        col("root").alias("root_id"),
        "depth",
        col("size").alias("downline_size"),
        from_cents("revenue").alias("downline_revenue"),
        from_cents("granted").alias("downline_granted"),
    )

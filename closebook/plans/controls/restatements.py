"""Restatements of previously reported months caused by later corrections."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct, when

from closebook.defaults import AS_OF
from closebook.functions.columns import explode_records, build_struct
from closebook.functions.money import cast_to_total, total_if
from closebook.functions.months import (
    Month,
    timestamp_literal,
    truncate_to_month,
    format_month,
)
from closebook.ingest.dumps import filter_valid_lines, get_latest_lines
from closebook.ingest.order_changes import get_latest_changes
from closebook.operators.classification import (
    BusinessUnits,
    DivisionRules,
    division_or_default,
    orders_with_division,
)
from closebook.operators.joins import salted_join
from closebook.operators.skew import find_hot_keys
from closebook.sources import SourceLike, open_source
from closebook.sources.dumps import parse_dump_lines
from closebook.sources.schemas import (
    BUSINESS_UNITS,
    DIVISION_RULES,
    DUMP_LINES,
    LOCATIONS,
    ORDER_CHANGES,
    ORDERS,
    PAYMENTS,
)
from closebook.workspace import materialize


def build_before_after_rows(
    existing: DataFrame, corrections: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Return a before and an after row for each ``id``, distinguished by ``is_after``.

    ``value_columns`` are null on the side where the record does not exist. Both inputs must have one row
    per ``id``, and ``corrections`` must have a ``deleted`` flag.
    """
    existing = existing.select("id", struct(*value_columns).alias("stored"))
    corrections = corrections.select(
        "id", "deleted", struct(*value_columns).alias("corrected")
    )
    current = when(col("deleted").isNull(), col("stored")).when(
        ~col("deleted"), col("corrected")
    )
    before_after = explode_records(
        build_struct(is_after=lit(False), figures="stored"),
        build_struct(is_after=lit(True), figures=current),
    )
    return (
        existing.join(corrections, "id", "full")
        .select("id", before_after)
        .select("id", "is_after", "figures.*")
    )


def _find_changed_groups(
    before_after: DataFrame,
    month: Column,
    group_column: str,
    count_name: str,
    amount_column: str,
) -> DataFrame:
    """Aggregate before and after counts and totals by month and ``group_column``, keeping groups that changed."""
    is_after = col("is_after")
    totals = before_after.groupBy(month.alias("month"), group_column).agg(
        count_if(~is_after).alias(f"{count_name}_before"),
        count_if(is_after).alias(f"{count_name}_after"),
        total_if(~is_after, amount_column).alias(f"{amount_column}_before"),
        total_if(is_after, amount_column).alias(f"{amount_column}_after"),
    )

    def compute_delta(metric: str) -> Column:
        return col(f"{metric}_after") - col(f"{metric}_before")

    return totals.filter(
        (compute_delta(count_name) != 0) | (compute_delta(amount_column) != 0)
    ).withColumns(
        {
            "month": format_month("month"),
            f"{amount_column}_change": cast_to_total(compute_delta(amount_column)),
        }
    )


def closed_month_restatement(
    spark: SparkSession, source: SourceLike, *, as_of: date = AS_OF
) -> DataFrame:
    """Show how the change log restates order counts and revenue for months that had ended by ``as_of``."""
    tables = open_source(spark, source, [ORDERS, ORDER_CHANGES, BUSINESS_UNITS])
    value_columns = ("closed_date", "master_category_id", "revenue")
    before_after = build_before_after_rows(
        tables.orders(*value_columns),
        get_latest_changes(tables.table(ORDER_CHANGES), *value_columns),
        value_columns,
    )
    reported = BusinessUnits.of(tables).assign(
        before_after.filter(
            col("closed_date") < timestamp_literal(Month.of(as_of).start)
        )
    )
    return _find_changed_groups(
        reported, truncate_to_month("closed_date"), "sbu", "orders", "revenue"
    )


def collection_restatement(
    spark: SparkSession, source: SourceLike, *, as_of: date = AS_OF
) -> DataFrame:
    """Show how corrected and backdated payments in the dumps restate months ended by ``as_of``, per division."""
    tables = open_source(
        spark, source, [PAYMENTS, DUMP_LINES, ORDERS, DIVISION_RULES, LOCATIONS]
    )
    value_columns = ("partner_order_id", "created_at", "amount")
    join_key = "partner_order_id"
    lines = materialize(
        filter_valid_lines(parse_dump_lines(tables.table(DUMP_LINES))).select(
            "line_id", "id", *value_columns
        )
    )
    corrections = get_latest_lines(lines).withColumn("deleted", lit(False))
    before_after = build_before_after_rows(
        tables.payments(*value_columns), corrections, value_columns
    )
    reported = salted_join(
        before_after.filter(
            col("created_at") < timestamp_literal(Month.of(as_of).start)
        ),
        orders_with_division(DivisionRules.of(tables), tables.table(ORDERS)),
        join_key,
        hot=find_hot_keys(
            tables.table(PAYMENTS)
            .select("id", join_key)
            .union(lines.select("id", join_key)),
            [join_key],
        ),
    )
    with_division = reported.withColumn("division", division_or_default())
    return _find_changed_groups(
        with_division, truncate_to_month("created_at"), "division", "payments", "amount"
    )

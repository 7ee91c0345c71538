"""Assign orders to divisions and business units using reference tables maintained by finance."""

from collections import defaultdict
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    lower,
    map_from_entries,
    min_by,
    struct,
    try_element_at,
    when,
)

from closebook.functions.columns import typed_literal
from closebook.functions.text import contains_ci
from closebook.operators.joins import broadcast_if_small, null_safe_join_condition
from closebook.sources import Source
from closebook.sources.schemas import BUSINESS_UNITS, DIVISION_RULES, LOCATIONS
from closebook.workspace import materialize

NO_DIVISION = "Unidentified"
NO_BUSINESS_UNIT = "Others"

# Order columns evaluated by the division rules, with their types.
RULE_INPUTS = {
    "master_category_id": "bigint",
    "service_category_id": "bigint",
    "order_media": "string",
    "location": "string",
}

MAX_COMPILED_RULES = 1000


def _normalize_rule_input(name: str) -> Column:
    return lower(name) if RULE_INPUTS[name] == "string" else col(name)


class DivisionRules:
    """Ordered rules that assign a division to each order; the matching rule with the lowest id takes precedence.

    A rule matches if all of its non-null conditions hold. Up to ``max_compiled`` rules are compiled into
    a single expression to avoid a join. Larger rule tables are applied with equi-joins.
    """

    def __init__(
        self,
        rules: DataFrame,
        locations: DataFrame,
        max_compiled: int = MAX_COMPILED_RULES,
    ):
        location_names = locations.select(
            col("id").alias("location_id"), col("name").alias("location")
        )
        self._max_compiled = max_compiled
        self._conditions = (
            rules.withColumnRenamed("media_equals", "order_media")
            .join(location_names, "location_id", "left")
            .filter(col("location_id").isNull() | col("location").isNotNull())
            .select(
                "rule_id",
                "division",
                *(_normalize_rule_input(name).alias(name) for name in RULE_INPUTS),
                lower("media_contains").alias("media_contains"),
            )
        )

    @classmethod
    def of(cls, source: Source) -> "DivisionRules":
        return cls(source.table(DIVISION_RULES), source.table(LOCATIONS))

    def classify(self, orders: DataFrame) -> DataFrame:
        """Add the first matching ``rule_id`` and its ``division``, or null and ``NO_DIVISION`` if none matches."""
        classified = (
            self._by_join(orders)
            if self._rules is None
            else self._by_expression(orders)
        )
        return classified.withColumn("division", coalesce("division", lit(NO_DIVISION)))

    def matches(self, orders: DataFrame) -> DataFrame:
        """Return each row of ``orders`` once per matching rule, with ``rule_id`` and ``division``.

        A rule's shape is the set of columns it tests for equality. Each row gets one join key per
        distinct shape, with the other columns set to null, which turns matching into an equi-join.
        """
        shape = array(*(col(name).isNotNull() for name in RULE_INPUTS))
        shapes = [row[0] for row in self._conditions.select(shape).distinct().collect()]
        rules = self._conditions.select(
            "rule_id",
            "division",
            col("media_contains").alias("_contains"),
            struct(shape.alias("shape"), *RULE_INPUTS).alias("_probe"),
        )
        join_key_fields = (
            when(col("_shape")[index], _normalize_rule_input(name)).alias(name)
            for index, name in enumerate(RULE_INPUTS)
        )
        return (
            orders.withColumn(
                "_shape", explode(typed_literal(shapes, "array<array<boolean>>"))
            )
            .withColumn(
                "_probe", struct(col("_shape").alias("shape"), *join_key_fields)
            )
            .join(rules, "_probe")
            .filter(
                col("_contains").isNull()
                | lower("order_media").contains(col("_contains"))
            )
            .select(*orders.columns, "rule_id", "division")
        )

    @cached_property
    def _rules(self) -> list[Row] | None:
        """The rules in order of precedence, or None if there are too many to compile."""
        rules = self._conditions.orderBy("rule_id").take(self._max_compiled + 1)
        return rules if len(rules) <= self._max_compiled else None

    def _by_expression(self, orders: DataFrame) -> DataFrame:
        """Classify orders using one lookup map per rule shape, from match values to the lowest rule id."""
        rule_ids_by_shape: dict[tuple, dict[tuple, int]] = defaultdict(dict)
        for rule in self._rules:
            match_cols = tuple(name for name in RULE_INPUTS if rule[name] is not None)
            values = tuple(rule[name] for name in match_cols)
            rule_ids_by_shape[match_cols, rule.media_contains].setdefault(
                values, rule.rule_id
            )

        null_rule_id = lit(None).cast("bigint")
        candidates = [
            _best_rule_for_shape(*shape, rule_ids)
            for shape, rule_ids in rule_ids_by_shape.items()
        ]
        entries = [
            {"key": rule.rule_id, "value": rule.division} for rule in self._rules
        ]
        division_map = map_from_entries(
            typed_literal(entries, "array<struct<key: bigint, value: string>>")
        )
        best_rule_id = least(null_rule_id, *candidates) if candidates else null_rule_id
        return orders.withColumn("rule_id", best_rule_id).withColumn(
            "division", try_element_at(division_map, "rule_id")
        )

    def _by_join(self, orders: DataFrame) -> DataFrame:
        """Classify each distinct combination of inputs once and join the result back to the orders."""
        best_matches = (
            self.matches(orders.select(*RULE_INPUTS).distinct())
            .groupBy(*(col(name).alias(f"_{name}") for name in RULE_INPUTS))
            .agg(
                F.min("rule_id").alias("rule_id"),
                min_by("division", "rule_id").alias("division"),
            )
        )
        classified = orders.join(
            broadcast_if_small(materialize(best_matches)),
            null_safe_join_condition(RULE_INPUTS, "_"),
            "left",
        )
        return classified.select(*orders.columns, "rule_id", "division")


def _best_rule_for_shape(
    match_cols: tuple[str, ...], media_contains: str | None, rule_ids: dict[tuple, int]
) -> Column:
    if not match_cols:
        best_rule_id = lit(rule_ids[()]).cast("bigint")
    else:
        if len(match_cols) == 1:
            key = _normalize_rule_input(match_cols[0])
            key_type = RULE_INPUTS[match_cols[0]]
            entries = [
                {"key": values[0], "value": rule_id}
                for values, rule_id in rule_ids.items()
            ]
        else:
            key = struct(
                *(_normalize_rule_input(name).alias(name) for name in match_cols)
            )
            key_type = f"struct<{', '.join(f'{name}: {RULE_INPUTS[name]}' for name in match_cols)}>"
            entries = [
                {"key": dict(zip(match_cols, values)), "value": rule_id}
                for values, rule_id in rule_ids.items()
            ]
        rule_map = map_from_entries(
            typed_literal(entries, f"array<struct<key: {key_type}, value: bigint>>")
        )
        best_rule_id = try_element_at(rule_map, key)
    return (
        best_rule_id
        if media_contains is None
        else when(contains_ci("order_media", media_contains), best_rule_id)
    )


def orders_with_division(
    rules: DivisionRules, orders: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per order with ``partner_order_id``, ``division`` and ``columns``, for joining to payments.

    Orders are classified before deduplication, so the shuffle carries the division instead of the four rule inputs.
    """
    classified = rules.classify(orders).select(
        col("id").alias("partner_order_id"), "division", *columns
    )
    return classified.dropDuplicates(["partner_order_id"])


def division_or_default() -> Column:
    """Return the division, or ``NO_DIVISION`` for payments with no matching order after an outer join."""
    return coalesce("division", lit(NO_DIVISION))


class BusinessUnits:
    """Lookup of each category's business unit (``sbu``) and whether the served-orders report includes it."""

    def __init__(self, units: DataFrame):
        self._units = broadcast_if_small(
            units.select("master_category_id", "sbu", "reported")
        )

    @classmethod
    def of(cls, source: Source) -> "BusinessUnits":
        return cls(source.table(BUSINESS_UNITS))

    def assign(
        self, orders: DataFrame, default: str | None = NO_BUSINESS_UNIT
    ) -> DataFrame:
        """Add ``sbu`` and ``reported``; an unmapped category gets ``default`` and is not reported."""
        return orders.join(self._units, "master_category_id", "left").withColumns(
            {
                "sbu": coalesce("sbu", lit(default)),
                "reported": coalesce("reported", lit(False)),
            }
        )

    def keep_reported(self, orders: DataFrame) -> DataFrame:
        """Filter to orders in reported categories and add their ``sbu``."""
        return (
            orders.join(self._units, "master_category_id")
            .filter("reported")
            .drop("reported")
        )

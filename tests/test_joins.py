import pytest
from pyspark.sql.functions import concat, expr, greatest, lit

from closebook.operators.classification import DivisionRules
from closebook.operators.grouping import deduplicate_by_key, pivot_sum
from closebook.operators.joins import (
    MAX_BROADCAST_BYTES_SETTING,
    enrich,
    with_membership_flag,
    is_broadcastable,
    salted_join,
    prefilter_by_ids,
)
from closebook.operators.skew import find_hot_keys
from closebook.session import overridden
from closebook.sources import ParquetSource
from closebook.sources.schemas import DIVISION_RULES, LOCATIONS, ORDERS
from tests.books import data_file_mtimes, table
from tests.comparing import to_multiset, collect_by_key, largest_task_share


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where key 0 and the null key each hold a third of the rows."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(6000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def dimension(spark):
    return spark.range(3000).select("id", concat(lit("name "), "id").alias("name"))


def test_hot_keys_include_null(skewed, as_if_large):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert to_multiset(skewed.filter(hot_keys.covers(["key"])).select("key")) == {
        (0,): 2000,
        (None,): 2000,
    }


def test_highly_compressed_input_is_not_broadcast_and_hot_key_is_detected(
    spark, output
):
    dense_ids_df = spark.range(5_000_000).withColumn("key", lit(7))
    dense_ids_df.write.options(
        compression="zstd", **{"parquet.writer.version": "v2"}
    ).parquet(output)
    parquet_df = spark.read.parquet(output)
    assert sum(path.stat().st_size for path in data_file_mtimes(output)) < 1_000_000
    assert not is_broadcastable(parquet_df)
    assert find_hot_keys(parquet_df, ["key"])


def test_key_too_large_for_one_task_is_hot_despite_small_row_share(spark, as_if_large):
    df = spark.range(50_000).withColumn("key", greatest("id", lit(499)))
    assert find_hot_keys(df, ["key"]).rows == 500


def test_small_or_uniform_input_has_no_hot_keys(skewed, request):
    assert not find_hot_keys(skewed, ["key"])
    request.getfixturevalue("as_if_large")
    assert not find_hot_keys(skewed, ["id"])
    assert not find_hot_keys(skewed.limit(0), ["key"])


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    skewed, dimension, as_if_large, how
):
    lookup_df = dimension.withColumnRenamed("id", "key")
    salted_df = salted_join(skewed, lookup_df, "key", how)
    plain_df = skewed.join(lookup_df, "key", how)
    assert to_multiset(salted_df) == to_multiset(plain_df)
    assert largest_task_share(salted_df) < 0.25 < largest_task_share(plain_df)


def test_enrich_preserves_duplicates_and_balances_partitions(
    skewed, dimension, as_if_large
):
    keys_df = skewed.select("key")
    enriched_df = enrich(keys_df, dimension, "key", ["name"])
    assert to_multiset(enriched_df) == to_multiset(
        keys_df.join(dimension.withColumnRenamed("id", "key"), "key", "left")
    )
    assert largest_task_share(enriched_df) < 0.25


def test_enrich_rejects_column_name_collision(skewed, dimension):
    with pytest.raises(ValueError, match="name"):
        enrich(skewed.withColumn("Name", lit("")), dimension, "key", ["name"])


def test_broadcast_size_estimate_includes_string_length(spark, as_if_large):
    with overridden(spark, {MAX_BROADCAST_BYTES_SETTING: "10000"}):
        assert is_broadcastable(spark.range(100).withColumn("text", lit("x")))
        assert not is_broadcastable(spark.range(100).withColumn("text", lit("x" * 100)))


@pytest.mark.parametrize(
    ("max_bytes", "most_kept"), [(100_000, 5_002), (16_000, 15_000), (-1, 100_000)]
)
def test_prefilter_keeps_all_matches_at_any_broadcast_limit(
    spark, as_if_large, max_bytes, most_kept
):
    edge_ids_df = spark.createDataFrame(
        [(None,), (-49_999,), (7,), (10**18,)], "id bigint"
    )
    history_df = spark.range(-50_000, 50_000)
    month_df = spark.range(40_000, 45_000).union(edge_ids_df)
    with overridden(spark, {MAX_BROADCAST_BYTES_SETTING: str(max_bytes)}):
        filtered_rows = to_multiset(prefilter_by_ids(history_df, "id", month_df))
    assert to_multiset(history_df.intersect(month_df)) <= filtered_rows
    assert filtered_rows.total() <= most_kept


def test_membership_flag_does_not_duplicate_rows(spark, at_any_size):
    df = spark.createDataFrame(
        [(1, "QUAY"), (2, "Quay "), (3, None)], "id int, place string"
    )
    places_df = spark.createDataFrame([("Quay",), ("quay",), (None,)], "name string")
    assert collect_by_key(
        with_membership_flag(df, "place", places_df, "listed"), "id", "listed"
    ) == {1: True, 2: False, 3: False}


@pytest.mark.parametrize("partitions", [2, 7, 50])
def test_deduplication_is_independent_of_partitioning(spark, partitions):
    rows = [(None, 2, "a"), (None, 1, "z"), (None, 1, "y"), (5, 1, "b"), (5, 1, None)]
    df = spark.createDataFrame(rows, "key int, rank int, other string").repartition(
        partitions
    )
    assert to_multiset(deduplicate_by_key(df, ["key"], ["rank"])) == to_multiset(
        [(None, 1, "y"), (5, 1, None)]
    )
    assert to_multiset(
        deduplicate_by_key(df, ["key"], ["rank"], last=True)
    ) == to_multiset([(None, 2, "a"), (5, 1, "b")])


def test_pivot_sum_is_null_only_if_all_terms_are_null(spark):
    rows = [(1, "a", None), (2, "a", None), (2, "b", 3), (2, "b", 4), (3, "unknown", 9)]
    sums_df = pivot_sum(
        spark.createDataFrame(rows, "key int, kind string, n int"),
        ["key"],
        "kind",
        "n",
        ["a", "b"],
    )
    assert collect_by_key(sums_df, "key", "a", "b") == {
        1: (None, 0),
        2: (0, 7),
        3: (0, 0),
    }


def test_join_fallback_matches_compiled_rules(spark, messy_books):
    source = ParquetSource(spark, messy_books)
    rules_df, locations_df, orders_df = (
        source.table(name) for name in (DIVISION_RULES, LOCATIONS, ORDERS)
    )
    compiled_df = DivisionRules(rules_df, locations_df).classify(orders_df)
    assert to_multiset(
        DivisionRules(rules_df, locations_df, max_compiled=3).classify(orders_df)
    ) == to_multiset(compiled_df)


@pytest.mark.parametrize("max_compiled", [0, 10])
def test_catch_all_rule_matches_remaining_orders(spark, books, max_compiled):
    rules = table(
        "rule_id division master_category_id",
        (1, "First", 1),
        (2, "Rest", None),
        (3, "Shadowed", 2),
    )
    source = ParquetSource(
        spark,
        books(
            rules=rules,
            orders=table("id master_category_id", (1, 1), (2, 2), (3, None)),
        ),
    )
    classifier = DivisionRules(
        source.table(DIVISION_RULES), source.table(LOCATIONS), max_compiled
    )
    assert collect_by_key(
        classifier.classify(source.table(ORDERS)), "id", "division"
    ) == {1: "First", 2: "Rest", 3: "Rest"}

"""Data quality audits of the source tables, to be run before a month is reported."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    when,
)

from closebook.functions.columns import (
    create_literal_df,
    explode_records,
    all_not_null,
    build_struct,
)
from closebook.functions.text import strip_control, get_string_columns
from closebook.operators.joins import salted_join
from closebook.operators.skew import find_hot_keys
from closebook.sinks.table import MonthlyTable
from closebook.sources import Source, SourceLike, open_source
from closebook.sources.schemas import CREDIT_LOGS, CUSTOMERS, ORDERS, PAYMENTS, PROFILES
from closebook.workspace import materialize, resolve_output_folder

TABLES_WITH_TEXT = (ORDERS, PAYMENTS, CREDIT_LOGS, PROFILES)
MAX_SPREADSHEET_CELL_LENGTH = 32_767

CHECKS = (
    "payment_repeated",
    "payment_without_order",
    "payment_incomplete",
    "order_repeated",
    "order_key_shared",
    "order_closed_before_created",
    "bonus_repeated",
    "bonus_without_customer",
    "customer_without_profile",
)


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile the effect of stripping control characters in a single pass, returning one row per string column."""
    string_columns = get_string_columns(df)
    lengths = df.select(
        *(
            length(name).alias(f"raw{index}")
            for index, name in enumerate(string_columns)
        ),
        *(
            length(strip_control(name)).alias(f"clean{index}")
            for index, name in enumerate(string_columns)
        ),
    )

    def profile_column(index: int, name: str) -> Column:
        raw_length = col(f"raw{index}")
        clean_length = col(f"clean{index}")
        return build_struct(
            column_name=lit(name),
            n_null=count_if(raw_length.isNull()),
            n_dirty=count_if(clean_length < raw_length),
            n_removed=coalesce(F.sum(raw_length - clean_length), lit(0)),
            n_oversize=count_if(clean_length > MAX_SPREADSHEET_CELL_LENGTH),
            max_length=F.max(clean_length),
        )

    profiles = lengths.agg(
        array(
            *(profile_column(index, name) for index, name in enumerate(string_columns))
        ).alias("columns")
    )
    return profiles.select(inline("columns"))


def control_character_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count stripped control characters and values too long for a spreadsheet cell, per source string column."""
    tables = open_source(spark, source, TABLES_WITH_TEXT)
    profiles = (
        profile_text_columns(tables.table(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in TABLES_WITH_TEXT
    )
    return reduce(DataFrame.union, profiles)


def _count_duplicates(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.groupBy("id", *columns).agg(count("*").alias("copies"))


def _check_foreign_key(
    df: DataFrame, foreign_key: str, referenced_keys: DataFrame, *columns: Column
) -> DataFrame:
    """Return distinct rows with their number of ``copies`` and whether the key is ``found`` in ``referenced_keys``."""
    lookup = referenced_keys.toDF(foreign_key).withColumn("found", lit(True))
    joined = salted_join(
        _count_duplicates(df, foreign_key, *columns),
        lookup,
        foreign_key,
        hot=find_hot_keys(df, [foreign_key]),
    )
    return joined.withColumn("found", col("found").isNotNull())


def _build_check_results(
    df: DataFrame, duplicate_check: str | None = None, **failure_conditions: Column
) -> DataFrame:
    results = [
        build_struct(
            check_name=lit(name), checked=lit(1), failed=when(condition, 1).otherwise(0)
        )
        for name, condition in failure_conditions.items()
    ]
    if duplicate_check:
        results.append(
            build_struct(
                check_name=lit(duplicate_check),
                checked="copies",
                failed=col("copies") - 1,
            )
        )
    return df.select("id", explode_records(*results))


def run_integrity_checks(tables: Source) -> DataFrame:
    """Return the number of source rows ``checked`` and ``failed`` for each check and row ``id``."""
    orders = tables.table(ORDERS)
    customers = tables.table(CUSTOMERS)
    has_match = col("found")
    shared_keys = (
        orders.filter(all_not_null("order_unique_id"))
        .groupBy("order_unique_id")
        .agg((F.min("id") < F.max("id")).alias("shared"))
        .filter("shared")
        .select("order_unique_id")
    )
    is_complete = all_not_null("created_at", "amount").alias("complete")
    closed_before_created = (col("closed_date") < col("created_date")).alias(
        "backwards"
    )
    table_results = [
        _build_check_results(
            _check_foreign_key(
                tables.table(PAYMENTS), "partner_order_id", tables.orders(), is_complete
            ),
            "payment_repeated",
            payment_without_order=~has_match,
            payment_incomplete=~col("complete"),
        ),
        _build_check_results(
            _check_foreign_key(
                orders, "order_unique_id", shared_keys, closed_before_created
            ),
            "order_repeated",
            order_key_shared=has_match,
            order_closed_before_created=col("backwards"),
        ),
        _build_check_results(
            _check_foreign_key(
                tables.table(CREDIT_LOGS), "user_id", customers.select("id")
            ),
            "bonus_repeated",
            bonus_without_customer=~has_match,
        ),
        _build_check_results(
            _check_foreign_key(
                customers, "profile_id", tables.table(PROFILES).select("id")
            ),
            customer_without_profile=~has_match,
        ),
    ]
    return reduce(DataFrame.union, table_results)


def source_integrity_checks(
    spark: SparkSession, source: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Check the sources for key uniqueness, referential integrity and required values, returning one row per check.

    The id and check name of each failing row are written to the ``integrity_failures`` table.
    """
    failures_table = MonthlyTable(
        spark, f"{resolve_output_folder(spark, output)}/integrity_failures"
    )
    tables = open_source(
        spark, source, [PAYMENTS, ORDERS, CREDIT_LOGS, CUSTOMERS, PROFILES]
    )
    check_counts = materialize(
        run_integrity_checks(tables)
        .groupBy("check_name", when(col("failed") > 0, col("id")).alias("id"))
        .agg(F.sum("checked").alias("checked"), F.sum("failed").alias("failed"))
    )
    failures_table.overwrite(
        check_counts.filter(all_not_null("id")).select("check_name", "id")
    )
    zero_counts = [{"check_name": name, "checked": 0, "failed": 0} for name in CHECKS]
    return (
        check_counts.drop("id")
        .union(
            create_literal_df(
                spark, zero_counts, "check_name string, checked bigint, failed bigint"
            )
        )
        .groupBy("check_name")
        .agg(F.sum("checked").alias("n_checked"), F.sum("failed").alias("n_failed"))
        .withColumn("passed", col("n_failed") == 0)
    )

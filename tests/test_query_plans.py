"""Check physical query plans for properties that affect performance at scale."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from closebook import workspace
from closebook.catalog import jobs, get_job_options
from closebook.ingest.order_changes import orders_as_of
from closebook.operators.sequences import SLICE
from closebook.plans.credit.balances import customer_credit_ledger
from closebook.plans.payments.collectors import top_collectors_by_division
from closebook.plans.payments.orders import order_payment_split
from closebook.session import overridden
from closebook.sources.schemas import CREDIT_LOGS

READ_ONLY_JOBS = [
    job
    for job in jobs().values()
    if job.__module__.startswith("closebook.plans")
    and all(option.name != "output" for option in get_job_options(job))
]


def get_query_plan(df: DataFrame) -> str:
    no_truncation = overridden(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "9999"}
    )
    with no_truncation, redirect_stdout(StringIO()) as out:
        df.explain()
    return out.getvalue()


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plans of intermediate tables written during a test."""
    plans = []
    original_write = workspace._write_and_read

    def record_and_write(spark, df, path):
        plans.append(get_query_plan(df))
        return original_write(spark, df, path)

    monkeypatch.setattr(workspace, "_write_and_read", record_and_write)
    return plans


def count_source_scans(plans: list[str]) -> Counter:
    return Counter(re.findall(r"FileScan .*/(\w+)\.parquet\]", "\n".join(plans)))


def test_chained_running_aggregates_scan_source_once(
    spark, messy_books, as_if_large, written_plans
):
    assert count_source_scans(
        [get_query_plan(customer_credit_ledger(spark, messy_books)), *written_plans]
    ) == {CREDIT_LOGS: 1}


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_jobs_avoid_cross_joins_python_udfs_and_single_partition_sorts(
    spark, messy_books, job
):
    plan = get_query_plan(job(spark, messy_books))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    single_partition_inputs = re.findall(
        r"Sort .*\n.*Exchange SinglePartition.*\n(.*)", plan
    )
    assert all(
        f"HashAggregate(keys=[{SLICE}#" in node for node in single_partition_inputs
    ), "only slice summaries may be"


def test_orders_as_of_shuffles_each_input_once(spark, books):
    source = books(
        orders=[{"id": 1}, {"id": 1}],
        changes=[{"partner_order_id": 1, "changed_at": "2021-04-11"}],
    )
    plan = re.sub(r"#\d+L?", "", get_query_plan(orders_as_of(spark, source)))
    assert re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan) == ["id", "id"]
    assert not re.search("Broadcast|HashAggregate", plan)


def test_hot_key_orders_are_deduplicated_before_shuffle(spark, books, as_if_large):
    plan = get_query_plan(
        orders_as_of(spark, books(orders=[{"id": 1}] * 100 + [{"id": 2}]))
    )
    assert re.search(r"Exchange .*\n.*HashAggregate.*\n.*Filter .*xxhash64\(id", plan)


def test_scans_prune_unused_columns(spark, messy_books):
    assert sorted(
        re.findall(
            r"ReadSchema: struct<(.*)>",
            get_query_plan(order_payment_split(spark, messy_books)),
        )
    ) == [
        "id:bigint",
        "id:bigint,partner_order_id:bigint,method:string,amount:decimal(14,2)",
    ]


def test_top_n_limit_is_applied_before_shuffle(spark, messy_books):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(top_collectors_by_division(spark, messy_books)),
    )

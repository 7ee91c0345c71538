"""Loading feeds in pieces, out of order, twice and after a failure gives what loading them at once gives."""

import pytest

from closebook.ingest.dumps import (
    payment_dump_ingest,
    payment_dump_merge,
    get_quarantine_table,
    stored_payments,
)
from closebook.ingest.order_changes import (
    order_changes_upsert,
    order_status_history,
    orders_as_of,
    stored_orders,
)
from closebook.sinks.table import MonthlyTable
from closebook.sources.schemas import ORDERS, SCHEMAS
from closebook.specs import with_views
from tests.books import count_parquet_rows, table
from tests.comparing import (
    assert_matches_statement,
    to_multiset,
    collect_by_key,
    run_sql,
)
from tests.messy import generate_messy_tables

MESSY_TABLES = generate_messy_tables(seed=3)
FEEDS = {
    payment_dump_ingest: ("lines", "line_id"),
    payment_dump_merge: ("lines", "line_id"),
    order_changes_upsert: ("changes", "changed_at"),
    order_status_history: ("changes", "changed_at"),
}


@pytest.mark.parametrize("job", FEEDS)
def test_later_rows_first_then_earlier_ones_then_all_again(spark, books, output, job):
    feed, order = FEEDS[job]
    rows = sorted(MESSY_TABLES[feed], key=lambda row: row[order])
    for part in (rows[len(rows) // 2 :], rows[: len(rows) // 2]):
        result = job(spark, books(**MESSY_TABLES | {feed: part}), output=output)
    whole = books(**MESSY_TABLES)
    if job is not order_status_history:
        assert_matches_statement(result, job.__name__, whole)
    assert_matches_statement(job(spark, whole, output=output), job.__name__, whole)


def test_both_dump_jobs_share_one_quarantine(spark, messy_books, output):
    payment_dump_ingest(spark, messy_books, output=output)
    payment_dump_merge(spark, messy_books, output=output)
    rejected = """SELECT line_id, file_name, line, reject_reason
        FROM payment_dump_lines JOIN dump_lines USING (line_id) WHERE reject_reason IS NOT NULL"""
    assert to_multiset(get_quarantine_table(spark, output).read()) == to_multiset(
        run_sql(messy_books, with_views(rejected))
    )


@pytest.mark.parametrize(
    ("job", "stored"),
    [(payment_dump_merge, stored_payments), (order_changes_upsert, stored_orders)],
)
def test_a_merge_that_stops_midway_leaves_the_snapshot_readable(
    spark, messy_books, output, monkeypatch, job, stored
):
    commit = MonthlyTable.commit

    def stop_before_a_second_commit(self, *arguments, **notes):
        if self.exists:
            raise InterruptedError
        commit(self, *arguments, **notes)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MonthlyTable, "commit", stop_before_a_second_commit)
        job(spark, messy_books, output=output)
    assert stored(spark, output).read().count() == (
        800 if stored is stored_payments else 120
    )
    assert_matches_statement(
        job(spark, messy_books, output=output), job.__name__, messy_books
    )


def test_a_deleted_order_comes_back_with_its_other_columns(spark, books, output):
    columns = "change_id partner_order_id op changed_at status"
    source = books(
        orders=[{"id": 1, "order_code": "D-1", "promo": "SPRING", "status": "Open"}],
        changes=table(columns, (2, 1, "delete", "2021-04-12", None)),
    )
    assert order_changes_upsert(spark, source, output=output).isEmpty()
    source.deliver(changes=table(columns, (1, 1, "update", "2021-04-13", "Closed")))
    order_changes_upsert(spark, source, output=output)
    orders = stored_orders(spark, output).read()
    assert collect_by_key(orders, "id", "order_code", "promo", "status") == {
        1: ("D-1", "SPRING", "Closed")
    }
    assert set(SCHEMAS[ORDERS].names) <= set(orders.columns)


@pytest.mark.parametrize("job", [payment_dump_merge, order_changes_upsert])
def test_one_correction_writes_its_row_and_withdraws_the_old_one(
    spark, books, output, job
):
    source = books(**MESSY_TABLES)
    job(spark, source, output=output)
    stored = count_parquet_rows(output)
    source.deliver(
        lines=[
            {
                "line_id": 10**6,
                "file_name": "late",
                "line": "7\t1\t2020-05-05 10:00:00\tAda\tDebit\tSsl\t5",
            }
        ],
        changes=[
            {
                "change_id": 10**6,
                "partner_order_id": 7,
                "op": "update",
                "changed_at": "2021-06-01",
            }
        ],
    )
    assert_matches_statement(job(spark, source, output=output), job.__name__, source)
    assert count_parquet_rows(output) == stored + 2


def test_past_orders_lose_only_exact_copies(spark, books, at_any_size):
    distinct = [
        (1, "A"),
        (2, "B"),
        (2, "b"),
        (2, None),
        (3, "C"),
        (None, "D"),
        (None, "E"),
        (None, None),
    ]
    changes = [
        (1, 2, "update"),
        (1, 2, "update"),
        (2, 3, "delete"),
        (3, 4, "insert"),
        (4, None, "update"),
    ]
    source = books(
        orders=table("id order_code", *distinct * 2, *[(1, "A")] * 100, status="Open"),
        changes=table(
            "change_id partner_order_id op", *changes, changed_at="2021-04-11"
        ),
    )
    unchanged = [
        (key, code, "Open", None) for key, code in distinct if key in (1, None)
    ]
    changed = [
        (2, "B", None, 1),
        (2, "b", None, 1),
        (2, None, None, 1),
        (4, None, None, 3),
        (None, None, None, 4),
    ]
    past = orders_as_of(spark, source).select(
        "id", "order_code", "status", "last_change_id"
    )
    assert to_multiset(past) == to_multiset(unchanged + changed)
    assert orders_as_of(spark, books()).isEmpty()

"""Arrival order, batch sizes, stops and replays never change what a stream ends with."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from threading import Thread
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from closebook.sinks.keyed import KeyedTable
from closebook.sinks.table import MonthlyTable
from closebook.sources import FrameSource, ParquetSource
from closebook.sources.schemas import PAYMENTS, SCHEMAS
from closebook.streaming.bonus_matches import stream_bonus_spend_matching
from closebook.streaming.collections import (
    stream_collection_report,
    stream_daily_collections,
)
from closebook.streaming.credit import (
    stream_credit_burst_alerts,
    stream_credit_disbursements,
)
from closebook.streaming.paid_orders import stream_order_paid_in_full
from closebook.streaming.revenue import stream_unit_revenue
from closebook.streaming.shifts import stream_collector_shifts
from tests.books import count_parquet_rows, table
from tests.comparing import assert_matches_statement, to_multiset
from tests.messy import generate_messy_tables

MESSY_TABLES = generate_messy_tables(seed=4)
FEEDS = ("payments", "credit_logs", "changes")

# Job -> how many tables it commits in a batch.
STREAMS = {
    stream_collection_report: 1,
    stream_daily_collections: 2,
    stream_credit_disbursements: 2,
    stream_credit_burst_alerts: 2,
    stream_collector_shifts: 2,
    stream_unit_revenue: 2,
    stream_order_paid_in_full: 2,
    stream_bonus_spend_matching: 2,
}


def inject_failure_after_commits(monkeypatch, batch: int, commits: int) -> None:
    """Make a stream fail once so many tables have committed a batch, before Spark records that batch as done."""
    commit = MonthlyTable.commit
    attempts = iter(range(1, 100))

    def commit_then_stop(self, *arguments, **notes):
        attempt = next(attempts) if notes.get("batch") == batch else 0
        if attempt <= commits:
            commit(self, *arguments, **notes)
        if attempt >= commits:
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(MonthlyTable, "commit", commit_then_stop)


@pytest.mark.parametrize(
    ("job", "commits"),
    [
        (job, commits + 1)
        for job, tables in STREAMS.items()
        for commits in range(tables)
    ],
)
def test_shuffled_deliveries_with_a_stop_inside_the_second_batch(
    spark, books, output, monkeypatch, job, commits
):
    source = books(**MESSY_TABLES | {feed: MESSY_TABLES[feed][0::3] for feed in FEEDS})
    for part in (1, 2):
        source.deliver(**{feed: MESSY_TABLES[feed][part::3] for feed in FEEDS})
    run = partial(
        job, spark, ParquetSource(spark, source, files_per_batch=1), output=output
    )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        inject_failure_after_commits(patch, batch=1, commits=commits)
        run()
    assert_matches_statement(run(), job.__name__, source)
    assert_matches_statement(run(), job.__name__, source)


@pytest.mark.parametrize(
    "job",
    [stream_order_paid_in_full, stream_bonus_spend_matching, stream_collector_shifts],
)
def test_deliveries_in_time_order_that_end_on_month_ends(
    spark, books, output, as_if_large, job
):
    def delivery(row: dict) -> int:
        return sum(str(row["created_at"]) >= start for start in ("2021-03", "2021-04"))

    parts = [
        {
            feed: [row for row in MESSY_TABLES[feed] if delivery(row) == part]
            for feed in FEEDS[:2]
        }
        for part in range(3)
    ]
    source = books(**MESSY_TABLES | parts[0])
    for part in parts[1:]:
        source.deliver(**part)
    result = job(spark, ParquetSource(spark, source, files_per_batch=1), output=output)
    assert_matches_statement(result, job.__name__, source)


@pytest.mark.parametrize("job", STREAMS)
def test_a_small_delivery_writes_a_few_rows_whatever_is_stored_already(
    spark, books, output, job
):
    source = books(**MESSY_TABLES)
    at = "2021-03-15 12:00"
    job(spark, source, output=output)
    stored = count_parquet_rows(output)
    methods = table(
        "id method",
        (10**6, "Bonus"),
        (10**6 + 1, "Cash On Delivery"),
        created_by_name="Ada",
        amount=7.77,
    )
    source.deliver(
        payments=[
            payment | {"partner_order_id": 5, "created_at": at} for payment in methods
        ],
        credit_logs=[{"id": 10**6, "user_id": 1, "created_at": at, "amount": 5}],
        changes=[
            {
                "change_id": 10**6,
                "partner_order_id": 5,
                "op": "delete",
                "changed_at": "2021-05-01",
            }
        ],
    )
    assert_matches_statement(job(spark, source, output=output), job.__name__, source)
    assert count_parquet_rows(output) - stored <= 6 < stored / 10


def test_late_rows_move_or_withdraw_the_moment_of_full_payment(spark, books, output):
    source = books(orders=[{"id": 1, "billed_amount": 100}])

    def after(number: int, paid_on: str, amount: int) -> list[tuple]:
        source.deliver(
            payments=[
                {
                    "id": number,
                    "partner_order_id": 1,
                    "created_at": paid_on,
                    "amount": amount,
                }
            ]
        )
        return (
            stream_order_paid_in_full(spark, source, output=output)
            .select("payment_id", "still_paid")
            .collect()
        )

    assert after(1, "2021-03-05", 100) == [(1, True)]
    assert after(2, "2021-04-05", -10) == [(1, False)]
    assert after(3, "2021-02-05", -5) == []
    assert after(4, "2021-04-06", 15) == [(4, True)]
    assert after(5, "2021-01-05", 100) == [(5, True)]


def test_a_late_payment_joins_two_shifts(spark, books, output):
    cash = {"created_by_name": "Ada", "method": "Cash On Delivery", "amount": 1}
    source = books(
        payments=table(
            "id created_at", (1, "2021-02-28 21:00"), (2, "2021-03-01 05:00"), **cash
        )
    )
    assert stream_collector_shifts(spark, source, output=output).count() == 2
    source.deliver(payments=table("id created_at", (3, "2021-03-01 01:00"), **cash))
    joined = ("ada", datetime(2021, 2, 28, 21), datetime(2021, 3, 1, 5), 3, 3)
    assert to_multiset(
        stream_collector_shifts(spark, source, output=output)
    ) == to_multiset([joined])


def test_any_streaming_frame_can_be_the_source(spark, messy_books):
    payments = spark.readStream.schema(SCHEMAS[PAYMENTS]).parquet(
        f"{messy_books.folder}/{PAYMENTS}.parquet"
    )
    totals = stream_daily_collections(spark, FrameSource(spark, {PAYMENTS: payments}))
    assert_matches_statement(totals, "stream_daily_collections", messy_books)


def test_a_lost_checkpoint_is_noticed_instead_of_doubling_rows(spark, books, output):
    source = books(payments=[{"id": 1, "created_at": "2021-03-01"}])
    stream_collection_report(spark, source, output=output)
    checkpoint = Path(output, "live_collections", "checkpoint")
    checkpoint.rename(checkpoint.with_name("lost"))
    source.deliver(payments=[{"id": 2, "created_at": "2021-03-02"}])
    with pytest.raises(StreamingQueryException, match="checkpoint"):
        stream_collection_report(spark, source, output=output)


def test_a_stream_that_keeps_running_picks_up_new_deliveries(spark, books, output):
    source = books(payments=[{"id": 1, "created_at": "2021-03-01", "amount": 5}])
    running = Thread(
        target=partial(
            stream_daily_collections,
            spark,
            source,
            output=output,
            every=timedelta(seconds=1),
        )
    )

    def wait_for_total(amount: int) -> None:
        deadline = monotonic() + 120
        while True:
            live = KeyedTable(
                spark,
                f"{output}/live_daily_collections/table",
                ["day", "method_bucket"],
                "day",
            )
            if live.folders and live.read().first().amount == amount:
                return
            assert running.is_alive() and monotonic() < deadline
            sleep(0.2)

    running.start()
    try:
        wait_for_total(5)
        source.deliver(payments=[{"id": 2, "created_at": "2021-03-01", "amount": 7}])
        wait_for_total(12)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        running.join()

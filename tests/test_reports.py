"""Tests for monthly report edge cases and the output persisted by runs, reruns and restarts."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest
from closebook.functions.months import CREDIT_MONTH_SHIFT, Month, Period
from closebook.reports.refresh import refresh_collection_report
from closebook.reports.reissue import build_corrected_source
from closebook.reports.snapshot import MonthSnapshot
from closebook.sources import FrameSource, ParquetSource
from closebook.sources.schemas import CREDIT_LOGS, ORDERS, PAYMENTS, PROFILES
from tests.books import table
from tests.comparing import to_multiset, collect_by_key

FEBRUARY, MARCH = Month(2021, 2), Month(2021, 3)
HOME_UNIT = table("master_category_id sbu reported", (1, "Home", True))
SERVED_ORDER_FIELDS = {
    "closed_date": "2021-03-10",
    "master_category_id": 1,
    "order_media": "App",
}


def test_refresh_picks_up_new_payment_despite_future_recorded_at(spark, books, output):
    source = books(
        payments=[{"id": 1, "created_at": "2021-01-05", "recorded_at": "2921-01-05"}]
    )
    refresh_collection_report(spark, source, output=output)
    source.deliver(
        payments=[{"id": 2, "created_at": "2021-02-05", "recorded_at": "2021-02-05"}]
    )
    months_df = refresh_collection_report(spark, source, output=output)
    assert collect_by_key(months_df, "report_month", "rewritten") == {
        "2021-01": False,
        "2021-02": True,
    }


def test_refresh_picks_up_late_arriving_payment(spark, books, output):
    columns = "id created_at recorded_at"
    source = books(
        payments=table(
            columns,
            (2, "2021-02-01", "2021-02-01"),
            (9, "2021-03-05", "2021-03-09 10:00:05"),
        )
    )
    refresh_collection_report(spark, source, output=output)
    source.deliver(payments=table(columns, (1, "2021-02-05", "2021-03-09 10:00:04")))
    months_df = refresh_collection_report(spark, source, output=output)
    assert collect_by_key(months_df, "report_month", "rows_after", "rewritten") == {
        "2021-02": (2, True),
        "2021-03": (1, False),
    }


def test_corrected_source_reads_only_requested_month_partition(spark, books, output):
    rows = [
        (1, "2021-03-02"),
        (1, "2021-03-02"),
        (2, "2021-02-02"),
        (3, "2021-03-03"),
        (4, None),
    ]
    rows += [
        (5, "2021-03-05"),
        (6, "2021-03-06"),
        (6, "2021-04-01 05:00"),
        (None, "2021-03-07"),
    ]
    corrections = [
        (2, "2021-03-20 00:00:00"),
        (3, "2021-04-20 00:00:00"),
        (5, "2021-03-21 00:00:00"),
    ]
    changes = [
        (key, key, "delete" if key == 5 else "update", timestamp)
        for key, timestamp in corrections
    ]
    # These dump lines are synthetic test data.
    lines = [
        (key, f"{key}\t\\N\t{timestamp}\t\\N\t\\N\tSsl\t7")
        for key, timestamp in corrections
    ]
    source = books(
        payments=table("id created_at", *rows),
        orders=table("id closed_date", *rows, created_date="2021-01-05"),
        lines=table("line_id line", *lines, file_name="dump"),
        changes=table(
            "change_id partner_order_id op closed_date",
            *changes,
            changed_at="2021-04-21",
        ),
    )
    corrected_source = build_corrected_source(ParquetSource(spark, source), output)
    march = Period.of(MARCH)

    def collect_ids(df):
        return sorted(row.id or 0 for row in df.select("id").collect())

    for name, time_column, expected_ids in [
        (PAYMENTS, "created_at", [0, 1, 2, 5, 6]),
        (ORDERS, "closed_date", [0, 1, 2, 6]),
    ]:
        march_df = corrected_source.within(name, time_column, march)
        assert collect_ids(march_df) == expected_ids
        assert to_multiset(march_df) == to_multiset(
            corrected_source.table(name).filter(march.covers(time_column))
        )
        assert corrected_source.within(
            name, time_column, Period.of(MARCH - 2)
        ).isEmpty()
        assert {Path(file).parent.name for file in march_df.inputFiles()} == {
            "stored_month=2021-03"
        }
    assert collect_ids(
        corrected_source.within(PAYMENTS, "created_at", march, CREDIT_MONTH_SHIFT)
    ) == [0, 1, 2, 5, 6, 6]
    assert collect_ids(
        corrected_source.within(ORDERS, "created_date", Period.of(MARCH - 2))
    ) == [0, 1, 2, 3, 4, 6, 6]


def test_snapshot_is_atomic_and_complete_under_concurrent_inserts(spark, books, output):
    source = books()

    class ConcurrentInsertSource(ParquetSource):
        """Source that inserts an order and its payment just before the month's payments are read."""

        def table(self, name):
            return self._load(name)

        def within(self, name, *args):
            if name == PAYMENTS:
                payment = {"id": 1, "partner_order_id": 1, "created_at": "2021-03-09"}
                source.deliver(orders=[{"id": 1}], payments=[payment])
            return super().within(name, *args)

    MonthSnapshot(spark, output, MARCH).land(ConcurrentInsertSource(spark, source))
    with pytest.raises(KeyError):
        MonthSnapshot(spark, output, MARCH).land(FrameSource(spark, {}))
    snapshot = MonthSnapshot(spark, output, MARCH).open()
    assert [snapshot.table(name).count() for name in (PAYMENTS, ORDERS)] == [1, 1]
    with pytest.raises(FileNotFoundError):
        MonthSnapshot(spark, output, FEBRUARY).open()

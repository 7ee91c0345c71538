"""Immutable snapshots of a month's source rows, for building its reports reproducibly."""

import uuid
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from closebook.defaults import AS_OF
from closebook.functions.months import CREDIT_MONTH_SHIFT, Month, Period
from closebook.functions.pricing import PromoWindow
from closebook.operators.joins import semi_join
from closebook.reports.batch import monthly_reports, run_reports
from closebook.session import run_all
from closebook.sinks.folders import CommitLog
from closebook.sinks.reports import ReportStore
from closebook.sources import ParquetSource, Source, SourceLike, open_source
from closebook.sources.schemas import (
    BUSINESS_UNITS,
    CREDIT_LOGS,
    CUSTOMERS,
    DIVISION_RULES,
    LOCATIONS,
    ORDERS,
    PAYMENTS,
    PROFILES,
)
from closebook.workspace import resolve_output_folder

FULL_LOAD_TABLES = (LOCATIONS, DIVISION_RULES, BUSINESS_UNITS)
SNAPSHOT_TABLES = (
    PAYMENTS,
    ORDERS,
    CREDIT_LOGS,
    CUSTOMERS,
    PROFILES,
    *FULL_LOAD_TABLES,
)


class MonthSnapshot:
    """Snapshot of one month's source rows. A new snapshot replaces the previous one only once it is fully written."""

    def __init__(self, spark: SparkSession, output: str, month: Month):
        self._spark = spark
        self._month = month
        self._root = f"{output}/source_copies/{month}"
        self._journal = CommitLog(spark, f"{self._root}/_commits")

    def open(self) -> ParquetSource:
        """Return the latest committed snapshot as a source for any of the month's reports."""
        if not self._journal.latest:
            raise FileNotFoundError(f"no copy of {self._month} has been finished")
        return ParquetSource(
            self._spark, f"{self._root}/{self._journal.latest['folder']}"
        )

    def land(self, tables: Source) -> None:
        folder = uuid.uuid4().hex
        period = Period.of(self._month)
        loader = _SnapshotLoader(tables, f"{self._root}/{folder}")
        run_all(
            self._spark,
            money=partial(loader.payments_and_orders, period),
            credit=partial(loader.credit_and_contacts, period),
            **{
                name: partial(loader.add, name, tables.table(name))
                for name in FULL_LOAD_TABLES
            },
        )
        self._journal.add({"folder": folder})


class _SnapshotLoader:
    """Loads child rows before the parent rows they reference, so concurrent inserts leave no dangling foreign keys."""

    def __init__(self, tables: Source, folder: str):
        self._tables, self._folder = tables, folder

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a snapshot table and return all rows written to that table so far."""
        path = f"{self._folder}/{name}.parquet"
        df.write.mode("append").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def payments_and_orders(self, period: Period) -> None:
        payments = self.add(
            PAYMENTS, self._tables.within(PAYMENTS, "created_at", period)
        )
        served_order_ids = self.add(
            ORDERS, self._tables.within(ORDERS, "closed_date", period)
        ).select("id")
        missing_order_ids = (
            payments.select("partner_order_id").distinct().subtract(served_order_ids)
        )
        self.add(ORDERS, semi_join(self._tables.table(ORDERS), "id", missing_order_ids))
        out_of_period_payments = self._tables.table(PAYMENTS).filter(
            ~period.covers("created_at").eqNullSafe(True)
        )
        self.add(
            PAYMENTS,
            semi_join(out_of_period_payments, "partner_order_id", served_order_ids),
        )

    def credit_and_contacts(self, period: Period) -> None:
        credit_logs = self.add(
            CREDIT_LOGS,
            self._tables.within(CREDIT_LOGS, "created_at", period, CREDIT_MONTH_SHIFT),
        )
        customers = self.add(
            CUSTOMERS,
            semi_join(
                self._tables.table(CUSTOMERS), "id", credit_logs.select("user_id")
            ),
        )
        self.add(
            PROFILES,
            semi_join(
                self._tables.table(PROFILES), "id", customers.select("profile_id")
            ),
        )


def month_close_snapshot(
    spark: SparkSession,
    source: SourceLike,
    *,
    as_of: date = AS_OF,
    output: str | None = None,
    promo: PromoWindow | None = None,
) -> DataFrame:
    """Snapshot the inputs of last month's reports, build the reports from them, and return row counts by table and id.

    The reports stay consistent with each other even if the source changes during the run. The snapshot is retained so
    they can be rebuilt without the source. Rows are copied as is, including duplicates.
    """
    folder = resolve_output_folder(spark, output)
    month = Month.before(as_of)
    snapshot = MonthSnapshot(spark, folder, month)
    snapshot.land(open_source(spark, source, SNAPSHOT_TABLES))
    tables = snapshot.open()
    run_reports(tables, ReportStore(spark, folder), month, monthly_reports(promo))
    id_dfs = (
        tables.table(name).select(lit(name), tables.table(name).columns[0])
        for name in SNAPSHOT_TABLES
    )
    all_ids_df = reduce(DataFrame.union, id_dfs).toDF("table_name", "row_id")
    return all_ids_df.groupBy("table_name", "row_id").agg(count("*").alias("n_rows"))

"""The interface through which every job reads its tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from closebook.functions.columns import ColumnOrName
from closebook.functions.months import NO_SHIFT, Period
from closebook.session import run_all
from closebook.sources.schemas import (
    CREDIT_LOGS,
    ORDER_CHANGES,
    ORDERS,
    PAYMENTS,
    SCHEMAS,
    validate_schema,
)

Condition = Column | str | None


class Source(ABC):
    """A set of source tables, each validated against its declared schema on first use.

    The fact tables may contain exact duplicates. ``table`` returns them as stored; ``payments``, ``orders``,
    ``credit_logs`` and ``order_changes`` filter by ``where``, select the id and the requested columns, and
    deduplicate. Duplicates are combined map-side before the shuffle, however many there are.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables: dict[str, DataFrame] = {}

    @abstractmethod
    def _load(self, name: str) -> DataFrame:
        """Load a table with its actual schema, without validation."""

    def table(self, name: str) -> DataFrame:
        """Return a table with its declared columns first, followed by any extra columns."""
        if name not in self._tables:
            df = self._load(name)
            validate_schema(name, df.schema)
            declared_columns = SCHEMAS[name].names
            columns = declared_columns + [
                column for column in df.columns if column not in declared_columns
            ]
            self._tables[name] = df if columns == df.columns else df.select(columns)
        return self._tables[name]

    def within(
        self, name: str, time_column: str, period: Period, shift: timedelta = NO_SHIFT
    ) -> DataFrame:
        """Return the rows whose ``time_column`` minus ``shift`` falls within ``period``, including duplicates."""
        return self.table(name).filter(period.covers(time_column, shift))

    def divided_for(self, name: str, id_column: str, ids: DataFrame) -> DataFrame:
        """Return the full table, partitioned for parallel reads over the range of the single-column ``ids``."""
        return self.table(name)

    def check(self, names: Iterable[str]) -> None:
        """Load tables concurrently, failing early on a missing table or a schema mismatch."""
        run_all(
            self.spark,
            **{
                name: partial(self.table, name)
                for name in names
                if name not in self._tables
            },
        )

    def stream(self, name: str) -> DataFrame:
        """Return a table as a streaming DataFrame."""
        raise NotImplementedError(f"{type(self).__name__} cannot be read as a stream")

    def payments(self, *columns: ColumnOrName, where: Condition = None) -> DataFrame:
        return self._rows(PAYMENTS, where).select("id", *columns).distinct()

    def credit_logs(self, *columns: ColumnOrName, where: Condition = None) -> DataFrame:
        return self._rows(CREDIT_LOGS, where).select("id", *columns).distinct()

    def order_changes(
        self, *columns: ColumnOrName, where: Condition = None
    ) -> DataFrame:
        return self._rows(ORDER_CHANGES, where).select("change_id", *columns).distinct()

    def orders(self, *columns: ColumnOrName, where: Condition = None) -> DataFrame:
        """Return deduplicated orders, partitioned by id so that a join on the id does not shuffle them again."""
        return self._rows(ORDERS, where).select("id", *columns).dropDuplicates(["id"])

    def orders_for_payments(
        self, *columns: ColumnOrName, where: Condition = None
    ) -> DataFrame:
        """Return ``orders`` with ``id`` renamed to ``partner_order_id``, the join key used by the other tables."""
        return self.orders(*columns, where=where).withColumnRenamed(
            "id", "partner_order_id"
        )

    def _rows(self, name: str, where: Condition) -> DataFrame:
        return self.table(name) if where is None else self.table(name).filter(where)


class FrameSource(Source):
    """A source backed by existing DataFrames, for example from a catalog or a message queue.

    Tables that are not in ``frames`` are read from ``fallback``.
    """

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame],
        fallback: Source | None = None,
    ):
        super().__init__(spark)
        self._frames = frames
        self._fallback = fallback

    def _load(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self._fallback is None:
            raise KeyError(f"no table named {name} was given")
        return self._fallback.table(name)

    def within(
        self, name: str, time_column: str, period: Period, shift: timedelta = NO_SHIFT
    ) -> DataFrame:
        delegate = (
            self._fallback if name not in self._frames and self._fallback else super()
        )
        return delegate.within(name, time_column, period, shift)

    def divided_for(self, name: str, id_column: str, ids: DataFrame) -> DataFrame:
        delegate = (
            self._fallback if name not in self._frames and self._fallback else super()
        )
        return delegate.divided_for(name, id_column, ids)

    def stream(self, name: str) -> DataFrame:
        if name not in self._frames and self._fallback:
            return self._fallback.stream(name)
        if not self.table(name).isStreaming:
            raise ValueError(f"{name} must be given as a streaming DataFrame")
        return self.table(name)

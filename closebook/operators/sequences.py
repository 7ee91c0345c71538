"""Running totals, ranks and lagged values over groups of any size.

A standard window sends an entire group to one task. This module splits hot groups into consecutive slices,
processes them in parallel, and combines each slice's results with the partial aggregates of earlier slices.
There is one partial aggregate per slice, and a few per task, regardless of data size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from closebook.functions.columns import ColumnOrName, column
from closebook.operators.joins import null_safe_join_condition
from closebook.operators.skew import (
    HotKeys,
    HotKeySlicer,
    find_hot_keys,
    global_hot_key,
)
from closebook.workspace import materialize

SLICE, CARRIED = "_slice", "_carried_"

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over ``CUMULATIVE_FRAME``, ``PRECEDING_FRAME`` or ``UNBOUNDED_FRAME``.

    ``combine`` merges a slice's local result with that of the preceding slices; either may be null.
    """

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    frame: tuple[int, int]

    def within(self, slice_window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(slice_window.rowsBetween(*self.frame))

    def carried(self, partial_col: str, key_window: WindowSpec) -> Column:
        """Return the value carried in from other slices, given each slice's aggregate in ``partial_col``."""
        return self.aggregate(partial_col).over(
            key_window.rowsBetween(
                *(UNBOUNDED_FRAME if self.frame == UNBOUNDED_FRAME else PRECEDING_FRAME)
            )
        )

    def completed(self, own: str, carried_col: str) -> Column:
        return (
            coalesce(carried_col, own)
            if self.frame == UNBOUNDED_FRAME
            else self.combine(col(own), col(carried_col))
        )


def _add(own: Column, earlier: Column) -> Column:
    return coalesce(own + earlier, own, earlier)


def _last_value(value: ColumnOrName) -> Column:
    return last(value, ignorenulls=True)


def running_sum(
    value: ColumnOrName, frame: tuple[int, int] = CUMULATIVE_FRAME
) -> RunningAggregate:
    return RunningAggregate(column(value), F.sum, _add, frame)


def running_count() -> RunningAggregate:
    """Number the rows of a group from 1."""
    return running_sum(lit(1))


def running_min(
    value: ColumnOrName, frame: tuple[int, int] = CUMULATIVE_FRAME
) -> RunningAggregate:
    return RunningAggregate(column(value), F.min, least, frame)


def latest(
    value: ColumnOrName, frame: tuple[int, int] = CUMULATIVE_FRAME
) -> RunningAggregate:
    """Return the last non-null value in the frame."""
    return RunningAggregate(column(value), _last_value, coalesce, frame)


def previous_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return latest(value, PRECEDING_FRAME)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within their groups; created by ``order_within_groups``."""

    sliced: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    descending: bool
    hot: HotKeys

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE)

    def running(self, **measures: RunningAggregate) -> OrderedGroups:
        """Add one column per measure. Chained calls can use these columns without reshuffling the rows."""
        slice_window = Window.partitionBy(*self.key, SLICE).orderBy(
            *map(self._sorted, self.order)
        )
        windowed = self.sliced.withColumns(
            {name: measure.within(slice_window) for name, measure in measures.items()}
        )
        if not self.hot:
            return replace(self, sliced=windowed)
        carried = self._carried_into_slices(measures)
        merged_cols = {
            name: measure.completed(name, f"{CARRIED}{name}")
            for name, measure in measures.items()
        }
        joined = windowed.join(
            broadcast(carried),
            null_safe_join_condition([*self.key, SLICE], CARRIED),
            "left",
        )
        return replace(
            self, sliced=joined.withColumns(merged_cols).drop(*carried.columns)
        )

    def _carried_into_slices(
        self, measures: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row of carried values per hot-key slice, at most the number of split points plus hot keys."""
        key_window = Window.partitionBy(*self.key).orderBy(self._sorted(SLICE))
        return (
            self.sliced.filter(self.hot.covers(self.key))
            .groupBy(*self.key, SLICE)
            .agg(
                *(
                    self._summary(measure).alias(name)
                    for name, measure in measures.items()
                )
            )
            .select(
                *(col(name).alias(f"{CARRIED}{name}") for name in (*self.key, SLICE)),
                *(
                    measure.carried(name, key_window).alias(f"{CARRIED}{name}")
                    for name, measure in measures.items()
                ),
            )
        )

    def _sorted(self, name: str) -> Column:
        return desc(name) if self.descending else asc(name)

    def _summary(self, measure: RunningAggregate) -> Column:
        """Aggregate a slice without relying on input row order."""
        if measure.aggregate is not _last_value:
            return measure.aggregate(measure.value)
        last_by = min_by if self.descending else max_by
        return last_by(
            measure.value, when(measure.value.isNotNull(), struct(*self.order))
        )


def order_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool = False,
    hot: HotKeys | None = None,
) -> OrderedGroups:
    """Prepare ``df`` for running aggregates grouped by ``keys``; with no keys, the whole table is one group.

    The ``order_by`` columns must be non-null and unique within a key. If there are hot keys, the input is
    materialized once, because every measure reads it twice.
    """
    if hot is None:
        hot = (
            find_hot_keys(df, keys, order_by) if keys else global_hot_key(df, order_by)
        )
    if not hot:
        return OrderedGroups(
            df.withColumn(SLICE, lit(0)), keys, order_by, descending, hot
        )
    return OrderedGroups(
        materialize(HotKeySlicer(df, keys, order_by, hot).number(df, SLICE, order_by)),
        keys,
        order_by,
        descending,
        hot,
    )

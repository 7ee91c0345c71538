"""Calendar month and timestamp helpers.

All timestamps are time-zone-naive, and nothing here depends on the session time zone.
Month filters are plain range predicates on the stored column so that they are pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    expr,
    extract,
    hour,
    lit,
    minute,
    pmod,
    trunc,
    unix_date,
)

from closebook.functions.columns import ColumnOrName, column

# Report labels are in English regardless of the system locale.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# A credit month starts at 06:00 on the 1st.
CREDIT_MONTH_SHIFT = timedelta(hours=6)
NO_SHIFT = timedelta(0)


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, formatted as ``yyyy-MM``."""

    year: int
    number: int

    @classmethod
    def of(cls, day: date) -> Month:
        if not isinstance(day, date):
            raise ValueError(f"a date is needed, not {day!r}")
        return cls(day.year, day.month)

    @classmethod
    def before(cls, as_of: date) -> Month:
        """Return the last complete month before ``as_of``."""
        return cls.of(as_of) - 1

    @classmethod
    def parse(cls, text: str) -> Month:
        year, month_number = text.rsplit("-", 1)
        return cls(int(year), int(month_number))

    def __add__(self, months: int) -> Month:
        year, month_index = divmod(self.year * 12 + self.number - 1 + months, 12)
        return Month(year, month_index + 1)

    def __sub__(self, months: int) -> Month:
        return self + -months

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.number:02d}"

    @property
    def first_day(self) -> date:
        return date(self.year, self.number, 1)

    @property
    def start(self) -> datetime:
        return datetime(self.year, self.number, 1)

    @property
    def end(self) -> datetime:
        """The exclusive upper bound of the month."""
        return (self + 1).start

    def label(self, report_name: str) -> str:
        """Return a report's label for this month, such as ``FIN_Data_March_2021``."""
        return f"{report_name}_{MONTH_NAMES[self.number - 1]}_{self.year}"


@dataclass(frozen=True)
class Period:
    """An inclusive range of months from ``first`` to ``last``, with no lower bound if ``first`` is None."""

    first: Month | None
    last: Month

    @classmethod
    def of(cls, month: Month) -> Period:
        return cls(month, month)

    @classmethod
    def runs_of(cls, months: Iterable[Month]) -> list[Period]:
        """Merge consecutive months into the fewest periods that cover exactly the given months."""
        periods: list[Period] = []
        for month in sorted(months):
            is_consecutive = periods and periods[-1].last + 1 == month
            periods.append(cls(periods.pop().first if is_consecutive else month, month))
        return periods

    def __contains__(self, month: Month) -> bool:
        return month <= self.last and (self.first is None or self.first <= month)

    def covers(self, ts: ColumnOrName, shift: timedelta = NO_SHIFT) -> Column:
        """Return whether ``ts`` minus ``shift`` falls within the period."""
        before_end = column(ts) < timestamp_literal(self.last.end + shift)
        return (
            before_end
            if self.first is None
            else (column(ts) >= timestamp_literal(self.first.start + shift))
            & before_end
        )

    def month_text(self, ts: ColumnOrName, shift: timedelta = NO_SHIFT) -> Column:
        """Format ``ts`` minus ``shift`` as ``yyyy-MM``, assuming it falls within the period."""
        return (
            lit(str(self.last))
            if self.first == self.last
            else format_month(truncate_to_month(ts, shift))
        )


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; a date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def truncate_to_month(ts: ColumnOrName, shift: timedelta = NO_SHIFT) -> Column:
    """Truncate ``ts`` minus ``shift`` to the first day of its month, which is a cheap grouping key."""
    shifted_ts = column(ts) - lit(shift) if shift else column(ts)
    return trunc(shifted_ts.cast("date"), "month")


def to_credit_month(ts: ColumnOrName) -> Column:
    return truncate_to_month(ts, CREDIT_MONTH_SHIFT)


def format_month(date_col: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def calendar_month_diff(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Count the calendar months between two dates or timestamps, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def epoch_micros(ts: ColumnOrName) -> Column:
    """Convert a naive timestamp to exact microseconds since 1970-01-01 00:00."""
    days = unix_date(column(ts).cast("date")).cast("bigint")
    minutes = (days * 24 + hour(ts)) * 60 + minute(ts)
    return minutes * 60_000_000 + (extract(lit("SECOND"), ts) * 1_000_000).cast(
        "bigint"
    )


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket_start(ts_micros: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the start, in epoch microseconds, of the fixed-size time bucket containing a timestamp."""
    return column(ts_micros) - pmod(ts_micros, lit(timedelta_to_micros(bucket_size)))

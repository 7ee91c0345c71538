"""Exact monetary aggregations. Nulls are ignored and an empty sum is zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from closebook.functions.columns import ColumnOrName, column

AMOUNT = "decimal(14,2)"
TOTAL_TYPE = "decimal(18,2)"

# Recorded revenue includes 5% tax.
GROSS_PER_HUNDRED_NET = 105


def cast_to_total(amount: ColumnOrName) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, treating null as zero."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: ColumnOrName) -> Column:
    """Sum in integer cents, which is exact and faster than Spark's high-precision decimal sums."""
    return from_cents(coalesce(F.sum(to_cents(amount)), lit(0)))


def total_if(condition: Column, amount: ColumnOrName) -> Column:
    return total(when(condition, column(amount)))


def positive_part(amount: ColumnOrName) -> Column:
    """Return the amount if it is positive (an inflow), otherwise zero."""
    return greatest(amount, lit(0))


def negative_part(amount: ColumnOrName) -> Column:
    """Return the absolute value of the amount if it is negative (an outflow), otherwise zero."""
    return -least(amount, lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null where ``denominator`` is zero."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def parse_cents(amount: Decimal | int) -> int:
    """Convert a monetary job parameter to integer cents, raising ``ValueError`` on fractional cents."""
    cents = Decimal(str(amount)) * 100
    if cents != int(cents):
        raise ValueError(f"{amount} is not a whole number of cents")
    return int(cents)


def to_cents(amount: ColumnOrName) -> Column:
    return (column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    return (column(cents).cast("decimal(18,0)") * expr("0.01")).cast(TOTAL_TYPE)


def net_revenue(revenue: ColumnOrName = "revenue") -> Column:
    """Return revenue net of tax, rounded to the nearest whole unit.

    For amounts in whole cents, the quotient is never within 0.004 of a rounding tie, so doubles round correctly here.
    """
    return rint(column(revenue).cast("double") / GROSS_PER_HUNDRED_NET * 100).cast(
        "bigint"
    )

"""Monthly roll-forward of account balances."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, sequence, when

from closebook.functions.columns import create_literal_df, alias_columns
from closebook.functions.money import from_cents, negative_part, positive_part, to_cents
from closebook.functions.months import Month, format_month


def roll_forward_balances(
    movements: DataFrame,
    account_col: str,
    group_cols: Sequence[str],
    increase_col: str,
    decrease_col: str,
    start: Month,
    end: Month,
) -> DataFrame:
    """Return one row per group and month from ``start`` through ``end``, including months without movements.

    ``movements`` has a ``month`` (first day of the month; null if it never takes effect) and the amounts
    ``increase_col`` and ``decrease_col``. The result has the monthly sum of each and three month-end metrics: the
    sum of ``positive`` balances, their count ``n_positive``, and the sum of ``negative`` balances.

    Accounts are never expanded to one row per month. Deltas of the three metrics are computed for each month
    in which an account has movements, and only the aggregated deltas are carried forward.
    """
    flows = {
        name: coalesce(F.sum(to_cents(name)), lit(0))
        for name in (increase_col, decrease_col)
    }
    monthly = movements.groupBy(
        account_col,
        *group_cols,
        coalesce("month", lit((end + 1).first_day)).alias("moved_in"),
    )
    net_change = col(increase_col) - col(decrease_col)
    closing_balance = col("after")
    running_window = (
        Window.partitionBy(account_col, *group_cols)
        .orderBy("moved_in")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balances = monthly.agg(*alias_columns(flows)).withColumn(
        "after", F.sum(net_change).over(running_window)
    )

    month_end_metrics = {
        "positive": positive_part,
        "n_positive": _is_positive,
        "negative": negative_part,
    }
    deltas = balances.groupBy(*group_cols, "moved_in").agg(
        *(F.sum(name).alias(name) for name in flows),
        *(
            F.sum(metric(closing_balance) - metric(closing_balance - net_change)).alias(
                name
            )
            for name, metric in month_end_metrics.items()
        ),
    )
    if not group_cols:
        placeholder = create_literal_df(movements.sparkSession, [{}], "moved_in date")
        deltas = deltas.unionByName(placeholder, allowMissingColumns=True)

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0)).alias(name)

    return (
        deltas.withColumn("month", explode(month_range(start, end)))
        .groupBy(*group_cols, "month")
        .agg(
            *(sum_if(name, col("moved_in") == col("month")) for name in flows),
            *(
                sum_if(name, col("moved_in") <= col("month"))
                for name in month_end_metrics
            ),
        )
        .withColumns(
            {name: from_cents(name) for name in (*flows, "positive", "negative")}
        )
        .withColumn("month", format_month("month"))
    )


def _is_positive(balance: Column) -> Column:
    return (balance > 0).cast("int")


def month_range(start: Month, end: Month) -> Column:
    """Return an array with the first day of each month from ``start`` through ``end``."""
    if start > end:
        raise ValueError(f"the first month {start} lies after the last, {end}")
    return sequence(lit(start.first_day), lit(end.first_day), expr("INTERVAL 1 MONTH"))

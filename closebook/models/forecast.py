"""Forecast daily collections for cash planning."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    dayofweek,
    explode,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from closebook.defaults import AS_OF
from closebook.functions.columns import create_literal_df, all_not_null
from closebook.functions.methods import is_cash
from closebook.functions.money import total
from closebook.functions.months import Month, timestamp_literal, truncate_to_month
from closebook.sources import Source, SourceLike, open_source

CHANNELS = ("cash", "other")

# Observation weights decay exponentially, halving with each year of age.
HALF_LIFE_DAYS = 364

# The trend slope is shrunk towards zero: by half for a history of this length, and negligibly for a long one.
GROWTH_DAMPING_DAYS = 56


def compute_daily_totals(tables: Source, latest_start: date, end: date) -> DataFrame:
    """Return each channel's ``actual`` total and ``n_payments`` for every day before ``end``.

    The series starts at the channel's first payment, or at ``latest_start`` if that is earlier.
    """
    payments = tables.payments(
        when(is_cash(), "cash").otherwise("other").alias("channel"),
        col("created_at").cast("date").alias("day"),
        "amount",
        where=all_not_null("amount") & (col("created_at") < timestamp_literal(end)),
    )
    seed_rows = [{"channel": name, "day": str(latest_start)} for name in CHANNELS]
    next_payment_day = coalesce(
        lead("paid_on").over(Window.partitionBy("channel").orderBy("paid_on")), lit(end)
    )
    is_payment_day = col("day") == col("paid_on")
    return (
        create_literal_df(tables.spark, seed_rows, "channel string, day date")
        .unionByName(payments, allowMissingColumns=True)
        .groupBy("channel", col("day").alias("paid_on"))
        .agg(total("amount").alias("actual"), count("id").alias("n_payments"))
        .withColumn("next_paid", next_payment_day)
        .withColumn("day", explode(sequence("paid_on", date_sub("next_paid", 1))))
        .withColumns(
            {
                name: when(is_payment_day, col(name)).otherwise(0)
                for name in ("actual", "n_payments")
            }
        )
        .select("channel", "day", "actual", "n_payments")
    )


def with_forecast(daily_totals: DataFrame, forecast_start: date) -> DataFrame:
    """Add a ``forecast`` column fitted to the days before ``forecast_start``: a linear trend times a weekday factor.

    The fit uses weighted least squares over all days since the channel's first payment.
    """
    channel_window = Window.partitionBy("channel")
    weekday_window = Window.partitionBy("channel", dayofweek("day"))
    days_ahead = datediff("day", lit(forecast_start))
    actual = col("actual").cast("double")
    weight = col("weight")
    offset = col("offset")
    trend = col("trend")
    has_history = F.sum("n_payments").over(channel_window.orderBy("day")) > 0

    def weighted_sum(value: Column, window: WindowSpec = channel_window) -> Column:
        return F.sum(weight * value).over(window)

    def weighted_mean(value: Column) -> Column:
        return try_divide(weighted_sum(value), weighted_sum(lit(1)))

    slope = weighted_sum(offset * actual) / (
        weighted_sum(offset * offset) + GROWTH_DAMPING_DAYS**3 / 12
    )
    weekday_factor = try_divide(
        weighted_sum(actual, weekday_window), weighted_sum(trend, weekday_window)
    )
    return (
        daily_totals.withColumn(
            "weight",
            when(
                (days_ahead < 0) & has_history, F.pow(2.0, days_ahead / HALF_LIFE_DAYS)
            ),
        )
        .withColumn("offset", days_ahead - weighted_mean(days_ahead))
        .withColumn("trend", weighted_mean(actual) + slope * offset)
        .withColumn(
            "forecast", F.round(coalesce(trend * weekday_factor, trend, lit(0.0)), 2)
        )
        .drop("weight", "offset", "trend")
    )


def daily_collection_forecast(
    spark: SparkSession, source: SourceLike, *, as_of: date = AS_OF
) -> DataFrame:
    """Forecast last month's daily cash and other collections from all prior history, alongside the actuals.

    The ``baseline`` is the daily mean of the preceding month. Payments are aggregated by day first, so the
    model is fitted on two rows per day regardless of payment volume.
    """
    month = Month.before(as_of)
    daily_totals = compute_daily_totals(
        open_source(spark, source), (month - 1).first_day, (month + 1).first_day
    )
    is_prior_month = truncate_to_month("day") == lit((month - 1).first_day)
    baseline = avg(when(is_prior_month, col("actual").cast("double"))).over(
        Window.partitionBy("channel")
    )
    return (
        with_forecast(daily_totals.withColumn("baseline", baseline), month.first_day)
        .filter(col("day") >= lit(month.first_day))
        .select("day", "channel", "actual", "baseline", "forecast")
    )

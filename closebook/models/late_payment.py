"""Predict the risk that a served order is not paid in full within the payment term."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, log2, lower, trim

from closebook.defaults import AS_OF
from closebook.functions.columns import alias_columns, all_not_null
from closebook.functions.money import cast_to_total, total_if
from closebook.functions.months import Month, Period, timestamp_literal
from closebook.operators.joins import salted_join
from closebook.sources import Source, SourceLike, open_source
from closebook.sources.schemas import ORDERS, PAYMENTS
from closebook.workspace import new_shared_path, materialize

PAYMENT_TERM = timedelta(days=30)
SCORED_MONTHS = 2

# Use only features known when an order is served. All are categorical; billed amounts are binned by size.
FEATURES = ("media", "portal", "category", "partner", "bill_size")
HASHED_FEATURES = 2**14
BILL_SIZE_BINS_PER_DOUBLING = 1

# L2 regularization strength, as the precision of the prior on the weights; weights of rare values stay near zero.
PRIOR_PRECISION = 20.0


def build_labelled_orders(tables: Source, closed_before: date) -> DataFrame:
    """Return the billed orders with their features and ``is_late`` label."""
    features = {
        "media": lower(trim("order_media")),
        "portal": lower(trim("order_portal")),
        "category": "master_category_id",
        "partner": "sp_id",
        "bill_size": floor(log2("billed_amount") * BILL_SIZE_BINS_PER_DOUBLING),
    }
    is_eligible = (col("closed_date") < timestamp_literal(closed_before)) & (
        col("billed_amount") > 0
    )
    required_columns = ("partner_order_id", "created_at", "amount")
    payments = tables.payments(*required_columns, where=all_not_null(*required_columns))
    paid_within_term = (
        salted_join(
            payments,
            tables.orders_for_payments("closed_date", where=is_eligible),
            "partner_order_id",
            "inner",
        )
        .groupBy(col("partner_order_id").alias("id"))
        .agg(
            total_if(
                col("created_at") - col("closed_date") <= lit(PAYMENT_TERM), "amount"
            ).alias("paid")
        )
    )
    return (
        tables.orders(
            "closed_date", "billed_amount", *alias_columns(features), where=is_eligible
        )
        .join(paid_within_term, "id", "left")
        .select(
            "id",
            "closed_date",
            *FEATURES,
            (cast_to_total("paid") < col("billed_amount")).alias("is_late")
        )
    )


def with_risk(training_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Fit a logistic regression to ``training_df`` and add the predicted ``risk`` to ``orders``."""
    n_examples, n_late = training_df.agg(count("*"), count_if("is_late")).first()
    if n_late in (0, n_examples):
        return orders.withColumn("risk", lit((n_late + 1) / (n_examples + 2)))
    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        numFeatures=HASHED_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        regParam=PRIOR_PRECISION / n_examples, standardization=False, tol=1e-4
    )
    model = regression.fit(
        hasher.transform(training_df.withColumn("label", col("is_late").cast("double")))
    )
    # A fitted model references its session via the training summary; a reloaded copy can be serialized to executors.
    path = new_shared_path(orders.sparkSession, "model")
    model.save(path)
    scored = LogisticRegressionModel.load(path).transform(hasher.transform(orders))
    return scored.select(
        *orders.columns, F.round(vector_to_array("probability")[1], 4).alias("risk")
    )


def late_payment_risk(
    spark: SparkSession, source: SourceLike, *, as_of: date = AS_OF
) -> DataFrame:
    """Predict which served orders won't be paid in full within 30 days, so that collectors can prioritize them.

    The last two months whose outcomes are known by ``as_of`` are scored and returned with their labels. The model
    is trained on the months whose outcomes were known before the scoring period began.
    """
    last_month = Month.before(as_of - PAYMENT_TERM)
    scoring_period = Period(last_month - (SCORED_MONTHS - 1), last_month)
    training_period = Period(
        None, Month.before(scoring_period.first.first_day - PAYMENT_TERM)
    )
    orders = materialize(
        build_labelled_orders(
            open_source(spark, source, [ORDERS, PAYMENTS]), last_month.end
        )
    )
    scored = with_risk(
        orders.filter(training_period.covers("closed_date")),
        orders.filter(scoring_period.covers("closed_date")),
    )
    return scored.select("id", "is_late", "risk")

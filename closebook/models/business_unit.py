"""Predict an order's business unit from its service names."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_set,
    lit,
    lower,
    regexp_extract_all,
    upper,
)

from closebook.defaults import CHECK_START_DATE
from closebook.functions.columns import all_not_null
from closebook.functions.months import timestamp_literal
from closebook.operators.classification import NO_BUSINESS_UNIT, BusinessUnits
from closebook.sources import SourceLike, open_source
from closebook.sources.schemas import BUSINESS_UNITS, ORDERS

# Matches a word in any script: letters, combining marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
NUM_HASH_FEATURES = 2**14
SMOOTHING = 0.01


def with_suggested_unit(
    training_df: DataFrame, units: list[str], orders: DataFrame
) -> DataFrame:
    """Fit naive Bayes to predict ``sbu`` from ``services`` and score ``orders``; ``units`` lists the class labels."""
    if len(units) < 2:
        default_unit = units[0] if units else NO_BUSINESS_UNIT
        return orders.withColumns(
            {"suggested_sbu": lit(default_unit), "confidence": lit(float(len(units)))}
        )
    words = regexp_extract_all(upper(lower("services")), lit(WORD_PATTERN), 0)
    labels = lit(units)
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=SMOOTHING)]).fit(
        training_df.select(
            words.alias("words"),
            (array_position(labels, col("sbu")) - 1).alias("label"),
        )
    )
    return model.transform(orders.withColumn("words", words)).select(
        *orders.columns,
        labels[col("prediction").cast("int")].alias("suggested_sbu"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def business_unit_suggestion(
    spark: SparkSession, source: SourceLike, *, checked_from: date = CHECK_START_DATE
) -> DataFrame:
    """Suggest a business unit for orders whose missing category excludes them from the served-orders report.

    The model is trained on orders created before ``checked_from``. Later orders with a known unit are also
    scored, as a holdout set for measuring accuracy.
    """
    tables = open_source(spark, source, [ORDERS, BUSINESS_UNITS])
    orders = BusinessUnits.of(tables).assign(
        tables.table(ORDERS).filter(all_not_null("services")), default=None
    )
    is_before_cutoff = col("created_date") < timestamp_literal(checked_from)
    training_df = orders.filter(all_not_null("sbu") & is_before_cutoff)
    scoring_df = orders.filter(
        col("master_category_id").isNull() | (all_not_null("sbu") & ~is_before_cutoff)
    )
    units = sorted(training_df.agg(collect_set("sbu")).first()[0])
    training_df, scoring_df = (
        df.select("id", "sbu", "services").distinct()
        for df in (training_df, scoring_df)
    )
    return with_suggested_unit(training_df, units, scoring_df).drop("services")

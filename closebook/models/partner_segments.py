"""Segment partners by their customers' payment methods."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit

from closebook.functions.columns import classify, all_not_null
from closebook.functions.methods import METHOD_BUCKETS, OTHER_BUCKET, method_bucket
from closebook.session import run_all
from closebook.sources import Source, SourceLike, open_source
from closebook.sources.schemas import ORDERS, PAYMENTS
from closebook.workspace import materialize

SHARE_COLUMNS = tuple(f"{bucket}_share" for bucket in METHOD_BUCKETS)

# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
N_INITIALIZATIONS = 4


def compute_payment_mix(tables: Source, min_payments: int) -> DataFrame:
    """Return each partner's payment count and the share of payments in each method bucket."""
    counts = (count_if(col("bucket") == name).alias(name) for name in METHOD_BUCKETS)
    counts_by_order = (
        tables.payments(
            "partner_order_id",
            method_bucket().alias("bucket"),
            where=method_bucket() != OTHER_BUCKET,
        )
        .groupBy("partner_order_id")
        .agg(count("*").alias("n_payments"), *counts)
    )
    shares = (
        (F.sum(bucket) / F.sum("n_payments")).alias(share)
        for bucket, share in zip(METHOD_BUCKETS, SHARE_COLUMNS)
    )
    return (
        counts_by_order.join(
            tables.orders_for_payments("sp_id", where=all_not_null("sp_id")),
            "partner_order_id",
        )
        .groupBy("sp_id")
        .agg(F.sum("n_payments").alias("n_payments"), *shares)
        .filter(col("n_payments") >= min_payments)
    )


def partner_payment_segments(
    spark: SparkSession,
    source: SourceLike,
    *,
    segments: int = 4,
    min_payments: int = 10,
) -> DataFrame:
    """Cluster partners by their mix of payment methods, to set cash-handling and settlement terms per segment.

    Segments are numbered in the order of their smallest partner id.
    """
    partners = materialize(
        compute_payment_mix(
            open_source(spark, source, [ORDERS, PAYMENTS]), min_payments
        )
    )
    if partners.isEmpty():
        return partners.withColumn("segment", lit(0))
    features_df = partners.withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS))
    )
    fit_tasks = {
        f"start {seed}": partial(KMeans(k=segments, seed=seed).fit, features_df)
        for seed in range(N_INITIALIZATIONS)
    }
    models = run_all(spark, **fit_tasks)
    clustered = min(
        models.values(), key=lambda model: model.summary.trainingCost
    ).transform(features_df)
    clusters = (
        clustered.groupBy("prediction")
        .agg(F.min("sp_id").alias("first"))
        .orderBy("first")
        .take(segments)
    )
    segment = classify(
        (col("prediction") == cluster.prediction, index)
        for index, cluster in enumerate(clusters)
    )
    return clustered.select(*partners.columns, segment.alias("segment"))

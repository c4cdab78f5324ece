"""Unsupervised models: transaction anomaly detection and customer segmentation."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.models.traits import (
    FEATURE_COLUMNS,
    sum_level_values,
    sum_weights_by_level,
    extract_payment_traits,
    with_category_value,
)
from cardsieve.operators.ranking import mark_top_percent
from cardsieve.operators.relational import filter_not_null, deduplicate_transactions
from cardsieve.scratch import materialize
from cardsieve.session import run_concurrently
from cardsieve.sources.tables import Tables

BEHAVIOUR_FEATURES = ("log_txns", "log_amount", "online_share", "night_share")
_LAST_NIGHT_HOUR = 5


def score_anomalies(transactions: DataFrame, review_percent: int = 1) -> DataFrame:
    """Score each transaction by the rarity of its traits and flag the highest scores as `for_review`.

    Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012): each trait contributes
    the log ratio of its most common level's count to the count of the transaction's level.
    """
    features = materialize(
        deduplicate_transactions(extract_payment_traits(transactions)),
        "described-transactions",
    )
    counts = materialize(features.groupBy(*FEATURE_COLUMNS).count(), "trait-counts")
    level_scores = {}
    for trait, level_counts in sum_weights_by_level(counts, "count").items():
        max_count = max(level_counts.values())
        level_scores[trait] = {
            level: math.log(max_count / count) for level, count in level_counts.items()
        }
    categories = counts.groupBy("mcc").agg(F.sum("count").alias("volume"))
    category_score = F.log(categories.agg(F.max("volume")).scalar() / F.col("volume"))
    with_category = with_category_value(
        features,
        materialize(
            categories.withColumn("category_value", category_score), "rarities"
        ),
    )
    scores = with_category.select(
        "id",
        (sum_level_values(level_scores) + F.col("category_value")).alias(
            "anomaly_score"
        ),
    )
    return mark_top_percent(scores, "anomaly_score", review_percent).withColumnRenamed(
        "is_top", "for_review"
    )


def payment_habits(transactions: DataFrame) -> DataFrame:
    """Compute per-customer features: log transaction count, log mean purchase, and online and night-time shares."""
    payments = deduplicate_transactions(
        filter_not_null(transactions, "client_id"),
        "client_id",
        F.when(F.col("amount") > 0, F.col("amount")).alias("purchase"),
        (F.col("use_chip") == "online").alias("is_online"),
        (F.hour("date") <= _LAST_NIGHT_HOUR).alias("is_at_night"),
    )
    mean_purchase = F.try_divide(F.sum("purchase").cast("double"), F.count("purchase"))
    return payments.groupBy("client_id").agg(
        F.log(F.count("*")).alias("log_txns"),
        F.zeroifnull(F.log1p(mean_purchase)).alias("log_amount"),
        (F.count_if("is_online") / F.count("*")).alias("online_share"),
        (F.count_if("is_at_night") / F.count("*")).alias("night_share"),
    )


def segment_customers(
    transactions: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each customer's features and `segment`, using k-means on the features scaled to unit variance.

    A poor initialization wastes clusters on a few outliers, so the lowest-cost model of `num_runs` runs is kept.
    """
    features = materialize(payment_habits(transactions), "payment-habits")
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(
        inputCols=list(BEHAVIOUR_FEATURES), outputCol="habits"
    ).transform(features)
    scaled = (
        StandardScaler(inputCol="habits", outputCol="features")
        .fit(vectors)
        .transform(vectors)
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct customers than segments.
        return KMeans(
            k=num_segments, seed=seed, predictionCol="segment", tol=1e-2, solver="row"
        ).fit(scaled)

    best_model = min(
        run_concurrently(features.sparkSession, fit_kmeans, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled).select(
        "client_id", *BEHAVIOUR_FEATURES, "segment"
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each transaction and flag the top one percent for review."""
    return score_anomalies(Tables(spark, data_dir).transactions)


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by payment behaviour."""
    return segment_customers(Tables(spark, data_dir).transactions)

"""Analysis of confirmed fraud: fraud episodes and common points of purchase."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.money import cast_money_to_double
from cardsieve.functions.rates import unrounded_pct
from cardsieve.operators.intervals import merge_intervals
from cardsieve.operators.labels import get_fraud_transactions
from cardsieve.operators.measures import max_before
from cardsieve.operators.relational import filter_not_null
from cardsieve.operators.sequences import annotate
from cardsieve.scratch import materialize
from cardsieve.sources.tables import Tables


def episodes(
    transactions: DataFrame, labels: DataFrame, max_gap: timedelta = timedelta(days=7)
) -> DataFrame:
    """Sessionize each card's fraud into episodes, with the fraud amount and count of other transactions in each."""
    card_txns = filter_not_null(transactions, "card_id", "date")
    fraud_intervals = get_fraud_transactions(
        card_txns, labels, "card_id", "date", "amount"
    ).select(
        "id",
        "card_id",
        F.col("date").alias("started_at"),
        F.col("date").alias("ended_at"),
        F.lit(1).alias("fraud_txns"),
        F.zeroifnull("amount").alias("fraud_amount"),
    )
    card_episodes = materialize(
        merge_intervals(
            materialize(fraud_intervals, "fraud-cases"), "card_id", max_gap
        ),
        "episodes",
    )

    # Episode rows have a null id, so they sort before the card's transactions with the same timestamp.
    # Forward-filling then gives each transaction its only candidate episode, avoiding a range join.
    episode = F.struct("started_at", "ended_at", "fraud_txns", "fraud_amount").alias(
        "episode"
    )
    episode_starts = card_episodes.select(
        "card_id", F.col("started_at").alias("date"), episode
    )
    affected_card_txns = card_txns.select("id", "card_id", "date").join(
        card_episodes, "card_id", "left_semi"
    )
    timeline = annotate(
        affected_card_txns.unionByName(episode_starts, allowMissingColumns=True),
        keys=["card_id"],
        order=["date", "id"],
        like=transactions,
        during=max_before(F.col("episode")),
    )
    episode_counts = (
        filter_not_null(timeline, "id")
        .where(F.col("date") <= F.col("during.ended_at"))
        .groupBy("card_id", "during")
        .agg((F.count("*") - F.col("during.fraud_txns")).alias("other_txns"))
    )
    return cast_money_to_double(
        episode_counts.select("card_id", "during.*", "other_txns")
    )


def find_common_points_of_purchase(
    transactions: DataFrame,
    labels: DataFrame,
    within: timedelta = timedelta(days=30),
    min_victims: int = 2,
) -> DataFrame:
    """Find merchants where at least `min_victims` cards were used shortly before their first fraud."""
    card_txns = filter_not_null(transactions, "card_id", "date")
    first_fraud_times = (
        get_fraud_transactions(card_txns, labels, "card_id", "date")
        .groupBy("card_id")
        .agg(F.min("date").alias("onset"))
    )
    precedes_fraud = (F.col("date") < F.col("onset")) & (
        F.col("onset") - F.col("date") <= F.lit(within)
    )
    return (
        filter_not_null(card_txns, "merchant_id")
        .join(materialize(first_fraud_times, "fraud-onsets"), "card_id", "left")
        .groupBy("merchant_id", "card_id")
        .agg(F.bool_or(precedes_fraud).alias("is_victim"))
        .groupBy("merchant_id")
        .agg(
            F.count_if("is_victim").alias("victim_cards"),
            F.count("*").alias("all_cards"),
        )
        .where(F.col("victim_cards") >= min_victims)
        .withColumn(
            "victim_pct", unrounded_pct(F.col("victim_cards"), F.col("all_cards"))
        )
    )


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each card's fraud into episodes, with their time range, fraud amount and transaction counts."""
    tables = Tables(spark, data_dir)
    return episodes(tables.transactions, tables.labels)


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potentially compromised merchants, where cards were used shortly before their first fraud."""
    tables = Tables(spark, data_dir)
    return find_common_points_of_purchase(tables.transactions, tables.labels)

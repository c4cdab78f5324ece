"""Customer profiles and active card counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.money import cast_money_to_double
from cardsieve.operators.labels import flag_fraud
from cardsieve.operators.relational import (
    filter_not_null,
    deduplicate_transactions,
    sums,
)
from cardsieve.scratch import materialize
from cardsieve.sources.tables import Tables

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_SKETCH_PRECISION = 14


def build_customer_profiles(
    users: DataFrame, cards: DataFrame, transactions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Summarize cards, spending, most frequent category and fraud per customer, including inactive customers."""
    deduplicated_txns = deduplicate_transactions(
        filter_not_null(transactions, "client_id"),
        "client_id",
        "merchant_id",
        "mcc",
        "amount",
        "date",
    )
    customer_merchant_stats = (
        flag_fraud(deduplicated_txns, labels)
        .groupBy("client_id", "merchant_id", "mcc")
        .agg(
            F.count("*").alias("txns"),
            F.count_if("is_fraud").alias("fraud_txns"),
            F.sum("amount").alias("net_amount"),
            F.min("date").alias("first_txn_at"),
            F.max("date").alias("last_txn_at"),
        )
    )
    customer_merchant_stats = materialize(customer_merchant_stats, "customer-visits")
    customer_stats = customer_merchant_stats.groupBy("client_id").agg(
        *sums("txns", "fraud_txns", "net_amount"),
        F.count_distinct("merchant_id").alias("merchant_count"),
        F.min("first_txn_at").alias("first_txn_at"),
        F.max("last_txn_at").alias("last_txn_at"),
    )
    top_categories = (
        filter_not_null(customer_merchant_stats, "mcc")
        .groupBy("client_id", "mcc")
        .agg(F.sum("txns").alias("txns"))
        .groupBy("client_id")
        .agg(F.min_by("mcc", F.struct(-F.col("txns"), "mcc")).alias("top_mcc"))
    )
    card_counts = cards.groupBy("client_id").agg(F.count("*").alias("card_count"))

    profiles = users.select(F.col("id").alias("client_id"))
    for summary in (card_counts, customer_stats, top_categories):
        profiles = profiles.join(summary, "client_id", "left")
    total_columns = ("card_count", "txns", "fraud_txns", "merchant_count", "net_amount")
    zero_filled_totals = [F.zeroifnull(name).alias(name) for name in total_columns]
    return cast_money_to_double(
        profiles.select(
            "client_id", *zero_filled_totals, "first_txn_at", "last_txn_at", "top_mcc"
        )
    )


def card_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the cards used in each category and year.

    Sketches from later batches can be appended to an existing sketch table.
    """
    return (
        filter_not_null(transactions, "card_id", "mcc", "date")
        .groupBy("mcc", F.year("date").alias("txn_year"))
        .agg(F.hll_sketch_agg("card_id", _SKETCH_PRECISION).alias("sketch"))
    )


def active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards per category and year; null marks a total across that dimension."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("mcc", "txn_year").agg(estimate.alias("active_cards"))


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's card count, spending, most frequent category and fraud count."""
    tables = Tables(spark, data_dir)
    return build_customer_profiles(
        tables.users, tables.cards, tables.transactions, tables.labels
    )


def approx_active_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report distinct active cards per category and year with totals, estimated from stored sketches."""
    sketches = card_sketches(Tables(spark, data_dir).transactions)
    return active_cards(
        Tables.for_output(spark, output_dir)
        .stored("card_sketches")
        .replace(sketches)
        .read()
    )

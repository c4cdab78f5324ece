"""Audits for transactions that conflict with their card's record, indicating bad data or misuse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.rates import rate_pct
from cardsieve.operators.labels import subset_with_fraud_label, label_count_aggregates
from cardsieve.sources.tables import Tables


def summarize_terms_breaches(
    transactions: DataFrame, labels: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return the distinct transaction count and fraud rate for each `breach` type found.

    An unknown card or a null in a required column is not a breach. Only the small subset of
    transactions with a breach is joined to the labels.
    """
    card_terms = cards.withColumnsRenamed({"id": "card_id", "client_id": "owner_id"})
    txn_date = F.to_date("date")
    checks = {
        "before_opening": txn_date < F.col("acct_open_date"),
        "after_expiry": txn_date > F.col("expires"),
        "not_the_owner": F.col("client_id") != F.col("owner_id"),
        "card_has_no_chip": (F.col("use_chip") == "chip") & ~F.col("has_chip"),
    }
    breach_flags = (
        transactions.join(card_terms, "card_id")
        .withColumns(checks)
        .select("id", *checks)
    )
    return (
        subset_with_fraud_label(breach_flags.where(F.greatest(*checks)), labels)
        .unpivot("is_fraud", list(checks), "breach", "occurs")
        .where("occurs")
        .groupBy("breach")
        .agg(F.count("*").alias("txns"), *label_count_aggregates())
        .withColumn("fraud_rate_pct", rate_pct("fraud_txns", "labelled_txns"))
    )


def card_terms_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report card use outside the validity period, use by a non-owner and chip use on cards without a chip."""
    tables = Tables(spark, data_dir)
    return summarize_terms_breaches(tables.transactions, tables.labels, tables.cards)

"""Standard fraud-rate reports.

These reports count transaction-label pairs (see `operators.labels`), so denominators exclude unlabelled
transactions. Each takes `counted`: the output of `build_report_pairs`, or an aggregate of it that retains
the report's columns. A single label join on the raw or optimized fact table can therefore serve them all.

Lookup tables are joined after the pairs are aggregated per key, which avoids skew from hot keys.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.functions.times import month_of
from cardsieve.operators.labels import count_label_pairs, fraud_rate_by
from cardsieve.operators.relational import filter_not_null
from cardsieve.sources.tables import Tables

# Number of groups in a ranking, and the minimum pair count a group needs for a reliable rate.
TOP_GROUPS = 20
MIN_GROUP_TXNS = 1000


def build_report_pairs(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return transaction-label pair counts with the transaction columns, `hour_of_day` and `month`."""
    return count_label_pairs(
        transactions.withColumns(
            {"hour_of_day": F.hour("date"), "month": month_of("date")}
        ),
        labels,
    )


def with_category(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add `merchant_category`, the description of `mcc`; null if the code is null or unknown."""
    categories = codes.select(
        F.col("mcc_code").alias("mcc"), F.col("description").alias("merchant_category")
    )
    return df.join(categories, "mcc", "left")


def overall_rate(counted: DataFrame) -> DataFrame:
    """One row: total_txns, fraud_txns and fraud_rate_pct, which is null if nothing is labelled."""
    return fraud_rate_by(counted)


def rate_by_category(
    counted: DataFrame,
    codes: DataFrame,
    min_txns: int = MIN_GROUP_TXNS,
    top: int = TOP_GROUPS,
) -> DataFrame:
    """Return the categories with the highest fraud rate. Codes that share a description form one category."""
    return _top_fraud_rates(
        with_category(fraud_rate_by(counted, "mcc"), codes),
        "merchant_category",
        min_txns,
        top,
    )


def rate_by_card(counted: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the fraud rate per card brand and type, highest first, excluding unknown cards."""
    card_attributes = cards.select(
        F.col("id").alias("card_id"), "card_brand", "card_type"
    )
    rates = fraud_rate_by(
        fraud_rate_by(counted, "card_id").join(card_attributes, "card_id"),
        "card_brand",
        "card_type",
    )
    return rates.orderBy(F.desc("fraud_rate_pct"), "card_brand", "card_type")


def rate_by_state(
    counted: DataFrame, min_txns: int = MIN_GROUP_TXNS, top: int = TOP_GROUPS
) -> DataFrame:
    """Return the merchant states with the highest fraud rate, excluding null states."""
    return _top_fraud_rates(
        filter_not_null(counted, "merchant_state"), "merchant_state", min_txns, top
    )


def rate_by_hour(counted: DataFrame) -> DataFrame:
    """Return the fraud rate per hour of day, with null dates first."""
    return fraud_rate_by(counted, "hour_of_day").orderBy("hour_of_day")


def monthly_trend(counted: DataFrame) -> DataFrame:
    """Return the fraud rate and cumulative fraud count per month, with null dates first."""
    # Aggregation leaves one row per month, so this window needs no partitioning.
    cumulative_fraud = F.sum("fraud_txns").over(Window.orderBy("month"))
    return (
        fraud_rate_by(counted, "month")
        .withColumn("cumulative_fraud", cumulative_fraud)
        .orderBy("month")
    )


def _top_fraud_rates(
    counted: DataFrame, key: str, min_txns: int, top: int
) -> DataFrame:
    rates = fraud_rate_by(counted, key).where(F.col("total_txns") >= min_txns)
    return rates.orderBy(F.desc("fraud_rate_pct"), key).limit(top)


def overall_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the baseline fraud rate across all labelled transactions."""
    tables = Tables(spark, data_dir)
    return overall_rate(build_report_pairs(tables.transactions, tables.labels))


def fraud_rate_by_category(
    spark: SparkSession,
    data_dir: str,
    min_txns: int = MIN_GROUP_TXNS,
    top: int = TOP_GROUPS,
) -> DataFrame:
    """Report the high-volume merchant categories with the highest fraud rate (top 20 by default)."""
    tables = Tables(spark, data_dir)
    return rate_by_category(
        build_report_pairs(tables.transactions, tables.labels),
        tables.codes,
        min_txns,
        top,
    )


def fraud_rate_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraud rate per card brand and type."""
    tables = Tables(spark, data_dir)
    return rate_by_card(
        build_report_pairs(
            filter_not_null(tables.transactions, "card_id"), tables.labels
        ),
        tables.cards,
    )


def fraud_rate_by_state(
    spark: SparkSession,
    data_dir: str,
    min_txns: int = MIN_GROUP_TXNS,
    top: int = TOP_GROUPS,
) -> DataFrame:
    """Report the high-volume merchant states with the highest fraud rate (top 20 by default)."""
    tables = Tables(spark, data_dir)
    return rate_by_state(
        build_report_pairs(
            filter_not_null(tables.transactions, "merchant_state"), tables.labels
        ),
        min_txns,
        top,
    )


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraud rate per hour of day."""
    tables = Tables(spark, data_dir)
    return rate_by_hour(build_report_pairs(tables.transactions, tables.labels))


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly fraud rates with a running total of cases."""
    tables = Tables(spark, data_dir)
    return monthly_trend(build_report_pairs(tables.transactions, tables.labels))

"""Fraud rates by additional dimensions and their combinations."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.analytics.standing import with_category
from cardsieve.functions.rates import count_total, to_wide_decimal
from cardsieve.operators.labels import (
    pair_count_aggregates,
    count_label_pairs,
    fraud_rate_by,
    text_with_fraud_label,
    label_count_aggregates,
)
from cardsieve.scratch import materialize
from cardsieve.sources.tables import Tables

_TRANSACTION_ATTRIBUTES = ("mcc", "use_chip", "merchant_state", "hour_of_day")
RISK_ATTRIBUTES = (*_TRANSACTION_ATTRIBUTES, "card_type")


def build_fraud_rate_cube(
    transactions: DataFrame, labels: DataFrame, codes: DataFrame
) -> DataFrame:
    """Compute fraud rates by year, category and payment method, with all subtotals.

    `rollup_level` distinguishes subtotals from null values: it is a bitmask of the rolled-up dimensions
    (4, 2 and 1 respectively). The cube expands pre-aggregated counts rather than individual transactions.
    """
    pair_counts = count_label_pairs(
        transactions.withColumn("txn_year", F.year("date")), labels
    )
    group_counts = with_category(
        fraud_rate_by(pair_counts, "txn_year", "mcc", "use_chip"), codes
    )
    dimensions = ("txn_year", "merchant_category", "use_chip")
    cube = group_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rollup_level"), *pair_count_aggregates()
    )
    return cube.select(
        "rollup_level", *dimensions, "total_txns", "fraud_txns", "fraud_rate_pct"
    )


def rate_by_error(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the fraud rate per error name. A pair counts once per distinct error, or under null if it has none."""
    error_names = F.transform(F.split("errors", ","), lambda name: F.trim(name))
    rates_by_error_list = fraud_rate_by(
        count_label_pairs(transactions, labels), "errors"
    )
    exploded_errors = rates_by_error_list.withColumn(
        "error_name", F.explode_outer(F.array_distinct(F.array_remove(error_names, "")))
    )
    return fraud_rate_by(exploded_errors, "error_name")


def rate_by_demographics(
    transactions: DataFrame,
    labels: DataFrame,
    users: DataFrame,
    age_step: int = 10,
    income_step: int = 25_000,
) -> DataFrame:
    """Return the fraud rate per customer age band (at transaction time) and income band; unknown bands are null."""
    pair_counts = count_label_pairs(
        transactions.withColumn("txn_year", F.year("date")), labels
    )
    customers = users.select(
        F.col("id").alias("client_id"), "birth_year", "yearly_income"
    )
    age = F.col("txn_year").cast("long") - F.col("birth_year")
    return fraud_rate_by(
        fraud_rate_by(pair_counts, "client_id", "txn_year").join(
            customers, "client_id", "left"
        ),
        (F.floor(age / age_step) * age_step).alias("age_band"),
        (F.floor(F.col("yearly_income") / income_step) * income_step)
        .cast("long")
        .alias("income_band"),
    )


def find_risky_combinations(
    transactions: DataFrame,
    labels: DataFrame,
    cards: DataFrame,
    max_attributes: int = 3,
    min_fraud: int = 3,
    min_lift: int = 2,
) -> DataFrame:
    """Find combinations of attribute values with a fraud rate at least `min_lift` times the overall rate.

    A null attribute in the output is not part of the combination.
    """
    txn_attributes = transactions.withColumn("hour_of_day", F.hour("date")).select(
        "id", "card_id", *_TRANSACTION_ATTRIBUTES
    )
    card_types = cards.select(F.col("id").alias("card_id"), "card_type")
    enriched_txns = text_with_fraud_label(
        txn_attributes, labels, keep_unlabelled=False
    ).join(card_types, "card_id", "left")
    group_counts = materialize(
        enriched_txns.groupBy(*RISK_ATTRIBUTES).agg(*label_count_aggregates()),
        "attribute-cells",
    )
    total_exprs = [
        count_total(name).alias(name) for name in ("labelled_txns", "fraud_txns")
    ]
    total_labelled, total_fraud = group_counts.agg(*total_exprs).first()

    attribute_sets = [
        list(subset)
        for size in range(1, max_attributes + 1)
        for subset in combinations(RISK_ATTRIBUTES, size)
    ]
    rolled_up_count = F.bit_count(F.grouping_id()).alias("left_out")
    candidates = group_counts.groupingSets(attribute_sets, *RISK_ATTRIBUTES).agg(
        rolled_up_count, *total_exprs
    )

    has_no_null_keys = sum(
        F.col(name).isNull().cast("int") for name in RISK_ATTRIBUTES
    ) == F.col("left_out")
    observed = to_wide_decimal("fraud_txns") * total_labelled
    expected = to_wide_decimal("labelled_txns") * total_fraud
    return (
        candidates.where(
            has_no_null_keys
            & (F.col("fraud_txns") >= min_fraud)
            & (observed >= min_lift * expected)
        )
        .withColumn(
            "lift", F.try_divide(observed.cast("double"), expected.cast("double"))
        )
        .drop("left_out")
    )


def fraud_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud rates by year, category and payment method with all subtotals, for dashboards."""
    tables = Tables(spark, data_dir)
    return build_fraud_rate_cube(tables.transactions, tables.labels, tables.codes)


def fraud_rate_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraud rate per processing error."""
    tables = Tables(spark, data_dir)
    return rate_by_error(tables.transactions, tables.labels)


def fraud_rate_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud rates by customer age and income band."""
    tables = Tables(spark, data_dir)
    return rate_by_demographics(tables.transactions, tables.labels, tables.users)


def risky_attribute_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report combinations of up to three attributes with at least twice the overall fraud rate."""
    tables = Tables(spark, data_dir)
    return find_risky_combinations(tables.transactions, tables.labels, tables.cards)

"""Joining transactions to fraud labels, at pair or transaction grain.

*Pairs* are the rows of a plain inner join, so duplicates on either side fan out. At *transaction
grain*, each transaction counts once and is fraud if any of its labels is true.

Labels are always pre-aggregated per id, so pairs are counted without being generated. Pair counts and
rows with string columns use a hash join against those aggregates. Narrow rows at transaction grain need
no join: both tables are unioned and grouped by id, which deduplicates in the same shuffle. Neither
approach requires a sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.rates import count_total, rate_pct
from cardsieve.operators.relational import join_skewed, deduplicate_transactions
from cardsieve.scratch import materialize


def union_with_labels(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Union batch or streaming transactions and labels, with a common `id` and an `is_label` flag."""
    label_rows = labels.select(
        F.col("transaction_id").alias("id"), "is_fraud", F.lit(True).alias("is_label")
    )
    return transactions.withColumn("is_label", F.lit(False)).unionByName(
        label_rows, allowMissingColumns=True
    )


def count_per_id(unioned_df: DataFrame) -> DataFrame:
    """Aggregate `union_with_labels` output to one row per id, with the transaction columns and four counts.

    The counts are `txn_rows`, `label_rows`, `fraud_rows` (true labels) and `legit_rows` (false labels).
    Columns that the caller does not use are pruned; using a string column adds two sorts.
    """
    # Transactions with the same id are exact duplicates, so max returns each column's only value.
    txn_aggs = [
        F.max(name).alias(name)
        for name in unioned_df.columns
        if name not in ("id", "is_fraud", "is_label")
    ]
    return unioned_df.groupBy("id").agg(
        *txn_aggs,
        F.count_if(~F.col("is_label")).alias("txn_rows"),
        F.count_if("is_label").alias("label_rows"),
        F.count_if("is_fraud").alias("fraud_rows"),
        F.count_if(~F.col("is_fraud")).alias("legit_rows"),
    )


def count_rows_per_id(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Count transaction and label rows for each id in either table; see `count_per_id`."""
    return count_per_id(union_with_labels(transactions, labels))


def count_label_pairs(
    transactions: DataFrame, labels: DataFrame, keep_unlabelled: bool = False
) -> DataFrame:
    """Return each labelled transaction row, including duplicates, with its transaction-label pair counts.

    `total_txns` counts all its pairs; `fraud_txns` and `legit_txns` count those labelled true and false.
    With `keep_unlabelled`, unlabelled rows are retained with zero counts.
    """
    conditions = {
        "total_txns": F.lit(True),
        "fraud_txns": F.col("is_fraud"),
        "legit_txns": ~F.col("is_fraud"),
    }
    aggregates = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return _join_labels(transactions, labels, aggregates, keep_unlabelled).fillna(
        0, list(conditions)
    )


def pair_count_aggregates() -> list[Column]:
    """Return aggregates that sum `total_txns` and `fraud_txns` and compute `fraud_rate_pct`."""
    total = count_total("total_txns")
    fraud = count_total("fraud_txns")
    return [
        total.alias("total_txns"),
        fraud.alias("fraud_txns"),
        rate_pct(fraud, total).alias("fraud_rate_pct"),
    ]


def fraud_rate_by(pair_counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the fraud rate per group. The result can be rolled up to coarser keys."""
    return pair_counts.groupBy(*keys).agg(*pair_count_aggregates())


def with_fraud_label(
    transactions: DataFrame, labels: DataFrame, keep_unlabelled: bool = True
) -> DataFrame:
    """Return one row per transaction with `is_fraud`: whether any label is true, or null if unlabelled."""
    is_fraud = F.when(F.col("label_rows") > 0, F.col("fraud_rows") > 0).alias(
        "is_fraud"
    )
    return _filter_transactions(
        count_rows_per_id(transactions, labels), keep_unlabelled
    ).select(*transactions.columns, is_fraud)


def text_with_fraud_label(
    transactions: DataFrame, labels: DataFrame, keep_unlabelled: bool = True
) -> DataFrame:
    """Add `is_fraud` like `with_fraud_label`, for rows with string columns.

    Select the required columns first, as deduplication compares all of them.
    """
    return deduplicate_transactions(
        _join_labels(
            transactions,
            labels,
            [(F.count_if("is_fraud") > 0).alias("is_fraud")],
            keep_unlabelled,
        )
    )


def subset_with_fraud_label(subset_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply `with_fraud_label` to a small subset of the transactions.

    If the subset is small enough to broadcast, only its own labels are shuffled.
    """
    deduplicated_df = materialize(deduplicate_transactions(subset_df), "selection")
    return with_fraud_label(
        deduplicated_df,
        labels.join(
            deduplicated_df,
            labels["transaction_id"] == deduplicated_df["id"],
            "left_semi",
        ),
    )


def labelled(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per labelled transaction, with `is_fraud`."""
    return with_fraud_label(transactions, labels, keep_unlabelled=False)


def label_count_aggregates() -> list[Column]:
    """Return the `labelled_txns` and `fraud_txns` aggregates over the `is_fraud` column."""
    return [
        F.count("is_fraud").alias("labelled_txns"),
        F.count_if("is_fraud").alias("fraud_txns"),
    ]


def flag_fraud(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a non-null `is_fraud` flag, true if any label is true, without deduplication or fan-out."""
    return df.join(_fraud_ids(labels), "id", "left").fillna({"is_fraud": False})


def get_fraud_transactions(
    transactions: DataFrame, labels: DataFrame, *columns: str
) -> DataFrame:
    """Return the id and `columns` of each fraud transaction. Fraud is rare, so filtering precedes deduplication."""
    return deduplicate_transactions(
        transactions.join(_fraud_ids(labels), "id", "left_semi"), *columns
    )


def _fraud_ids(labels: DataFrame) -> DataFrame:
    """Return the distinct `id`s labelled as fraud at least once, with `is_fraud`.

    The result is materialized so Spark has accurate size statistics. If it is small enough to
    broadcast, joining it does not shuffle the transactions.
    """
    fraud_labels = labels.where("is_fraud").select(
        F.col("transaction_id").alias("id"), "is_fraud"
    )
    return materialize(fraud_labels.distinct(), "fraud-ids")


def _join_labels(
    transactions: DataFrame,
    labels: DataFrame,
    aggregates: list[Column],
    keep_unlabelled: bool,
) -> DataFrame:
    """Hash join per-id label aggregates. The build side has one narrow row per id, and skewed ids can be split."""
    label_stats = labels.groupBy(F.col("transaction_id").alias("id")).agg(*aggregates)
    return join_skewed(
        transactions,
        label_stats.hint("shuffle_hash"),
        "id",
        "left" if keep_unlabelled else "inner",
    )


def _filter_transactions(id_counts: DataFrame, keep_unlabelled: bool) -> DataFrame:
    transactions = id_counts.where(F.col("txn_rows") > 0)
    return (
        transactions if keep_unlabelled else transactions.where(F.col("label_rows") > 0)
    )

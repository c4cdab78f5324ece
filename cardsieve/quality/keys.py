"""Join key audits: referential integrity, label coverage and fan-out from duplicate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.rates import count_total, rate_pct
from cardsieve.functions.times import month_of
from cardsieve.operators.labels import count_rows_per_id
from cardsieve.operators.relational import union_all
from cardsieve.sources.tables import Tables

# Maps each foreign key to the column it references.
FOREIGN_KEYS = {
    "card_transactions.card_id": "cards.id",
    "card_transactions.client_id": "card_users.id",
    "cards.client_id": "card_users.id",
    "card_transactions.mcc": "mcc_codes.mcc_code",
    "card_transactions.id": "fraud_labels.transaction_id",
    "fraud_labels.transaction_id": "card_transactions.id",
}


def audit_foreign_key(
    tables: Tables, foreign_key: str, referenced_key: str
) -> DataFrame:
    """Return one row counting null and unmatched foreign key values. Both keys are given as `table.column`."""

    def select_keys(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return tables.raw(table).select(
            F.col(column).alias("key"), F.lit(qualified_name).alias("side")
        )

    # Sort the sides so that the audits for both directions of a relationship reuse the same shuffle.
    sides = sorted((foreign_key, referenced_key))
    aliases = {foreign_key: "uses", referenced_key: "matches"}
    count_exprs = [
        F.count_if(F.col("side") == side).alias(aliases[side]) for side in sides
    ]
    is_null = F.col("key").isNull()
    is_unmatched = ~is_null & (F.col("matches") == 0)
    key_counts = union_all(map(select_keys, sides)).groupBy("key").agg(*count_exprs)
    return key_counts.agg(
        F.lit(foreign_key).alias("link_name"),
        count_total("uses").alias("total_rows"),
        count_total(F.when(is_null, F.col("uses"))).alias("null_rows"),
        count_total(F.when(is_unmatched, F.col("uses"))).alias("unmatched_rows"),
        F.count_if(is_unmatched).alias("unmatched_keys"),
    )


def find_duplicate_ids(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ids duplicated in either table and the number of extra rows each produces in a join."""
    duplicates = count_rows_per_id(transactions, labels).where(
        F.greatest("txn_rows", "label_rows") > 1
    )
    return duplicates.select(
        "id",
        "txn_rows",
        "label_rows",
        F.greatest(F.col("txn_rows") * F.col("label_rows") - 1, F.lit(0)).alias(
            "surplus_pairs"
        ),
        (F.least("fraud_rows", "legit_rows") > 0).alias("conflicting"),
    )


def compute_label_coverage(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Count labelled and unlabelled transaction rows per month."""
    labelled_rows = F.when(F.col("label_rows") > 0, F.col("txn_rows"))
    return (
        count_rows_per_id(transactions.withColumn("month", month_of("date")), labels)
        .where(F.col("txn_rows") > 0)
        .groupBy("month")
        .agg(
            F.sum("txn_rows").alias("txns"),
            count_total(labelled_rows).alias("labelled_txns"),
        )
        .withColumn("unlabelled_txns", F.col("txns") - F.col("labelled_txns"))
        .withColumn("coverage_pct", rate_pct("labelled_txns", "txns"))
    )


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each foreign key join would drop because of null or unmatched keys."""
    return union_all(
        audit_foreign_key(Tables(spark, data_dir), *key_pair)
        for key_pair in FOREIGN_KEYS.items()
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction ids with duplicates or conflicting labels, which distort fraud rates."""
    tables = Tables(spark, data_dir)
    return find_duplicate_ids(tables.transactions, tables.labels)


def label_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many transactions per month are unlabelled and therefore excluded from fraud rates."""
    tables = Tables(spark, data_dir)
    return compute_label_coverage(tables.transactions, tables.labels)

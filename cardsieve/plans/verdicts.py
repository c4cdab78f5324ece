"""Late-arriving fraud verdicts: merge them into the labels, track their history and restate the
affected summaries. A null verdict deletes the label."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.rates import count_total, rate_pct
from cardsieve.functions.times import TimestampLike, month_of, timestamp_literal
from cardsieve.operators.labels import (
    labelled,
    label_count_aggregates,
    with_fraud_label,
)
from cardsieve.operators.measures import next_value, previous_value, sum_before
from cardsieve.operators.relational import filter_not_null, get_latest_records
from cardsieve.operators.sequences import Sequences, apply_over_sequences
from cardsieve.scratch import materialize
from cardsieve.sources.layout import clustered, filter_by_date_range
from cardsieve.sources.stored_table import StoredTable
from cardsieve.sources.tables import Tables

# Sort key for a transaction's updates. The update with the highest key is the current verdict.
VERDICT_ORDER = ("decided_at", "update_id")


def latest_verdicts(updates: DataFrame) -> DataFrame:
    return get_latest_records(updates, ["transaction_id"], VERDICT_ORDER)


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per transaction, with a null `decided_at`. Precedence is true, then false, then null."""
    return labels.groupBy("transaction_id").agg(
        F.bool_or("is_fraud").alias("is_fraud"),
        F.lit(None).cast("timestamp_ntz").alias("decided_at"),
    )


def apply_verdicts(labels: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Apply verdicts to the labels as upserts or deletes. Expects at most one verdict per transaction."""
    unchanged_labels = labels.join(verdicts, "transaction_id", "left_anti")
    return unchanged_labels.unionByName(
        filter_not_null(verdicts, "is_fraud"), allowMissingColumns=True
    ).select(labels.columns)


def merge_verdicts(
    labels: StoredTable, decisions: StoredTable, updates: DataFrame
) -> None:
    """Apply inserts, updates and deletes to the stored label table.

    `decisions` stores each transaction's latest update, including tombstones, so a stale verdict
    that arrives out of order is ignored. The merge is idempotent and safe to rerun after a partial failure.
    """
    existing_decisions = decisions.create_if_missing(updates.schema).read()
    decisions.replace(latest_verdicts(existing_decisions.unionByName(updates)))
    labels.replace(
        clustered(apply_verdicts(labels.read(), decisions.read()), "transaction_id"),
        one_per_transaction=True,
    )


def build_verdict_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 verdict history with [valid_from, valid_to) intervals. The latest is open-ended."""
    verdict = F.struct("is_fraud")

    def find_changes(df: DataFrame, sequences: Sequences) -> DataFrame:
        deduplicated = get_latest_records(
            df, ["transaction_id", "decided_at"], ["update_id"]
        )
        with_previous = sequences.annotate(deduplicated, before=previous_value(verdict))
        changes = with_previous.where(~verdict.eqNullSafe(F.col("before")))
        return sequences.annotate(
            changes,
            earlier=sum_before(F.lit(1)),
            valid_to=next_value(F.col("decided_at")),
        )

    return apply_over_sequences(
        updates, ["transaction_id"], ["decided_at", "update_id"], find_changes
    ).select(
        "transaction_id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "is_fraud",
        F.col("decided_at").alias("valid_from"),
        "valid_to",
    )


def compute_trend_as_of(
    transactions: DataFrame,
    labels: DataFrame,
    updates: DataFrame,
    moment: TimestampLike,
) -> DataFrame:
    """Compute monthly fraud rates using only the transactions and verdicts dated before `moment`."""
    effective_verdicts = materialize(
        latest_verdicts(updates.where(F.col("decided_at") < timestamp_literal(moment))),
        "past-verdicts",
    )
    prior_transactions = filter_by_date_range(transactions, None, moment).withColumn(
        "month", month_of("date")
    )
    monthly_counts = (
        labelled(prior_transactions, apply_verdicts(labels, effective_verdicts))
        .groupBy("month")
        .agg(*label_count_aggregates())
    )
    return monthly_counts.withColumn(
        "fraud_rate_pct", rate_pct("fraud_txns", "labelled_txns")
    )


def monthly_summary(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Count labelled and fraud transactions per month. The `before` and `after` counts start out equal."""
    labelled_count = F.count("is_fraud")
    fraud_count = F.count_if("is_fraud")
    by_month = with_fraud_label(
        transactions.withColumn("month", month_of("date")), labels
    ).groupBy("month")
    return by_month.agg(
        labelled_count.alias("labelled_before"),
        fraud_count.alias("fraud_before"),
        labelled_count.alias("labelled_after"),
        fraud_count.alias("fraud_after"),
        rate_pct(fraud_count, labelled_count).alias("rate_after_pct"),
    )


def restate_summary(
    summary: StoredTable, transactions: DataFrame, labels: DataFrame, updates: DataFrame
) -> None:
    """Update the `after` columns of a stored `monthly_summary`, given all updates since it was created.

    Affected months are recomputed from the latest verdicts, so the operation is idempotent and gives
    the same result whether or not `labels` already includes the updates.
    """
    verdicts = materialize(latest_verdicts(updates), "latest-verdicts")
    month = F.col("month")
    transaction_months = transactions.select("id", month_of("date").alias("month"))
    updated = transaction_months.join(
        verdicts, F.col("id") == F.col("transaction_id"), "left_semi"
    )
    # Safe to collect: the number of distinct months is small.
    affected_months = {
        row.month
        for row in updated.select("month")
        .distinct()
        .select(month.cast("string"))
        .collect()
    }
    affected_transactions = transaction_months.where(
        month.isNull() | month.cast("string").isin(affected_months - {None})
    )
    recomputed = (
        with_fraud_label(affected_transactions, apply_verdicts(labels, verdicts))
        .groupBy("month")
        .agg(*label_count_aggregates())
    )
    metrics = ("labelled", "fraud")
    by_month = (
        summary.read()
        .unionByName(recomputed, allowMissingColumns=True)
        .groupBy("month")
    )
    restated = by_month.agg(
        *[count_total(f"{name}_before").alias(f"{name}_before") for name in metrics],
        *[
            F.coalesce(F.max(f"{name}_txns"), F.max(f"{name}_after")).alias(
                f"{name}_after"
            )
            for name in metrics
        ],
    )
    summary.replace(
        restated.withColumn("rate_after_pct", rate_pct("fraud_after", "labelled_after"))
    )


def merge_label_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving verdicts and deletes into a stored table with one label per transaction."""
    tables = Tables(spark, data_dir)
    output = Tables.for_output(spark, output_dir)
    labels = output.stored("fraud_labels")
    if not labels.tag("one_per_transaction"):
        labels.replace(deduplicate_labels(tables.labels), one_per_transaction=True)
    merge_verdicts(labels, output.stored("label_decisions"), tables.label_updates)
    return labels.read()


def label_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the validity interval of each late-arriving verdict so that past reports can be reproduced."""
    history = build_verdict_history(Tables(spark, data_dir).label_updates)
    return (
        Tables.for_output(spark, output_dir)
        .stored("label_history")
        .replace(history)
        .read()
    )


def restated_monthly_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the stored monthly fraud summary with late-arriving verdicts, creating it first if missing."""
    tables = Tables(spark, data_dir)
    transactions = tables.transactions
    labels = tables.labels
    summary = Tables.for_output(spark, output_dir).stored("monthly_summary")
    if not summary.exists():
        summary.replace(monthly_summary(transactions, labels))
    restate_summary(summary, transactions, labels, tables.label_updates)
    return summary.read()


def fraud_trend_as_of(
    spark: SparkSession, data_dir: str, moment: TimestampLike = date(2018, 1, 1)
) -> DataFrame:
    """Return point-in-time monthly fraud rates, as they would have been reported at `moment`."""
    tables = Tables(spark, data_dir)
    return compute_trend_as_of(
        tables.transactions, tables.labels, tables.label_updates, moment
    )

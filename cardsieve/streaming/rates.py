"""Incrementally maintain the monthly fraud rate from separate transaction and label streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.times import month_of
from cardsieve.operators.labels import count_per_id, fraud_rate_by, union_with_labels
from cardsieve.plans.validation import EXPECTED_BAND, Band
from cardsieve.scratch import materialize
from cardsieve.sources.stored_table import StoredTable
from cardsieve.streaming.runner import is_pending, start


def watch_monthly_rate(
    transactions: DataFrame,
    labels: DataFrame,
    summary: StoredTable,
    every: str | None = None,
    band: Band = EXPECTED_BAND,
) -> StreamingQuery:
    """Maintain each month's transaction-label pair count, fraud rate and `in_band` flag in `summary`.

    Keyed state counts the transaction and label rows per id, so either side can arrive first and a batch
    looks up only its own ids. Each batch adds the difference between the pair counts with and without its
    rows. Pairs are counted by multiplication, so a hot key in both streams causes no join explosion.
    """
    events = union_with_labels(
        transactions.select("id", month_of("date").alias("month")), labels
    )
    totals_and_events = count_per_id(events).unionByName(
        events, allowMissingColumns=True
    )

    def summarise(counts: DataFrame) -> DataFrame:
        return fraud_rate_by(counts, "month").withColumn(
            "in_band", band.holds(F.col("fraud_rate_pct"))
        )

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        # State is only updated when the batch is consumed, so materialize replayed batches too.
        delta_df = materialize(summarise(_compute_new_pairs(batch_df)), "new-pairs")
        if is_pending(summary, batch_id):
            summary.replace(
                summarise(summary.read().unionByName(delta_df)), batch_id=batch_id
            )

    summary.create_if_missing(summarise(_compute_new_pairs(totals_and_events)).schema)
    return start(totals_and_events, summary, update_summary, every)


def _compute_new_pairs(batch_df: DataFrame) -> DataFrame:
    """Count the new transaction-label pairs per id from its running totals and its rows in this batch."""
    txn_count = F.sum("txn_rows")
    previous_txn_count = txn_count - F.count_if(~F.col("is_label"))

    def count_new_pairs(total_col: str, flag_col: str) -> Column:
        return txn_count * F.sum(total_col) - previous_txn_count * (
            F.sum(total_col) - F.count_if(flag_col)
        )

    pairs_per_id = batch_df.groupBy("id").agg(
        F.max("month").alias("month"),
        count_new_pairs("label_rows", "is_label").alias("total_txns"),
        count_new_pairs("fraud_rows", "is_fraud").alias("fraud_txns"),
    )
    return pairs_per_id.where(F.col("total_txns") > 0)

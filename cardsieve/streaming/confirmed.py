"""Confirmed fraud totals per merchant, updated as verdicts are added, reversed or withdrawn."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.money import sum_money
from cardsieve.operators.relational import (
    filter_not_null,
    filter_by_id_ranges,
    deduplicate_transactions,
    sums,
    union_all,
)
from cardsieve.plans.verdicts import VERDICT_ORDER
from cardsieve.scratch import materialize
from cardsieve.sources.layout import Layout
from cardsieve.sources.stored_table import StoredTable
from cardsieve.streaming.runner import is_pending, start

_TOTAL_COLUMNS = ("confirmed_txns", "confirmed_amount", "overturned_txns")


def track_confirmed_fraud(
    label_updates: DataFrame,
    transactions: DataFrame,
    summary: StoredTable,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain confirmed_txns, confirmed_amount and overturned_txns per merchant in `summary`.

    A case is a transaction that any update has labeled as fraud. Cases are stored alongside the summary
    with their latest verdict, so a reversal retracts exactly what was added. The summary is committed
    first, because its retractions are computed from the previous state of the cases table.
    """
    latest_verdict = F.max(F.struct(*VERDICT_ORDER, "is_fraud"))["is_fraud"]
    verdicts_df = (
        label_updates.groupBy(F.col("transaction_id").alias("id"))
        .agg(
            latest_verdict.eqNullSafe(True).alias("is_confirmed"),
            F.bool_or("is_fraud").alias("is_case"),
        )
        .where("is_case")
        .drop("is_case")
    )
    txns_df = filter_not_null(transactions, "merchant_id").select(
        "id", "date", "merchant_id", "amount"
    )
    cases = StoredTable(summary.spark, f"{summary.path}/cases")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch, "changed-verdicts")
        changes_df = materialize(
            deduplicate_transactions(
                filter_by_id_ranges(txns_df, updates_df).join(updates_df, "id")
            ),
            "changed-cases",
        )
        affected_periods = cases.layout.periods(changes_df)
        existing_df = cases.read(affected_periods).select(changes_df.columns)
        if is_pending(summary, batch_id):
            previous_totals_df = _aggregate_by_merchant(
                existing_df.join(changes_df, "id", "left_semi")
            )
            retractions_df = previous_totals_df.withColumns(
                {name: -F.col(name) for name in _TOTAL_COLUMNS}
            )
            combined_df = union_all(
                [summary.read(), _aggregate_by_merchant(changes_df), retractions_df]
            )
            summary.replace(
                combined_df.groupBy("merchant_id").agg(*sums(*_TOTAL_COLUMNS)),
                batch_id=batch_id,
            )
        cases.replace_periods(
            existing_df.join(changes_df, "id", "left_anti").unionByName(changes_df),
            affected_periods,
        )

    cases.create_if_missing(txns_df.join(verdicts_df, "id").schema, Layout("year"))
    summary.create_if_missing(_aggregate_by_merchant(cases.read()).schema)
    return start(verdicts_df, summary, process_batch, every)


def _aggregate_by_merchant(cases_df: DataFrame) -> DataFrame:
    return cases_df.groupBy("merchant_id").agg(
        F.count_if("is_confirmed").alias("confirmed_txns"),
        sum_money(F.when(F.col("is_confirmed"), F.col("amount"))).alias(
            "confirmed_amount"
        ),
        F.count_if(~F.col("is_confirmed")).alias("overturned_txns"),
    )

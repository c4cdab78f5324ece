"""Streaming alert tables that contain exactly the active alerts. Late data can raise or clear an alert.

Each micro-batch is appended to a ledger. The affected groups are then recomputed from the ledger's
deduplicated transactions, so duplicate rows and replayed batches do not change the result.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.money import sum_money
from cardsieve.functions.text import is_non_empty
from cardsieve.functions.times import month_of
from cardsieve.operators.relational import (
    KeySet,
    filter_not_null,
    semi_join,
    deduplicate_transactions,
    sums,
)
from cardsieve.scratch import materialize
from cardsieve.sources.layout import Layout
from cardsieve.sources.stored_table import StoredTable
from cardsieve.streaming.runner import append_to_ledger, start

# A burst window consists of four consecutive 15-minute slots.
_SLOT = timedelta(minutes=15)
_SLOTS_PER_WINDOW = 4
_WINDOW = _SLOTS_PER_WINDOW * _SLOT


def watch_error_bursts(
    transactions: DataFrame,
    alerts: StoredTable,
    every: str | None = None,
    min_failures: int = 5,
    grain: str = "month",
) -> StreamingQuery:
    """Alert when at least `min_failures`, and at least half, of a merchant's transactions fail in a one-hour sliding window.

    Failures are rare, so they are counted first. Total counts are computed only for windows that reach
    the failure threshold and are affected by the current batch.
    """
    events_df = filter_not_null(transactions, "merchant_id", "date").select(
        "id",
        "merchant_id",
        _window_start("date", _SLOT).alias("slot"),
        is_non_empty(F.col("errors")).alias("failed"),
    )
    layout = Layout(grain, "slot", ("failed",))
    ledger = StoredTable(alerts.spark, f"{alerts.path}/ledger").create_if_missing(
        events_df.schema, layout
    )
    keys = ["merchant_id", "window_start"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        appended_df = append_to_ledger(ledger, batch, batch_id, like=batch)
        history_df = ledger.read(
            layout.periods(
                appended_df.select(
                    _explode_time_shifts("slot", [-_WINDOW, _WINDOW]).alias("slot")
                )
            )
        )
        failing_df = _count_by_window(history_df.where("failed")).where(
            F.col("failed_txns") >= min_failures
        )
        affected_df = appended_df.select(
            "merchant_id", _window_start("slot", _WINDOW).alias("window_start")
        )
        candidates_df = materialize(
            semi_join(affected_df, failing_df, *keys).distinct(), "suspect-windows"
        )
        slots = _explode_time_shifts(
            "window_start", [index * _SLOT for index in range(_SLOTS_PER_WINDOW)]
        )
        counts_df = _count_by_window(
            semi_join(
                history_df,
                candidates_df.withColumn("slot", slots),
                "merchant_id",
                "slot",
            )
        )
        changes_df = materialize(
            counts_df.join(candidates_df, keys, "left_semi"), "recounted-windows"
        )
        alerts.upsert(changes_df, keys, keep=2 * F.col("failed_txns") >= F.col("txns"))

    alerts.create_if_missing(
        _count_by_window(events_df).schema, Layout("year", "window_start")
    )
    return start(events_df, alerts, process_batch, every)


def _count_by_window(events_df: DataFrame) -> DataFrame:
    """Count transactions and failures per merchant and window, pre-aggregating by slot before the 4x window expansion."""
    return (
        deduplicate_transactions(events_df, "merchant_id", "slot", "failed")
        .groupBy("merchant_id", "slot")
        .agg(F.count("*").alias("txns"), F.count_if("failed").alias("failed_txns"))
        .groupBy("merchant_id", _window_start("slot", _WINDOW).alias("window_start"))
        .agg(*sums("txns", "failed_txns"))
    )


def _window_start(time_column: str, duration: timedelta) -> Column:
    return F.window(
        time_column, f"{duration.seconds} seconds", f"{_SLOT.seconds} seconds"
    )["start"]


def _explode_time_shifts(time_column: str, shifts: list[timedelta]) -> Column:
    return F.explode(F.array(*[F.col(time_column) + F.lit(shift) for shift in shifts]))


def watch_card_limits(
    transactions: DataFrame,
    cards: DataFrame,
    alerts: StoredTable,
    every: str | None = None,
    grain: str = "month",
) -> StreamingQuery:
    """Alert when a card's monthly spending, net of refunds, exceeds its credit limit.

    A batch has nearly as many (card, month) pairs as rows, so the history is filtered by card only.
    Only months that already have an alert or need a new one are upserted into the alert table.
    """
    keys = ["card_id", "month"]
    is_over_limit = F.col("net_amount") > F.col("credit_limit")
    limits_df = cards.select(F.col("id").alias("card_id"), "credit_limit").where(
        F.col("credit_limit") > 0
    )
    events_df = filter_not_null(transactions, "card_id", "date").select(
        "id", "card_id", month_of("date").alias("month"), "amount"
    )
    ledger = StoredTable(alerts.spark, f"{alerts.path}/ledger").create_if_missing(
        events_df.schema, Layout(grain, "month")
    )

    def aggregate_spending(df: DataFrame) -> DataFrame:
        aggregations = [
            F.count("*").alias("txns"),
            sum_money("amount").alias("net_amount"),
        ]
        return (
            deduplicate_transactions(df, *keys, "amount")
            .groupBy(*keys)
            .agg(*aggregations)
            .join(limits_df, "card_id")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        appended_df = append_to_ledger(ledger, batch, batch_id, like=batch)
        active_cards = KeySet(
            materialize(appended_df.select("card_id").distinct(), "active-cards")
        )
        totals_df = aggregate_spending(
            active_cards.pick(ledger.read(ledger.last_written_periods()), "card_id")
        )
        active_alerts_df = alerts.read(alerts.layout.periods(appended_df)).select(
            *keys, F.lit(True).alias("is_raised")
        )
        changes_df = totals_df.join(
            active_alerts_df.hint("shuffle_hash"), keys, "left"
        ).where(is_over_limit | F.col("is_raised"))
        alerts.upsert(
            materialize(changes_df.drop("is_raised"), "recounted-months"),
            keys,
            keep=is_over_limit,
        )

    alerts.create_if_missing(
        aggregate_spending(events_df).schema, Layout("year", "month")
    )
    return start(events_df, alerts, process_batch, every)

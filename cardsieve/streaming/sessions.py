"""Incrementally sessionize transactions by card, allowing for out-of-order events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.times import EPOCH, epoch_micros, timestamp_literal
from cardsieve.operators.intervals import merge_intervals
from cardsieve.operators.relational import filter_not_null
from cardsieve.scratch import materialize
from cardsieve.sources.layout import Layout, Period
from cardsieve.sources.stored_table import StoredTable
from cardsieve.streaming.facts import record_unseen
from cardsieve.streaming.runner import is_pending, start


def track_sessions(
    transactions: DataFrame,
    sessions: StoredTable,
    every: str | None = None,
    max_gap: timedelta = timedelta(minutes=30),
    grain: str = "month",
) -> StreamingQuery:
    """Maintain one row per session in `sessions`: minimum id, card_id, started_at, ended_at, txns and net_amount.

    Spark's session windows must either drop late rows or emit every session in every batch. Instead,
    each new transaction is merged into the stored sessions, where it may extend one or bridge two.
    Only the sessions of cards that appear in the batch are recomputed.
    """
    card_txns = filter_not_null(transactions, "card_id", "date").select(
        "id", "card_id", "date", "amount"
    )
    ledger = StoredTable(sessions.spark, f"{sessions.path}/ledger").create_if_missing(
        card_txns.schema, Layout(grain)
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_pending(sessions, batch_id):
            events = _to_single_event_sessions(
                record_unseen(ledger, batch_df, batch_id)
            )
            affected_periods = _find_affected_periods(sessions, events, max_gap)
            stored = sessions.read(affected_periods).select(events.columns)
            active_cards = materialize(
                events.select("card_id").distinct(), "active-cards"
            )
            affected, unchanged = (
                stored.join(active_cards, "card_id", how)
                for how in ("left_semi", "left_anti")
            )
            merged = merge_intervals(
                affected.unionByName(events),
                "card_id",
                max_gap,
                like=stored.unionByName(events),
            )
            # Materialize first: clustering samples its input, which would otherwise run the merge twice.
            updated_sessions = unchanged.unionByName(
                materialize(merged, "merged-sessions")
            )
            sessions.replace_periods(
                updated_sessions, affected_periods, batch_id=batch_id
            )

    sessions.create_if_missing(
        _to_single_event_sessions(card_txns).schema,
        Layout(grain, "ended_at", ("card_id",)),
    )
    return start(card_txns, sessions, merge_batch, every)


def _to_single_event_sessions(card_txns: DataFrame) -> DataFrame:
    return card_txns.select(
        "id",
        "card_id",
        F.col("date").alias("started_at"),
        F.col("date").alias("ended_at"),
        F.lit(1).cast("long").alias("txns"),
        F.zeroifnull("amount").cast("decimal(18,2)").alias("net_amount"),
    )


def _find_affected_periods(
    sessions: StoredTable, events: DataFrame, max_gap: timedelta
) -> set[Period]:
    """Return the events' partitions, plus stored partitions whose time range is within `max_gap` of the events'."""
    layout = sessions.layout

    def collect_time_ranges(
        intervals: DataFrame, margin: timedelta
    ) -> dict[Period, tuple[int, int]]:
        lower = F.min("started_at") - F.lit(margin)
        upper = F.max("ended_at") + F.lit(margin)
        by_period = intervals.groupBy(layout.period_of("ended_at").alias("period"))
        ranges_df = by_period.agg(
            F.col("period").cast("string"), epoch_micros(lower), epoch_micros(upper)
        )
        return {
            period: (start_us, end_us)
            for _, period, start_us, end_us in ranges_df.collect()
        }

    event_ranges = collect_time_ranges(events, max_gap)
    if not event_ranges:
        return set()
    # Sessions are partitioned by end time, so partitions before the earliest lower bound can be pruned.
    earliest = timestamp_literal(EPOCH) + F.lit(
        timedelta(microseconds=min(lower for lower, _ in event_ranges.values()))
    )
    candidate_sessions = sessions.read().where(
        F.col(layout.partition_column) >= layout.period_of(earliest)
    )
    return set(event_ranges) | {
        period
        for period, (start_us, end_us) in collect_time_ranges(
            candidate_sessions, timedelta(0)
        ).items()
        if any(
            start_us <= upper and lower <= end_us
            for lower, upper in event_ranges.values()
        )
    }

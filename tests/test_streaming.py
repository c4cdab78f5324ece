"""Test streaming jobs against brute-force results, with out-of-order rows and a mid-batch failure."""

import tempfile
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.analytics.standing import monthly_fraud_trend
from cardsieve.models.supervised import train
from cardsieve.operators.relational import filter_by_id_ranges
from cardsieve.plans.optimized import optimize
from cardsieve.sources.stored_table import StoredTable
from cardsieve.sources.tables import Tables
from cardsieve.streaming.alerts import watch_card_limits, watch_error_bursts
from cardsieve.streaming.confirmed import track_confirmed_fraud
from cardsieve.streaming.facts import load_continuously
from cardsieve.streaming.rates import watch_monthly_rate
from cardsieve.streaming.runner import read_deliveries
from cardsieve.streaming.scoring import AdaptiveScorer
from cardsieve.streaming.sessions import track_sessions
from tests.awkward_tables import write_parquet
from tests.compare import sort_rows, get_physical_plan, rows_of
from tests.frames import commit_fails, make_table_df, make_transactions_df


@dataclass
class StreamHarness:
    """Test harness holding a streaming job's input directory and output table."""

    inbox: Path
    result: StoredTable

    def deliver(
        self, job: Callable[..., StreamingQuery], **tables: list[dict]
    ) -> list[tuple]:
        """Write an input batch, run `job(*streams, result)` to completion, and return the output rows."""
        for name, rows in tables.items():
            (self.inbox / name).mkdir(parents=True, exist_ok=True)
            write_parquet(Path(tempfile.mkdtemp(dir=self.inbox / name)), name, rows)
        streams = [
            read_deliveries(self.result.spark, str(self.inbox), name) for name in tables
        ]
        job(*streams, self.result).awaitTermination()
        return rows_of(self.result.read().drop("txn_month", "txn_year"))

    def replay(
        self, job: Callable[..., StreamingQuery], **tables: list[dict]
    ) -> list[tuple]:
        """Run three batches. The second fails to commit after all its other writes and is replayed on restart."""
        first, second, third = (
            {name: rows[offset::3] for name, rows in tables.items()}
            for offset in range(3)
        )
        self.deliver(job, **first)
        with commit_fails(self.result), pytest.raises(
            StreamingQueryException, match="Stopped before the commit"
        ):
            self.deliver(job, **second)
        return self.deliver(job, **third)


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(
        tmp_path / "inbox", StoredTable(spark, str(tmp_path / "result"))
    )


@pytest.fixture(scope="module")
def tables(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


@pytest.fixture(scope="module")
def payments(tables) -> set[Row]:
    return set(tables.transactions.collect())


def get_latest_verdicts(updates: list[dict]) -> dict[int, bool | None]:
    sorted_updates = sorted(
        updates, key=lambda row: (row["decided_at"], row["update_id"])
    )
    return {row["transaction_id"]: row["is_fraud"] for row in sorted_updates}


def total(rows: list[Row]):
    return sum(row.amount or 0 for row in rows)


def test_every_transaction_is_loaded_exactly_once(feed, awkward, payments):
    assert feed.replay(
        load_continuously, card_transactions=awkward["card_transactions"]
    ) == sort_rows(payments)


def test_stream_deduplicates_against_bulk_load_and_compacts_small_files(
    spark, feed, monkeypatch
):
    monkeypatch.setattr("cardsieve.streaming.runner.MAX_APPENDS", 1)
    optimize(make_transactions_df(spark, {"id": 1}), feed.result)
    for ids in ([1, 2], [], [3], [4]):
        loaded = feed.deliver(
            load_continuously, card_transactions=[{"id": id_} for id_ in ids]
        )
    assert ([row[0] for row in loaded], feed.result.files().count()) == (
        [1, 2, 3, 4],
        3,
    )


def test_running_query_ingests_new_files_on_arrival(spark, feed):
    (feed.inbox / "card_transactions").mkdir(parents=True)
    query = load_continuously(
        read_deliveries(spark, str(feed.inbox), "card_transactions"),
        feed.result,
        "1 second",
    )
    try:
        for id_ in (1, 2):
            write_parquet(feed.inbox / "draft", "card_transactions", [{"id": id_}])
            (feed.inbox / "draft").rename(feed.inbox / "card_transactions" / str(id_))
            # The first call may return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(feed.result.read().select("id")) == [(1,), (2,)]


def test_monthly_rates_match_batch_report(spark, feed, awkward, awkward_dir):
    monthly_rates = feed.replay(
        watch_monthly_rate,
        **{name: awkward[name] for name in ("card_transactions", "fraud_labels")},
    )
    expected = rows_of(monthly_fraud_trend(spark, awkward_dir).drop("cumulative_fraud"))
    assert monthly_rates == [(*row, 0.1 <= row[-1] <= 0.2) for row in expected]


def test_sessions_are_independent_of_arrival_order(feed, awkward, payments):
    sessions = []
    valid_txns = [row for row in payments if None not in (row.card_id, row.date)]
    for row in sorted(valid_txns, key=lambda row: (row.card_id, row.date)):
        previous = sessions[-1][-1] if sessions else None
        if (
            previous is None
            or previous.card_id != row.card_id
            or row.date - previous.date > timedelta(minutes=30)
        ):
            sessions.append([])
        sessions[-1].append(row)
    actual = feed.replay(track_sessions, card_transactions=awkward["card_transactions"])
    expected = [
        (rows[0].card_id, rows[0].date, rows[-1].date, len(rows), total(rows))
        for rows in sessions
    ]
    assert sort_rows(row[1:] for row in actual) == sort_rows(expected)


def test_late_row_merges_sessions_across_partitions(feed):
    timestamps = [
        datetime(2018, 12, 31, 23, 20),
        datetime(2019, 1, 1, 0, 20),
        datetime(2018, 12, 31, 23, 50),
    ]
    rows = [
        {"id": id_, "card_id": 1, "date": timestamp}
        for id_, timestamp in enumerate(timestamps)
    ]
    assert len(feed.deliver(track_sessions, card_transactions=rows[:2])) == 2
    assert feed.deliver(track_sessions, card_transactions=rows[2:]) == [
        (0, 1, timestamps[0], timestamps[1], 3, 0)
    ]


def test_sampling_for_clustering_does_not_recompute_session_merge(feed):
    rows = [
        {"id": id_, "card_id": 1, "date": datetime(2019, 1, 1, 0, id_)}
        for id_ in (1, 2)
    ]
    with patch.object(feed.result, "_write", wraps=feed.result._write) as write_spy:
        assert feed.deliver(track_sessions, card_transactions=rows) == [
            (1, 1, rows[0]["date"], rows[1]["date"], 2, 0)
        ]
    assert "Window" not in get_physical_plan(write_spy.call_args.args[0])


def test_error_bursts_match_one_hour_sliding_windows(feed, awkward, payments):
    windows = defaultdict(list)
    for row in payments:
        if None not in (row.merchant_id, row.date):
            bucket_start = row.date.replace(
                minute=row.date.minute // 15 * 15, second=0, microsecond=0
            )
            for minutes in range(0, 60, 15):
                windows[
                    row.merchant_id, bucket_start - timedelta(minutes=minutes)
                ].append(bool(row.errors))
    counts = [
        (*window, len(error_flags), sum(error_flags))
        for window, error_flags in windows.items()
    ]
    expected = sort_rows(row for row in counts if row[3] >= max(5, row[2] / 2))
    assert (
        expected
        and feed.replay(
            watch_error_bursts, card_transactions=awkward["card_transactions"]
        )
        == expected
    )


def test_limit_alerts_match_months_exceeding_credit_limit(
    feed, awkward, tables, payments
):
    limits = {
        card.id: card.credit_limit
        for card in tables.cards.where("credit_limit > 0").collect()
    }
    txns_by_card_month = defaultdict(list)
    for row in payments:
        if row.card_id in limits and row.date:
            txns_by_card_month[row.card_id, row.date.date().replace(day=1)].append(row)
    spending = [
        (card, month, len(rows), total(rows), limits[card])
        for (card, month), rows in txns_by_card_month.items()
    ]
    alerts = feed.replay(
        lambda stream, table: watch_card_limits(stream, tables.cards, table),
        card_transactions=awkward["card_transactions"],
    )
    assert alerts and alerts == sort_rows(row for row in spending if row[3] > row[4])


def test_late_refund_clears_limit_alert(spark, feed):
    cards = make_table_df(spark, "cards", [{"id": 1, "credit_limit": "$100"}])
    for id_, amount, alert_count in [(1, "$100.01", 1), (2, "$-0.01", 0)]:
        row = {"id": id_, "card_id": 1, "date": datetime(2019, 1, 5), "amount": amount}
        alerts = feed.deliver(
            lambda stream, table: watch_card_limits(stream, cards, table),
            card_transactions=[row],
        )
        assert len(alerts) == alert_count


def test_months_within_limit_are_excluded_from_alert_upsert(spark, feed):
    cards = make_table_df(spark, "cards", [{"id": 1, "credit_limit": "$10"}])
    rows = [
        {"id": id_, "card_id": 1, "date": datetime(2019, id_, 5), "amount": f"${id_}"}
        for id_ in range(1, 12)
    ]
    upsert_counts = []
    original_upsert = feed.result.upsert

    def count_and_upsert(changes, *args, **kwargs) -> None:
        upsert_counts.append(changes.count())
        original_upsert(changes, *args, **kwargs)

    with patch.object(feed.result, "upsert", count_and_upsert):
        alerts = feed.deliver(
            lambda stream, table: watch_card_limits(stream, cards, table),
            card_transactions=rows,
        )
    assert (upsert_counts, [row[1].month for row in alerts]) == ([1], [11])


def test_confirmed_fraud_reflects_label_reversals_and_retractions(
    feed, awkward, tables, payments
):
    updates = awkward["label_updates"]
    latest_labels = get_latest_verdicts(updates)
    flagged_ids = {row["transaction_id"] for row in updates if row["is_fraud"]}
    txns_by_merchant = defaultdict(lambda: ([], []))
    for row in payments:
        if row.id in flagged_ids and row.merchant_id is not None:
            txns_by_merchant[row.merchant_id][0 if latest_labels[row.id] else 1].append(
                row
            )
    summary = feed.replay(
        lambda stream, table: track_confirmed_fraud(stream, tables.transactions, table),
        label_updates=updates,
    )
    expected = [
        (key, len(confirmed), total(confirmed), len(overturned))
        for key, (confirmed, overturned) in txns_by_merchant.items()
    ]
    assert summary == sort_rows(expected)


def test_scorer_scores_each_transaction_once_and_learns_only_current_labels(
    feed, awkward, tables, payments
):
    scorer = AdaptiveScorer(feed.result, tables.labels)
    scores = feed.replay(
        lambda transactions, updates, _: scorer.start(transactions, updates),
        **{name: awkward[name] for name in ("card_transactions", "label_updates")},
    )
    assert [id_ for id_, *_ in scores] == sorted(row.id for row in payments)
    scores_by_version = [
        {score for _, score, version, _ in scores if version == i} for i in range(3)
    ]
    assert len(scores_by_version[0]) == 1 and all(
        len(values) > 1 and 0 < min(values) < 1 for values in scores_by_version[1:]
    )
    assert {row[2:] for row in scores} == {(0, False), (1, True), (2, True)}

    initial_labels = sorted(
        (row["transaction_id"], bool(row["is_fraud"]))
        for row in awkward["fraud_labels"]
    )
    current_labels = dict(initial_labels) | get_latest_verdicts(
        awkward["label_updates"]
    )
    expected_labels = [
        current_labels[row.id]
        for row in payments
        if current_labels.get(row.id) is not None
    ]
    training_counts = (
        scorer.tallies.read().agg(F.sum("labelled_txns"), F.sum("fraud_txns")).first()
    )
    assert training_counts == (len(expected_labels), sum(expected_labels))


def test_scorer_warm_starts_from_pretrained_model(feed, awkward, tables):
    scorer = AdaptiveScorer(
        feed.result, tables.labels.limit(0), train(tables, "2020-01-01")
    )

    def start_job(transactions, updates, _) -> StreamingQuery:
        return scorer.start(transactions, updates)

    for offset in (0, 1):
        scores = feed.deliver(
            start_job,
            card_transactions=awkward["card_transactions"][offset::2],
            label_updates=[],
        )
    assert {row[2:] for row in scores} == {(0, True), (1, True)}
    assert len({score for _, score, version, _ in scores if version == 0}) > 1


def test_label_batch_updates_state_only_for_its_ids_regardless_of_history_size(feed):
    queries = []

    def start_job(*args) -> StreamingQuery:
        queries.append(watch_monthly_rate(*args))
        return queries[-1]

    feed.deliver(
        start_job,
        card_transactions=[{"id": id_} for id_ in range(20_000)],
        fraud_labels=[],
    )
    labels = [
        {"transaction_id": id_, "is_fraud": id_ == 0} for id_ in range(0, 20_000, 200)
    ]
    assert feed.deliver(start_job, card_transactions=[], fraud_labels=labels) == [
        (None, 100, 1, 1.0, False)
    ]
    progress = queries[-1].lastProgress
    assert (progress.numInputRows, progress.stateOperators[0].numRowsUpdated) == (
        200,
        100,
    )


def test_id_range_filter_stays_selective_with_outlier_id(spark):
    lookup_ids = spark.range(999_000, 10**6, 10).union(spark.range(5, 6))
    assert filter_by_id_ranges(spark.range(10**6), lookup_ids).count() == 992
    assert filter_by_id_ranges(spark.range(10), lookup_ids.limit(0)).count() == 0

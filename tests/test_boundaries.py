"""Tests for each rule's time-window boundaries and tie handling, using hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from cardsieve.detection import card_rules, history, incidents
from cardsieve.models.unsupervised import payment_habits
from cardsieve.quality.timeliness import detect_volume_gaps
from tests.compare import rows_of
from tests.frames import make_labels_df, make_transactions_df

NOON = datetime(2019, 6, 1, 12)
TICK = timedelta(microseconds=1)


def make_transaction(
    id_: int, card: int, after: timedelta = timedelta(0), **overrides: object
) -> dict:
    return {
        "id": id_,
        "card_id": card,
        "merchant_id": 1,
        "amount": "$5",
        "date": NOON + after,
    } | overrides


def make_boundary_transactions(
    limit: timedelta, first_overrides: dict, second_overrides: dict
) -> list[dict]:
    """Build a transaction pair for each of three cards: simultaneous, exactly `limit` apart, and just over `limit`."""
    gaps = {1: timedelta(0), 2: limit, 3: limit + TICK}
    return [make_transaction(10 * card, card, **first_overrides) for card in gaps] + [
        make_transaction(10 * c + 1, c, gaps[c], **second_overrides) for c in gaps
    ]


def test_repeated_charge_window_is_ten_minutes_inclusive(spark):
    result_df = card_rules.repeated_charges(
        make_transactions_df(
            spark, *make_boundary_transactions(timedelta(minutes=10), {}, {})
        )
    )
    assert rows_of(result_df.select("id", "previous_id")) == [(11, 10), (21, 20)]


def test_merchant_state_change_window_is_one_hour_inclusive(spark):
    rows = make_boundary_transactions(
        timedelta(minutes=60), {"merchant_state": "AA"}, {"merchant_state": "BB"}
    )
    result_df = card_rules.place_changes(make_transactions_df(spark, *rows))
    assert rows_of(result_df.select("id", "previous_id")) == [(11, 10), (21, 20)]


def test_refund_lookback_is_ninety_days_inclusive_and_breaks_ties_by_highest_id(spark):
    rows = [
        *make_boundary_transactions(timedelta(days=90), {}, {"amount": "$-5"}),
        make_transaction(12, 1),
        make_transaction(13, 1, TICK),
    ]
    result_df = card_rules.match_refunds(make_transactions_df(spark, *rows))
    assert rows_of(result_df.select("refund_id", "purchase_id")) == [
        (11, 12),
        (21, 20),
        (31, None),
    ]


def test_failed_attempt_lookback_is_thirty_minutes_inclusive(spark):
    failure = {"errors": "Bad PIN"}
    rows = make_boundary_transactions(timedelta(minutes=30), failure, {}) + [
        make_transaction(card, card, **failure) for card in (1, 2, 3)
    ]
    result_df = card_rules.find_successes_after_failures(
        make_transactions_df(spark, *rows), make_labels_df(spark)
    )
    assert rows_of(result_df.select("id", "failed_attempts")) == [(11, 2), (21, 2)]


def test_card_is_dormant_only_after_more_than_180_days(spark):
    result_df = card_rules.find_reactivations(
        make_transactions_df(
            spark, *make_boundary_transactions(timedelta(days=180), {}, {})
        ),
        make_labels_df(spark),
    )
    assert rows_of(result_df.select("id")) == [(31,)]


def test_episode_allows_gaps_up_to_seven_days_and_includes_both_endpoints(spark):
    week = timedelta(days=7)
    fraud_rows = make_boundary_transactions(week, {}, {})
    other_rows = [
        make_transaction(100 + i, 2, offset)
        for i, offset in enumerate([-TICK, timedelta(0), week, week + TICK])
    ]
    labels = make_labels_df(spark, *[(row["id"], True) for row in fraud_rows])
    result_df = incidents.episodes(
        make_transactions_df(spark, *fraud_rows, *other_rows), labels
    )
    assert rows_of(result_df.select("card_id", "fraud_txns", "other_txns")) == [
        (1, 2, 0),
        (2, 2, 2),
        (3, 1, 0),
        (3, 1, 0),
    ]


def test_common_point_of_purchase_lookback_includes_day_thirty_and_excludes_fraud_time(
    spark,
):
    rows = make_boundary_transactions(timedelta(days=30), {}, {"merchant_id": 2})
    labels = make_labels_df(spark, (11, True), (21, True), (31, True))
    result_df = incidents.find_common_points_of_purchase(
        make_transactions_df(spark, *rows), labels, min_victims=1
    )
    assert rows_of(result_df.drop("victim_pct")) == [(1, 1, 3)]


def test_velocity_windows_exclude_start_and_include_ties(spark):
    hour, day = timedelta(hours=1), timedelta(days=1)
    offsets = [timedelta(0), TICK, hour, hour, day]
    result_df = history.compute_card_velocity(
        make_transactions_df(
            spark,
            *[
                make_transaction(n, 1, offset, merchant_id=n)
                for n, offset in enumerate(offsets)
            ]
        )
    )
    assert rows_of(result_df.drop("card_id", "date")) == [
        (0, 1, 1, 5.0, 1, None),
        (1, 2, 2, 10.0, 2, 0),
        (2, 3, 4, 20.0, 4, 3599),
        (3, 3, 4, 20.0, 4, 0),
        (4, 1, 4, 20.0, 4, 23 * 3600),
    ]


def test_merchant_history_covers_exactly_the_previous_ninety_days(spark):
    rows = [
        make_transaction(id_, 1, timedelta(days=days))
        for id_, days in enumerate([0, 0, 1, 90, 91])
    ]
    labels = make_labels_df(spark, (0, True), (0, False), (2, None))
    result_df = history.prior_merchant_rates(
        make_transactions_df(spark, *rows, rows[0]), labels
    ).drop("merchant_id")
    assert rows_of(result_df) == [
        (0, 0, 0, None),
        (1, 0, 0, None),
        (2, 1, 1, 100.0),
        (3, 2, 1, 50.0),
        (4, 1, 0, 0.0),
    ]


def test_payment_habits_count_purchases_online_payments_and_hours_before_six(spark):
    six_am = datetime(2019, 6, 1, 6)
    rows = [
        {"id": 1, "amount": "$10", "use_chip": "online", "date": six_am - TICK},
        {"id": 2, "amount": "$30", "use_chip": "chip", "date": six_am},
        {"id": 3, "amount": "$0", "date": six_am.replace(hour=0)},
        {"id": 4, "amount": "$-9"},
    ]
    result_df = payment_habits(
        make_transactions_df(
            spark, *[row | {"client_id": 7} for row in rows + rows[:1]]
        )
    )
    assert rows_of(result_df) == [
        pytest.approx((7, math.log(4), math.log(21), 0.25, 0.5))
    ]


def test_flags_entire_long_outage_and_early_low_volume_day(spark):
    daily_volumes = {
        day: 10 if day == 8 else 50 for day in range(100) if not 30 <= day < 90
    }
    offsets = [
        timedelta(days=day)
        for day, volume in daily_volumes.items()
        for _ in range(volume)
    ]
    actual = rows_of(
        detect_volume_gaps(
            make_transactions_df(
                spark,
                *[make_transaction(n, 1, offset) for n, offset in enumerate(offsets)]
            )
        )
    )
    assert [row[0] for row in actual] == [
        date(2019, 6, 1) + timedelta(days=day) for day in range(100)
    ]
    assert [day for day, row in enumerate(actual) if row[-1]] == [8, *range(30, 90)]
    assert [actual[day][2] for day in (6, 8, 15, 85, 89)] == [None, 50, 30, 40, 50]

"""Test standard reports on handcrafted rows and compare approximate reports with exact results."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime
from itertools import product

import pytest

from cardsieve.analytics import standing
from cardsieve.analytics.amounts import amount_stats
from cardsieve.analytics.customers import approx_active_cards
from cardsieve.analytics.merchants import approx_merchant_amount_limits
from cardsieve.analytics.trends import decompose_rate_change
from cardsieve.session import scoped_settings
from cardsieve.sources.tables import Tables
from tests.compare import get_physical_plan, rows_of
from tests.frames import make_labels_df, make_table_df, make_transactions_df


def make_counted_pairs_df(spark, *rows: tuple[dict, bool | None]):
    """Build one transaction-label pair for each (transaction columns, label) tuple."""
    transactions = make_transactions_df(
        spark, *[{"id": id_} | columns for id_, (columns, _) in enumerate(rows)]
    )
    return standing.build_report_pairs(
        transactions, make_labels_df(spark, *enumerate(label for _, label in rows))
    )


def test_null_label_counts_as_pair_but_not_as_fraud(spark):
    assert rows_of(
        standing.overall_rate(
            make_counted_pairs_df(spark, ({}, True), ({}, None), ({}, False))
        )
    ) == [(3, 1, 33.3333)]


def test_join_multiplies_duplicates_and_drops_unmatched_rows(spark):
    transactions = make_transactions_df(spark, {"id": 1}, {"id": 1}, {"id": 2})
    labels = make_labels_df(spark, (1, True), (1, False), (1, False), (3, True))
    assert rows_of(
        standing.overall_rate(standing.build_report_pairs(transactions, labels))
    ) == [(6, 2, 33.3333)]


def test_many_to_many_duplicates_are_counted_without_join_explosion(spark):
    transactions = spark.range(10**6).selectExpr(
        "7L AS id", "NULL::timestamp_ntz AS date"
    )
    labels = spark.range(10**6).selectExpr(
        "7L AS transaction_id", "id < 1500 AS is_fraud"
    )
    assert rows_of(
        standing.overall_rate(standing.build_report_pairs(transactions, labels))
    ) == [(10**12, 15 * 10**8, 0.15)]


def test_codes_are_grouped_by_description_with_unknown_codes_as_null(spark):
    descriptions = {1: "Fuel", 2: "Fuel", 3: None}
    codes = make_table_df(
        spark,
        "mcc_codes",
        [{"mcc_code": code, "description": descriptions[code]} for code in (1, 2, 3)],
    )
    pairs = make_counted_pairs_df(
        spark, *[({"mcc": code}, code == 1) for code in (1, 2, 3, 4, None)]
    )
    assert standing.rate_by_category(pairs, codes, min_txns=1).collect() == [
        ("Fuel", 2, 1, 50.0),
        (None, 3, 0, 0.0),
    ]


def test_volume_threshold_is_inclusive(spark):
    txn_counts = {"A": 999, "B": 1000, "C": 1001, None: 1001}
    pairs = make_counted_pairs_df(
        spark,
        *[
            ({"merchant_state": state}, False)
            for state, count in txn_counts.items()
            for _ in range(count)
        ],
    )
    assert [row.merchant_state for row in standing.rate_by_state(pairs).collect()] == [
        "B",
        "C",
    ]


def test_ties_at_row_limit_are_broken_by_name(spark):
    states = [f"S{i:02d}" for i in range(22)]
    pairs = make_counted_pairs_df(
        spark,
        *[({"merchant_state": state}, state == "S21") for state in reversed(states)],
    )
    assert [
        row.merchant_state
        for row in standing.rate_by_state(pairs, min_txns=1).collect()
    ] == ["S21", *states[:19]]


def test_hours_and_months_match_stored_timestamps_and_sort_nulls_first(spark):
    timestamps = [datetime(2024, 2, 1, 2), None, datetime(2024, 1, 31, 23, 59)]
    pairs = make_counted_pairs_df(
        spark, *[({"date": timestamp}, True) for timestamp in timestamps]
    )
    assert [row.hour_of_day for row in standing.rate_by_hour(pairs).collect()] == [
        None,
        2,
        23,
    ]
    trend = standing.monthly_trend(pairs).select("month", "cumulative_fraud").collect()
    assert trend == [(None, 1), (date(2024, 1, 1), 2), (date(2024, 2, 1), 3)]


def test_amount_stats_skip_unparseable_amounts_but_count_their_pairs(spark):
    amounts = [("$-0.01", True), ("$-0.02", True), ("n/a", True), ("n/a", None)]
    pairs = make_counted_pairs_df(
        spark, *[({"amount": raw_amount}, label) for raw_amount, label in amounts]
    )
    assert rows_of(amount_stats(pairs)) == [
        (None, 1, None, None, None),
        (True, 3, -0.02, -0.02, -0.01),
    ]


def test_report_prunes_columns_and_shuffles_transactions_once(spark, sample_dir):
    plan = get_physical_plan(standing.fraud_rate_by_state(spark, sample_dir))
    assert "ReadSchema: struct<id:bigint,merchant_state:string>" in plan
    assert "PushedFilters: [IsNotNull(merchant_state), IsNotNull(id)]" in plan
    shuffled_by_id = re.findall(
        r"Input .*: (.*)\nArguments: hashpartitioning\(id#", plan
    )
    assert ["merchant_state" in columns for columns in shuffled_by_id] == [True, False]
    assert "Broadcast" not in plan and "Sort" not in plan


def test_skewed_join_key_is_split_across_tasks(spark):
    transactions = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id", "xxhash64(id) AS mcc"
    )
    labels = spark.range(300_000).selectExpr(
        "id AS transaction_id", "false AS is_fraud"
    )
    size_settings = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    with scoped_settings(
        spark, {f"spark.sql.adaptive.{name}": "100k" for name in size_settings}
    ):
        pairs = standing.build_report_pairs(
            transactions.selectExpr("*", "NULL::timestamp_ntz AS date"), labels
        )
        total = pairs.selectExpr("sum(total_txns)", "max(mcc)")
        assert total.collect()[0][0] == 300_000 and "skew=true" in get_physical_plan(
            total
        )


def test_mix_and_rate_effects_sum_to_overall_rate_change(spark):
    groups = [(2018, 1, 8, 0), (2018, 2, 2, 1), (2019, 2, 4, 3), (2019, None, 1, 0)]
    rows = [
        (year, code, i < fraud_count)
        for year, code, txn_count, fraud_count in groups
        for i in range(txn_count)
    ]
    transactions = make_transactions_df(
        spark,
        *[
            {"id": id_, "date": datetime(year, 6, 1), "mcc": code}
            for id_, (year, code, _) in enumerate(rows)
        ],
    )
    effects = decompose_rate_change(
        transactions, make_labels_df(spark, *enumerate(row[2] for row in rows))
    ).collect()
    assert sum(
        row.mix_effect_pct + row.rate_effect_pct for row in effects
    ) == pytest.approx(60 - 10)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_active_cards_are_estimated_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cards_by_group = defaultdict(set)
    for card_id, code, timestamp in rows_of(
        Tables(spark, data_dir).transactions.select("card_id", "mcc", "date").dropna()
    ):
        for group in product([code, None], [timestamp.year, None]):
            cards_by_group[group].add(card_id)
    estimates = {
        (code, year): count
        for code, year, count in rows_of(approx_active_cards(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {group: len(ids) for group, ids in cards_by_group.items()}, rel=0.05, abs=2
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_merchant_limits_are_observed_amounts_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    purchases = (
        Tables(spark, data_dir)
        .transactions.select("merchant_id", "amount")
        .dropna()
        .where("amount > 0")
    )
    amounts = defaultdict(list)
    for merchant, amount in rows_of(purchases):
        amounts[merchant].append(float(amount))
    limits = rows_of(approx_merchant_amount_limits(spark, data_dir))
    assert [row[:2] for row in limits] == [
        (merchant, len(values))
        for merchant, values in amounts.items()
        if len(values) >= 20
    ]
    for merchant, count, *quantiles in limits:
        for probability, amount in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(amounts[merchant], amount) + 1,
                bisect_right(amounts[merchant], amount) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )

"""Validate chi-square tests against published critical values and a pure Python reference."""

from collections import Counter

import pytest

from cardsieve.analytics.significance import chi_square_p_value, fraud_rate_significance
from tests.compare import rows_of


@pytest.mark.parametrize(
    ("degrees", "critical"), [(1, 3.8415), (2, 5.9915), (23, 35.1725), (1000, 1074.679)]
)
def test_p_value_is_five_percent_at_critical_value(degrees, critical):
    assert chi_square_p_value(critical, degrees) == pytest.approx(0.05, abs=1e-5)
    assert chi_square_p_value(0, degrees) == 1


def test_statistics_match_reference_contingency_tables(spark, awkward, awkward_dir):
    labelled_ids = {row["transaction_id"] for row in awkward["fraud_labels"]}
    fraud_ids = {
        row["transaction_id"] for row in awkward["fraud_labels"] if row["is_fraud"]
    }
    rows = list(
        {
            row["id"]: row
            for row in awkward["card_transactions"]
            if row["id"] in labelled_ids
        }.values()
    )
    codes = {row["mcc_code"]: row["description"] for row in awkward["mcc_codes"]}
    cards = {
        row["id"]: (row["card_brand"], row["card_type"]) for row in awkward["cards"]
    }
    factors = {
        "category": [codes.get(row["mcc"]) for row in rows],
        "card": [cards.get(row["card_id"], (None, None)) for row in rows],
        "state": [row["merchant_state"] for row in rows],
        "hour": [row["date"] and row["date"].hour for row in rows],
    }
    labels = [row["id"] in fraud_ids for row in rows]
    actual = {
        row.factor: row
        for row in fraud_rate_significance(
            spark, awkward_dir, min_group_txns=30
        ).collect()
    }
    for factor, values in factors.items():
        group_sizes = Counter(values)
        groups = [value if group_sizes[value] >= 30 else "pooled" for value in values]
        observed_counts = Counter(zip(groups, labels, strict=True))
        expected_counts = {
            (group, label): size * count / len(rows)
            for group, size in Counter(groups).items()
            for label, count in Counter(labels).items()
        }
        statistic = sum(
            (observed_counts[cell] - expected) ** 2 / expected
            for cell, expected in expected_counts.items()
        )
        expected_stats = (
            len(rows),
            len(set(groups)),
            statistic,
            (statistic / len(rows)) ** 0.5,
        )
        assert actual[factor][1:5] == pytest.approx(expected_stats)
        assert actual[factor].significant == (
            chi_square_p_value(statistic, len(set(groups)) - 1) < 0.05
        )


@pytest.mark.parametrize(("tables", "groups"), [("awkward_dir", 1), ("empty_dir", 0)])
def test_significance_requires_at_least_two_groups(spark, request, tables, groups):
    result = fraud_rate_significance(
        spark, request.getfixturevalue(tables), min_group_txns=10**9
    )
    assert (
        rows_of(result.drop("factor", "labelled_txns"))
        == [(groups, None, None, False)] * 4
    )

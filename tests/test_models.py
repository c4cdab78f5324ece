"""Evaluate models on held-out rows or labels, and check that they score every row, including edge cases."""

import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cardsieve.models import forecast, supervised, unsupervised
from cardsieve.models.scorecard import Scorecard
from cardsieve.operators.labels import with_fraud_label
from cardsieve.session import create_small_df
from cardsieve.sources.tables import Tables
from tests.awkward_tables import write_tables
from tests.compare import area_under_roc, rows_of
from tests.frames import make_transactions_df


@pytest.fixture(scope="module")
def planted() -> dict[str, list[dict]]:
    """Generate synthetic transactions and labels in which fraud occurs mostly online and at night."""
    rng = random.Random(11)
    transactions, labels = [], []
    for id_ in range(6000):
        is_fraud = rng.random() < 0.05
        signal_prob = 0.7 if is_fraud else 0.08
        ts = datetime(
            rng.randrange(2015, 2020),
            rng.randrange(1, 13),
            1,
            2 if rng.random() < signal_prob else 14,
        )
        method = "online" if rng.random() < signal_prob else "chip"
        transactions.append(
            {
                "id": id_,
                "date": ts,
                "use_chip": method,
                "mcc": rng.randrange(4),
                "amount": "$20",
            }
        )
        if id_ % 3:
            labels.append({"transaction_id": id_, "is_fraud": is_fraud})
    return {"card_transactions": transactions, "fraud_labels": labels}


@pytest.fixture(scope="module")
def planted_dir(planted, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("planted"), planted)


def flipped(tables: dict[str, list[dict]], ids: set[int]) -> dict[str, list[dict]]:
    labels = [
        row | {"is_fraud": row["is_fraud"] != (row["transaction_id"] in ids)}
        for row in tables["fraud_labels"]
    ]
    return tables | {"fraud_labels": labels}


def test_classifier_detects_fraud_in_holdout_period_without_label_leakage(
    spark, planted, planted_dir, tmp_path
):
    scores = (
        supervised.fraud_classifier(spark, planted_dir, str(tmp_path))
        .orderBy("id")
        .toPandas()
    )
    auc = area_under_roc(scores.fraud_score, scores.is_fraud)
    catalog = Tables(spark, str(tmp_path))
    assert auc > 0.85
    assert catalog.raw("fraud_model_quality").first().area_under_roc == pytest.approx(
        auc, abs=0.005
    )
    weights = Scorecard.load(catalog.stored("fraud_model")).weights["payment_method"]
    assert weights["online"] > 0 > weights["chip"]

    flipped_dir = write_tables(tmp_path / "flipped", flipped(planted, set(scores.id)))
    assert (
        supervised.fraud_classifier(spark, flipped_dir)
        .orderBy("id")
        .toPandas()
        .fraud_score.equals(scores.fraud_score)
    )


def test_top_score_reasons_match_injected_fraud_signals(spark, planted_dir):
    reasons = supervised.fraud_score_reasons(spark, planted_dir).toPandas()
    assert set(
        reasons.groupby("id").reason_rank.agg(lambda ranks: tuple(sorted(ranks)))
    ) == {(1, 2, 3)}
    top_reasons = reasons[reasons.reason_rank < 3]
    assert set(zip(top_reasons.trait, top_reasons.level, strict=True)) == {
        ("payment_method", "online"),
        ("hour", "under 3"),
    }


def test_fraud_scores_are_calibrated(spark, planted_dir):
    bands = supervised.fraud_score_calibration(spark, planted_dir).collect()
    assert len(bands) >= 3
    for band in bands:
        assert (
            band.score_from
            <= band.expected_fraud / band.labelled_txns
            < 2 * band.score_from
        )
        assert abs(band.fraud_txns - band.expected_fraud) < 1 + 3 * math.sqrt(
            band.expected_fraud
        )


def test_estimated_probabilities_sum_to_labelled_fraud_count(spark, sample_dir):
    estimates_df = supervised.estimate_unlabelled_fraud(spark, sample_dir)
    scores = with_fraud_label(estimates_df, Tables(spark, sample_dir).labels).toPandas()
    labelled = scores[scores.is_labelled]
    unlabelled = scores[~scores.is_labelled]
    assert labelled.fraud_probability.sum() == pytest.approx(
        labelled.is_fraud.sum(), rel=0.25
    )
    assert area_under_roc(scores.fraud_probability, scores.is_fraud) >= 0.7
    assert (
        0.5
        < unlabelled.fraud_probability.mean() / labelled.fraud_probability.mean()
        < 2
    )


def test_scorecard_fit_converges_when_large_groups_have_no_fraud(spark):
    # Two payment methods at two times of day, with fraud in the two rare combinations and in one common one.
    counts = [
        (5, 1, 20_000_000, 0),
        (6, 1, 200_000, 20_000),
        (9, 1, 200_000, 20_000),
        (10, 1, 10_000_000, 100),
    ]
    counts_df = create_small_df(
        spark, counts, "traits long, mcc long, labelled_txns long, fraud_txns long"
    )
    scored_rows = Scorecard.fit(counts_df).score(counts_df).collect()
    for level_codes in ({5, 6}, {9, 10}, {5, 9}, {6, 10}):
        rows = [row for row in scored_rows if row.traits in level_codes]
        predicted = sum(row.labelled_txns * row.fraud_score for row in rows)
        assert predicted == pytest.approx(sum(row.fraud_txns for row in rows), rel=0.01)


def test_label_does_not_leak_into_its_own_fraud_probability(
    spark, planted, planted_dir, tmp_path
):
    input_dirs = (planted_dir, write_tables(tmp_path, flipped(planted, {1})))
    original_rows, flipped_rows = (
        rows_of(supervised.estimate_unlabelled_fraud(spark, path).where("id = 1"))
        for path in input_dirs
    )
    assert original_rows == flipped_rows


def test_anomaly_scores_detect_fraud_without_labels(
    spark, planted, planted_dir, tmp_path
):
    anomalies_df = unsupervised.transaction_anomaly_scores(
        spark, write_tables(tmp_path, planted | {"fraud_labels": []})
    )
    scores = (
        with_fraud_label(anomalies_df, Tables(spark, planted_dir).labels)
        .orderBy(F.desc("anomaly_score"), "id")
        .toPandas()
    )
    assert area_under_roc(scores.anomaly_score, scores.is_fraud) > 0.85
    assert list(scores.for_review) == [True] * 60 + [False] * 5940


@pytest.mark.parametrize(
    ("job", "column", "first_year"),
    [
        (supervised.fraud_classifier, "fraud_score", 2018),
        (supervised.estimate_unlabelled_fraud, "fraud_probability", None),
        (unsupervised.transaction_anomaly_scores, "anomaly_score", None),
    ],
)
def test_every_edge_case_transaction_gets_one_finite_score(
    spark, awkward, awkward_dir, job, column, first_year
):
    year_by_id = {
        row["id"]: row["date"].year if row["date"] else 0
        for row in awkward["card_transactions"]
    }
    scores = rows_of(job(spark, awkward_dir).select("id", column))
    assert [id_ for id_, _ in scores] == sorted(
        id_ for id_, year in year_by_id.items() if year >= (first_year or 0)
    )
    assert all(math.isfinite(score) for _, score in scores)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_customer_segments_meet_explained_variance_threshold(spark, request, tables):
    clients = unsupervised.client_segments(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    features = clients[list(unsupervised.BEHAVIOUR_FEATURES)]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(clients.segment).transform("mean")
    assert set(clients.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.65 * (scaled**2).sum().sum()


def test_customers_with_identical_features_share_a_segment(spark):
    rows = [
        {"id": id_, "client_id": id_, "amount": "$-5", "use_chip": "Online"}
        for id_ in (1, 2, 2)
    ]
    first, second = rows_of(
        unsupervised.segment_customers(make_transactions_df(spark, *rows))
    )
    assert first[1:] == second[1:] == (0.0, 0.0, 0.0, 0.0, 0)


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, sample_dir):
    transactions_df = Tables(spark, sample_dir).transactions
    forecasts = rows_of(forecast.forecast_volumes(transactions_df, 2019))
    counts_df = (
        transactions_df.where(F.year("date") == 2018)
        .groupBy("mcc", F.month("date"))
        .agg(F.count_distinct("id"))
    )
    baseline = {(code, month): count for code, month, count in rows_of(counts_df)}
    total_abs_error = sum(
        abs(predicted - actual) for _, _, predicted, actual in forecasts
    )
    assert total_abs_error < sum(
        abs(baseline.get((code, month.month), 0) - actual)
        for code, month, _, actual in forecasts
    )
    history_only_forecasts = rows_of(
        forecast.forecast_volumes(transactions_df.where(F.year("date") < 2019), 2019)
    )
    assert [row[:3] for row in history_only_forecasts] == [row[:3] for row in forecasts]


def test_forecast_captures_seasonality_and_ignores_outliers(spark):
    seasonal_counts = [10] * 11 + [50]
    volumes = {
        (year, month): seasonal_counts[month - 1]
        for year in range(2015, 2019)
        for month in range(1, 13)
    } | {(2017, 6): 900}
    timestamps = [
        datetime(*year_month, 1)
        for year_month, count in volumes.items()
        for _ in range(count)
    ] + [None]
    transactions_df = make_transactions_df(
        spark, *[{"id": id_, "mcc": 1, "date": ts} for id_, ts in enumerate(timestamps)]
    )
    assert [
        row[2] for row in rows_of(forecast.forecast_volumes(transactions_df, 2019))
    ] == pytest.approx(seasonal_counts)


def test_forecast_adapts_to_level_shift_and_new_category(spark):
    volumes = {(1, year): 10 for year in range(2014, 2018)} | {
        (1, 2018): 40,
        (2, 2018): 20,
    }
    sales = [
        (code, datetime(year, month, 1))
        for (code, year), n in volumes.items()
        for month in [*range(1, 13)] * n
    ]
    transactions_df = make_transactions_df(
        spark,
        *[{"id": n, "mcc": code, "date": ts} for n, (code, ts) in enumerate(sales)],
    )
    assert [
        row[2] for row in rows_of(forecast.forecast_volumes(transactions_df, 2019))
    ] == [40] * 12 + [20] * 12


@pytest.mark.parametrize(("risky", "usual"), [(15_001, 15_000), (0, -7)])
def test_high_risk_category_is_detected_regardless_of_mcc_value(
    spark, tmp_path, risky, usual
):
    transactions = [
        {
            "id": n,
            "mcc": usual if n % 11 else risky,
            "date": datetime(2016 + n % 4, 1, 1),
        }
        for n in range(2000)
    ]
    labels = [{"transaction_id": n, "is_fraud": n % 33 == 0} for n in range(2000)]
    warehouse_dir = write_tables(
        tmp_path, {"card_transactions": transactions, "fraud_labels": labels}
    )
    anomalies_df = unsupervised.transaction_anomaly_scores(spark, warehouse_dir)
    scores = (
        supervised.fraud_classifier(spark, warehouse_dir)
        .join(anomalies_df, "id")
        .toPandas()
    )
    assert (
        min(
            area_under_roc(scores[column], scores.is_fraud)
            for column in ("fraud_score", "anomaly_score")
        )
        > 0.9
    )


def test_scorecard_learns_rare_high_risk_category_among_thousands(spark):
    common_df = spark.range(3000).selectExpr(
        "0L AS traits", "id AS mcc", "200L AS labelled_txns", "id % 2 AS fraud_txns"
    )
    counts_df = common_df.union(spark.sql("SELECT 0L, 123456L, 12L, 8L"))
    scores = dict(
        rows_of(Scorecard.fit(counts_df).score(counts_df).select("mcc", "fraud_score"))
    )
    assert scores.pop(123456) > 5 * max(scores.values())

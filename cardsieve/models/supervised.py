"""Supervised fraud scoring: out-of-time scores, reason codes and estimates for unlabelled transactions."""

import logging
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.times import TimestampLike
from cardsieve.models.scorecard import Scorecard
from cardsieve.models.traits import (
    FEATURE_COLUMNS,
    extract_account_traits,
    extract_payment_traits,
)
from cardsieve.operators.labels import (
    labelled,
    label_count_aggregates,
    with_fraud_label,
)
from cardsieve.operators.ranking import mark_top_percent
from cardsieve.operators.relational import (
    filter_not_null,
    filter_by_id_bounds,
    deduplicate_transactions,
    union_all,
)
from cardsieve.scratch import materialize, staged
from cardsieve.session import run_concurrently, create_small_df
from cardsieve.sources.layout import filter_by_date_range
from cardsieve.sources.tables import Tables

log = logging.getLogger(__name__)

DEFAULT_SCORING_CUTOFF = date(2018, 1, 1)


def train(tables: Tables, cutoff: TimestampLike) -> Scorecard:
    """Fit a model using only the labelled transactions dated before `cutoff`."""
    train_df = labelled(_extract_traits(tables, None, cutoff), tables.labels)
    with staged(
        train_df.groupBy(*FEATURE_COLUMNS).agg(*label_count_aggregates()),
        "trait-tallies",
    ) as counts:
        return Scorecard.fit(counts)


def score(tables: Tables, model: Scorecard, start: TimestampLike) -> DataFrame:
    """Return the `fraud_score` of each transaction from `start` onwards, with `is_fraud` for evaluation."""
    labels = filter_by_id_bounds(
        tables.labels,
        "transaction_id",
        filter_by_date_range(tables.transactions, start, None),
    )
    scoring_df = with_fraud_label(_extract_traits(tables, start, None), labels)
    return model.score(scoring_df).select("id", "fraud_score", "is_fraud")


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row of metrics for the labelled scores: label counts and ROC AUC (null if undefined)."""
    labelled_scores = filter_not_null(scores, "is_fraud")
    labelled_count, fraud_count = labelled_scores.agg(*label_count_aggregates()).first()
    auc = None
    if 0 < fraud_count < labelled_count:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_score")
        auc = evaluator.evaluate(
            labelled_scores.withColumn("label", F.col("is_fraud").cast("double"))
        )
    log.info(
        "Area under the ROC curve: %s, on %d labelled transactions with %d frauds",
        auc,
        labelled_count,
        fraud_count,
    )
    schema = "labelled_txns long, fraud_txns long, area_under_roc double"
    return create_small_df(
        scores.sparkSession, [(labelled_count, fraud_count, auc)], schema
    )


def train_and_score(
    tables: Tables, output: Tables, cutoff: TimestampLike = DEFAULT_SCORING_CUTOFF
) -> DataFrame:
    """Train on transactions before `cutoff` and score every transaction from `cutoff` onwards.

    Writes `fraud_model`, `fraud_scores` and `fraud_model_quality` to `output` and returns the
    scores. Scoring uses the reloaded model, which guarantees that the saved model reproduces them.
    """
    train(tables, cutoff).save(output.stored("fraud_model"))
    model = Scorecard.load(output.stored("fraud_model"))
    scores = output.stored("fraud_scores").replace(score(tables, model, cutoff)).read()
    output.stored("fraud_model_quality").replace(evaluate_scores(scores))
    return scores


def compute_calibration(scores: DataFrame) -> DataFrame:
    """Compare expected and observed fraud for labelled scores, in power-of-two bins with lower bound `score_from`."""
    lower_bound = F.pow(F.lit(2), F.floor(F.log2("fraud_score")))
    bins = filter_not_null(scores, "is_fraud").groupBy(
        F.coalesce(lower_bound, F.lit(0.0)).alias("score_from")
    )
    return bins.agg(
        *label_count_aggregates(), F.sum("fraud_score").alias("expected_fraud")
    ).orderBy("score_from")


def explain_top_scores(
    features: DataFrame, model: Scorecard, percent: int = 1, num_reasons: int = 3
) -> DataFrame:
    """Return the traits contributing most to each score in the top `percent`, one reason per row.

    `contribution` is in log-odds relative to the average transaction, and `odds_factor` is the equivalent
    odds multiplier. The model is additive, so these attributions are exact rather than approximate.
    """
    scored = materialize(model.score(deduplicate_transactions(features)), "scores")
    return (
        mark_top_percent(scored, "fraud_score", percent)
        .where("is_top")
        .select(
            "id",
            "fraud_score",
            F.posexplode(F.slice(model.reasons(), 1, num_reasons)).alias(
                "place", "reason"
            ),
        )
        .select(
            "id",
            "fraud_score",
            (F.col("place") + 1).alias("reason_rank"),
            "reason.trait",
            "reason.level",
            "reason.contribution",
            F.exp("reason.contribution").alias("odds_factor"),
        )
    )


def cross_fitted_probabilities(
    transactions: DataFrame, labels: DataFrame, num_folds: int = 4
) -> DataFrame:
    """Return an out-of-fold fraud probability for every transaction.

    Transactions are hashed into folds by ID, and each fold is scored by a model trained on the other folds.
    Labelled and unlabelled rows are scored the same way, so the labelled rows validate the summed probabilities.
    """
    with_folds = with_fraud_label(
        extract_payment_traits(transactions), labels
    ).withColumn("fold", F.pmod(F.xxhash64("id"), num_folds))
    features = materialize(with_folds, "described-transactions")
    counts = (
        filter_not_null(features, "is_fraud")
        .groupBy("fold", *FEATURE_COLUMNS)
        .agg(*label_count_aggregates())
    )
    with staged(counts, "trait-tallies") as staged_counts:
        models = run_concurrently(
            transactions.sparkSession,
            lambda fold: Scorecard.fit(staged_counts.where(F.col("fold") != fold)),
            range(num_folds),
        )
    scored = union_all(
        model.score(features.where(F.col("fold") == fold))
        for fold, model in enumerate(models)
    )
    return scored.selectExpr(
        "id", "is_fraud IS NOT NULL AS is_labelled", "fraud_score AS fraud_probability"
    )


def _extract_traits(
    tables: Tables, start: TimestampLike | None, end: TimestampLike | None
) -> DataFrame:
    return extract_account_traits(
        filter_by_date_range(tables.transactions, start, end),
        tables.cards,
        tables.users,
    )


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: TimestampLike = DEFAULT_SCORING_CUTOFF,
) -> DataFrame:
    """Train a fraud model on labels from before the cutoff and score all later transactions."""
    return train_and_score(
        Tables(spark, data_dir), Tables.for_output(spark, output_dir), cutoff
    )


def fraud_score_reasons(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = DEFAULT_SCORING_CUTOFF
) -> DataFrame:
    """Return the three main reasons for each fraud score in the top one percent."""
    tables = Tables(spark, data_dir)
    return explain_top_scores(
        _extract_traits(tables, cutoff, None), train(tables, cutoff)
    )


def fraud_score_calibration(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = DEFAULT_SCORING_CUTOFF
) -> DataFrame:
    """Evaluate the probability calibration of fraud scores on held-out years."""
    tables = Tables(spark, data_dir)
    return compute_calibration(score(tables, train(tables, cutoff), cutoff))


def estimate_unlabelled_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's fraud probability; the sum over unlabelled rows estimates what fraud rates miss."""
    tables = Tables(spark, data_dir)
    return cross_fitted_probabilities(tables.transactions, tables.labels)

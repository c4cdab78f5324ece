"""An additive fraud scorecard: logistic regression on categorical features (traits), with one weight per level.

Transactions with identical traits are aggregated before fitting, so the data is scanned once and the
solver iterates over a table of bounded size. Merchant categories have unbounded cardinality, so they
are fitted afterwards, as credibility weights on the residual fraud. Scoring takes one join with those
weights and a column expression, and the weights also serve as reason codes for a score.
"""

import logging
import math
from collections import Counter
from dataclasses import dataclass, field, replace
from typing import Any, Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.rates import count_total
from cardsieve.models.traits import (
    TRAITS,
    UNKNOWN,
    LevelValues,
    Trait,
    sum_level_values,
    sum_weights_by_level,
    with_category_value,
)
from cardsieve.operators.relational import sums
from cardsieve.scratch import materialize
from cardsieve.session import create_small_df
from cardsieve.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

# Regularization strength shrinking every weight towards 0; roughly equivalent to this many fraud cases.
_PRIOR_PRECISION = 2.0
# Floating-point sums across tasks vary slightly between runs, so weights are rounded for reproducibility.
_WEIGHT_PLACES = 6
# An untrained model assumes one fraud in this many transactions.
_PRIOR_ODDS = 666
# Level combinations per partition, enough to justify the overhead of a task in every iteration.
_CELLS_PER_TASK = 100_000
_INTERCEPT, _CATEGORY = "intercept", "category"


@dataclass(frozen=True)
class Scorecard:
    """Models fraud log-odds as `intercept` plus `weights[trait][level]` for each trait, plus the category weight.

    `categories` holds the category weights as `category_value`, keyed by `mcc`. It is None for an untrained model.
    """

    intercept: float = -math.log(_PRIOR_ODDS)
    weights: LevelValues = field(default_factory=dict)
    categories: DataFrame | None = None

    @classmethod
    def fit(cls, counts: DataFrame) -> Self:
        """Fit the model on a materialized DataFrame of `traits`, `mcc`, `labelled_txns` and `fraud_txns`.

        Each trait's weights are mean-centred, so 0 represents the average transaction.
        """
        labelled_count, fraud_count = counts.agg(
            count_total("labelled_txns"), count_total("fraud_txns")
        ).first()
        if not 0 < fraud_count < labelled_count:
            return cls(
                math.log(
                    (fraud_count + 1) / (labelled_count - fraud_count + _PRIOR_ODDS)
                )
            )

        level_counts = sum_weights_by_level(counts, "labelled_txns")
        features = [
            (trait, level)
            for trait in TRAITS
            for level in level_counts.get(trait.name, ())
        ]
        base_log_odds = math.log(fraud_count / (labelled_count - fraud_count))
        intercept, weights = (
            _fit_regression(counts, features, fraud_count)
            if features
            else (base_log_odds, {})
        )
        for trait, levels in weights.items():
            mean = (
                sum(
                    weight * level_counts[trait][level]
                    for level, weight in levels.items()
                )
                / labelled_count
            )
            weights[trait] = {
                level: round(weight - mean, _WEIGHT_PLACES)
                for level, weight in levels.items()
            }
            intercept += mean
        model = cls(round(intercept, _WEIGHT_PLACES), weights)
        model = replace(
            model,
            categories=materialize(
                _fit_category_weights(model.score(counts)), "category-weights"
            ),
        )
        # Shrinkage affects small high-risk categories more than large low-risk ones, so recalibrate the intercept.
        expected_fraud = (
            model.score(counts)
            .agg(F.sum(F.col("labelled_txns") * F.col("fraud_score")))
            .first()[0]
        )
        correction = base_log_odds - math.log(
            expected_fraud / (labelled_count - expected_fraud)
        )
        return replace(
            model, intercept=round(model.intercept + correction, _WEIGHT_PLACES)
        )

    @classmethod
    def load(cls, table: StoredTable) -> Self:
        df = table.read()
        is_category = F.col("trait") == _CATEGORY
        weights: LevelValues = {}
        for trait, level, weight in df.where(~is_category).collect():
            weights.setdefault(trait, {})[level] = weight
        categories = df.where(is_category).selectExpr(
            "try_cast(level AS long) AS mcc", "weight AS category_value"
        )
        return cls(
            weights.pop(_INTERCEPT)[""],
            weights,
            categories if table.tag("is_trained", True) else None,
        )

    @property
    def is_trained(self) -> bool:
        return self.categories is not None

    def save(self, table: StoredTable, **tags: Any) -> None:
        """Save the model as rows of trait, level and weight."""
        entries = [
            (trait, *entry)
            for trait, levels in self.weights.items()
            for entry in levels.items()
        ]
        entries.append((_INTERCEPT, "", self.intercept))
        df = create_small_df(
            table.spark, entries, "trait string, level string, weight double"
        ).coalesce(1)
        if self.is_trained:
            df = df.union(
                self.categories.select(
                    F.lit(_CATEGORY), _category_level(), "category_value"
                )
            )
        table.replace(df, is_trained=self.is_trained, **tags)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `fraud_score` (the fraud probability) and `category_value` to a DataFrame with `traits` and `mcc`."""
        if self.is_trained:
            with_category = with_category_value(df, self.categories)
        else:
            with_category = df.withColumn("category_value", F.lit(0.0))
        log_odds = (
            self.intercept + sum_level_values(self.weights) + F.col("category_value")
        )
        return with_category.withColumn("fraud_score", 1 / (1 + F.exp(-log_odds)))

    def reasons(self) -> Column:
        """Return a scored row's reasons as structs of log-odds `contribution`, `trait` and `level`, largest first."""

        def build_reason(contribution: Column, trait: str, level: Column) -> Column:
            return F.struct(
                contribution.alias("contribution"),
                F.lit(trait).alias("trait"),
                level.alias("level"),
            )

        def build_trait_reason(trait: Trait) -> Column:
            weights = self.weights.get(trait.name, {})
            level = F.coalesce(
                trait.look_up({level: level for level in weights}, "string"),
                F.lit("without a weight"),
            )
            return build_reason(F.zeroifnull(trait.look_up(weights)), trait.name, level)

        category_reason = build_reason(
            F.col("category_value"), _CATEGORY, _category_level()
        )
        return F.sort_array(
            F.array(*map(build_trait_reason, TRAITS), category_reason), asc=False
        )


def _category_level() -> Column:
    return F.coalesce(F.col("mcc").cast("string"), F.lit(UNKNOWN))


def _fit_category_weights(scored_counts: DataFrame) -> DataFrame:
    """Compute each category's log odds ratio of observed to predicted fraud, shrunk towards 0 for small samples."""
    labelled_count = F.sum("labelled_txns")

    def log_odds(fraud_count: Column) -> Column:
        return F.log(
            (fraud_count + _PRIOR_PRECISION)
            / (labelled_count - fraud_count + _PRIOR_PRECISION)
        )

    weight = log_odds(F.sum("fraud_txns")) - log_odds(
        F.sum(F.col("labelled_txns") * F.col("fraud_score"))
    )
    return scored_counts.groupBy("mcc").agg(
        F.round(weight, _WEIGHT_PLACES).alias("category_value")
    )


def _fit_regression(
    counts: DataFrame, features: list[tuple[Trait, str]], fraud_count: int
) -> tuple[float, LevelValues]:
    """Fit a binomial regression on one-hot encoded features and return its intercept and weights."""
    vocabulary = [
        f"{trait.name}={trait.levels.index(level)}" for trait, level in features
    ]
    trait_counts = counts.groupBy("traits").agg(*sums("labelled_txns", "fraud_txns"))
    fraud_rates = trait_counts.select(
        F.array(
            *[F.concat(F.lit(f"{trait.name}="), trait.unpacked()) for trait in TRAITS]
        ).alias("levels"),
        (F.col("fraud_txns") / F.col("labelled_txns")).alias("label"),
        "labelled_txns",
    )
    max_cells = math.prod(Counter(trait for trait, _ in features).values())
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "levels", "features")
    train_df = (
        encoder.transform(fraud_rates)
        .drop("levels")
        .repartition(math.ceil(max_cells / _CELLS_PER_TASK))
        .persist()
    )
    try:
        model = _fit_by_newton(train_df, fraud_count) or _fit_by_line_search(train_df)
    finally:
        train_df.unpersist()

    weights: LevelValues = {}
    for (trait, level), weight in zip(
        features, model.coefficients.toArray().tolist(), strict=True
    ):
        weights.setdefault(trait.name, {})[level] = weight
    return model.intercept, weights


def _fit_by_newton(
    train_df: DataFrame, fraud_count: int
) -> GeneralizedLinearRegressionModel | None:
    """Fit with Newton's method (IRLS), returning None if it fails to converge.

    It needs few iterations, but its undamped steps overshoot when large groups have almost no fraud.
    """
    # Spark scales the penalty by the sum of the row variances, which is approximately the fraud count.
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="labelled_txns",
        regParam=_PRIOR_PRECISION / fraud_count,
        tol=1e-3,
    )
    try:
        model = regression.fit(train_df)
    except (Py4JJavaError, IllegalArgumentException):
        log.info(
            "Newton's method broke down; the model is fitted by line search",
            exc_info=True,
        )
        return None
    return model if model.summary.numIterations < regression.getMaxIter() else None


def _fit_by_line_search(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit the same regression with L-BFGS, which needs more iterations but reduces the loss at each one."""
    outcomes = train_df.withColumn(
        "outcome", F.explode(F.array(F.lit(0.0), F.lit(1.0)))
    )
    outcome_rate = F.when(F.col("outcome") == 1, F.col("label")).otherwise(
        1 - F.col("label")
    )
    penalty = _PRIOR_PRECISION / train_df.agg(F.sum("labelled_txns")).first()[0]
    regression = LogisticRegression(
        labelCol="outcome",
        weightCol="txns",
        regParam=penalty,
        standardization=False,
        tol=1e-9,
        maxIter=300,
    )
    return regression.fit(
        outcomes.withColumn("txns", outcome_rate * F.col("labelled_txns"))
    )

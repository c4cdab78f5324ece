"""Chi-square tests of independence between fraud and category, card, state and hour."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.rates import count_total
from cardsieve.operators.labels import text_with_fraud_label, label_count_aggregates
from cardsieve.operators.relational import sums, union_all
from cardsieve.scratch import staged
from cardsieve.session import create_small_df
from cardsieve.sources.tables import Tables

# Maps each factor to the transaction column that determines its value.
_FACTOR_KEYS = {
    "category": "mcc",
    "card": "card_id",
    "state": "merchant_state",
    "hour": "hour",
}
_COUNT_COLUMNS = ("labelled_txns", "fraud_txns")
_REPORT_SCHEMA = "factor string, labelled_txns long, group_count long, chi_square double, cramers_v double, significant boolean"


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the chi-square upper-tail probability, computed as a finite sum for integer degrees of freedom."""
    half_statistic = statistic / 2
    if half_statistic <= 0:
        return 1.0
    powers = (dof / 2 - step for step in range(1, dof // 2 + 1))
    terms = (
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return math.fsum(terms) + (math.erfc(math.sqrt(half_statistic)) if dof % 2 else 0.0)


def run_independence_tests(
    transactions: DataFrame,
    labels: DataFrame,
    cards: DataFrame,
    codes: DataFrame,
    min_group_txns: int = 1000,
    alpha: float = 0.05,
) -> DataFrame:
    """Run Pearson's chi-square test of each factor against fraud, counting each labelled transaction once.

    Null counts as a value, and values with fewer than `min_group_txns` transactions are pooled. With a single
    group, or if all or no transactions are fraudulent, the statistics are null and the factor is not significant.
    """
    txn_factors = transactions.withColumn("hour", F.hour("date")).select(
        "id", *_FACTOR_KEYS.values()
    )
    with staged(
        _count_by_factor_key(
            text_with_fraud_label(txn_factors, labels, keep_unlabelled=False)
        ),
        "factor-tallies",
    ) as key_counts:
        total_labelled, total_fraud = (
            key_counts.where(F.col("factor") == "hour")
            .agg(*map(count_total, _COUNT_COLUMNS))
            .first()
        )
        fraud_rate = total_fraud / max(total_labelled, 1)
        expected = F.col("labelled_txns") * fraud_rate
        chi_square_term = F.try_divide(
            F.pow(F.col("fraud_txns") - expected, 2), expected * (1 - fraud_rate)
        )
        factor_stats = (
            _count_by_factor_group(key_counts, cards, codes, min_group_txns)
            .groupBy("factor")
            .agg(F.count("*"), F.sum(chi_square_term))
        )
        stats_by_factor = {
            factor: (group_count, statistic)
            for factor, group_count, statistic in factor_stats.collect()
        }

    def build_result_row(factor: str) -> tuple:
        group_count, statistic = stats_by_factor.get(factor, (0, None))
        if group_count < 2 or statistic is None:
            return factor, total_labelled, group_count, None, None, False
        is_significant = chi_square_p_value(statistic, group_count - 1) < alpha
        return (
            factor,
            total_labelled,
            group_count,
            statistic,
            math.sqrt(statistic / total_labelled),
            is_significant,
        )

    return create_small_df(
        transactions.sparkSession, map(build_result_row, _FACTOR_KEYS), _REPORT_SCHEMA
    )


def _count_by_factor_key(labelled_txns: DataFrame) -> DataFrame:
    """Count labelled and fraudulent transactions per factor and key in a single pass."""
    keys = list(_FACTOR_KEYS.values())
    factor = F.coalesce(
        *[F.when(F.grouping(key) == 0, name) for name, key in _FACTOR_KEYS.items()]
    )
    return labelled_txns.groupingSets([[key] for key in keys], *keys).agg(
        factor.alias("factor"), *label_count_aggregates()
    )


def _count_by_factor_group(
    key_counts: DataFrame, cards: DataFrame, codes: DataFrame, min_group_txns: int
) -> DataFrame:
    """Sum counts per factor and group, joining cards and codes to aggregated counts rather than transactions."""
    counts_by_factor = {
        factor: key_counts.where(F.col("factor") == factor) for factor in _FACTOR_KEYS
    }
    factor_sources = [
        (
            counts_by_factor["category"].join(
                codes, F.col("mcc") == F.col("mcc_code"), "left"
            ),
            F.array("description"),
        ),
        (
            counts_by_factor["card"].join(
                cards, F.col("card_id") == F.col("id"), "left"
            ),
            F.array("card_brand", "card_type"),
        ),
        (counts_by_factor["state"], F.array("merchant_state")),
        (counts_by_factor["hour"], F.array(F.col("hour").cast("string"))),
    ]
    factor_values = union_all(
        df.select("factor", value.alias("value"), *_COUNT_COLUMNS)
        for df, value in factor_sources
    )
    value_counts = factor_values.groupBy("factor", "value").agg(*sums(*_COUNT_COLUMNS))
    group_key = F.when(F.col("labelled_txns") >= min_group_txns, F.col("value"))
    return value_counts.groupBy("factor", group_key.alias("group")).agg(
        *sums(*_COUNT_COLUMNS)
    )


def fraud_rate_significance(
    spark: SparkSession, data_dir: str, min_group_txns: int = 1000
) -> DataFrame:
    """Report whether, and how strongly, fraud is associated with category, card, state and hour of day."""
    tables = Tables(spark, data_dir)
    return run_independence_tests(
        tables.transactions, tables.labels, tables.cards, tables.codes, min_group_txns
    )

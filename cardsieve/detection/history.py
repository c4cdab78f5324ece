"""Features that compare each transaction with the history of its card or merchant.

They use no future data, so they can serve as model inputs. Duplicate rows are counted once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.money import cents
from cardsieve.functions.rates import integer_divide, unrounded_pct, to_wide_decimal
from cardsieve.functions.times import epoch_micros
from cardsieve.operators.labels import label_count_aggregates, with_fraud_label
from cardsieve.operators.measures import (
    TrailingSum,
    next_value,
    previous_value,
    sum_before,
    trailing_sum,
)
from cardsieve.operators.relational import (
    join_skewed,
    filter_not_null,
    deduplicate_transactions,
)
from cardsieve.operators.sequences import Sequences, annotate, apply_over_sequences
from cardsieve.sources.tables import Tables

# Durations in microseconds.
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def compute_card_velocity(transactions: DataFrame) -> DataFrame:
    """Compute card activity over the trailing 1-hour and 24-hour windows ending at each transaction."""
    normalized = transactions.withColumns(
        {"time": epoch_micros(F.col("date")), "cents": cents(F.col("amount"))}
    )
    time = F.col("time")

    def is_session_boundary(gap: Column) -> Column:
        return (
            F.col("merchant_id").isNotNull()
            & F.coalesce(gap >= _MICROS_PER_DAY, F.lit(True))
        ).cast("int")

    # Rolling distinct count: add a merchant at a session's first visit and remove it when the last visit expires.
    distinct_merchants = TrailingSum(
        _MICROS_PER_DAY,
        is_session_boundary(time - F.col("last_visit")),
        is_session_boundary(F.col("next_visit") - time),
    )

    def add_velocity_features(df: DataFrame, by_card: Sequences) -> DataFrame:
        df = by_card.annotate_per(
            "merchant_id",
            df,
            last_visit=previous_value(time),
            next_visit=next_value(time),
        )
        df = by_card.annotate(df, last_use=previous_value(time))
        return by_card.trailing_sums(
            df,
            txns_1h=trailing_sum(_MICROS_PER_HOUR, F.lit(1)),
            txns_24h=trailing_sum(_MICROS_PER_DAY, F.lit(1)),
            cents_24h=trailing_sum(_MICROS_PER_DAY, F.col("cents")),
            merchants_24h=distinct_merchants,
        )

    card_txns = filter_not_null(normalized, "card_id", "date").select(
        "id", "card_id", "date", "time", "merchant_id", "cents"
    )
    return apply_over_sequences(
        card_txns, ["card_id"], ["time", "id"], add_velocity_features, like=normalized
    ).select(
        "id",
        "card_id",
        "date",
        "txns_1h",
        "txns_24h",
        (F.col("cents_24h") / 100).alias("amount_24h"),
        "merchants_24h",
        integer_divide(time - F.col("last_use"), F.lit(_MICROS_PER_SECOND)).alias(
            "seconds_since_previous"
        ),
    )


def amount_outliers(
    transactions: DataFrame, min_history: int = 20, min_z: int = 4
) -> DataFrame:
    """Find purchases more than `min_z` standard deviations above the mean of the card's prior purchases.

    Sums use integer cents, which avoids catastrophic cancellation and gives identical amounts a
    variance of exactly zero. The calculation falls back to doubles only beyond 38 digits.
    """
    purchases = filter_not_null(transactions, "card_id", "date").where(
        F.col("amount") > 0
    )
    with_prior_stats = annotate(
        purchases.select(
            "id", "card_id", "date", cents(F.col("amount")).alias("cents")
        ),
        keys=["card_id"],
        order=["date", "id"],
        like=transactions,
        prior_txns=sum_before(F.lit(1)),
        total=sum_before(F.col("cents")),
        squares=sum_before(to_wide_decimal("cents") * F.col("cents")),
    )
    n = F.col("prior_txns")
    total = F.col("total")
    sum_squares = F.col("squares")
    scaled_deviation = to_wide_decimal("cents") * n - total
    scaled_variance = F.try_subtract(
        F.try_multiply(sum_squares, n), F.try_multiply(to_wide_decimal(total), total)
    )
    approx_scaled_variance = F.coalesce(
        scaled_variance.cast("double"), sum_squares.cast("double") * n - F.pow(total, 2)
    )
    z_score = F.try_divide(
        scaled_deviation.cast("double"),
        F.sqrt(F.try_divide(approx_scaled_variance * n, n - 1)),
    )
    is_outlier_exact = F.try_multiply(
        F.try_multiply(scaled_deviation, scaled_deviation), n - 1
    ) > F.try_multiply(scaled_variance, min_z * min_z * n)
    return (
        with_prior_stats.where(
            (n >= min_history) & (scaled_deviation > 0) & (approx_scaled_variance > 0)
        )
        .where(F.coalesce(is_outlier_exact, z_score > min_z))
        .select(
            "id",
            "card_id",
            (F.col("cents") / 100).alias("amount"),
            "prior_txns",
            (total / (100 * n)).alias("prior_mean"),
            z_score.alias("z_score"),
        )
    )


def prior_merchant_rates(
    transactions: DataFrame, labels: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Compute the merchant's fraud rate over the `lookback_days` calendar days before each transaction's date.

    The window runs over daily aggregates, so its size is bounded regardless of the merchant's volume.
    """
    day = F.unix_date(F.to_date("date")).alias("day")
    merchant_txns = filter_not_null(transactions, "merchant_id", "date").select(
        "id", "merchant_id", day
    )
    prior_counts = Sequences(["merchant_id"], ["day"]).trailing_sums(
        with_fraud_label(merchant_txns, labels)
        .groupBy("merchant_id", "day")
        .agg(*label_count_aggregates()),
        prior_labelled=trailing_sum(lookback_days, F.col("labelled_txns"), delay=1),
        prior_fraud=trailing_sum(lookback_days, F.col("fraud_txns"), delay=1),
    )
    return join_skewed(
        deduplicate_transactions(merchant_txns), prior_counts, ["merchant_id", "day"]
    ).select(
        "id",
        "merchant_id",
        "prior_labelled",
        "prior_fraud",
        unrounded_pct(F.col("prior_fraud"), F.col("prior_labelled")).alias(
            "prior_rate_pct"
        ),
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card activity over the hour and day leading up to each transaction."""
    return compute_card_velocity(Tables(spark, data_dir).transactions)


def card_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases far above the card's historical mean amount."""
    return amount_outliers(Tables(spark, data_dir).transactions)


def merchant_prior_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant's fraud rate over the 90 days preceding each transaction."""
    tables = Tables(spark, data_dir)
    return prior_merchant_rates(tables.transactions, tables.labels)

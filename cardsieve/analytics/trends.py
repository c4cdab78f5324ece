"""Trend analysis: daily fraud spikes, fraud rate change attribution and transaction distribution drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.functions.rates import unrounded_pct, to_wide_decimal
from cardsieve.operators.labels import count_label_pairs, fraud_rate_by
from cardsieve.operators.relational import (
    join_skewed,
    filter_not_null,
    deduplicate_transactions,
)
from cardsieve.scratch import materialize
from cardsieve.sources.tables import Tables

DRIFT_ATTRIBUTES = ("mcc", "merchant_state", "use_chip")

# Added to every bucket's count, so that a bucket missing from one year has a finite log ratio.
_SMOOTHING = 0.5


def detect_fraud_spikes(
    transactions: DataFrame,
    labels: DataFrame,
    baseline_days: int = 28,
    min_fraud: int = 3,
    spike_factor: int = 3,
) -> DataFrame:
    """Compare each day's fraud rate with the rate over the preceding `baseline_days` calendar days.

    A spike is a day with at least `min_fraud` cases and more than `spike_factor` times the baseline rate.
    """
    pair_counts = count_label_pairs(
        filter_not_null(transactions, "date").withColumn("txn_date", F.to_date("date")),
        labels,
    )
    # Aggregation leaves one row per day, so this window needs no partitioning.
    baseline_window = Window.orderBy(F.unix_date("txn_date")).rangeBetween(
        -baseline_days, -1
    )
    daily_rates = fraud_rate_by(pair_counts, "txn_date").withColumns(
        {
            "baseline_txns": F.zeroifnull(F.sum("total_txns").over(baseline_window)),
            "baseline_fraud": F.zeroifnull(F.sum("fraud_txns").over(baseline_window)),
        }
    )
    exceeds_threshold = to_wide_decimal("fraud_txns") * F.col(
        "baseline_txns"
    ) > spike_factor * to_wide_decimal("baseline_fraud") * F.col("total_txns")
    return daily_rates.withColumn(
        "is_spike", (F.col("fraud_txns") >= min_fraud) & exceeds_threshold
    )


def compute_distribution_drift(
    transactions: DataFrame, attributes: tuple[str, ...] = DRIFT_ATTRIBUTES
) -> DataFrame:
    """Compute the year-over-year population stability index (PSI) of each attribute.

    The buckets are an attribute's distinct values across all years. Buckets missing from both years
    each contribute the same term, so they are counted rather than materialized as rows.
    """
    buckets = materialize(_bucket_counts(transactions, attributes), "drift-buckets")
    keys = ["attribute_name", "txn_year"]
    cardinalities = (
        buckets.select("attribute_name", "bucket")
        .distinct()
        .groupBy("attribute_name")
        .count()
    )
    yearly_totals = (
        buckets.groupBy(*keys)
        .agg(F.sum("count").alias("txns"), F.sum("count_before").alias("txns_before"))
        .where((F.col("txns") > 0) & (F.col("txns_before") > 0))
        .join(
            cardinalities.withColumnRenamed("count", "bucket_count"), "attribute_name"
        )
    )

    def compute_psi_term(count: Column, previous_count: Column) -> Column:
        total_smoothing = _SMOOTHING * F.col("bucket_count")
        share = (count + _SMOOTHING) / (F.col("txns") + total_smoothing)
        previous_share = (previous_count + _SMOOTHING) / (
            F.col("txns_before") + total_smoothing
        )
        return (share - previous_share) * F.log(share / previous_share)

    observed_buckets_psi = F.sum(
        compute_psi_term(F.col("count"), F.col("count_before"))
    )
    missing_buckets_psi = (F.col("bucket_count") - F.count("*")) * compute_psi_term(
        F.lit(0), F.lit(0)
    )
    return (
        join_skewed(buckets, yearly_totals, keys)
        .groupBy(*keys, "txns", "txns_before", "bucket_count")
        .agg((observed_buckets_psi + missing_buckets_psi).alias("drift"))
        .select(*keys, "txns", "drift")
    )


def decompose_rate_change(
    transactions: DataFrame, labels: DataFrame, by: str = "mcc"
) -> DataFrame:
    """Attribute the year-over-year change in the overall fraud rate to the values of the `by` column.

    `rate_effect_pct` comes from a change in the group's own rate. `mix_effect_pct` comes from a change
    in its share of volume while its rate is above or below average. Both are in percentage points,
    and a year's effects sum to its total change. A group seen in only one year has no rate effect.
    """
    pair_counts = count_label_pairs(
        filter_not_null(transactions, "date").withColumn("txn_year", F.year("date")),
        labels,
    )
    count_columns = ("total_txns", "fraud_txns")
    group_counts = materialize(
        _with_previous_year_counts(
            fraud_rate_by(pair_counts, "txn_year", by), [by], count_columns
        ),
        "yearly-rates",
    )
    yearly_totals = group_counts.groupBy("txn_year").agg(
        F.sum("total_txns").alias("year_txns"),
        F.sum("total_txns_before").alias("year_txns_before"),
        unrounded_pct(F.sum("fraud_txns_before"), F.sum("total_txns_before")).alias(
            "overall_before"
        ),
    )
    rates = [
        unrounded_pct(F.col(f"fraud_txns{suffix}"), F.col(f"total_txns{suffix}"))
        for suffix in ("", "_before")
    ]
    rate = F.coalesce(*rates)
    previous_rate = F.coalesce(*reversed(rates))
    share, previous_share = (
        F.col(f"total_txns{suffix}") / F.col(f"year_txns{suffix}")
        for suffix in ("", "_before")
    )
    return join_skewed(
        group_counts,
        yearly_totals.where(F.least("year_txns", "year_txns_before") > 0),
        "txn_year",
    ).select(
        "txn_year",
        by,
        ((share - previous_share) * (previous_rate - F.col("overall_before"))).alias(
            "mix_effect_pct"
        ),
        (share * (rate - previous_rate)).alias("rate_effect_pct"),
    )


def _bucket_counts(transactions: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    """Count transactions per attribute, bucket and year, with the previous year's count as `count_before`."""
    deduplicated_txns = deduplicate_transactions(
        filter_not_null(transactions, "date"),
        F.year("date").alias("txn_year"),
        *attributes,
    )
    buckets = (
        deduplicated_txns.groupBy("txn_year", *attributes)
        .count()
        .withColumns({name: F.col(name).cast("string") for name in attributes})
        .unpivot(["txn_year", "count"], list(attributes), "attribute_name", "bucket")
    )
    return _with_previous_year_counts(buckets, ["attribute_name", "bucket"], ["count"])


def _with_previous_year_counts(
    df: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Sum each count column per key and `txn_year`, adding the previous year's sum as `<column>_before`."""
    year_offset = F.col("years_later")
    return (
        df.withColumn("years_later", F.explode(F.lit([0, 1])))
        .groupBy(*keys, (F.col("txn_year") + year_offset).alias("txn_year"))
        .agg(
            *[
                F.sum(F.col(name) * (1 - year_offset)).alias(name)
                for name in count_columns
            ],
            *[
                F.sum(F.col(name) * year_offset).alias(f"{name}_before")
                for name in count_columns
            ],
        )
    )


def daily_fraud_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily fraud rates, flagging spikes against a trailing four-week baseline."""
    tables = Tables(spark, data_dir)
    return detect_fraud_spikes(tables.transactions, tables.labels)


def transaction_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year drift in the distribution of categories, states and payment methods."""
    return compute_distribution_drift(Tables(spark, data_dir).transactions)


def fraud_rate_change_attribution(
    spark: SparkSession, data_dir: str, by: str = "mcc"
) -> DataFrame:
    """Report each category's rate and mix effects on the year-over-year change in the overall fraud rate."""
    tables = Tables(spark, data_dir)
    return decompose_rate_change(tables.transactions, tables.labels, by)

"""Amount distributions of fraudulent and legitimate transactions.

All metrics are computed from a histogram of distinct amounts. It is far smaller than the fact table,
supports weights, and gives exact, deterministic quantiles at about the cost of a sketch.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.money import cents, cast_money_to_double
from cardsieve.functions.rates import (
    integer_divide,
    rate_pct,
    divide_half_up,
    unrounded_pct,
    to_wide_decimal,
)
from cardsieve.operators.distribution import amount_histogram
from cardsieve.operators.labels import labelled, count_label_pairs
from cardsieve.operators.relational import filter_not_null
from cardsieve.sources.tables import Tables


def amount_stats(counted: DataFrame) -> DataFrame:
    """Return the transaction-label pair count and the mean, median and maximum amount per label."""
    total_cents = F.sum(to_wide_decimal(cents(F.col("amount"))) * F.col("priced"))
    stats = (
        _amount_histogram_by_label(counted)
        .groupBy("is_fraud")
        .agg(
            F.sum("txns").alias("txns"),
            (divide_half_up(total_cents, F.sum("priced")) / 100).alias("avg_amount"),
            _amount_at_quantile(1, 2).alias("median_amount"),
            F.max("amount").alias("max_amount"),
        )
    )
    return cast_money_to_double(stats)


def get_amount_quartiles(counted: DataFrame) -> DataFrame:
    """Return the transaction-label pair count and amount quartiles per label, excluding null amounts."""
    quartiles = (
        _amount_histogram_by_label(filter_not_null(counted, "amount"))
        .groupBy("is_fraud")
        .agg(
            F.sum("priced").alias("txns"),
            _amount_at_quantile(1, 4).alias("q1_amount"),
            _amount_at_quantile(2, 4).alias("median_amount"),
            _amount_at_quantile(3, 4).alias("q3_amount"),
        )
    )
    return cast_money_to_double(quartiles)


def get_amount_percentiles(counted: DataFrame) -> DataFrame:
    """Return the amount per label at each percentile `pct`, from 0 (minimum) to 100 (maximum)."""
    count_below = F.col("priced_below")
    total_count = F.col("priced_overall")
    first_pct = F.when(count_below == 0, 0).otherwise(
        integer_divide(100 * to_wide_decimal(count_below), total_count) + 1
    )
    last_pct = integer_divide(
        100 * to_wide_decimal(count_below + F.col("priced")), total_count
    )
    pct_range = F.when(
        first_pct <= last_pct, F.sequence(first_pct.cast("int"), last_pct.cast("int"))
    )
    percentiles = _amount_histogram_by_label(filter_not_null(counted, "amount")).select(
        "is_fraud",
        F.explode(pct_range).alias("pct"),
        total_count.alias("txns"),
        "amount",
    )
    return cast_money_to_double(percentiles)


def fraud_rate_by_decile(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the fraud rate per amount decile of labelled transactions; equal amounts share a decile."""
    decile = 1 + integer_divide(10 * F.col("txns_below"), F.col("txns_overall"))
    histogram = _labelled_amount_histogram(transactions, labels)
    deciles = histogram.groupBy(decile.cast("int").alias("decile")).agg(
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.sum("txns").alias("labelled_txns"),
        F.sum("fraud").alias("fraud_txns"),
    )
    return cast_money_to_double(deciles).withColumn(
        "fraud_rate_pct", rate_pct("fraud_txns", "labelled_txns")
    )


def backtest_thresholds(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the precision and recall of flagging transactions at or above each amount threshold.

    Only fraudulent amounts are evaluated as thresholds: any threshold between two of them has the
    same recall as the higher one.
    """
    flagged_count = F.col("txns_overall") - F.col("txns_below")
    true_positives = F.col("fraud_overall") - F.col("fraud_below")
    thresholds = _labelled_amount_histogram(transactions, labels).where(
        F.col("fraud") > 0
    )
    return thresholds.select(
        F.col("amount").cast("double").alias("threshold"),
        flagged_count.alias("flagged_txns"),
        true_positives.alias("caught_fraud"),
        unrounded_pct(true_positives, flagged_count).alias("precision_pct"),
        unrounded_pct(true_positives, F.col("fraud_overall")).alias("recall_pct"),
    )


def _amount_histogram_by_label(counted: DataFrame) -> DataFrame:
    """Build an amount histogram per label, weighted by all pairs (`txns`) and pairs with an amount (`priced`)."""
    fraud_count = F.col("fraud_txns")
    legit_count = F.col("legit_txns")
    counts_by_label = {
        True: fraud_count,
        False: legit_count,
        None: F.col("total_txns") - fraud_count - legit_count,
    }
    label_structs = [
        F.struct(F.lit(label).cast("boolean").alias("is_fraud"), count.alias("txns"))
        for label, count in counts_by_label.items()
    ]
    weighted_amounts = (
        counted.select("amount", F.inline(F.array(*label_structs)))
        .where(F.col("txns") > 0)
        .withColumn("priced", F.when(F.col("amount").isNotNull(), F.col("txns")))
    )
    return amount_histogram(weighted_amounts, ["txns", "priced"], keys=["is_fraud"])


def _amount_at_quantile(numerator: int, denominator: int) -> Column:
    """Return an aggregate for the amount at quantile numerator/denominator (rank rounded up, no interpolation)."""
    last_rank = F.col("priced_below") + F.col("priced")
    return F.min(
        F.when(
            denominator * to_wide_decimal(last_rank)
            >= numerator * to_wide_decimal("priced_overall"),
            F.col("amount"),
        )
    )


def _labelled_amount_histogram(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Build a histogram of labelled transactions' non-null amounts, weighted by `txns` and `fraud`."""
    txns_with_amount = filter_not_null(labelled(transactions, labels), "amount")
    weighted_amounts = txns_with_amount.withColumns(
        {"txns": F.lit(1), "fraud": F.col("is_fraud").cast("int")}
    )
    return amount_histogram(weighted_amounts, ["txns", "fraud"])


def amount_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean, median and maximum amount for fraudulent and legitimate transactions."""
    tables = Tables(spark, data_dir)
    return amount_stats(count_label_pairs(tables.transactions, tables.labels))


def exact_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact amount quartiles per label."""
    tables = Tables(spark, data_dir)
    return get_amount_quartiles(count_label_pairs(tables.transactions, tables.labels))


def amount_percentiles_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report amount percentiles 0 to 100 per label."""
    tables = Tables(spark, data_dir)
    return get_amount_percentiles(count_label_pairs(tables.transactions, tables.labels))


def fraud_rate_by_amount_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraud rate per amount decile."""
    tables = Tables(spark, data_dir)
    return fraud_rate_by_decile(tables.transactions, tables.labels)


def amount_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision and recall for each candidate amount threshold."""
    tables = Tables(spark, data_dir)
    return backtest_thresholds(tables.transactions, tables.labels)

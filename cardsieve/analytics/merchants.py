"""Merchant rankings by risk, fraud loss and transaction volume, and purchase amount percentiles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.functions.money import cents
from cardsieve.functions.rates import unrounded_pct
from cardsieve.operators.labels import (
    get_fraud_transactions,
    labelled,
    label_count_aggregates,
)
from cardsieve.operators.measures import sum_before
from cardsieve.operators.relational import join_skewed, filter_not_null
from cardsieve.operators.sequences import annotate
from cardsieve.scratch import materialize
from cardsieve.sources.tables import Tables

_LIMIT_QUANTILES = {"p50_amount": 0.5, "p95_amount": 0.95, "p99_amount": 0.99}
# Exact up to this many purchases; above that, rank error is below 0.07% with 99% confidence.
_SKETCH_SIZE = 4800
_SKETCHES_PER_MERGE = 1024


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion, which penalizes small samples."""
    successes = successes.cast("double")
    trials = trials.cast("double")
    margin = z * F.sqrt(successes * (trials - successes) / trials + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)


def find_riskiest_merchants(
    transactions: DataFrame, labels: DataFrame, top: int = 3
) -> DataFrame:
    """Return the top merchants per category, ranked by the Wilson lower bound of their fraud rate."""
    merchants = (
        labelled(filter_not_null(transactions, "mcc", "merchant_id"), labels)
        .groupBy("mcc", "merchant_id")
        .agg(*label_count_aggregates())
        .where(F.col("fraud_txns") > 0)
        .withColumn(
            "rate_lower_bound",
            wilson_lower_bound(F.col("fraud_txns"), F.col("labelled_txns")),
        )
    )
    # Spark pushes down the rank limit, so each task shuffles only its top rows per category.
    risk_window = Window.partitionBy("mcc").orderBy(
        F.desc("rate_lower_bound"), "merchant_id"
    )
    return (
        merchants.withColumn("risk_rank", F.row_number().over(risk_window))
        .where(F.col("risk_rank") <= top)
        .select(
            "mcc",
            "risk_rank",
            "merchant_id",
            "labelled_txns",
            "fraud_txns",
            "rate_lower_bound",
        )
    )


def loss_concentration(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Rank merchants by fraud loss and compute the cumulative percentage of total losses."""
    losses = (
        get_fraud_transactions(
            filter_not_null(transactions, "merchant_id"),
            labels,
            "merchant_id",
            "amount",
        )
        .where(F.col("amount") > 0)
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("fraud_txns"),
            F.sum(cents(F.col("amount"))).alias("loss"),
        )
    )
    losses = materialize(
        losses.withColumn("largest_first", -F.col("loss")), "merchant-losses"
    )
    ranked_losses = annotate(
        losses,
        keys=[],
        order=["largest_first", "merchant_id"],
        ranks_before=sum_before(F.lit(1)),
        loss_before=sum_before(F.col("loss")),
    )
    total_loss = losses.agg(F.sum("loss")).scalar()
    return ranked_losses.select(
        "merchant_id",
        "fraud_txns",
        (F.col("loss") / 100).alias("fraud_amount"),
        (F.col("ranks_before") + 1).alias("loss_rank"),
        unrounded_pct(F.col("loss_before") + F.col("loss"), total_loss).alias(
            "cumulative_pct"
        ),
    )


def find_dominant_merchants(
    transactions: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find merchants that account for at least `min_share` of a year's rows.

    Partial aggregation reduces the shuffle to one row per merchant and task, so no sketch is needed and
    `est_txns` is exact.
    """
    merchant_counts = (
        filter_not_null(transactions, "merchant_id", "date")
        .groupBy(F.year("date").alias("txn_year"), "merchant_id")
        .agg(F.count("*").alias("est_txns"))
    )
    yearly_totals = merchant_counts.groupBy("txn_year").agg(
        F.sum("est_txns").alias("year_txns")
    )
    return join_skewed(merchant_counts, yearly_totals, "txn_year").where(
        F.col("est_txns") / F.col("year_txns") >= min_share
    )


def estimate_amount_limits(transactions: DataFrame, min_txns: int = 20) -> DataFrame:
    """Estimate each merchant's median, 95th and 99th percentile purchase amount using KLL sketches.

    Each task builds sketches from its own partition. They are merged in two stages to limit skew, so no
    single task has to merge all the sketches of a merchant that appears in every partition.
    """
    purchase_cents = F.when(F.col("amount") > 0, cents(F.col("amount"))).alias("cents")
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(list(_LIMIT_QUANTILES.values()))
    )
    limits = [
        (F.col("quantiles")[index] / 100).alias(name)
        for index, name in enumerate(_LIMIT_QUANTILES)
    ]
    return (
        filter_not_null(transactions, "merchant_id")
        .select("merchant_id", purchase_cents)
        .groupBy("merchant_id", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(
            F.count("cents").alias("txns"),
            F.kll_sketch_agg_bigint("cents", _SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("merchant_id")
        .agg(
            F.sum("txns").alias("txns"),
            F.kll_merge_agg_bigint("sketch", _SKETCH_SIZE).alias("sketch"),
        )
        .where(F.col("txns") >= min_txns)
        .withColumn("quantiles", quantiles)
        .select("merchant_id", "txns", *limits)
    )


def riskiest_merchants_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three riskiest merchants per category, adjusting for small sample sizes."""
    tables = Tables(spark, data_dir)
    return find_riskiest_merchants(tables.transactions, tables.labels)


def fraud_loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report merchants ranked by fraud loss, with their cumulative share of total losses."""
    tables = Tables(spark, data_dir)
    return loss_concentration(tables.transactions, tables.labels)


def heavy_hitter_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report merchants that account for at least 0.5 percent of a year's transaction volume."""
    return find_dominant_merchants(Tables(spark, data_dir).transactions)


def approx_merchant_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each merchant's approximate median, 95th and 99th percentile purchase amounts."""
    return estimate_amount_limits(Tables(spark, data_dir).transactions)

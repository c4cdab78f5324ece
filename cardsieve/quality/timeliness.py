"""Timeliness audits: late-arriving data and gaps in daily volume."""

from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.functions.constants import array_literal
from cardsieve.functions.rates import unrounded_pct
from cardsieve.functions.times import month_of
from cardsieve.operators.relational import filter_not_null, deduplicate_transactions
from cardsieve.operators.slicing import with_bucket_index
from cardsieve.plans.verdicts import latest_verdicts
from cardsieve.scratch import materialize
from cardsieve.sources.tables import Tables


def compute_arrival_lags(transactions: DataFrame, grace_days: int = 1) -> DataFrame:
    """Return the count of transactions more than `grace_days` late and the maximum lag for each month.

    Ids increase in arrival order, so a transaction's lag is the number of calendar days between its
    date and the high-water mark (the latest date seen so far). That mark is a step function of the id
    with at most one step per calendar day, so a small lookup avoids a global sort of the transactions.
    """
    transaction_days = filter_not_null(transactions, "date").select(
        "id", F.unix_date(F.to_date("date")).alias("day")
    )
    boundary_ids, high_water_marks = [], []
    for day, first_id in sorted(
        transaction_days.groupBy("day").min("id").collect(), key=itemgetter(1)
    ):
        if not high_water_marks or day > high_water_marks[-1]:
            boundary_ids.append(first_id)
            high_water_marks.append(day)
    arrivals = with_bucket_index(
        deduplicate_transactions(transaction_days),
        "steps",
        F.col("id"),
        array_literal(boundary_ids, "array<long>"),
        len(boundary_ids),
    )
    lag_days = F.get(
        array_literal(high_water_marks, "array<int>"), F.col("steps") - 1
    ) - F.col("day")
    return arrivals.groupBy(month_of(F.date_from_unix_date("day")).alias("month")).agg(
        F.count("*").alias("txns"),
        F.count_if(lag_days > grace_days).alias("late_txns"),
        F.max(lag_days).alias("max_lag_days"),
    )


def compute_verdict_delays(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the latest verdicts by delay, in whole weeks from transaction date to decision date.

    Verdicts dated before their transaction fall in week -1. `settled_pct` is the cumulative
    percentage of verdicts up to and including each week.
    """
    verdicts = materialize(
        latest_verdicts(updates).withColumnRenamed("transaction_id", "id"),
        "latest-verdicts",
    )
    delay_weeks = F.greatest(
        F.floor(F.datediff("decided_at", "date") / 7), F.lit(-1)
    ).cast("int")
    delays = (
        deduplicate_transactions(
            filter_not_null(transactions, "date").join(verdicts, "id"),
            delay_weeks.alias("delay_weeks"),
            "is_fraud",
        )
        .groupBy("delay_weeks")
        .agg(
            F.count("*").alias("verdicts"),
            F.count_if("is_fraud").alias("fraud_verdicts"),
        )
    )
    # Unpartitioned windows are safe here: the aggregate has only one row per week.
    running_total, total = (
        F.sum("verdicts").over(window)
        for window in (Window.orderBy("delay_weeks"), Window.partitionBy())
    )
    return delays.withColumn("settled_pct", unrounded_pct(running_total, total))


def detect_volume_gaps(transactions: DataFrame, lookback_weeks: int = 4) -> DataFrame:
    """Return actual and expected volume for every day in the data's date range, and flag gaps.

    `expected_txns` is the mean of the previous `lookback_weeks` non-empty days on the same weekday, or
    null if there are none. A gap is a day below half that mean and more than three standard deviations
    under it, assuming Poisson counts. Empty days do not lower the mean, so an outage stays flagged throughout.
    """
    daily_counts = (
        deduplicate_transactions(
            filter_not_null(transactions, "date"), F.to_date("date").alias("day")
        )
        .groupBy("day")
        .count()
    )
    # These windows stay small: the aggregate has only one row per day.
    day_before_next = F.coalesce(F.lead("day").over(Window.orderBy("day")) - 1, "day")
    rolling_mean = F.avg("count").over(
        Window.partitionBy(F.weekday("day"))
        .orderBy("day")
        .rowsBetween(1 - lookback_weeks, 0)
    )
    date_ranges = daily_counts.withColumns(
        {"until": day_before_next, "recent_mean": rolling_mean}
    )
    date_spine = date_ranges.withColumn(
        "txn_date", F.explode(F.sequence("day", "until"))
    )
    has_rows = F.col("txn_date") == F.col("day")
    preceding_window = (
        Window.partitionBy(F.weekday("txn_date"))
        .orderBy("txn_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = F.col("expected_txns")
    return date_spine.select(
        "txn_date",
        F.when(has_rows, F.col("count")).otherwise(0).alias("txns"),
        F.last(F.when(has_rows, F.col("recent_mean")), ignorenulls=True)
        .over(preceding_window)
        .alias("expected_txns"),
    ).withColumn(
        "is_gap",
        (
            F.col("txns") < F.least(expected / 2, expected - 3 * F.sqrt(expected))
        ).eqNullSafe(True),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of late-arriving transactions and the maximum lag in days for each month."""
    return compute_arrival_lags(Tables(spark, data_dir).transactions)


def verdict_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report verdict delays in weeks, showing how long a period's fraud rate takes to become final."""
    tables = Tables(spark, data_dir)
    return compute_verdict_delays(tables.transactions, tables.label_updates)


def daily_volume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volumes and flag days that look missing or incomplete, which the fraud rate would not reveal."""
    return detect_volume_gaps(Tables(spark, data_dir).transactions)

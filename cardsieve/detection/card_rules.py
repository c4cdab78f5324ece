"""Detection rules that compare a transaction with earlier or later ones on the same card.

Each rule finds the nearest relevant transaction in a single ordered pass, which avoids a
self-join on the card's transactions. Duplicate rows are counted once.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.money import cast_money_to_double
from cardsieve.functions.text import is_non_empty
from cardsieve.operators.labels import flag_fraud
from cardsieve.operators.measures import max_before, min_after, previous_value
from cardsieve.operators.relational import filter_not_null
from cardsieve.operators.sequences import annotate
from cardsieve.sources.tables import Tables

_TIME_ORDER = ["date", "id"]
_FAILURE_RUN_WINDOW = timedelta(minutes=30)


def repeated_charges(
    transactions: DataFrame, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find successful charges made at most `within` after one with the same card, merchant and amount."""
    keys = ["card_id", "merchant_id", "amount"]
    is_charge = ~is_non_empty(F.col("errors")) & (F.col("amount") > 0)
    charges = (
        filter_not_null(transactions, "card_id", "merchant_id", "date")
        .where(is_charge)
        .select(*keys, *_TIME_ORDER)
    )
    with_previous = annotate(
        charges,
        keys,
        _TIME_ORDER,
        like=transactions,
        previous=previous_value(F.struct(*_TIME_ORDER)),
    )
    duplicate_charges = with_previous.where(
        _is_within_interval("previous.date", "date", within)
    )
    return cast_money_to_double(
        duplicate_charges.select(
            "id",
            F.col("previous.id").alias("previous_id"),
            "card_id",
            "merchant_id",
            "date",
            "amount",
        )
    )


def match_refunds(
    transactions: DataFrame, within: timedelta = timedelta(days=90)
) -> DataFrame:
    """Match each refund to the latest eligible purchase with the same card, merchant and absolute amount."""
    keys = ["card_id", "merchant_id", "size"]
    order_by = ["date", "is_refund", "id"]
    with_refund_flag = transactions.withColumns(
        {"size": F.abs("amount"), "is_refund": F.col("amount") < 0}
    )
    payments = with_refund_flag.select(*keys, *order_by)
    is_refundable = (
        ~F.col("is_refund") & F.isnotnull("card_id") & F.isnotnull("merchant_id")
    )
    with_purchase = annotate(
        payments,
        keys,
        order_by,
        purchase=max_before(F.when(is_refundable, F.struct(*_TIME_ORDER))),
    )
    purchase = F.when(
        _is_within_interval("purchase.date", "date", within), F.col("purchase")
    )
    return with_purchase.where("is_refund").select(
        F.col("id").alias("refund_id"),
        (-F.col("size")).cast("double").alias("refund_amount"),
        purchase["id"].alias("purchase_id"),
        purchase["date"].alias("purchased_at"),
    )


def place_changes(
    transactions: DataFrame, within: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find transactions made at most `within` after the card's previous one, in a different state or country."""
    state = F.trim("merchant_state")
    with_location = filter_not_null(transactions, "card_id", "date").where(state != "")
    with_previous = annotate(
        with_location.select("card_id", *_TIME_ORDER, F.upper(state).alias("place")),
        keys=["card_id"],
        order=_TIME_ORDER,
        like=transactions,
        previous=previous_value(F.struct(*_TIME_ORDER, "place")),
    )
    location_changed = F.col("place") != F.col("previous.place")
    return with_previous.where(
        location_changed & _is_within_interval("previous.date", "date", within)
    ).select(
        "id",
        "card_id",
        "place",
        F.col("previous.id").alias("previous_id"),
        F.col("previous.place").alias("previous_place"),
    )


def failure_runs(
    transactions: DataFrame,
    within: timedelta = _FAILURE_RUN_WINDOW,
    min_attempts: int = 2,
) -> DataFrame:
    """Find successful transactions that follow at least `min_attempts` recent consecutive failures on the card."""
    is_failed = is_non_empty(F.col("errors")).alias("failed")
    with_next_success = annotate(
        filter_not_null(transactions, "card_id", "date").select(
            "card_id", *_TIME_ORDER, is_failed
        ),
        keys=["card_id"],
        order=_TIME_ORDER,
        like=transactions,
        success=min_after(F.when(~F.col("failed"), F.struct(*_TIME_ORDER))),
    )
    return (
        with_next_success.where(
            F.col("failed") & _is_within_interval("date", "success.date", within)
        )
        .groupBy(F.col("success.id").alias("id"), "card_id")
        .agg(
            F.count("*").alias("failed_attempts"),
            F.min("date").alias("first_failed_at"),
        )
        .where(F.col("failed_attempts") >= min_attempts)
    )


def find_successes_after_failures(
    transactions: DataFrame,
    labels: DataFrame,
    within: timedelta = _FAILURE_RUN_WINDOW,
    min_attempts: int = 2,
) -> DataFrame:
    """Return `failure_runs` with a fraud flag for each successful transaction."""
    return flag_fraud(failure_runs(transactions, within, min_attempts), labels)


def find_reactivations(
    transactions: DataFrame, labels: DataFrame, idle: timedelta = timedelta(days=180)
) -> DataFrame:
    """Find transactions made after the card was inactive for longer than `idle`."""
    with_previous = annotate(
        filter_not_null(transactions, "card_id", "date").select(
            "id", "card_id", "date", "amount"
        ),
        keys=["card_id"],
        order=_TIME_ORDER,
        like=transactions,
        last_used_at=previous_value(F.col("date")),
    )
    reactivations = with_previous.where(
        ~_is_within_interval("last_used_at", "date", idle)
    )
    return cast_money_to_double(flag_fraud(reactivations, labels))


def _is_within_interval(
    start_col: str, end_col: str, max_interval: timedelta
) -> Column:
    return F.col(end_col) - F.col(start_col) <= F.lit(max_interval)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges repeated within ten minutes with the same card, merchant and amount."""
    return repeated_charges(Tables(spark, data_dir).transactions)


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original purchase in the preceding 90 days, if any."""
    return match_refunds(Tables(spark, data_dir).transactions)


def rapid_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards used in two different states or countries within an hour."""
    return place_changes(Tables(spark, data_dir).transactions)


def failed_attempt_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful payments that directly follow several failed attempts, a sign of card testing."""
    tables = Tables(spark, data_dir)
    return find_successes_after_failures(tables.transactions, tables.labels)


def dormant_card_reactivations(
    spark: SparkSession, data_dir: str, idle_days: int = 180
) -> DataFrame:
    """Find reactivations of dormant cards, which their owners are unlikely to be monitoring."""
    tables = Tables(spark, data_dir)
    return find_reactivations(
        tables.transactions, tables.labels, timedelta(days=idle_days)
    )

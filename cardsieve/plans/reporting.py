"""Reporting tables: the standard report pack, a denormalized mart for ad-hoc analysis, and the merchant directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.analytics import standing
from cardsieve.analytics.amounts import amount_stats
from cardsieve.functions.money import cast_money_to_double
from cardsieve.functions.rates import count_total
from cardsieve.operators.labels import text_with_fraud_label
from cardsieve.operators.relational import (
    filter_not_null,
    deduplicate_transactions,
    sums,
    union_all,
)
from cardsieve.plans.optimized import optimized_transactions
from cardsieve.schemas import TRANSACTION_COLUMNS
from cardsieve.scratch import staged
from cardsieve.session import run_concurrently
from cardsieve.sources.layout import Layout
from cardsieve.sources.stored_table import StoredTable
from cardsieve.sources.tables import Tables

MART_COLUMNS = (
    "id",
    "date",
    "client_id",
    "card_id",
    "merchant_id",
    "merchant_state",
    "amount",
    "merchant_category",
    "card_brand",
    "card_type",
    "birth_year",
    "yearly_income",
    "is_fraud",
)


def write_reports(transactions: DataFrame, tables: Tables, output: Tables) -> DataFrame:
    """Overwrite the seven standard reports in `output` and return their control totals.

    Transactions and labels are joined once. The same pass pre-aggregates the pairs by each report's grouping
    column, and the reports are then built from this small set of subtotals.
    """
    reports = {
        "overall_fraud_rate": ("month", standing.overall_rate),
        "fraud_rate_by_category": (
            "mcc",
            partial(standing.rate_by_category, codes=tables.codes),
        ),
        "fraud_rate_by_card": (
            "card_id",
            partial(standing.rate_by_card, cards=tables.cards),
        ),
        "fraud_rate_by_state": ("merchant_state", standing.rate_by_state),
        "fraud_rate_by_hour": ("hour_of_day", standing.rate_by_hour),
        "amount_stats_by_label": ("amount", amount_stats),
        "monthly_fraud_trend": ("month", standing.monthly_trend),
    }
    group_columns = sorted({column for column, _ in reports.values()})
    summed_by = F.coalesce(
        *[F.when(F.grouping(column) == 0, column) for column in group_columns]
    ).alias("summed_by")
    subtotals = (
        standing.build_report_pairs(transactions, tables.labels)
        .groupingSets([[column] for column in group_columns], *group_columns)
        .agg(summed_by, *sums("total_txns", "fraud_txns", "legit_txns"))
    )

    with staged(subtotals, "report-subtotals") as staged_subtotals:

        def write_report(name: str) -> DataFrame:
            column, make_report = reports[name]
            report = make_report(staged_subtotals.where(F.col("summed_by") == column))
            return _compute_control_totals(
                name, output.stored(name).replace(report).read()
            )

        return union_all(run_concurrently(tables.spark, write_report, reports))


def _compute_control_totals(name: str, report: DataFrame) -> DataFrame:
    if "is_fraud" in report.columns:
        total_txns = F.col("txns")
        fraud_txns = F.when(F.col("is_fraud"), F.col("txns"))
    else:
        total_txns = F.col("total_txns")
        fraud_txns = F.col("fraud_txns")
    return report.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        count_total(total_txns).alias("total_txns"),
        count_total(fraud_txns).alias("fraud_txns"),
    )


def write_mart(
    tables: Tables, target: StoredTable, grain: str = "month"
) -> StoredTable:
    """Overwrite `target` with one row per transaction, enriched with its fraud label, category, card and customer.

    The card and customer tables grow with the data, so there is no broadcast hint: Spark broadcasts them while
    they are small, and otherwise uses a shuffle join with skew handling.
    """
    transactions = tables.transactions.select(
        "mcc", *[name for name in MART_COLUMNS if name in TRANSACTION_COLUMNS]
    )
    cards = tables.cards.select(F.col("id").alias("card_id"), "card_brand", "card_type")
    users = tables.users.select(
        F.col("id").alias("client_id"), "birth_year", "yearly_income"
    )
    mart = (
        standing.with_category(
            text_with_fraud_label(transactions, tables.labels), tables.codes
        )
        .join(cards, "card_id", "left")
        .join(users, "client_id", "left")
    )
    return target.replace(
        mart.select(*MART_COLUMNS), Layout(grain).sized_for(transactions)
    )


def merchant_directory(transactions: DataFrame) -> DataFrame:
    """Return one row per merchant with its activity and its top site (category, state and city) by transaction count."""
    site_columns = ["mcc", "merchant_state", "merchant_city"]
    site_stats = (
        deduplicate_transactions(
            filter_not_null(transactions, "merchant_id"),
            "merchant_id",
            *site_columns,
            "date",
        )
        .groupBy("merchant_id", *site_columns)
        .agg(
            F.count("*").alias("txns"),
            F.min("date").alias("earliest"),
            F.max("date").alias("latest"),
        )
    )
    top_site = F.min(F.struct(-F.col("txns"), *site_columns))
    return site_stats.groupBy("merchant_id").agg(
        *[top_site[name].alias(name) for name in site_columns],
        F.count("*").alias("sites"),
        F.sum("txns").alias("txns"),
        F.min("earliest").alias("first_txn_at"),
        F.max("latest").alias("last_txn_at"),
    )


def fraud_report_pack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the seven standard reports on the optimized fact table and write each one to a table."""
    tables = Tables(spark, data_dir)
    return write_reports(
        optimized_transactions(tables), tables, Tables.for_output(spark, output_dir)
    )


def build_labelled_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized table of transactions with their label, category, card and customer."""
    mart = write_mart(
        Tables(spark, data_dir),
        Tables.for_output(spark, output_dir).stored("labelled_mart"),
    )
    return cast_money_to_double(mart.read().select(*MART_COLUMNS))


def build_merchant_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a lookup table for the merchant ids in other reports, since no source provides one."""
    directory = merchant_directory(Tables(spark, data_dir).transactions)
    return (
        Tables.for_output(spark, output_dir)
        .stored("merchants")
        .replace(directory)
        .read()
    )

"""Update a warehouse incrementally, without a full reload.

Each step is atomic and idempotent, so an interrupted run can simply be rerun.
"""

from contextlib import suppress
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.functions.money import cast_money_to_double, sum_money
from cardsieve.functions.rates import rate_pct
from cardsieve.functions.times import month_of
from cardsieve.operators.labels import label_count_aggregates
from cardsieve.operators.relational import (
    filter_by_id_bounds,
    semi_join,
    filter_by_id_ranges,
    deduplicate_transactions,
    sums,
)
from cardsieve.plans.corrections import apply_batches, prepare_for_upserts
from cardsieve.plans.validation import EXPECTED_BAND, Band, FraudRateError
from cardsieve.plans.verdicts import deduplicate_labels, merge_verdicts
from cardsieve.schemas import OPTIMIZED_TRANSACTIONS
from cardsieve.scratch import staged
from cardsieve.sources.layout import Period
from cardsieve.sources.stored_table import StoredTable
from cardsieve.sources.tables import Tables

SUMMARY_TABLE = "monthly_totals"


@dataclass(frozen=True)
class Deliveries:
    """Incoming `transaction_updates`, `label_updates` and `card_transactions` rows, with numeric money columns."""

    corrections: DataFrame
    verdicts: DataFrame
    resent: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> Self:
        return cls(
            tables.typed("transaction_updates"),
            tables.label_updates,
            tables.typed("card_transactions"),
        )


def update_warehouse(
    warehouse: Tables, deliveries: Deliveries, band: Band = EXPECTED_BAND
) -> DataFrame:
    """Merge corrections, late-arriving verdicts and resent transactions, and return the updated monthly summary.

    Raises `FraudRateError`, after all writes are committed, if the overall fraud rate is outside the band.
    """
    facts, labels = _initialize_tables(warehouse, warehouse)
    totals = warehouse.stored("partition_totals")
    label_version_matches = totals.tag("label_version") == labels.version

    apply_batches(facts, deliveries.corrections)
    merge_verdicts(labels, warehouse.stored("label_decisions"), deliveries.verdicts)
    append_new_transactions(facts, deliveries.resent)

    # If another job or an interrupted run changed the labels, any partition's totals may be stale.
    stale = (
        _find_stale_periods(facts, totals, deliveries.verdicts)
        if label_version_matches
        else None
    )
    _recount(totals, facts, labels, stale)
    summary = (
        warehouse.stored(SUMMARY_TABLE)
        .replace(_summarize_by_month(totals.read(), band))
        .read()
    )

    overall_rate = rate_pct(F.sum("fraud_txns"), F.sum("labelled_txns"))
    rate, passed = summary.agg(overall_rate, band.holds(overall_rate)).first()
    if not passed:
        raise FraudRateError(rate, band)
    return summary


def append_new_transactions(facts: StoredTable, transactions: DataFrame) -> None:
    """Deduplicate and append transactions with new ids, checking all partitions since corrections can move rows."""
    # Force a sort-merge join: based on file size alone, Spark would broadcast millions of existing ids.
    existing_ids = filter_by_id_ranges(facts.read().select("id"), transactions).hint(
        "merge"
    )
    with staged(
        transactions.select("id").distinct().join(existing_ids, "id", "left_anti"),
        "unseen-ids",
    ) as new_ids:
        if not new_ids.isEmpty():
            facts.append(
                deduplicate_transactions(transactions.join(new_ids, "id", "left_semi"))
            )


def _initialize_tables(
    warehouse: Tables, source: Tables
) -> tuple[StoredTable, StoredTable]:
    """Return the warehouse's fact and label tables, building each from `source` unless already deduplicated by id."""
    facts = warehouse.stored(OPTIMIZED_TRANSACTIONS)
    labels = warehouse.stored("fraud_labels")
    if facts.tag("applied_batches") is None:
        prepare_for_upserts(
            source.transactions,
            facts,
            facts.layout.grain if facts.exists() else "month",
        )
    if not labels.tag("one_per_transaction"):
        labels.replace(deduplicate_labels(source.labels), one_per_transaction=True)
    return facts, labels


def _find_stale_periods(
    facts: StoredTable, totals: StoredTable, verdicts: DataFrame
) -> set[Period]:
    """Return the partitions modified since the totals were computed, plus those affected by `verdicts`."""
    affected_facts = semi_join(
        facts.read(), verdicts.select(F.col("transaction_id").alias("id")), "id"
    )
    return facts.periods_changed_since(
        totals.tag("fact_version")
    ) | facts.layout.periods(affected_facts)


def _recount(
    totals: StoredTable,
    facts: StoredTable,
    labels: StoredTable,
    stale: set[Period] | None,
) -> None:
    """Recompute totals for the `stale` partitions (all if None) and record the fact and label versions used."""
    period = F.col(facts.layout.partition_column).alias("period")
    transactions = facts.read(stale).select(
        "id", period, month_of("date").alias("month"), "amount", "last_batch_no"
    )
    # Both tables have one row per id, so no deduplication is needed.
    verdicts = filter_by_id_bounds(
        labels.read(), "transaction_id", transactions
    ).selectExpr("transaction_id AS id", "is_fraud")
    joined = transactions.join(
        verdicts.fillna({"is_fraud": False}).hint("shuffle_hash"), "id", "left"
    )
    new_totals = joined.groupBy(F.col("period").cast("string"), "month").agg(
        F.count("*").alias("txns"),
        F.count("last_batch_no").alias("updated_txns"),
        *label_count_aggregates(),
        sum_money("amount").alias("net_amount"),
    )
    if stale is not None:
        is_stale = F.when(F.isnull("period"), None in stale).otherwise(
            F.col("period").isin(stale - {None})
        )
        new_totals = new_totals.unionByName(totals.read().where(~is_stale))
    totals.replace(new_totals, fact_version=facts.version, label_version=labels.version)


def _summarize_by_month(totals: DataFrame, band: Band) -> DataFrame:
    monthly_totals = totals.groupBy("month").agg(
        *sums("txns", "updated_txns", "labelled_txns", "fraud_txns", "net_amount")
    )
    # An unpartitioned window is safe here because there is only one row per month.
    overall_rate = rate_pct(
        *[
            F.sum(name).over(Window.partitionBy())
            for name in ("fraud_txns", "labelled_txns")
        ]
    )
    monthly_rates = monthly_totals.withColumn(
        "fraud_rate_pct", rate_pct("fraud_txns", "labelled_txns")
    )
    return monthly_rates.withColumn("passed", band.holds(overall_rate))


def warehouse_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    band: Band = EXPECTED_BAND,
) -> DataFrame:
    """Merge corrections, verdicts and transactions from `data_dir` into a warehouse and return the monthly summary.

    A new warehouse is seeded with the folder's transactions and labels. `passed` is false if the rate is outside the band.
    """
    tables = Tables(spark, data_dir)
    warehouse = Tables.for_output(spark, output_dir)
    if not warehouse.stored("fraud_labels").exists():
        _initialize_tables(warehouse, tables)
    with suppress(FraudRateError):
        update_warehouse(warehouse, Deliveries.of(tables), band)
    return cast_money_to_double(warehouse.raw(SUMMARY_TABLE))

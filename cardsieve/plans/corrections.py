"""Reconciling new and corrected transactions against the fact table and upserting them into it."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.functions.money import cast_money_to_double
from cardsieve.operators.relational import (
    KeySet,
    semi_join,
    get_latest_records,
    deduplicate_transactions,
)
from cardsieve.operators.slicing import deduplicate_hot_keys
from cardsieve.schemas import OPTIMIZED_TRANSACTIONS, TRANSACTION_COLUMNS
from cardsieve.scratch import staged
from cardsieve.session import bounded_tasks
from cardsieve.sources.layout import get_fact_layout
from cardsieve.sources.stored_table import StoredTable
from cardsieve.sources.tables import Tables

log = logging.getLogger(__name__)

VERSIONED_COLUMNS = (*TRANSACTION_COLUMNS, "last_batch_no")


def classify_updates(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify the latest update per id as `new`, `changed` or `unchanged`, and list the changed columns."""
    matched_df = deduplicate_transactions(
        semi_join(transactions, updates, "id").select(*TRANSACTION_COLUMNS)
    )
    existing_df = matched_df.select(
        "id", F.struct(*TRANSACTION_COLUMNS).alias("loaded")
    )
    column_diffs = [
        F.when(~F.col(name).eqNullSafe(F.col("loaded")[name]), name)
        for name in sorted(TRANSACTION_COLUMNS)
    ]
    changed_cols = F.when(F.col("loaded").isNotNull(), F.concat_ws(",", *column_diffs))
    latest_updates = get_latest_records(updates, ["id"], ["batch_no", "update_id"])
    diff_df = latest_updates.join(existing_df, "id", "left").select(
        "id", changed_cols.alias("changes")
    )
    status = (
        F.when(F.col("changes").isNull(), "new")
        .when(F.col("changes") == "", "unchanged")
        .otherwise("changed")
    )
    return diff_df.select(
        "id",
        status.alias("status"),
        F.nullif("changes", F.lit("")).alias("changed_columns"),
    )


def prepare_for_upserts(
    transactions: DataFrame, target: StoredTable, grain: str = "month"
) -> StoredTable:
    """Overwrite `target` with deduplicated transactions in the optimized layout, adding `last_batch_no`."""
    versioned_df = deduplicate_hot_keys(transactions, "id").withColumn(
        "last_batch_no", F.lit(None).cast("int")
    )
    layout = get_fact_layout(grain).sized_for(transactions)
    with bounded_tasks(transactions.sparkSession, transactions.count()):
        return target.replace(
            versioned_df.select(*VERSIONED_COLUMNS),
            layout,
            distinct=True,
            applied_batches=[],
        )


def apply_batches(table: StoredTable, updates: DataFrame) -> list[int]:
    """Upsert pending batches in order and return their batch numbers.

    A batch rewrites only the old and new partitions of its rows. Each batch is a single commit that also
    records its number, so an interrupted run resumes where it left off. Rows written by a later batch
    are never overwritten, so batches may arrive out of order.
    """
    applied_batches = table.tag("applied_batches")
    layout = table.layout
    with staged(
        _get_effective_updates(
            table, updates.where(~F.col("batch_no").isin(applied_batches))
        ),
        "update-moves",
    ) as effective_updates:
        period = F.explode(
            F.array(
                *[
                    layout.period_of(time_col).cast("string")
                    for time_col in ("date", "earlier_date")
                ]
            )
        )
        batch_periods = (
            effective_updates.withColumn("period", period)
            .groupBy("last_batch_no")
            .agg(F.collect_set(F.struct("period")))
        )
        pending_batches = {
            batch_no: {row.period for row in periods}
            for batch_no, periods in sorted(batch_periods.collect())
        }
        for batch_no, affected_periods in pending_batches.items():
            batch_df = effective_updates.where(F.col("last_batch_no") == batch_no)
            replaced_ids = KeySet(batch_df.where("replaces").select("id"))
            applied_batches.append(batch_no)
            table.delete(
                {"id": replaced_ids},
                affected_periods,
                batch_df.select(*VERSIONED_COLUMNS),
                applied_batches=applied_batches,
            )
            log.info(
                "Batch %d rewrote %d partitions of %s",
                batch_no,
                len(affected_periods),
                table.path,
            )
    return list(pending_batches)


def _get_effective_updates(table: StoredTable, updates: DataFrame) -> DataFrame:
    """Return the latest update per id and batch, keeping only inserts and those newer than the stored version.

    `earlier_date` is the date of the version being replaced. Updates do not identify that version's
    partition, so a single table scan looks it up for all batches.
    `replaces` is false for the first version of an id.
    """
    existing_df = semi_join(table.read(), updates, "id").select(
        "id", F.struct("date", "last_batch_no").alias("stored")
    )
    versions = get_latest_records(
        updates, ["id", "batch_no"], ["update_id"]
    ).withColumnRenamed("batch_no", "last_batch_no")
    current_version = F.struct("date", "last_batch_no")
    # Window partitions stay small: each id has at most one row per batch here.
    previous_version = F.coalesce(
        F.lag(current_version).over(Window.partitionBy("id").orderBy("last_batch_no")),
        "stored",
    )
    return (
        versions.join(existing_df, "id", "left")
        .where(
            F.coalesce(
                F.col("last_batch_no") > F.col("stored.last_batch_no"), F.lit(True)
            )
        )
        .withColumns(
            {
                "replaces": previous_version.isNotNull(),
                "earlier_date": F.coalesce(previous_version, current_version)["date"],
            }
        )
        .select(*VERSIONED_COLUMNS, "replaces", "earlier_date")
        .sortWithinPartitions("last_batch_no")
    )


def reconcile_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming transactions as new, changed or unchanged relative to those already loaded."""
    tables = Tables(spark, data_dir)
    return classify_updates(tables.transactions, tables.typed("transaction_updates"))


def upsert_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grain: str = "month",
) -> DataFrame:
    """Upsert batches of new and corrected transactions into the optimized fact table.

    Rerunning with the same `output_dir` applies only the pending batches.
    """
    tables = Tables(spark, data_dir)
    table = Tables.for_output(spark, output_dir).stored(OPTIMIZED_TRANSACTIONS)
    if table.tag("applied_batches") is None:
        prepare_for_upserts(tables.transactions, table, grain)
    apply_batches(table, tables.typed("transaction_updates"))
    return cast_money_to_double(table.read().select(*VERSIONED_COLUMNS))

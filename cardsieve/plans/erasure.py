"""Erase former customers from a warehouse, along with their cards, transactions and labels."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.relational import KeySet, union_all, without
from cardsieve.plans.load import SOURCES
from cardsieve.schemas import OPTIMIZED_TRANSACTIONS
from cardsieve.scratch import materialize, scratch_scope
from cardsieve.session import create_small_df
from cardsieve.sources.layout import clustered
from cardsieve.sources.tables import Tables

log = logging.getLogger(__name__)

# Tables subject to erasure, mapped to their entity type and the column that holds the entity's id.
ERASURE_TABLES = {
    "card_users": ("client", "id"),
    "cards": ("card", "id"),
    "card_transactions": ("transaction", "id"),
    OPTIMIZED_TRANSACTIONS: ("transaction", "id"),
    "fraud_labels": ("transaction", "transaction_id"),
}
_TRANSACTION_TABLES = ("card_transactions", OPTIMIZED_TRANSACTIONS)
_PENDING_TABLE = "pending_erasures"
_CLUSTER_COLUMNS_BY_TABLE = {source.table: source.cluster_by for source in SOURCES}


def find_former_clients(users: DataFrame, cards: DataFrame, cutoff: date) -> DataFrame:
    """Return the `id` of each cardholder whose cards all expired before `cutoff`. A null expiry counts as active."""
    has_expired = F.coalesce(F.col("expires") < F.lit(cutoff), F.lit(False))
    cardholders = cards.groupBy(F.col("client_id").alias("id")).agg(
        F.bool_and(has_expired).alias("is_former")
    )
    return users.select("id").join(cardholders.where("is_former"), "id", "left_semi")


def erase_clients(spark: SparkSession, warehouse_dir: str, cutoff: date) -> DataFrame:
    """Erase former clients from `ERASURE_TABLES` and return each table's row counts before and after.

    The ids to erase are persisted before any table is modified, so an interrupted run can be resumed even if
    the rows they were derived from are already deleted. Tables derived from these five must be rebuilt afterwards.

    Superseded files are deleted only if this run wrote them. Files from earlier runs still contain the erased rows:
    erasure is complete once your retention job has deleted the folders returned by `list_folders_to_purge`.
    """
    tables = Tables(spark, warehouse_dir)
    pending_table = tables.stored(_PENDING_TABLE)
    with scratch_scope(spark):
        pending_ids = (
            pending_table.read()
            if pending_table.exists()
            else create_small_df(spark, [], "kind string, erased_id long")
        )
        ids = pending_table.replace(
            _find_ids_to_erase(tables, cutoff, pending_ids).distinct()
        ).read()
        keys_by_kind = {
            kind: KeySet(_filter_ids_by_kind(ids, kind))
            for kind in ("client", "card", "transaction")
        }
        # Process tables sequentially so that their broadcasts are not all in memory at once.
        counts = [
            _erase_from_table(tables, name, keys_by_kind) for name in ERASURE_TABLES
        ]
    pending_table.replace(ids.limit(0)).free_own_folders()
    if folders_to_purge := list_folders_to_purge(spark, warehouse_dir):
        log.warning(
            "%d replaced folders of earlier runs may still hold erased rows and must be removed",
            len(folders_to_purge),
        )
    return create_small_df(
        spark,
        counts,
        "table_name string, rows_before long, rows_erased long, rows_after long",
    )


def list_folders_to_purge(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """List the unreferenced folders that may still contain erased rows or their ids."""
    stored_tables = map(
        Tables(spark, warehouse_dir).stored, (*ERASURE_TABLES, _PENDING_TABLE)
    )
    return [
        folder
        for table in stored_tables
        if table.exists()
        for folder in table.unused_folders()
    ]


def _filter_ids_by_kind(ids: DataFrame, kind: str) -> DataFrame:
    return ids.where(F.col("kind") == kind).select("erased_id")


def _find_ids_to_erase(
    tables: Tables, cutoff: date, pending_ids: DataFrame
) -> DataFrame:
    """Return `kind` and `erased_id` for former clients and `pending_ids`, cascading to their cards and transactions."""

    def materialize_with_pending(df: DataFrame, kind: str) -> DataFrame:
        return materialize(
            df.select("id").union(_filter_ids_by_kind(pending_ids, kind)),
            f"former-{kind}s",
        )

    client_ids = materialize_with_pending(
        find_former_clients(tables.users, tables.cards, cutoff), "client"
    )
    client_keys = KeySet(client_ids)
    card_ids = materialize_with_pending(
        client_keys.pick(tables.cards, "client_id"), "card"
    )
    transactions = union_all(
        tables.raw(name).select("id", "client_id", "card_id")
        for name in _TRANSACTION_TABLES
    )
    txn_ids = (
        client_keys.pick(transactions, "client_id")
        .union(KeySet(card_ids).pick(transactions, "card_id"))
        .select("id")
    )
    ids_by_kind = {
        "client": client_ids,
        "card": card_ids,
        "transaction": txn_ids.union(_filter_ids_by_kind(pending_ids, "transaction")),
    }
    return union_all(
        ids.select(F.lit(kind), "id").toDF("kind", "erased_id")
        for kind, ids in ids_by_kind.items()
    )


def _get_transaction_erasure_keys(
    transactions: DataFrame, keys_by_kind: dict[str, KeySet]
) -> dict[str, KeySet]:
    """Return the delete keys by column: client and card ids, plus any pending transaction ids they do not cover.

    Clients and cards are far fewer than their transactions. Only ids are shuffled to find the remaining
    transactions, such as one whose client or card differs between the tables.
    """
    owner_keys = {"client_id": keys_by_kind["client"], "card_id": keys_by_kind["card"]}
    unmatched_ids = keys_by_kind["transaction"].pick(
        without(transactions, owner_keys).select("id"), "id"
    )
    return owner_keys | {"id": KeySet(materialize(unmatched_ids, "stray-ids"))}


def _erase_from_table(
    tables: Tables, name: str, keys_by_kind: dict[str, KeySet]
) -> tuple[str, int, int, int]:
    """Rewrite the partitions of a table that contain ids to erase, preserving its layout and tags."""
    table, (kind, key_column) = tables.stored(name), ERASURE_TABLES[name]
    df, layout = table.read(), table.layout
    delete_keys = (
        _get_transaction_erasure_keys(df, keys_by_kind)
        if name in _TRANSACTION_TABLES
        else {key_column: keys_by_kind[kind]}
    )
    count_before = df.count()
    rows_to_delete = union_all(
        keys.pick(df, column) for column, keys in delete_keys.items()
    )
    if not rows_to_delete.isEmpty():
        periods = layout.periods(rows_to_delete) if layout else {None}
        if _CLUSTER_COLUMNS_BY_TABLE.get(name):
            table.replace_periods(
                clustered(
                    without(table.read(periods), delete_keys),
                    *_CLUSTER_COLUMNS_BY_TABLE[name],
                ),
                periods,
            )
        else:
            table.delete(delete_keys, periods)
    table.free_own_folders()
    count_after = table.read().count()
    return name, count_before, count_before - count_after, count_after

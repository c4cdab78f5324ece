"""Test incremental warehouse updates, client data erasure and file compaction."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardsieve.cli import main
from cardsieve.plans import incremental
from cardsieve.plans.compaction import compact_table
from cardsieve.plans.erasure import ERASURE_TABLES, erase_clients, list_folders_to_purge
from cardsieve.plans.incremental import SUMMARY_TABLE, Deliveries, update_warehouse
from cardsieve.plans.optimized import optimize
from cardsieve.plans.validation import Band, FraudRateError
from cardsieve.schemas import OPTIMIZED_TRANSACTIONS
from cardsieve.sources import stored_table
from cardsieve.sources.layout import get_fact_layout
from cardsieve.sources.stored_table import StoredTable
from cardsieve.sources.tables import Tables
from cardsieve.streaming.jobs import STREAMS
from tests.awkward_tables import write_parquet
from tests.compare import get_physical_plan, rows_of
from tests.frames import (
    commit_fails,
    make_labels_df,
    make_table_df,
    make_transactions_df,
)

JANUARY, MARCH, MAY = (datetime(2019, month, 9) for month in (1, 3, 5))
CUTOFF = date(2021, 1, 1)
EXPIRED = date(2020, 12, 31)


@pytest.fixture
def warehouse(spark, tmp_path) -> Tables:
    """Build a warehouse in which only client 1 is eligible for erasure.

    Client 2 has a card with no expiry date, client 3's card expires on the cutoff date, and client 4 has no cards.
    """
    tables = Tables(spark, str(tmp_path))
    expiries = [(1, EXPIRED), (2, EXPIRED), (2, None), (3, CUTOFF), (99, EXPIRED)]
    cards = [
        {"id": id_, "client_id": client_id, "expires": expiry}
        for id_, (client_id, expiry) in enumerate(expiries, start=10)
    ]
    former_client_txn = {"id": 1, "date": JANUARY, "client_id": 1, "amount": "$1.50"}
    other_txns = (
        {"id": 2, "date": MARCH, "client_id": 2, "card_id": 10},
        {"id": 3, "date": MARCH, "card_id": 14},
        {"id": 4},
    )
    tables.stored("card_users").replace(
        make_table_df(spark, "card_users", [{"id": id_} for id_ in (1, 2, 3, 4)])
    )
    tables.stored("cards").replace(make_table_df(spark, "cards", cards))
    tables.stored("card_transactions").replace(
        make_transactions_df(spark, former_client_txn, former_client_txn, *other_txns)
    )
    tables.stored("fraud_labels").replace(
        make_labels_df(spark, (1, True), (2, False), (3, None), (77, True))
    )
    optimize(
        tables.raw("card_transactions"), tables.stored(OPTIMIZED_TRANSACTIONS), "day"
    )
    return tables


def make_deliveries(spark, corrections=(), verdicts=(), transactions=()) -> Deliveries:
    rows_by_table = {
        "transaction_updates": corrections,
        "label_updates": verdicts,
        "card_transactions": transactions,
    }
    return Deliveries(
        *[
            make_table_df(spark, name, list(rows))
            for name, rows in rows_by_table.items()
        ]
    )


def read_ids_from_files(warehouse: Tables) -> list[set[int]]:
    """Return the IDs in each erasure table's Parquet files, including unreferenced files."""
    return [
        {
            id_
            for file in Path(warehouse.folder, name).rglob("*.parquet")
            for id_ in read_parquet_column(file, key)
        }
        for name, (_, key) in ERASURE_TABLES.items()
    ]


def read_parquet_column(file: Path | str, column: str) -> list:
    return (
        pq.ParquetFile(str(file).removeprefix("file://"))
        .read([column])[column]
        .to_pylist()
    )


def test_update_recovers_from_failure_and_recounts_only_changed_partitions(
    spark, warehouse
):
    def read_monthly_summary() -> set[tuple]:
        summary = warehouse.raw(SUMMARY_TABLE)
        return set(
            rows_of(
                summary.select(
                    F.month("month"),
                    "txns",
                    "updated_txns",
                    "labelled_txns",
                    "fraud_txns",
                )
            )
        )

    label_update = {
        "update_id": 1,
        "transaction_id": 4,
        "is_fraud": True,
        "decided_at": MAY,
    }
    with commit_fails(warehouse.stored("partition_totals")), pytest.raises(OSError):
        update_warehouse(warehouse, make_deliveries(spark, verdicts=[label_update]))
    with pytest.raises(FraudRateError):
        update_warehouse(warehouse, make_deliveries(spark))
    assert read_monthly_summary() == {
        (1, 1, 0, 1, 1),
        (3, 2, 0, 2, 0),
        (None, 1, 0, 1, 1),
    }

    date_correction = {"update_id": 1, "batch_no": 1, "id": 1, "date": MAY}
    resent_txns = [{"id": 1, "date": JANUARY}, *[{"id": 5, "date": MAY}] * 2]
    next_batch = make_deliveries(
        spark,
        [date_correction],
        [label_update | {"update_id": 2, "is_fraud": None}],
        resent_txns,
    )
    for stale_partitions in ({"2019-01-09", "2019-05-09", None}, {None}):
        with patch.object(
            incremental, "_recount", wraps=incremental._recount
        ) as recount_spy:
            update_warehouse(warehouse, next_batch, Band(0, 100))
        assert recount_spy.call_args.args[-1] == stale_partitions
        assert read_monthly_summary() == {
            (3, 2, 0, 2, 0),
            (5, 2, 1, 1, 1),
            (None, 1, 0, 0, 0),
        }


def test_recount_joins_labels_without_grouping_by_id(spark, warehouse):
    with patch.object(
        StoredTable, "_write", autospec=True, side_effect=StoredTable._write
    ) as write_spy:
        summary = update_warehouse(warehouse, make_deliveries(spark), Band(0, 100))
    (totals,) = [
        call.args[1]
        for call in write_spy.call_args_list
        if call.args[0].path.endswith("partition_totals")
    ]
    assert "keys=[id#" not in get_physical_plan(totals, "simple")
    assert rows_of(summary.select("txns", "labelled_txns", "fraud_txns")) == [
        (1, 0, 0),
        (1, 1, 1),
        (2, 2, 0),
    ]


def test_interrupted_erasure_resumes_and_purges_rows_from_all_files(spark, warehouse):
    with commit_fails(warehouse.stored("fraud_labels")), pytest.raises(OSError):
        erase_clients(spark, warehouse.folder, CUTOFF)
    assert ("fraud_labels", 4, 2, 2) in rows_of(
        erase_clients(spark, warehouse.folder, CUTOFF)
    )
    assert read_ids_from_files(warehouse) == [
        {2, 3, 4},
        {11, 12, 13, 14},
        {3, 4},
        {3, 4},
        {3, 77},
    ]
    assert list_folders_to_purge(spark, warehouse.folder) == []
    assert warehouse.stored(OPTIMIZED_TRANSACTIONS).layout.grain == "day"
    assert {
        row.rows_erased
        for row in erase_clients(spark, warehouse.folder, CUTOFF).collect()
    } == {0}


@pytest.mark.parametrize("most_keys", [0, 1])
def test_erasure_does_not_broadcast_large_key_sets(
    spark, warehouse, monkeypatch, most_keys
):
    monkeypatch.setattr("cardsieve.operators.relational.MAX_BROADCAST_KEYS", most_keys)
    with patch.object(
        StoredTable, "_write", autospec=True, side_effect=StoredTable._write
    ) as write_spy:
        erase_clients(spark, warehouse.folder, CUTOFF)
    plans = {
        Path(call.args[0].path).name: get_physical_plan(call.args[1])
        for call in write_spy.call_args_list
    }
    assert "Broadcast" not in plans["fraud_labels"]
    assert ("SortMergeJoin" in plans["card_transactions"]) == (most_keys == 0)
    assert read_ids_from_files(warehouse) == [
        {2, 3, 4},
        {11, 12, 13, 14},
        {3, 4},
        {3, 4},
        {3, 77},
    ]


def test_transaction_is_erased_from_both_tables_when_only_one_references_client(
    spark, warehouse
):
    warehouse.stored("card_transactions").append(
        make_transactions_df(spark, {"id": 8, "client_id": 1})
    )
    warehouse.stored(OPTIMIZED_TRANSACTIONS).append(
        make_transactions_df(spark, {"id": 8, "date": MAY, "client_id": 2})
    )
    erase_clients(spark, warehouse.folder, CUTOFF)
    assert read_ids_from_files(warehouse)[2:4] == [{3, 4}, {3, 4}]


def test_files_from_previous_runs_are_listed_for_purge_but_not_deleted(
    spark, warehouse
):
    existing_files = set(Path(warehouse.folder).rglob("*.parquet"))
    with patch.dict(stored_table._own_folders, clear=True):
        assert (OPTIMIZED_TRANSACTIONS, 5, 3, 2) in rows_of(
            erase_clients(spark, warehouse.folder, CUTOFF)
        )
    purge_dirs = tuple(list_folders_to_purge(spark, warehouse.folder))
    assert all(file.exists() for file in existing_files)
    assert [
        read_parquet_column(file, "id")
        for file in existing_files
        if not str(file).startswith(purge_dirs)
    ] == [[4]]


def test_compaction_merges_small_files_atomically_without_duplicates(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(
        make_transactions_df(spark, {"id": 0, "date": JANUARY}),
        get_fact_layout(),
        batch_id=7,
    )
    january_files = table.read().inputFiles()
    for id_ in (1, 2, 3):
        table.append(
            make_transactions_df(
                spark, {"id": id_, "date": MAY, "mcc": -id_}, {"id": 9}
            )
        )
    original_rows = rows_of(table.read())
    with commit_fails(table), pytest.raises(OSError):
        compact_table(table)
    assert rows_of(table.read()) == original_rows
    assert set(rows_of(compact_table(table, free=True))) == {
        ("2019-01-01", 1, 1),
        ("2019-05-01", 3, 1),
        (None, 3, 1),
    }
    assert (rows_of(table.read()), table.tag("batch_id"), table.unused_folders()) == (
        original_rows,
        7,
        [],
    )
    assert table.read({"2019-01-01"}).inputFiles() == january_files
    assert read_parquet_column(*table.read({"2019-05-01"}).inputFiles(), "mcc") == [
        -3,
        -2,
        -1,
    ]


def test_stream_resumes_after_compaction(spark, tmp_path):
    tables = Tables(spark, str(tmp_path / "warehouse"))
    for batch_no in (1, 2, 3):
        rows = [{"id": id_, "date": MAY} for id_ in range(batch_no)]
        write_parquet(
            tmp_path / f"inbox/card_transactions/{batch_no}", "card_transactions", rows
        )
        STREAMS["transactions"](str(tmp_path / "inbox"), tables).awaitTermination()
        compact_table(tables.stored(OPTIMIZED_TRANSACTIONS), free=True)
    assert sorted(read_parquet_column(*tables.transactions.inputFiles(), "id")) == [
        0,
        1,
        2,
    ]


def test_cli_runs_erase_and_update_commands(spark, warehouse, empty_dir):
    assert main(["erase", warehouse.folder, str(CUTOFF)]) == 0
    assert main(["update", empty_dir, warehouse.folder]) == 1
    assert (
        rows_of(warehouse.raw(SUMMARY_TABLE).select("txns", "passed"))
        == [(1, False)] * 2
    )


def test_compaction_splits_large_partition_by_target_size_and_is_idempotent(
    spark, tmp_path
):
    seed_df = make_transactions_df(spark, {"id": 0, "date": MAY})
    table = StoredTable(spark, str(tmp_path)).create_if_missing(
        seed_df.schema, get_fact_layout()
    )
    for offset in range(6):
        table.append(
            seed_df.withColumn(
                "mcc", F.explode(F.sequence(F.lit(offset), F.lit(599), F.lit(6)))
            )
        )
    target_bytes = sum(folder.size for folder in table.folder_sizes()) * 2 // 3
    assert rows_of(compact_table(table, target_bytes)) == [("2019-05-01", 6, 2)]
    files = sorted(table.read().inputFiles())
    assert [mcc for file in files for mcc in read_parquet_column(file, "mcc")] == list(
        range(600)
    )
    assert rows_of(compact_table(table, target_bytes)) == [("2019-05-01", 2, 2)]
    assert sorted(table.read().inputFiles()) == files

"""Tests for upserts, late-arriving label updates and publishing: rewrite scope, failure recovery and idempotency."""

from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from cardsieve.plans.corrections import apply_batches, prepare_for_upserts
from cardsieve.plans.validation import Band, publish_years
from cardsieve.plans.verdicts import (
    deduplicate_labels,
    merge_label_updates,
    merge_verdicts,
    restated_monthly_trend,
)
from cardsieve.session import scoped_settings
from cardsieve.sources.stored_table import StoredTable
from cardsieve.sources.tables import Tables
from tests.compare import get_physical_plan, rows_of
from tests.frames import (
    commit_fails,
    make_labels_df,
    make_table_df,
    make_transactions_df,
)


def version(id_: int, month: int, **extra_fields: object) -> dict:
    return {"id": id_, "date": datetime(2019, month, 1), **extra_fields}


def read_versions(table: StoredTable) -> list[tuple]:
    return rows_of(table.read().selectExpr("id", "month(txn_month)", "last_batch_no"))


@pytest.fixture
def output(spark, tmp_path) -> Tables:
    return Tables(spark, str(tmp_path))


@pytest.fixture
def facts(spark, output) -> StoredTable:
    source_df = make_transactions_df(spark, version(1, 1), version(2, 2), version(2, 2))
    return prepare_for_upserts(source_df, output.stored("facts"))


@pytest.fixture
def updates(spark):
    """Batch 1 moves a transaction to March. Batch 2 moves it to April and inserts a new transaction."""
    rows = [
        version(2, 3, batch_no=1, update_id=9),
        version(2, 4, batch_no=2, update_id=2),
        version(2, 5, batch_no=2, update_id=1),
        version(3, 4, batch_no=2, update_id=3),
    ]
    return make_table_df(spark, "transaction_updates", rows)


UPDATED_VERSIONS = [(1, 1, None), (2, 4, 2), (3, 4, 2)]


def test_upsert_moves_row_without_rewriting_unaffected_partitions(facts, updates):
    january_files = facts.read(["2019-01-01"]).inputFiles()
    assert apply_batches(facts, updates) == [1, 2]
    assert read_versions(facts) == UPDATED_VERSIONS
    assert facts.read(["2019-01-01"]).inputFiles() == january_files


def test_upsert_resumes_from_last_committed_batch(facts, updates):
    with commit_fails(facts, after=1), pytest.raises(OSError):
        apply_batches(facts, updates)
    assert read_versions(facts) == [(1, 1, None), (2, 3, 1)]
    assert (apply_batches(facts, updates), apply_batches(facts, updates)) == ([2], [])
    assert read_versions(facts) == UPDATED_VERSIONS


def test_upsert_handles_out_of_order_and_replayed_batches(facts, updates):
    for batch_no in (2, 1, 2):
        apply_batches(facts, updates.where(f"batch_no = {batch_no}"))
    assert read_versions(facts) == UPDATED_VERSIONS


def test_deduplication_and_clustering_share_one_shuffle(spark, output):
    source_df = make_transactions_df(
        spark, version(1, 1), version(2, 1), version(1, 1), {"id": 3}, {"id": 3}
    )
    with patch.object(
        StoredTable, "_write", autospec=True, side_effect=StoredTable._write
    ) as write_spy:
        facts = prepare_for_upserts(source_df, output.stored("facts"))
    assert (
        get_physical_plan(write_spy.call_args.args[1], "simple").count("Exchange") == 1
    )
    assert read_versions(facts) == [(1, 1, None), (2, 1, None), (3, None, None)]


def test_hot_key_is_deduplicated_to_one_row(spark, output, tiny_slices):
    source_df = make_transactions_df(
        spark, *[version(1, 1)] * 500, version(2, 2), version(2, 2)
    )
    assert read_versions(prepare_for_upserts(source_df, output.stored("facts"))) == [
        (1, 1, None),
        (2, 2, None),
    ]


@pytest.mark.parametrize(("most_keys", "file_rows"), [(1, [1, 79_999]), (0, [80_000])])
def test_upsert_copies_large_file_only_when_keys_fit_broadcast_limit(
    spark, output, monkeypatch, most_keys, file_rows
):
    monkeypatch.setattr("cardsieve.operators.relational.MAX_BROADCAST_KEYS", most_keys)
    columns = (
        "id",
        "xxhash64(id) AS mcc",
        "make_timestamp_ntz(2019, 1, 1, 0, 0, 0) AS date",
    )
    df = (
        spark.range(80_000)
        .selectExpr(*columns)
        .unionByName(make_transactions_df(spark), allowMissingColumns=True)
    )
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        facts = prepare_for_upserts(df, output.stored("facts"))
        apply_batches(
            facts,
            make_table_df(
                spark,
                "transaction_updates",
                [version(7, 1, mcc=0, batch_no=1, update_id=1)],
            ),
        )
    paths = [file.removeprefix("file://") for file in facts.read().inputFiles()]
    codes_per_file = [pq.ParquetFile(path).read()["mcc"].to_pylist() for path in paths]
    assert sorted(map(len, codes_per_file)) == file_rows and all(
        codes == sorted(codes) for codes in codes_per_file
    )
    assert rows_of(facts.read().where("id = 7").select("mcc", "last_batch_no")) == [
        (0, 1)
    ]


def test_label_merge_handles_out_of_order_updates_and_failed_commit(
    spark, awkward_dir, output
):
    catalog = Tables(spark, awkward_dir)
    labels = output.stored("labels").replace(deduplicate_labels(catalog.labels))
    decisions = output.stored("decisions")
    newer_df, older_df = (
        catalog.label_updates.where(f"year(decided_at) {op} 2016") for op in (">=", "<")
    )
    original_rows = rows_of(labels.read())
    with commit_fails(labels), pytest.raises(OSError):
        merge_verdicts(labels, decisions, newer_df)
    assert rows_of(labels.read()) == original_rows
    for batch_df in (newer_df, older_df):
        merge_verdicts(labels, decisions, batch_df)
    assert rows_of(labels.read()) == rows_of(merge_label_updates(spark, awkward_dir))


@pytest.mark.parametrize("job", [merge_label_updates, restated_monthly_trend])
def test_label_update_jobs_are_idempotent(spark, awkward_dir, output, job):
    assert rows_of(job(spark, awkward_dir, output.folder)) == rows_of(
        job(spark, awkward_dir, output.folder)
    )


def test_publish_keeps_existing_rows_for_failing_year_and_replaces_passing_year(
    spark, output
):
    published = output.stored("published")
    quarantined = output.stored("held")

    def publish_batch(first_id: int, *fraud_flags: bool) -> None:
        timestamps = [datetime(2018, 12, 31, 23), datetime(2019, 1, 1), None]
        df = make_transactions_df(
            spark,
            *[{"id": id_, "date": ts} for id_, ts in enumerate(timestamps, first_id)],
        )
        publish_years(
            df,
            make_labels_df(spark, *enumerate(fraud_flags, first_id)),
            published,
            quarantined,
            Band(0, 1),
        )

    publish_batch(1, False, True, False)
    publish_batch(11, True, False, False)
    assert rows_of(published.read().selectExpr("id", "year(date)")) == [
        (1, 2018),
        (12, 2019),
        (13, None),
    ]
    assert rows_of(quarantined.read().selectExpr("id", "year(date)")) == [(11, 2018)]

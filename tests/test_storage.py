"""Test atomic table writes and the storage of intermediate tables in the shared directory."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from cardsieve.files import Location, RecordLog
from cardsieve.scratch import materialize, scratch_scope, get_shared_folder, staged
from cardsieve.session import create_small_df
from cardsieve.sources.layout import Layout
from cardsieve.sources.stored_table import StoredTable
from tests.compare import rows_of
from tests.frames import commit_fails


def make_dated_df(spark, *rows: tuple[int, int | None]):
    """Build a DataFrame from (id, month) tuples, dated the first of that month in 2019."""
    dated_rows = [(id_, month and datetime(2019, month, 1)) for id_, month in rows]
    return create_small_df(spark, dated_rows, "id long, date timestamp_ntz")


def ids(df) -> list[int]:
    return [id_ for (id_,) in rows_of(df.select("id"))]


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "table")).replace(
        make_dated_df(spark, (1, 1), (2, 2), (3, None)), Layout()
    )


def test_failure_before_commit_preserves_existing_rows(spark, table):
    with commit_fails(table), pytest.raises(OSError):
        table.replace(make_dated_df(spark, (9, 1)), Layout())
    assert ids(table.read()) == [1, 2, 3]
    assert len(table.unused_folders()) == 1


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    snapshot = table.read()
    table.replace(snapshot.where("id = 2").drop("txn_month"))
    assert (ids(snapshot), ids(table.read()), table.layout) == ([1, 2, 3], [2], None)


def test_partition_overwrite_preserves_files_of_other_partitions(spark, table):
    january_files = table.read(["2019-01-01"]).inputFiles()
    table.replace_periods(make_dated_df(spark, (4, 2)), {"2019-02-01", None})
    assert ids(table.read()) == [1, 4]
    assert table.read(["2019-01-01"]).inputFiles() == january_files
    assert (ids(table.last_written()), table.last_written_periods()) == (
        [4],
        {"2019-02-01"},
    )
    unused_dirs = [Path(folder).name for folder in table.unused_folders()]
    assert unused_dirs == [
        "txn_month=2019-02-01",
        "txn_month=__HIVE_DEFAULT_PARTITION__",
    ]


@pytest.mark.parametrize("layout", [None, Layout()])
def test_upsert_inserts_updates_and_deletes(spark, table, layout):
    table.replace(make_dated_df(spark, (1, 1), (2, 2), (3, 2)), layout, progress=5)
    table.upsert(
        make_dated_df(spark, (2, 2), (3, 2), (4, 3)), ["id"], keep=F.col("id") != 3
    )
    assert (ids(table.read()), table.tag("progress")) == ([1, 2, 4], 5)


def test_compaction_merges_only_appended_files_in_fragmented_partitions(spark, table):
    base_files = set(table.read().inputFiles())
    table.append(make_dated_df(spark, (4, 2), (5, 1)))
    table.append(make_dated_df(spark, (6, 2)), progress=1)
    assert [table.compact(max_appends) for max_appends in (2, 1, 1)] == [
        set(),
        {"2019-02-01"},
        set(),
    ]
    assert (ids(table.read()), table.files().count(), table.tag("progress")) == (
        [1, 2, 3, 4, 5, 6],
        5,
        1,
    )
    assert base_files < set(table.read().inputFiles())


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    log = RecordLog(spark, str(tmp_path / "log"))
    for version in range(1, 12):
        stale_record = log.latest()
        log.add({"value": version}, after=stale_record)
        assert log.latest() == {"value": version, "number": version}
    with pytest.raises(FileExistsError):
        log.add({"value": "too late"}, after=stale_record)


def test_intermediate_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    unscoped_file = materialize(spark.range(3), "test").inputFiles()[0]
    with scratch_scope(spark), staged(spark.range(3), "test") as staged_df:
        scoped_files = [
            staged_df.inputFiles()[0],
            materialize(staged_df, "test").inputFiles()[0],
        ]
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in (unscoped_file, *scoped_files)
    )
    assert [
        Location(spark, file).exists() for file in (unscoped_file, *scoped_files)
    ] == [True, False, False]


def test_cluster_requires_checkpoint_directory():
    cluster_session = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)

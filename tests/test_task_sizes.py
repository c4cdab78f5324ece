"""Test that task count, not task size, scales with table size, regardless of the session's partition count."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from cardsieve.plans.corrections import prepare_for_upserts
from cardsieve.plans.load import SOURCES, load_source
from cardsieve.plans.optimized import optimize
from cardsieve.plans.validation import report_fraud_rate
from cardsieve.scratch import materialize
from cardsieve.session import scoped_settings
from cardsieve.sources.stored_table import StoredTable
from cardsieve.sources.tables import Tables
from tests.compare import get_file_ranges, rows_of
from tests.frames import commit_fails, make_transactions_df


def patch_rows_per_task(count: int):
    return patch("cardsieve.session.ROWS_PER_TASK", count)


def make_single_month_df(spark, num_rows: int):
    """Build one month of transactions, materialized so that Spark cannot optimize away the constant columns."""
    df = spark.range(num_rows).selectExpr(
        "id", "id % 100 AS mcc", "make_timestamp_ntz(2019, 1, 1, 0, 0, 0) AS date"
    )
    return materialize(
        df.unionByName(make_transactions_df(spark), allowMissingColumns=True), "month"
    )


@pytest.mark.parametrize("build", [optimize, prepare_for_upserts])
def test_build_write_tasks_scale_with_row_count(spark, tmp_path, build):
    source_df = make_single_month_df(spark, 20_000)
    with patch_rows_per_task(1000):
        stored_df = build(source_df, StoredTable(spark, str(tmp_path))).read()
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    bounds = [
        bound for file_range in get_file_ranges(tmp_path, "mcc") for bound in file_range
    ]
    assert len(row_counts) == 20 and max(row_counts) < 2000 and bounds == sorted(bounds)
    assert rows_of(stored_df.select(source_df.columns)) == rows_of(source_df)


def test_failed_build_restores_session_config(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    original_conf = spark.conf.getAll
    with patch_rows_per_task(10), commit_fails(table), pytest.raises(OSError):
        optimize(make_single_month_df(spark, 100), table)
    assert spark.conf.getAll == original_conf


def test_label_write_tasks_scale_with_input_size(spark, tmp_path):
    lines = [f"{10**8 + i * 7919 % 10_000},false" for i in range(10_000)]
    (tmp_path / "fraud_labels.csv").write_text(
        "\n".join(["transaction_id,is_fraud", *lines])
    )
    with patch_rows_per_task(510):
        load_source(spark, str(tmp_path), str(tmp_path), SOURCES[4])
    bounds = [
        bound
        for file_range in get_file_ranges(tmp_path, "transaction_id")
        for bound in file_range
    ]
    assert len(bounds) == 40 and bounds == sorted(bounds)
    assert rows_of(Tables(spark, str(tmp_path)).labels) == [
        (10**8 + i, False) for i in range(10_000)
    ]


def test_validation_tasks_scale_with_row_count(spark):
    labels = spark.range(20_000, numPartitions=2).selectExpr(
        "id % 10000 AS transaction_id", "id < 30 AS is_fraud"
    )
    tracker = spark.sparkContext.statusTracker()
    previous_jobs = set(tracker.getJobIdsForGroup())
    with patch_rows_per_task(1000), scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert report_fraud_rate(spark.range(10_000, numPartitions=2), labels)[:3] == (
            20_000,
            30,
            0.15,
        )
    stages = [
        stage
        for job in set(tracker.getJobIdsForGroup()) - previous_jobs
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stages) if stage)
        == 20
    )


def test_large_file_is_split_into_row_groups_for_parallel_reads(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(1_200_000, numPartitions=1))
    (footer,) = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert [footer.row_group(i).num_rows for i in range(footer.num_row_groups)] == [
        1_000_000,
        200_000,
    ]

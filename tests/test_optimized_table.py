"""Check that the optimized fact table has the same rows as the raw table and that queries scan less data."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardsieve.crosscheck import load_crosscheck_statements
from cardsieve.jobs import JOBS
from cardsieve.plans.optimized import (
    filter_by_category_and_state,
    optimize,
    compute_period_trend,
    scan_cost_comparison,
)
from cardsieve.quality.copies import reconcile_copy
from cardsieve.schemas import OPTIMIZED_TRANSACTIONS
from cardsieve.session import scoped_settings
from cardsieve.sources.layout import clustered, filter_by_date_range
from cardsieve.sources.stored_table import StoredTable
from cardsieve.sources.tables import Tables
from tests.awkward_tables import write_tables
from tests.compare import (
    assert_equals_sql,
    get_file_ranges,
    sort_rows,
    get_physical_plan,
    rows_of,
)
from tests.frames import make_transactions_df


@pytest.fixture(scope="module")
def warehouse(spark, awkward, awkward_dir, tmp_path_factory) -> Tables:
    """Return a catalog of the edge-case tables, with transactions stored only in the optimized table."""
    catalog = Tables(
        spark,
        write_tables(
            tmp_path_factory.mktemp("warehouse"), awkward | {"card_transactions": []}
        ),
    )
    optimize(
        Tables(spark, awkward_dir).raw("card_transactions"),
        catalog.stored(OPTIMIZED_TRANSACTIONS),
    )
    return catalog


@pytest.mark.parametrize(
    "name",
    [
        "monthly_fraud_trend",
        "fraud_report_pack",
        "validate_fraud_rate",
        "fraud_trend_as_of",
        "card_velocity",
    ],
)
def test_jobs_read_optimized_table_when_available(spark, warehouse, awkward_dir, name):
    assert_equals_sql(
        JOBS[name](spark, warehouse.folder),
        load_crosscheck_statements()[name],
        awkward_dir,
    )


def test_files_are_clustered_by_category_and_state(warehouse):
    files = list(Path(warehouse.stored(OPTIMIZED_TRANSACTIONS).path).rglob("*.parquet"))
    assert files
    for file in files:
        keys = [
            (row["mcc"], row["merchant_state"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert keys == sort_rows(keys)


@pytest.mark.parametrize("flooded_time", ["NULL", "'2015-05-05'"])
def test_partition_skewed_by_duplicates_is_split_across_write_tasks(
    spark, tmp_path, flooded_time
):
    date_expr = f"IF(id % 3 = 0, {flooded_time}::timestamp_ntz, make_timestamp_ntz(2019, id % 12 + 1, 1, 0, 0, 0))"
    df = spark.range(600_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id", f"{date_expr} AS date"
    )
    df = df.unionByName(make_transactions_df(spark), allowMissingColumns=True)
    optimized_df = optimize(df, StoredTable(spark, str(tmp_path))).read()
    rows_per_file = [
        count
        for _, count in optimized_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 600_000 and max(rows_per_file) < 200_000


def test_min_max_statistics_allow_skipping_most_files_in_large_partition(
    spark, tmp_path
):
    df = spark.range(80_000).selectExpr(
        "id", "id % 100 AS mcc", "make_timestamp_ntz(2019, 1, 1, 0, 0, 0) AS date"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        optimize(
            df.unionByName(make_transactions_df(spark), allowMissingColumns=True),
            StoredTable(spark, str(tmp_path)),
        )
    ranges = get_file_ranges(tmp_path, "mcc")
    assert len(ranges) == 8 and sum(low <= 40 <= high for low, high in ranges) <= 2


def test_tiebreaker_hash_is_excluded_from_shuffled_columns(spark):
    plan_lines = get_physical_plan(
        clustered(spark.range(9).selectExpr("id", "id AS `a.b`"), "id"), "simple"
    ).splitlines()
    assert [
        "rangepartitioning" in line for line in plan_lines if "xxhash64" in line
    ] == [True]


def test_lookup_pushes_down_filters_on_both_clustering_columns(warehouse):
    plan = get_physical_plan(
        filter_by_category_and_state(
            warehouse.transactions, warehouse.codes, "Fuel Counters", "ZK"
        )
    )
    assert "EqualTo(merchant_state,ZK)" in plan and "In(mcc, [1,2])" in plan


@pytest.mark.parametrize("grain", ["day", "month", "year"])
def test_period_query_prunes_partitions(spark, awkward_dir, tmp_path, grain):
    raw_catalog = Tables(spark, awkward_dir)
    table = optimize(raw_catalog.transactions, StoredTable(spark, str(tmp_path)), grain)
    for file in tmp_path.rglob("*.parquet"):
        if "=2015" not in file.parent.name:
            file.write_bytes(b"deliberately corrupted for the test")
    trend_args = (raw_catalog.labels, "2015-01-01", "2016-01-01")
    assert rows_of(compute_period_trend(table.read(), *trend_args)) == rows_of(
        compute_period_trend(raw_catalog.transactions, *trend_args)
    )


def test_date_range_filter_supports_bounds_inside_partitions(warehouse, awkward):
    start = datetime(2015, 3, 8, 2, 30)
    end = datetime(2015, 11, 1, 1, 30)
    expected = [
        (row["id"],)
        for row in awkward["card_transactions"]
        if row["date"] and start <= row["date"] < end
    ]
    assert rows_of(
        filter_by_date_range(warehouse.transactions, start, end).select("id")
    ) == sorted(expected)


def test_querying_one_of_ten_years_scans_about_a_tenth_of_optimized_table(
    spark, sample_dir
):
    costs = {
        row.layout: row for row in scan_cost_comparison(spark, sample_dir).collect()
    }
    raw, optimized = costs["raw"], costs["optimized"]
    year_df = Tables(spark, sample_dir).transactions.where(F.year("date") == 2015)
    assert (
        raw[1:3]
        == optimized[1:3]
        == year_df.agg(F.count("*"), F.sum("amount").cast("double")).first()
    )
    assert (raw.files_read, raw.bytes_read) == (raw.files_stored, raw.bytes_stored)
    assert (
        optimized.files_read == 12 and optimized.bytes_read < optimized.bytes_stored / 8
    )


def test_scan_cost_is_zero_for_empty_tables(spark, empty_dir):
    assert rows_of(scan_cost_comparison(spark, empty_dir))[0] == (
        "optimized",
        0,
        0.0,
        0,
        0,
        0,
        0,
    )


def test_reconciliation_detects_missing_duplicated_and_modified_rows(spark):
    rows = [
        {"id": month, "date": datetime(2019, month, 1), "card_id": 5}
        for month in range(1, 5)
    ]
    modified_row = rows[3] | {"card_id": None, "client_id": 5}
    target_df = make_transactions_df(spark, rows[0], rows[2], rows[2], modified_row)
    monthly_results = rows_of(
        reconcile_copy(make_transactions_df(spark, *rows), target_df)
    )
    assert [row[1:] for row in monthly_results] == [
        (1, 1, True),
        (1, 0, False),
        (1, 2, False),
        (1, 1, False),
    ]

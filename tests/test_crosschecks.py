"""Check every job that has an exact result against an independent reference query run on DuckDB."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from cardsieve.crosscheck import load_crosscheck_statements
from cardsieve.jobs import JOBS
from cardsieve.session import scoped_settings
from tests.compare import assert_equals_sql, get_physical_plan

STATEMENTS = load_crosscheck_statements()

JOBS_WITH_FIXED_ROWS = {"fraud_rate_significance", "scan_cost_comparison"}

SEQUENCE_JOBS = [
    "card_amount_outliers",
    "card_velocity",
    "dormant_card_reactivations",
    "double_charges",
    "failed_attempt_runs",
    "fraud_episodes",
    "fraud_loss_concentration",
    "fraud_review_queue",
    "label_history",
    "late_arrival_report",
    "merchant_prior_fraud_rate",
    "rapid_state_changes",
    "refund_matching",
]

JOBS_THAT_LABEL_TEXT = [
    "build_labelled_mart",
    "fraud_rate_by_error",
    "fraud_rate_by_state",
    "fraud_rate_cube",
    "fraud_report_pack",
    "risky_attribute_combinations",
]


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_job_matches_reference_sql_without_cross_joins_or_python_udfs(
    spark, request, tables, name
):
    warehouse_dir = request.getfixturevalue(tables)
    result_df = JOBS[name](spark, warehouse_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    assert_equals_sql(result_df, STATEMENTS[name], warehouse_dir)


@pytest.mark.parametrize("name", SEQUENCE_JOBS)
def test_job_matches_reference_sql_with_hot_key_slicing_and_shuffle_joins(
    spark, awkward_dir, tiny_slices, name
):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_equals_sql(JOBS[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)


@pytest.mark.parametrize("name", JOBS_THAT_LABEL_TEXT)
def test_label_join_uses_shuffled_hash_join_without_sorting_by_id(
    spark, awkward_dir, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args: object) -> None:
        plans.append(get_physical_plan(writer._df, "simple"))
        original_write(writer, *args)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        plans.append(get_physical_plan(JOBS[name](spark, awkward_dir), "simple"))
    assert "ShuffledHashJoin [id#" in "".join(plans) and not re.search(
        r"Sort\w*\W+(key=\[)?id#", "".join(plans)
    )

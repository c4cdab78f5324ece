"""Tests for the warehouse refresh pipeline: source ingestion, fraud rate validation, retries and restarts."""

import gzip
import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from cardsieve.plans.load import SOURCES, MissingSourceError, Source, load_sources
from cardsieve.plans.refresh import Refresh
from cardsieve.plans.validation import (
    Band,
    FraudRateError,
    enforce_fraud_rate,
    evaluate_fraud_rate,
)
from cardsieve.schemas import OPTIMIZED_TRANSACTIONS
from cardsieve.session import scoped_settings
from cardsieve.sources.json_documents import read_once
from cardsieve.sources.tables import Tables
from tests.awkward_tables import write_csv_delivery
from tests.compare import get_file_ranges, rows_of
from tests.frames import commit_fails, make_labels_df

# The edge-case data has line breaks inside fields.
MULTILINE_SOURCES = [replace(source, multiline=True) for source in SOURCES]


@pytest.fixture
def refresh(spark, awkward, tmp_path) -> Refresh:
    raw_dir = write_csv_delivery(tmp_path / "raw", awkward)
    return Refresh(
        spark,
        raw_dir,
        str(tmp_path / "warehouse"),
        Band(0, 100),
        MULTILINE_SOURCES,
        retry_delay=timedelta(0),
    )


def get_stage_runs(refresh: Refresh) -> dict[str, int]:
    return dict(rows_of(refresh.stage_report().select("stage", "finished_in_run")))


def interrupt_build_stage(refresh: Refresh) -> None:
    with commit_fails(
        refresh.tables.stored(OPTIMIZED_TRANSACTIONS), error=SystemExit
    ), pytest.raises(SystemExit):
        refresh.run()


def test_refresh_preserves_all_values_and_is_idempotent(
    spark, refresh, awkward, awkward_dir
):
    refresh.run()
    refresh.run()
    for source in SOURCES:
        expected_df = Tables(spark, awkward_dir).typed(source.table).replace("", None)
        assert rows_of(refresh.tables.raw(source.table)) == rows_of(expected_df)
    assert rows_of(refresh.tables.transactions.drop("txn_month")) == rows_of(
        refresh.tables.raw("card_transactions")
    )
    summary = refresh.summary().first()
    assert (
        summary.transactions_rows
        == summary.optimized_rows
        == len(awkward["card_transactions"])
    )
    assert set(get_stage_runs(refresh).values()) == {1}


def test_restart_reruns_only_incomplete_stages(refresh, awkward):
    interrupt_build_stage(refresh)
    assert not refresh.tables.stored(OPTIMIZED_TRANSACTIONS).exists()
    loaded_files = refresh.tables.raw("card_transactions").inputFiles()
    replace(refresh).run()
    assert refresh.tables.raw("card_transactions").inputFiles() == loaded_files
    load_stage_runs = {source.stage: 1 for source in SOURCES}
    assert get_stage_runs(refresh) == load_stage_runs | {
        "build_optimized_table": 2,
        "validate_fraud_rate": 2,
    }
    assert refresh.tables.transactions.count() == len(awkward["card_transactions"])


def test_restart_reloads_when_source_files_change(refresh, awkward):
    interrupt_build_stage(refresh)
    write_csv_delivery(Path(refresh.raw_dir), awkward | {"cards": awkward["cards"][:3]})
    refresh.run()
    assert refresh.tables.cards.count() == 3


def test_failed_stage_is_retried_after_two_minutes(spark, refresh):
    default_delay_refresh = Refresh(
        spark, refresh.raw_dir, refresh.warehouse_dir, refresh.band, MULTILINE_SOURCES
    )
    with commit_fails(refresh.tables.stored("cards")), patch(
        "cardsieve.plans.refresh.time"
    ) as mock_time:
        default_delay_refresh.run()
    mock_time.sleep.assert_called_once_with(120)
    assert len(get_stage_runs(default_delay_refresh)) == 7


def test_permanent_stage_failure_blocks_downstream_stages(refresh):
    Path(refresh.raw_dir, "fraud_labels.csv").write_text(
        "transaction_id,is_fraud\nnot a number,true\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        refresh.run()
    assert set(get_stage_runs(refresh)) == {
        "load_transactions",
        "load_cards",
        "load_users",
        "load_mcc_codes",
    }


def test_missing_source_fails_refresh_before_any_write(refresh):
    incomplete_refresh = replace(
        refresh,
        sources=[
            *MULTILINE_SOURCES[:-1],
            replace(MULTILINE_SOURCES[-1], file_name="absent.csv"),
        ],
    )
    with pytest.raises(MissingSourceError, match="absent.csv"):
        incomplete_refresh.run()
    assert not Path(refresh.warehouse_dir).exists()


def test_out_of_range_fraud_rate_fails_refresh_and_is_still_reported(refresh):
    with pytest.raises(
        FraudRateError, match=r"rate is [0-9.]+%; it must lie from 0.1% to 0.2%"
    ):
        replace(refresh, band=Band(0.1, 0.2)).run()
    assert not refresh.summary().first().passed


def test_skipped_source_logs_warning_and_keeps_existing_table(
    spark, refresh, awkward, caplog
):
    cards, users = MULTILINE_SOURCES[1:3]
    load_sources(spark, refresh.raw_dir, refresh.warehouse_dir, [cards])
    missing_sources = [
        replace(source, file_name="absent.csv") for source in (cards, users)
    ]
    report_df = load_sources(
        spark,
        refresh.raw_dir,
        refresh.warehouse_dir,
        missing_sources,
        skip_missing=True,
    )
    assert rows_of(report_df) == [
        ("card_users", "skipped", None, None),
        ("cards", "skipped", None, len(awkward["cards"])),
    ]
    assert "lacks absent.csv" in caplog.text


def test_schema_is_inferred_when_not_declared(spark, tmp_path):
    (tmp_path / "branches.csv").write_text(
        "code,opened,amount\n1,2019-01-31,$5.10\n2,,n/a\n"
    )
    load_sources(
        spark,
        str(tmp_path),
        str(tmp_path),
        [Source("branches.csv", "branches", "branches", "load_branches")],
    )
    loaded_df = Tables(spark, str(tmp_path)).raw("branches")
    assert loaded_df.dtypes == [
        ("code", "bigint"),
        ("opened", "date"),
        ("amount", "decimal(12,2)"),
    ]


def test_type_inference_is_lossless(spark, tmp_path):
    row = (
        "03655",
        "1" * 20,
        2**63 - 1,
        "0.12345678901234567",
        -1.5,
        "2019-01-01 00:00:00.123456789",
    )
    (tmp_path / "odd.csv").write_text(
        "zip,huge,large,precise,a.b,time\n" + ",".join(map(str, row))
    )
    load_sources(
        spark,
        str(tmp_path),
        str(tmp_path),
        [Source("odd.csv", "odd", "odd", "load_odd")],
    )
    assert rows_of(Tables(spark, str(tmp_path)).raw("odd")) == [row]


def test_load_matches_columns_by_name_and_infers_extra_columns(spark, tmp_path):
    (tmp_path / "mcc_codes.csv").write_text("Description,risk,mcc_code\n007,0.5,0742\n")
    load_sources(spark, str(tmp_path), str(tmp_path), [SOURCES[3]])
    codes_df = Tables(spark, str(tmp_path)).codes
    assert (codes_df.columns, rows_of(codes_df)) == (
        ["mcc_code", "description", "risk"],
        [(742, "007", 0.5)],
    )
    with pytest.raises(ValueError, match="lacks the columns is_fraud, transaction_id"):
        load_sources(
            spark,
            str(tmp_path),
            str(tmp_path),
            [replace(SOURCES[4], file_name="mcc_codes.csv")],
        )


def test_json_refresh_matches_csv_refresh(spark, refresh, awkward, tmp_path):
    raw_dir = Path(refresh.raw_dir)
    json_literals = {True: '"Yes"', False: '"No"', None: "null"}
    # IDs in JSON documents must be unsigned and at most 18 digits long.
    labels = [
        row for row in awkward["fraud_labels"] if 0 <= row["transaction_id"] < 10**18
    ]
    write_csv_delivery(raw_dir, awkward | {"fraud_labels": labels})
    (raw_dir / "labels.json").mkdir()
    for part in range(3):
        entries = [
            f'"{row["transaction_id"]}": {json_literals[row["is_fraud"]]}'
            for row in labels[part::3]
        ]
        (raw_dir / "labels.json" / f"{part}.json").write_text(
            '{"target": {' + ",\n".join(entries) + "}}"
        )
    (raw_dir / "codes.json").write_text(
        json.dumps(
            {row["mcc_code"]: row["description"] for row in awkward["mcc_codes"]}
        )
    )
    json_sources = [
        replace(MULTILINE_SOURCES[3], file_name="codes.json"),
        replace(MULTILINE_SOURCES[4], file_name="labels.json"),
    ]
    json_refresh = replace(
        refresh,
        warehouse_dir=str(tmp_path / "other"),
        sources=[*MULTILINE_SOURCES[:3], *json_sources],
    )
    refresh.run()
    json_refresh.run()
    assert rows_of(json_refresh.tables.labels) == rows_of(refresh.tables.labels)
    assert rows_of(json_refresh.tables.codes.replace("", None).dropna()) == rows_of(
        refresh.tables.codes.dropna()
    )
    assert (
        json_refresh.summary().drop("mcc_codes_rows").first()
        == refresh.summary().drop("mcc_codes_rows").first()
    )


@pytest.mark.parametrize("source", SOURCES[3:])
def test_load_fails_on_malformed_json(spark, tmp_path, source):
    (tmp_path / "cut.json").write_text(
        '{"target": {"1": "deliberately cut off for the test'
    )
    with pytest.raises(Exception, match="cut.json is no usable JSON document"):
        load_sources(
            spark, str(tmp_path), str(tmp_path), [replace(source, file_name="cut.json")]
        )


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    source_dir = tmp_path / "mcc_codes.csv"
    table = Tables(spark, str(tmp_path)).stored("mcc_codes")
    source_dir.mkdir()
    (source_dir / "a [1].csv").write_text(
        "mcc_code,description,tier,area\n1,one,5,12\n"
    )
    (source_dir / "b.csv.gz").write_bytes(
        gzip.compress(b"area,description,MCC_CODE\n007,two,2\n")
    )
    (source_dir / "empty.csv").touch()
    load_sources(spark, str(tmp_path), str(tmp_path), [SOURCES[3]])
    (source_dir / "c.csv").write_text("mcc_code\n3\n")
    with pytest.raises(ValueError, match="c.csv lacks the columns description"):
        load_sources(spark, str(tmp_path), str(tmp_path), [SOURCES[3]])
    assert table.tag("added_columns") == {"area": "string", "tier": "bigint"}
    assert rows_of(table.read()) == [(1, "one", "12", 5), (2, "two", "007", None)]


def test_invalid_json_files_can_be_skipped_and_reported(spark, tmp_path):
    # The truncated, empty and wrongly structured payloads are synthetic test data.
    payloads = {
        "9": '{"1": "old"}',
        "10": '{\n"1": "new"\n}',
        "11": '{"1": "cut',
        "12": "",
        "a b+": "{}",
        "c d": "[]",
    }
    (tmp_path / "codes.json").mkdir()
    for name, payload in payloads.items():
        (tmp_path / "codes.json" / f"{name}.json").write_text(payload)
    load_sources(
        spark,
        str(tmp_path),
        str(tmp_path),
        [replace(SOURCES[3], file_name="codes.json", skip_unusable=True)],
    )
    catalog = Tables(spark, str(tmp_path))
    assert rows_of(catalog.codes) == [(1, "new")]
    assert rows_of(catalog.raw("mcc_codes_unusable_files")) == [
        ("11.json",),
        ("12.json",),
        ("c d.json",),
    ]


def test_json_label_files_are_read_only_once(spark, tmp_path):
    # The truncated and empty payloads are synthetic test data.
    payloads = {
        "a b+": '{"target":\n{"1": "Yes", "2": "No"}}',
        "2": '{"target": {}}',
        "3": '{"target": {"3',
        "4": "",
    }
    for name, payload in payloads.items():
        (tmp_path / f"{name}.json").write_text(payload)
    with read_once(spark, str(tmp_path), "fraud_labels", strict=False) as (
        labels_df,
        invalid_files_df,
    ):
        for name in payloads:
            (tmp_path / f"{name}.json").write_text(
                "deliberately corrupted for the test"
            )
        assert rows_of(labels_df) == [(1, True), (2, False)]
        assert rows_of(invalid_files_df) == [("3.json",), ("4.json",)]


def test_label_files_have_disjoint_id_ranges(spark, tmp_path):
    lines = [f"{i * 7919 % 10_000},false" for i in range(10_000)]
    (tmp_path / "fraud_labels.csv").write_text(
        "\n".join(["transaction_id,is_fraud", *lines])
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        load_sources(spark, str(tmp_path), str(tmp_path), SOURCES[4:])
    bounds = [
        bound
        for file_range in get_file_ranges(tmp_path, "transaction_id")
        for bound in file_range
    ]
    assert len(bounds) == 16 and bounds == sorted(bounds)


@pytest.mark.parametrize(
    ("fraud", "passed"), [(999, False), (1000, True), (2000, True), (2001, False)]
)
def test_fraud_rate_bounds_are_inclusive(spark, fraud, passed):
    labels_df = spark.range(10**6).select(
        F.lit(0).alias("transaction_id"), (F.col("id") < fraud).alias("is_fraud")
    )
    assert evaluate_fraud_rate(spark.range(1), labels_df).first().passed is passed


def test_fraud_rate_validation_fails_without_labels(spark):
    with pytest.raises(FraudRateError, match="nothing is labelled"):
        enforce_fraud_rate(spark.range(5), make_labels_df(spark))

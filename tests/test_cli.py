"""End-to-end CLI tests, from CSV ingestion to reports."""

from pathlib import Path

import pytest

from cardsieve.cli import main
from cardsieve.jobs import JOBS
from cardsieve.sources.tables import Tables
from cardsieve.streaming.jobs import STREAMS
from tests.awkward_tables import write_csv_delivery, write_parquet, write_tables


def test_refresh_validate_and_query_end_to_end(
    spark, awkward, tmp_path, capsys, caplog
):
    raw_dir = write_csv_delivery(tmp_path / "raw", awkward)
    warehouse_dir = str(tmp_path / "warehouse")
    assert (
        main(
            [
                "refresh",
                raw_dir,
                warehouse_dir,
                "--multiline",
                "--band",
                "0:100",
                "--grain",
                "year",
            ]
        )
        == 0
    )
    assert main(["validate", warehouse_dir]) == 1
    assert "must lie from 0.1% to 0.2%" in caplog.text
    assert main(["compact", warehouse_dir, "transactions_optimized"]) == 0
    assert (
        main(["census", warehouse_dir])
        == main(["census", warehouse_dir, "--columns"])
        == 0
    )
    assert "null_values" in capsys.readouterr().out
    assert (
        main(["sql", warehouse_dir, "SELECT count(*) FROM transactions_optimized"]) == 0
    )
    assert str(len(awkward["card_transactions"])) in capsys.readouterr().out


def test_load_fails_on_missing_source_unless_skip_missing_is_set(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("mcc_code,description\n1,Fuel\n")
    command = [
        "load",
        str(tmp_path),
        str(tmp_path),
        "--mcc-codes-file",
        "codes.csv",
        "--detect",
    ]
    assert (main(command), main([*command, "--skip-missing"])) == (1, 0)
    assert Tables(spark, str(tmp_path)).codes.collect() == [(1, "Fuel")]


def test_missing_table_error_includes_table_name(spark, tmp_path, caplog):
    assert main(["run", "overall_fraud_rate", str(tmp_path)]) == 1
    assert "has no table card_transactions" in caplog.text


def test_detect_infers_types_and_salvage_reports_malformed_rows(
    spark, tmp_path, capsys
):
    (tmp_path / "short.csv").write_text("id,date\n1,2019-01-01\n")
    assert main(["detect", str(tmp_path / "short.csv")]) == 0
    assert (
        main(["salvage", str(tmp_path / "short.csv"), str(tmp_path / "warehouse")]) == 0
    )
    stdout = capsys.readouterr().out
    assert "integer" in stdout and "bad_shape" in stdout


def test_run_accepts_job_options_and_saves_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "states")
    assert (
        main(
            [
                "--save",
                output_path,
                "run",
                "fraud_rate_by_state",
                awkward_dir,
                "--min-txns",
                "1",
                "--top",
                "3",
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 3


@pytest.mark.parametrize("name", STREAMS)
def test_stream_starts_with_empty_input_directory(spark, tmp_path, name):
    for table in ("card_transactions", "fraud_labels", "label_updates"):
        (tmp_path / "inbox" / table).mkdir(parents=True)
    assert (
        main(
            [
                "stream",
                name,
                str(tmp_path / "inbox"),
                write_tables(tmp_path / "warehouse", {}),
            ]
        )
        == 0
    )


def test_stream_writes_deduplicated_transactions_to_fact_table(spark, tmp_path):
    write_parquet(
        tmp_path / "card_transactions", "card_transactions", [{"id": 1}, {"id": 1}]
    )
    assert (
        main(["stream", "transactions", str(tmp_path), str(tmp_path / "warehouse")])
        == 0
    )
    assert Tables(spark, str(tmp_path / "warehouse")).transactions.count() == 1


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if name not in help_text or name not in readme] == []

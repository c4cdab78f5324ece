"""Test CSV and JSON ingestion. The malformed records and documents are synthetic."""

from cardsieve.session import scoped_settings, create_small_df
from cardsieve.sources.csv_files import detect_types
from cardsieve.sources.csv_lines import load_lines, read_lines
from cardsieve.sources.json_documents import (
    flatten_label_json,
    label_members,
    merge_codes,
)
from cardsieve.sources.tables import Tables
from tests.compare import rows_of

CSV_RECORD = '7,2019-03-01 10:00:00,1,2,"$1,014.57",chip,3," Say ""hi"" ",ZK,01234,5411,"Bad PIN,Low funds"'


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {i}" * (i % 3) for i in range(900)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = rows_of(read_lines(spark, str(tmp_path)))
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert [
        (path.rpartition("/")[2], line_no, line) for path, line_no, line in actual
    ] == expected


def test_rejected_records_are_quarantined_with_raw_text_and_first_error(
    spark, tmp_path
):
    invalid_records = {
        "bad_shape": CSV_RECORD + ",extra",
        "bad_id": "x" + CSV_RECORD.replace("2019-03-01", "never"),
        "bad_number": CSV_RECORD.replace("5411", "-1"),
        "bad_date": CSV_RECORD.replace("03-01", "02-30"),
        "bad_amount": CSV_RECORD.replace("$1,", "€1,"),
    }
    raw_lines = ["the header", "", CSV_RECORD, *invalid_records.values()]
    lines = [("a.csv", line_no, text) for line_no, text in enumerate(raw_lines, 1)]
    lines_df = create_small_df(
        spark, lines, "file_name string, line_no long, line string"
    )
    table, quarantine = load_lines(lines_df, Tables(spark, str(tmp_path)))
    assert rows_of(quarantine.read()) == [
        (*line, reason) for line, reason in zip(lines[3:], invalid_records, strict=True)
    ]
    (loaded,) = table.read().collect()
    assert (loaded.merchant_city, loaded.zip, loaded.errors) == (
        ' Say "hi" ',
        "01234",
        "Bad PIN,Low funds",
    )


def test_type_inference_selects_most_specific_type_matching_all_values(spark):
    columns = [
        ("boolean", "TRUE", "false"),
        ("integer", "-007", "1" * 30),
        ("float", "1", "-2.5"),
        ("date", "2020-02-29", None),
        ("timestamp", "2015-03-08 02:30:00", "2019-01-01 00:00:00.123456789"),
        ("string", "1", "1e3"),
        ("string", "1", " 1"),
        ("string", "2020-02-29", "2019-02-29"),
        ("string", "2020-02-29", "2020-02-29 00:00:00"),
        ("string", None, None),
    ]
    expected, *rows = zip(*columns, strict=True)
    raw_df = create_small_df(
        spark, rows, ", ".join(f"`column.{i}` string" for i in range(len(columns)))
    )
    assert (
        tuple(
            row.detected_type
            for row in detect_types(raw_df).orderBy("ordinal").collect()
        )
        == expected
    )


def test_type_inference_includes_last_row(spark):
    column_exprs = [
        "IF(id < 4999, string(id), '0.5')",
        "IF(id < 4999, 'true', 'yes')",
        "IF(id < 4999, NULL, '1')",
    ]
    detected = detect_types(
        spark.range(5000, numPartitions=1).selectExpr(*column_exprs)
    )
    assert rows_of(detected.select("ordinal", "detected_type")) == [
        (1, "float"),
        (2, "string"),
        (3, "integer"),
    ]


def test_only_complete_valid_label_documents_are_usable(spark):
    valid_docs = [
        ' {\n"note": [1, {"target": 2}], "target": {"1": "Yes"}}\n',
        '{"target": {}}',
    ]
    invalid_docs = [
        '{"target": {"1": "Yes"}',
        '{"target": {"1": "Yes"}}}',
        '{"target": {"1": "Yes"}}, {"target": {}}',
        '{"target": {"1": "Yes",}}',
        '{"target":{"1":"Yes"}},null]}',
        '{"target":{"1":"Yes"}},null],"x":[1',
        'null],"items":[null,{"target":{"1":"Yes"}}',
        "{'target': {'1': 'Yes'}}",
        '[{"target": {"1": "Yes"}}]',
        '{"Target": {"1": "Yes"}}',
        '{"target": "1"}',
        "null",
        None,
    ]
    members = label_members(
        create_small_df(
            spark, enumerate(valid_docs + invalid_docs), "doc_id long, body string"
        )
    )
    assert rows_of(members.where("is_usable")) == [
        (0, True, None, 1, True),
        (1, True, None, None, None),
    ]


def test_invalid_label_documents_are_reported(spark, awkward, awkward_dir, tmp_path):
    flatten_label_json(spark, awkward_dir, str(tmp_path))
    reported = Tables(spark, str(tmp_path)).raw("unusable_documents")
    assert rows_of(reported) == [
        tuple(awkward["label_documents"][doc_id].values())
        for doc_id in (3, 4, 6, 7, 8, 9)
    ]


def test_merging_category_documents_is_idempotent(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    documents = tables.raw("code_documents")
    merged = merge_codes(tables.codes, documents)
    assert rows_of(merge_codes(merged, documents.where("doc_id = 0"))) == rows_of(
        merged
    )

"""Flatten JSON documents that map ids to values: fraud labels and merchant category codes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.files import iter_input_files
from cardsieve.functions.text import IDENTIFIER_PATTERN, matches
from cardsieve.operators.relational import filter_not_null, get_latest_records
from cardsieve.scratch import staged
from cardsieve.session import create_small_df
from cardsieve.sources.stored_table import StoredTable
from cardsieve.sources.tables import Tables

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_STRING_MARKER = "@"
_FILES_PER_TASK = 2_000
_LABEL_GUARD = '{"target":{"%s":""}}'
_CODE_GUARD = '{"%s":""}'


def _parse_json_strict(
    documents: DataFrame, body: Column, data_type: str, guard_template: str
) -> tuple[DataFrame, Column]:
    """Parse `body` as `data_type`. The returned column is null unless the entire body is valid JSON of that type.

    `from_json` ignores trailing content after the first value. To detect it, the body is wrapped in an
    array between two guard values of `data_type`. The guards contain the body's hash, so it cannot forge them.
    """
    guard = F.col("guard")
    wrapped = F.concat(
        F.lit('{"items":['), guard, F.lit(","), body, F.lit(","), guard, F.lit("]}")
    )
    guarded_df = documents.withColumn(
        "guard", F.format_string(guard_template, F.md5("body"))
    )
    parsed_df = guarded_df.withColumn(
        "parsed",
        F.from_json(
            wrapped, f"items array<{data_type}>, corrupt string", _STRICT_JSON_OPTIONS
        ),
    )
    first, document, last = (F.get("parsed.items", index) for index in range(3))
    is_valid = (
        F.col("parsed.corrupt").isNull()
        & (F.to_json(first) == guard)
        & (F.to_json(last) == guard)
    )
    return parsed_df, F.when(is_valid, document)


def _parse_labels(documents: DataFrame) -> tuple[DataFrame, Column]:
    parsed_df, document = _parse_json_strict(
        documents, F.col("body"), "struct<target: map<string, string>>", _LABEL_GUARD
    )
    return parsed_df, document["target"]


def _parse_codes(documents: DataFrame) -> tuple[DataFrame, Column]:
    """Parse MCC documents, prefixing strings with a marker because Spark parses 5 and "5" identically."""
    marked_body = F.regexp_replace(
        "body", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"'
    )
    return _parse_json_strict(
        documents, marked_body, "map<string, string>", _CODE_GUARD
    )


def label_members(documents: DataFrame) -> DataFrame:
    """Explode each document's `target` object into one row per entry, with at least one row per document.

    Columns: doc_id; is_usable; body, null unless the document is invalid; transaction_id, null if the key
    is not a valid id; is_fraud, null unless the value is "Yes" or "No". Duplicate keys each produce a row.
    """
    parsed_df, target = _parse_labels(documents)
    is_usable = F.col("target").isNotNull()
    targets_df = parsed_df.withColumn("target", target).withColumns(
        {"is_usable": is_usable, "body": F.when(~is_usable, F.col("body"))}
    )
    key, label = F.col("key"), F.trim("value")
    return targets_df.select(
        "doc_id", "is_usable", "body", F.explode_outer("target")
    ).select(
        "doc_id",
        "is_usable",
        "body",
        F.when(matches(key, IDENTIFIER_PATTERN), key.try_cast("long")).alias(
            "transaction_id"
        ),
        F.when(matches(label, "(?i:no)"), False)
        .when(matches(label, "(?i:yes)"), True)
        .alias("is_fraud"),
    )


def load_label_documents(
    documents: DataFrame, labels_table: StoredTable, quarantine_table: StoredTable
) -> None:
    """Overwrite `labels_table` with the flattened labels and `quarantine_table` with the invalid documents."""
    with staged(label_members(documents), "label-members") as entries_df:
        quarantine_table.replace(
            entries_df.where(~F.col("is_usable"))
            .select("doc_id", "body")
            .hint("rebalance")
        )
        labels_table.replace(
            filter_not_null(entries_df, "transaction_id").select(
                "doc_id", "transaction_id", "is_fraud"
            )
        )


def extract_code_entries(documents: DataFrame, strict: bool = False) -> DataFrame:
    """Return mcc_code, description, source_doc_id and position for each entry that maps a code to a string.

    Invalid documents are skipped, or fail the read if `strict` is set.
    """
    parsed_df, document = _parse_codes(documents)
    return (
        parsed_df.select(
            "doc_id",
            F.posexplode(
                F.coalesce(document, _invalid_document_error()) if strict else document
            ),
        )
        .where(
            matches(F.col("key"), _STRING_MARKER + IDENTIFIER_PATTERN)
            & F.col("value").startswith(_STRING_MARKER)
        )
        .select(
            F.substr("key", F.lit(2)).try_cast("long").alias("mcc_code"),
            F.substr("value", F.lit(2)).alias("description"),
            F.col("doc_id").alias("source_doc_id"),
            F.col("pos").alias("position"),
        )
    )


def merge_codes(codes: DataFrame, documents: DataFrame) -> DataFrame:
    """Merge the documents' revisions into the MCC table, keeping the latest entry for each code.

    `codes` may be a previous result of this function, in which case older documents do not override it.
    """
    versions_df = extract_code_entries(documents).unionByName(
        codes, allowMissingColumns=True
    )
    return get_latest_records(
        versions_df, ["mcc_code"], ["source_doc_id", "position"]
    ).drop("position")


def read_label_files(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the label table from a JSON file or folder. With `strict`, an invalid document fails the read."""
    return _build_label_table(label_members(_read_documents(spark, path)), strict)


def read_code_files(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the MCC table from a JSON file or folder. Later file names take precedence, with `10` sorted after `9`."""
    return _build_code_table(_read_documents(spark, path), strict)


JSON_READERS = {"fraud_labels": read_label_files, "mcc_codes": read_code_files}


@contextmanager
def read_once(
    spark: SparkSession, path: str, table: str, strict: bool
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the rows of `table` and the `file_name` of each invalid or empty file.

    With many small files, listing and opening them dominates the cost. The data is staged so that both
    happen only once, however often the results are read.
    """
    files_df = _read_documents(spark, path)
    file_names = [[file.rpartition("/")[2]] for file in iter_input_files(files_df)]
    file_names_df = create_small_df(spark, file_names, "file_name string")
    documents = files_df.coalesce(
        max(spark.sparkContext.defaultParallelism, len(file_names) // _FILES_PER_TASK)
    )
    file_name = F.url_decode(
        F.replace(F.substring_index("doc_id", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    if table == "fraud_labels":
        with staged(
            label_members(documents).drop("body"), "label-members"
        ) as entries_df:
            valid_files_df = (
                entries_df.where("is_usable")
                .select("doc_id")
                .distinct()
                .select(file_name)
            )
            yield _build_label_table(entries_df, strict), file_names_df.exceptAll(
                valid_files_df
            )
    else:
        with staged(documents, "code-documents") as staged_df:
            parsed_df, content = _parse_codes(staged_df)
            # Avoid a filter here: predicate pushdown would repeat the parsing for each term of the condition.
            valid_files_df = parsed_df.select(
                F.when(content.isNotNull(), file_name).otherwise("")
            )
            yield _build_code_table(staged_df, strict), file_names_df.exceptAll(
                valid_files_df
            )


def _build_label_table(entries_df: DataFrame, strict: bool) -> DataFrame:
    transaction_id = F.when(F.col("is_usable"), F.col("transaction_id")).otherwise(
        _invalid_document_error() if strict else None
    )
    return filter_not_null(
        entries_df.select(transaction_id.alias("transaction_id"), "is_fraud"),
        "transaction_id",
    )


def _build_code_table(documents: DataFrame, strict: bool) -> DataFrame:
    entries_df = extract_code_entries(documents, strict)
    revision = F.regexp_extract("source_doc_id", r"/(-?[0-9]+)\.[^/]*$", 1).try_cast(
        "long"
    )
    latest_df = get_latest_records(
        entries_df.withColumn("revision", revision),
        ["mcc_code"],
        ["revision", "source_doc_id", "position"],
    )
    return latest_df.select("mcc_code", "description")


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS doc_id", "value AS body"
    )


def _invalid_document_error() -> Column:
    return F.raise_error(F.format_string("%s is no usable JSON document", "doc_id"))


def flatten_label_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the JSON label documents into a table of transaction ids and fraud flags."""
    output_catalog = Tables.for_output(spark, output_dir)
    labels_table = output_catalog.stored("flattened_labels")
    load_label_documents(
        Tables(spark, data_dir).raw("label_documents"),
        labels_table,
        output_catalog.stored("unusable_documents"),
    )
    return labels_table.read()


def refresh_codes_from_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the merchant category table with all JSON revisions merged in."""
    catalog = Tables(spark, data_dir)
    merged_df = merge_codes(catalog.codes, catalog.raw("code_documents"))
    return (
        Tables.for_output(spark, output_dir)
        .stored("mcc_codes")
        .replace(merged_df)
        .read()
    )

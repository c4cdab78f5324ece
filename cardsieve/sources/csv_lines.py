"""Load transaction CSV files that may contain malformed records, assigning an outcome to every line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.functions.money import cast_money_to_double, parse_money
from cardsieve.functions.text import IDENTIFIER_PATTERN, matches
from cardsieve.functions.times import parse_timestamp
from cardsieve.schemas import TRANSACTION_COLUMNS
from cardsieve.scratch import materialize, staged
from cardsieve.sources.stored_table import StoredTable
from cardsieve.sources.tables import Tables

# Matches an RFC 4180 record. Spark's parser tolerates stray quotes, so the structure is validated first.
# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = (
    rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(TRANSACTION_COLUMNS) - 1}}}"
)

_RECORD_SCHEMA = ", ".join(f"{name} string" for name in TRANSACTION_COLUMNS)
_OPTIONAL_KEYS = ("client_id", "card_id", "merchant_id", "mcc")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` as (file_name, line_no, line) rows.

    A large file is read in blocks by multiple tasks, each of which numbers its lines consecutively. Only
    the per-block line counts are shuffled, to compute each block's line number offset.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    lines = materialize(lines, "text-lines")
    last_line_no = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = lines.groupBy("file_name", "block").agg(
        (last_line_no - F.max("serial")).alias("shift")
    )
    with_offsets = lines.join(
        materialize(offsets, "line-shifts"), ["file_name", "block"]
    )
    return with_offsets.select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into the twelve typed transaction columns and add its `outcome`.

    The outcome is `loaded`, `header`, `blank` or the first validation error: `bad_shape`,
    `bad_id`, `bad_number`, `bad_date` or `bad_amount`. Only the id is required.
    """
    record = F.from_csv("line", _RECORD_SCHEMA, {"escape": '"'})
    with_fields = lines.withColumn(
        "fields", F.when(matches(F.col("line"), _RECORD_PATTERN), record)
    )

    raw_fields = {name: F.col("fields")[name] for name in TRANSACTION_COLUMNS}
    parsed_keys = {
        name: F.when(
            matches(raw_fields[name], IDENTIFIER_PATTERN),
            raw_fields[name].try_cast("long"),
        )
        for name in ("id", *_OPTIONAL_KEYS)
    }
    typed = with_fields.withColumns(
        raw_fields
        | parsed_keys
        | {
            "date": parse_timestamp(raw_fields["date"]),
            "amount": parse_money(raw_fields["amount"]),
        }
    )

    is_malformed = {
        name: raw_fields[name].isNotNull() & F.col(name).isNull()
        for name in TRANSACTION_COLUMNS
    }
    outcome = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.col("line") == "", "blank")
        .when(F.col("fields").isNull(), "bad_shape")
        .when(F.col("id").isNull(), "bad_id")
        .when(
            F.greatest(*[is_malformed[name] for name in _OPTIONAL_KEYS]), "bad_number"
        )
        .when(is_malformed["date"], "bad_date")
        .when(is_malformed["amount"], "bad_amount")
        .otherwise("loaded")
    )
    return typed.withColumn("outcome", outcome).drop("fields")


def load_lines(lines: DataFrame, output: Tables) -> tuple[StoredTable, StoredTable]:
    """Overwrite and return `delivered_transactions` and `rejected_lines`, which records each rejection reason."""
    table = output.stored("delivered_transactions")
    quarantine = output.stored("rejected_lines")
    is_rejected = F.col("outcome").startswith("bad_")
    outcomes = parse_lines(lines).withColumn("line", F.when(is_rejected, F.col("line")))
    with staged(outcomes, "parsed-lines") as parsed:
        rejected_lines = parsed.where(is_rejected).select(
            "file_name", "line_no", "line", F.col("outcome").alias("reason")
        )
        quarantine.replace(rejected_lines.hint("rebalance"))
        table.replace(
            parsed.where(F.col("outcome") == "loaded").select(*TRANSACTION_COLUMNS)
        )
    return table, quarantine


def outcomes_by_file(lines: DataFrame) -> DataFrame:
    """Return the line count and first line number for each file and outcome."""
    return (
        parse_lines(lines)
        .groupBy("file_name", "outcome")
        .agg(F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
    )


def load_transaction_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw transaction lines into a typed table, quarantining bad records."""
    table, _ = load_lines(
        Tables(spark, data_dir).raw("transaction_lines"),
        Tables.for_output(spark, output_dir),
    )
    return cast_money_to_double(table.read())


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's line counts by outcome, including rejection reasons."""
    return outcomes_by_file(Tables(spark, data_dir).raw("transaction_lines"))

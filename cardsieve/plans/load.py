"""Load the registered CSV and JSON sources from a raw folder into the warehouse."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.files import Location
from cardsieve.functions.money import cast_money_to_decimal
from cardsieve.operators.relational import sums, union_all
from cardsieve.schemas import SCHEMAS
from cardsieve.session import run_concurrently, create_small_df, estimate_task_count
from cardsieve.sources.csv_files import read_by_header
from cardsieve.sources.json_documents import JSON_READERS, read_once
from cardsieve.sources.layout import clustered
from cardsieve.sources.tables import Tables

log = logging.getLogger(__name__)

# Approximate size of a raw label row, used to estimate row counts. Counting before the sort would take an extra pass.
_NARROW_ROW_BYTES = 16


@dataclass(frozen=True)
class Source:
    """A raw file, or folder of part files, and the table that it overwrites.

    It is read as CSV, with columns matched by name, unless it contains labels or codes and its name ends in `.json`.
    `name` and `stage` identify it in refresh reports. Types are inferred for undeclared columns, or for
    all columns if `detect` is set. `multiline` allows line breaks inside quoted fields.
    The table's files are range-partitioned by `cluster_by`. An invalid JSON file fails the load unless
    `skip_unusable` is set, in which case it is skipped and recorded in the table `<table>_unusable_files`.
    """

    file_name: str
    table: str
    name: str
    stage: str
    detect: bool = False
    multiline: bool = False
    cluster_by: tuple[str, ...] = ()
    skip_unusable: bool = False

    @property
    def is_json(self) -> bool:
        return self.file_name.endswith(".json") and self.table in JSON_READERS

    def location(self, spark: SparkSession, raw_dir: str) -> Location:
        return Location(spark, f"{raw_dir}/{self.file_name}")

    def read(self, spark: SparkSession, raw_dir: str) -> DataFrame:
        """Read all rows of the source, with money columns cast to decimal."""
        path = self.location(spark, raw_dir).uri
        if self.is_json:
            return JSON_READERS[self.table](spark, path, strict=not self.skip_unusable)
        declared_schema = (
            StructType() if self.detect else SCHEMAS.get(self.table, StructType())
        )
        return cast_money_to_decimal(
            read_by_header(spark, path, declared_schema, self.multiline)
        )


# Ids increase over time, so clustering by id keeps each period's labels in a few files.
_LABEL_KEY = ("transaction_id",)

SOURCES = (
    Source(
        "card_transactions.csv",
        "card_transactions",
        name="transactions",
        stage="load_transactions",
    ),
    Source("cards.csv", "cards", name="cards", stage="load_cards"),
    Source("card_users.csv", "card_users", name="users", stage="load_users"),
    Source("mcc_codes.csv", "mcc_codes", name="mcc_codes", stage="load_mcc_codes"),
    Source(
        "fraud_labels.csv",
        "fraud_labels",
        name="labels",
        stage="load_fraud_labels",
        cluster_by=_LABEL_KEY,
    ),
)


class MissingSourceError(FileNotFoundError):
    """Raised when a registered source is missing from the raw folder."""


def require_sources(
    spark: SparkSession, raw_dir: str, sources: Sequence[Source]
) -> None:
    """Fail fast if any source is missing, before any table is overwritten."""
    missing = [
        source.file_name
        for source in sources
        if not source.location(spark, raw_dir).exists()
    ]
    if missing:
        raise MissingSourceError(f"{raw_dir} lacks {', '.join(missing)}")


def load_source(
    spark: SparkSession, raw_dir: str, warehouse_dir: str, source: Source
) -> int:
    """Overwrite a table with all rows of its source and return the stored row count.

    Undeclared columns are logged with their stored types and recorded in the table's `added_columns` tag.
    """
    tables = Tables(spark, warehouse_dir)
    location = source.location(spark, raw_dir)
    if not source.is_json:
        return _write_source_table(
            tables, source, source.read(spark, raw_dir), location
        )
    with read_once(
        spark, location.uri, source.table, strict=not source.skip_unusable
    ) as (df, unusable_files):
        row_count = _write_source_table(tables, source, df, location)
        if source.skip_unusable:
            report = tables.stored(f"{source.table}_unusable_files").replace(
                unusable_files
            )
            if skipped_count := report.read().count():
                log.warning(
                    "%d files of %s are unusable; %s names them",
                    skipped_count,
                    source.file_name,
                    report.path,
                )
    return row_count


def _write_source_table(
    tables: Tables, source: Source, df: DataFrame, location: Location
) -> int:
    added_columns = {
        name: dtype
        for name, dtype in df.dtypes
        if name not in SCHEMAS.get(source.table, StructType()).names
    }
    if source.cluster_by:
        num_partitions = estimate_task_count(
            tables.spark, location.size() // _NARROW_ROW_BYTES
        )
        df = clustered(df, *source.cluster_by, count=num_partitions)
    row_count = (
        tables.stored(source.table)
        .replace(df, added_columns=added_columns)
        .read()
        .count()
    )
    log.info("%s now holds %d rows", source.table, row_count)
    for name, dtype in added_columns.items():
        log.warning(
            "%s has the undeclared column %s, stored as %s", source.table, name, dtype
        )
    return row_count


def load_sources(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    sources: Sequence[Source] = SOURCES,
    skip_missing: bool = False,
) -> DataFrame:
    """Load all sources concurrently and report table_name, status, rows_loaded and rows_stored.

    A missing source fails the load. With `skip_missing`, a warning is logged and its table is left unchanged.
    """
    if not skip_missing:
        require_sources(spark, raw_dir, sources)

    def load_or_skip(source: Source) -> tuple:
        if source.location(spark, raw_dir).exists():
            row_count = load_source(spark, raw_dir, warehouse_dir, source)
            return source.table, "loaded", row_count, row_count
        log.warning(
            "%s lacks %s; %s stays as it is", raw_dir, source.file_name, source.table
        )
        existing_table = Tables(spark, warehouse_dir).stored(source.table)
        return (
            source.table,
            "skipped",
            None,
            existing_table.read().count() if existing_table.exists() else None,
        )

    results = run_concurrently(spark, load_or_skip, sources)
    return create_small_df(
        spark,
        results,
        "table_name string, status string, rows_loaded long, rows_stored long",
    )


def column_census(
    spark: SparkSession, warehouse_dir: str, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Profile each column of the loaded tables: its `stored_type`, its table's `rows_loaded` and its `null_values`."""

    def profile_columns(table: str) -> DataFrame:
        df = Tables(spark, warehouse_dir).stored(table).read()
        positional_df = df.toDF(*map(str, range(len(df.columns))))
        column_stats = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(dtype).alias("stored_type"),
                F.count("*").alias("rows_loaded"),
                F.count_if(F.isnull(str(index))).alias("null_values"),
            )
            for index, (name, dtype) in enumerate(df.dtypes)
        ]
        return positional_df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(profile_columns(source.table) for source in sources)


def table_census(
    spark: SparkSession, warehouse_dir: str, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Return the row and null counts of each loaded table. A spike in nulls indicates a source format change."""
    return (
        column_census(spark, warehouse_dir, sources)
        .groupBy("table_name", "rows_loaded")
        .agg(*sums("null_values"))
    )

"""Helpers for building test DataFrames and injecting commit failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.money import cast_money_to_decimal
from cardsieve.schemas import SCHEMAS
from cardsieve.session import create_small_df
from cardsieve.sources.stored_table import StoredTable


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame for a declared table, casting money columns to decimal. Omitted columns are null."""
    schema = SCHEMAS[table_name]
    values = [[row.get(column) for column in schema.names] for row in rows]
    return cast_money_to_decimal(create_small_df(spark, values, schema.toDDL()))


def make_transactions_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_table_df(spark, "card_transactions", list(rows))


def make_labels_df(spark: SparkSession, *rows: tuple[int, bool | None]) -> DataFrame:
    return create_small_df(spark, rows, "transaction_id long, is_fraud boolean")


@contextmanager
def commit_fails(
    table: StoredTable, after: int = 0, error: type[BaseException] = OSError
) -> Iterator[None]:
    """Let `after` writes to the table succeed, then fail the next one between writing its files and committing."""
    original_write = StoredTable._write
    outcomes = iter([True] * after + [False])

    def write_then_fail(self: StoredTable, *args: object) -> list[str]:
        written_dirs = original_write(self, *args)
        if self.path == table.path and not next(outcomes, True):
            raise error("Stopped before the commit")
        return written_dirs

    with patch.object(StoredTable, "_write", write_then_fail):
        yield

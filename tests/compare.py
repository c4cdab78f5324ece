"""Helpers for inspecting Spark results and comparing them with DuckDB query results."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from cardsieve.schemas import SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the Parquet tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    return sort_rows(
        zip(*[column.to_pylist() for column in df.toArrow().columns], strict=True)
    )


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_file_ranges(data_dir: Path, column: str) -> list[tuple]:
    """Return the sorted (min, max) ranges of `column`, one per Parquet file under `data_dir`."""
    values_per_file = [
        pd.read_parquet(file)[column] for file in data_dir.rglob("*.parquet")
    ]
    return sorted((values.min(), values.max()) for values in values_per_file)


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_equals_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that schema and rows match the DuckDB result, tolerating floating-point error from summation order."""
    with connect(data_dir) as connection:
        relation = connection.sql(query)
        expected_dtypes = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(relation.columns, relation.types, strict=True)
        ]
        expected = sort_rows(relation.fetchall())
    assert df.dtypes == expected_dtypes, f"{df.dtypes} should be {expected_dtypes}"
    actual = rows_of(df)
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} should be {expected_row}"


def area_under_roc(scores: pd.Series, is_fraud: pd.Series) -> float:
    """Compute ROC AUC over the labelled rows, counting ties as half."""
    is_labelled = is_fraud.notna()
    ranks = scores[is_labelled].rank()
    fraud_mask = is_fraud[is_labelled].astype(bool)
    return (ranks[fraud_mask].mean() - (fraud_mask.sum() + 1) / 2) / (~fraud_mask).sum()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-15)
    return left == right

"""Strict readers for well-formed CSV sources, with a declared or inferred schema."""

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cardsieve.files import Location, list_data_files
from cardsieve.functions.rates import count_total
from cardsieve.functions.text import matches
from cardsieve.functions.times import DATE_PATTERN, TIMESTAMP_PATTERN, parse_timestamp
from cardsieve.operators.relational import union_all
from cardsieve.session import run_concurrently

# Detectable types, most specific first. Sets of types are encoded as bitmasks in this order.
DETECTABLE_TYPES = {
    "boolean": BooleanType(),
    "integer": LongType(),
    "float": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
}
_TYPE_BITS = {name: 1 << index for index, name in enumerate(DETECTABLE_TYPES)}
_ALL_TYPES_MASK = sum(_TYPE_BITS.values())
_PREVIEW_ROWS = 1000


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None,
    multiline: bool = False,
) -> DataFrame:
    """Read an RFC 4180 file or a folder of them, each with a header. Without a schema, all columns are strings.

    Empty fields become null and whitespace is preserved. A header mismatch or a malformed record
    fails the read. Set `multiline` only if quoted fields contain line breaks: such files are not
    splittable, so the data should be delivered as many part files.
    """
    return spark.read.csv(
        path,
        schema,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=multiline,
    )


def detect_types(df: DataFrame, lossless: bool = False) -> DataFrame:
    """Infer the most specific type that matches all values of each string column, in one full scan.

    Spark's built-in inference would treat `1e3` or `NaN` as numeric and parse timestamps in the session time zone.
    With `lossless`, the type must also preserve every value: `03655` or a 20-digit number stays a string.
    Output columns: column_name, ordinal, detected_type, filled_values.
    """
    # Headers may contain dots or backticks, so reference columns by position.
    fields = [f"field_{index}" for index in range(len(df.columns))]
    positional_df = df.toDF(*fields)
    build_type_mask = partial(
        _matching_types_mask,
        _build_lossless_checks if lossless else _build_format_checks,
    )
    # Prune candidate types using the first rows, so that the full scan runs fewer checks.
    preview = positional_df.limit(_PREVIEW_ROWS).agg(
        *[F.bit_and(build_type_mask(field)).alias(field) for field in fields]
    )
    candidates = preview.fillna(_ALL_TYPES_MASK).first()
    mask_counts = positional_df.groupBy(
        *[build_type_mask(field, candidates[field]).alias(field) for field in fields]
    ).count()
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            _most_specific_type(F.bit_and(field)).alias("detected_type"),
            count_total(F.when(F.isnotnull(field), F.col("count"))).alias(
                "filled_values"
            ),
        )
        for ordinal, (name, field) in enumerate(
            zip(df.columns, fields, strict=True), start=1
        )
    ]
    return mask_counts.agg(F.array(*column_stats).alias("findings")).select(
        F.inline("findings")
    )


def detect_csv_types(
    spark: SparkSession,
    paths: Mapping[str, str],
    multiline_tables: Collection[str] = (),
) -> DataFrame:
    """Run `detect_types` on CSV sources given as {table_name: path}, reading `multiline_tables` in multiline mode."""

    def detect_table_types(table: str) -> DataFrame:
        types = detect_types(
            read_csv(spark, paths[table], None, table in multiline_tables)
        )
        return types.select(F.lit(table).alias("table_name"), "*")

    return union_all(run_concurrently(spark, detect_table_types, paths))


def read_by_header(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read the `schema` columns, matched by name against each file's header, followed by any extra columns.

    Raises `ValueError` if a file is missing a `schema` column. Extra columns are null for files without them.
    Each gets the most specific lossless type, which requires another pass over the files that contain it.
    """
    fields = {field.name.lower(): field for field in schema}
    file_groups, extra_column_dfs = [], []
    for files in _group_files_by_header(spark, path):
        raw_df = read_csv(spark, files, None, multiline)
        header = raw_df.columns or schema.names
        if missing := fields.keys() - {name.lower() for name in header}:
            raise ValueError(
                f"{files[0]} lacks the columns {', '.join(sorted(missing))}"
            )
        file_groups.append((files, header))
        if extra_columns := [name for name in header if name.lower() not in fields]:
            extra_column_dfs.append(
                raw_df.select(*map(_quote_identifier, extra_columns))
            )
    if extra_column_dfs:
        for name, _, type_name, _ in detect_types(
            union_all(extra_column_dfs, fill=True), lossless=True
        ).collect():
            fields[name.lower()] = StructField(
                name, DETECTABLE_TYPES.get(type_name, StringType())
            )
    typed_dfs = [
        read_csv(
            spark,
            files,
            StructType([fields[name.lower()] for name in header]),
            multiline,
        )
        for files, header in file_groups
    ]
    return union_all(typed_dfs, fill=True).select(
        [_quote_identifier(field.name) for field in fields.values()]
    )


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Return a list of path patterns for each distinct header. Only the first line of each file is read."""
    files = list_data_files(spark, path)
    files_by_header = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        headers = pool.map(lambda file: Location(spark, file).first_line(), files)
    for file, header in zip(files, headers, strict=True):
        if header is not None:
            files_by_header[header].append(re.sub(r"[][{}*?\\]", r"\\\g<0>", file))
    return (
        [files_by_header[header] for header in sorted(files_by_header)]
        if len(files_by_header) > 1
        else [[path]]
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _matching_types_mask(
    tests: Callable[[Column], dict[int, Column]],
    field: str,
    candidates: int = _ALL_TYPES_MASK,
) -> Column:
    """Return the bitmask of `candidates` that a value matches. An empty field yields null and excludes no type."""
    text = F.col(field)
    matching_masks = [
        F.when(condition, mask & candidates)
        for mask, condition in tests(text).items()
        if mask & candidates
    ]
    return F.coalesce(*matching_masks, F.when(text.isNotNull(), 0))


def _build_format_checks(text: Column) -> dict[int, Column]:
    """Map each type bitmask to a predicate on the value's format. The first match takes precedence."""
    return {
        _TYPE_BITS["integer"] | _TYPE_BITS["float"]: matches(text, "-?[0-9]+"),
        _TYPE_BITS["float"]: matches(text, r"-?[0-9]+\.[0-9]+"),
        _TYPE_BITS["boolean"]: matches(text, "(?i:true|false)"),
        _TYPE_BITS["date"]: parse_timestamp(text, DATE_PATTERN).isNotNull(),
        _TYPE_BITS["timestamp"]: parse_timestamp(
            text, TIMESTAMP_PATTERN + r"(\.[0-9]+)?"
        ).isNotNull(),
    }


def _build_lossless_checks(text: Column) -> dict[int, Column]:
    """Build format checks that reject leading zeros, doubles over 15 digits and timestamps over 6 decimal places."""
    return _build_format_checks(text) | {
        _TYPE_BITS["integer"]
        | _TYPE_BITS["float"]: matches(text, "(?:0|-?[1-9][0-9]{0,14})"),
        _TYPE_BITS["float"]: matches(text, r"-?(?!.{17})(?:0|[1-9][0-9]*)\.[0-9]+"),
        _TYPE_BITS["timestamp"]: parse_timestamp(
            text, TIMESTAMP_PATTERN + r"(\.[0-9]{1,6})?"
        ).isNotNull(),
        _TYPE_BITS["integer"]: matches(text, "-?[1-9][0-9]{15,18}")
        & text.try_cast("long").isNotNull(),
    }


def _most_specific_type(mask: Column) -> Column:
    matching_types = [
        F.when(mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return F.coalesce(*matching_types, F.lit("string"))

"""Column profiling and cleaning: nulls, skew, spelling variants and malformed monetary values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.money import cast_money_to_double, cast_money_to_decimal
from cardsieve.functions.rates import count_total
from cardsieve.operators.relational import join_skewed, filter_not_null, union_all
from cardsieve.schemas import MONEY_COLUMNS
from cardsieve.scratch import materialize
from cardsieve.session import run_concurrently
from cardsieve.sources.stored_table import StoredTable
from cardsieve.sources.tables import Tables

TABLES_WITH_MONEY = ("card_transactions", "cards", "card_users")
TEXT_DIMENSIONS = ("use_chip", "merchant_city", "merchant_state", "zip")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, distinct and top-value counts per column, plus blank count and max length for strings.

    Each column is read and aggregated separately in its native type, so the data is scanned only once.
    """
    return union_all(
        _profile_column(df, name, dtype == "string") for name, dtype in df.dtypes
    )


def _profile_column(df: DataFrame, name: str, is_string: bool) -> DataFrame:
    value = F.col("value")

    def count_when(condition: Column) -> Column:
        return F.when(condition, F.col("count"))

    blank_count = (
        count_total(count_when(F.trim(value) == "")) if is_string else F.lit(None)
    )
    max_length = F.max(F.length(value)) if is_string else F.lit(None)
    value_counts = df.groupBy(F.col(name).alias("value")).count()
    return value_counts.agg(
        F.lit(name).alias("column_name"),
        count_total(count_when(value.isNull())).alias("null_values"),
        F.count(value).alias("distinct_values"),
        F.coalesce(F.max(count_when(value.isNotNull())), F.lit(0)).alias(
            "top_value_rows"
        ),
        blank_count.cast("long").alias("blank_values"),
        max_length.cast("int").alias("max_length"),
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from the most frequent spelling only by case, surrounding spaces or a trailing `.0`."""
    unpivoted = filter_not_null(
        df.unpivot([], list(columns), "column_name", "spelling"), "spelling"
    )
    counts = unpivoted.groupBy("column_name", "spelling").agg(
        F.count("*").alias("row_count")
    )
    normalized = F.lower(F.regexp_replace(F.trim("spelling"), r"\.0\z", ""))
    spellings = materialize(counts.withColumn("plain", normalized), "spellings")
    most_frequent = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling"))
    canonical = spellings.groupBy("column_name", "plain").agg(
        most_frequent.alias("usual_spelling")
    )
    variants = join_skewed(spellings, canonical, ["column_name", "plain"]).where(
        F.col("spelling") != F.col("usual_spelling")
    )
    return variants.drop("plain")


def clean_money(df: DataFrame, target: StoredTable) -> DataFrame:
    """Write `df` to `target` with money columns cast to decimal, and return parse statistics for each of them.

    Unparseable strings become null and are counted as malformed. No rows are dropped.
    """
    money_columns = [name for name in df.columns if name in MONEY_COLUMNS]
    non_null_counts = df.agg(
        *[F.count(name).alias(name) for name in money_columns]
    ).first()
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - non_null_counts[name]).alias("missing_values"),
            F.count(name).alias("parsed_values"),
            (non_null_counts[name] - F.count(name)).alias("malformed_values"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.sum(name).alias("total_value"),
        )
        for name in money_columns
    ]
    cleaned = target.replace(cast_money_to_decimal(df)).read()
    return cast_money_to_double(
        cleaned.agg(F.array(*column_stats).alias("accounts")).select(
            F.inline("accounts")
        )
    )


def transaction_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and string length for every transaction column."""
    return profile_columns(Tables(spark, data_dir).raw("card_transactions"))


def spelling_variants_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent spellings of states, cities, zips and payment methods, which split groups in reports."""
    return find_spelling_variants(Tables(spark, data_dir).transactions, TEXT_DIMENSIONS)


def clean_currency_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert all money columns from strings to decimals and report malformed value counts."""
    tables = Tables(spark, data_dir)
    output = Tables.for_output(spark, output_dir)

    def clean_table(name: str) -> DataFrame:
        return clean_money(tables.raw(name), output.stored(name)).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(run_concurrently(spark, clean_table, TABLES_WITH_MONEY))

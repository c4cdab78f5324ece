"""Reconciliation of a rebuilt or migrated transactions table against its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.rates import count_total, to_wide_decimal
from cardsieve.functions.times import month_of
from cardsieve.plans.optimized import optimized_transactions
from cardsieve.schemas import TRANSACTION_COLUMNS
from cardsieve.sources.tables import Tables


def reconcile_copy(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Return both tables' row counts per month and whether their contents are `identical`.

    The checksum is a sum of row hashes, which is order-independent but detects missing, duplicated
    or modified rows. Each table is scanned once, and only partial aggregates are shuffled.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*TRANSACTION_COLUMNS, *map(F.isnull, TRANSACTION_COLUMNS))

    def compute_checksums(df: DataFrame, count_alias: str, sign: int) -> DataFrame:
        by_month = df.groupBy(month_of("date").alias("month"))
        return by_month.agg(
            F.count("*").alias(count_alias),
            (sign * F.sum(to_wide_decimal(row_hash))).alias("checksum"),
        )

    source_rows = count_total("source_rows")
    copy_rows = count_total("copy_rows")
    return (
        compute_checksums(source, "source_rows", 1)
        .unionByName(compute_checksums(copy, "copy_rows", -1), allowMissingColumns=True)
        .groupBy("month")
        .agg(
            source_rows.alias("source_rows"),
            copy_rows.alias("copy_rows"),
            ((source_rows == copy_rows) & (F.sum("checksum") == 0)).alias("identical"),
        )
    )


def verify_optimized_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the optimized fact table against the raw table by month."""
    tables = Tables(spark, data_dir)
    return reconcile_copy(
        tables.typed("card_transactions"), optimized_transactions(tables)
    )

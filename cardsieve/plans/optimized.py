"""Build the optimized fact table, run selective queries on it, and measure the scan savings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.money import (
    cast_money_to_double,
    sum_money,
    cast_money_to_decimal,
)
from cardsieve.functions.rates import count_total
from cardsieve.functions.times import TimestampLike, month_of
from cardsieve.operators.labels import (
    pair_count_aggregates,
    count_label_pairs,
    subset_with_fraud_label,
)
from cardsieve.operators.relational import filter_by_id_bounds, union_all
from cardsieve.schemas import OPTIMIZED_TRANSACTIONS, TRANSACTION_COLUMNS
from cardsieve.scratch import create_temp_folder
from cardsieve.session import bounded_tasks, run_concurrently
from cardsieve.sources.layout import (
    filter_by_date_range,
    get_fact_layout,
    prune_partitions,
)
from cardsieve.sources.stored_table import StoredTable
from cardsieve.sources.tables import Tables

YEAR_START = date(2015, 1, 1)
YEAR_END = date(2016, 1, 1)


def optimize(
    transactions: DataFrame, target: StoredTable, grain: str = "month"
) -> StoredTable:
    """Overwrite `target` with all transactions, partitioned by date and clustered by category and state.

    Choose a `grain` (day, month or year) that yields partitions of hundreds of megabytes or more.
    """
    typed_df = cast_money_to_decimal(transactions.select(*TRANSACTION_COLUMNS))
    typed_df = typed_df.withColumn("date", F.col("date").cast("timestamp_ntz"))
    layout = get_fact_layout(grain).sized_for(typed_df)
    with bounded_tasks(typed_df.sparkSession, typed_df.count()):
        return target.replace(typed_df, layout)


def optimized_transactions(tables: Tables) -> DataFrame:
    """Read the optimized fact table. If it is missing, build a temporary one that lasts until the application exits."""
    table = tables.stored(OPTIMIZED_TRANSACTIONS)
    if not table.exists():
        table = StoredTable(
            tables.spark, create_temp_folder(tables.spark, "optimized-transactions")
        )
        optimize(tables.raw("card_transactions"), table)
    return table.read()


def compute_period_trend(
    transactions: DataFrame, labels: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Compute the monthly fraud rate and total amount over transaction-label pairs dated in [start, end)."""
    filtered = filter_by_date_range(transactions, start, end).withColumn(
        "month", month_of("date")
    )
    pair_counts = count_label_pairs(
        filtered, filter_by_id_bounds(labels, "transaction_id", filtered)
    )
    total_amount = sum_money(F.col("amount") * F.col("total_txns")).alias(
        "total_amount"
    )
    return cast_money_to_double(
        pair_counts.groupBy("month").agg(*pair_count_aggregates(), total_amount)
    )


def filter_by_category_and_state(
    transactions: DataFrame, codes: DataFrame, category: str, state: str
) -> DataFrame:
    """Return the transactions for one merchant category in one state.

    The category is first resolved in the small, static MCC lookup table, so filters on both cluster columns are pushed down.
    """
    mcc_codes = [
        row.mcc_code
        for row in codes.where(F.col("description") == category)
        .select("mcc_code")
        .collect()
    ]
    return transactions.where(
        (F.col("merchant_state") == state) & F.col("mcc").isin(mcc_codes)
    )


def measure_scan_cost(
    table: StoredTable, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Return one row with the transaction count and amount for [start, end), and the files and bytes stored and read."""

    def count_files_and_bytes(files: DataFrame) -> tuple[int, int]:
        return files.agg(F.count("*"), count_total("length")).first()

    files = table.files()
    metric_values = (
        *count_files_and_bytes(files),
        *count_files_and_bytes(prune_partitions(files, start, end)),
    )
    metric_names = ("files_stored", "bytes_stored", "files_read", "bytes_read")
    result = filter_by_date_range(table.read(), start, end).agg(
        F.count("*").alias("txns"),
        sum_money("amount").alias("total_amount"),
        *[
            F.lit(value).cast("long").alias(name)
            for name, value in zip(metric_names, metric_values, strict=True)
        ],
    )
    return cast_money_to_double(result)


def build_optimized_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grain: str = "month",
) -> DataFrame:
    """Build the optimized fact table and read it back, adding each row's calendar date."""
    target = Tables.for_output(spark, output_dir).stored(OPTIMIZED_TRANSACTIONS)
    optimized_df = optimize(
        Tables(spark, data_dir).raw("card_transactions"), target, grain
    ).read()
    return cast_money_to_double(
        optimized_df.select(*TRANSACTION_COLUMNS, F.to_date("date").alias("txn_date"))
    )


def one_year_fraud_trend(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = YEAR_START,
    end: TimestampLike = YEAR_END,
) -> DataFrame:
    """Return monthly fraud rates and amounts for one year, scanning only that year's partitions."""
    tables = Tables(spark, data_dir)
    return compute_period_trend(
        optimized_transactions(tables), tables.labels, start, end
    )


def category_state_lookup(
    spark: SparkSession,
    data_dir: str,
    category: str = "Fuel Counters",
    state: str = "ZK",
) -> DataFrame:
    """Look up the transactions for one merchant category in one state, using the clustered layout for data skipping."""
    tables = Tables(spark, data_dir)
    filtered = filter_by_category_and_state(
        optimized_transactions(tables), tables.codes, category, state
    )
    details = filtered.select("id", "date", "card_id", "merchant_id", "mcc", "amount")
    return cast_money_to_double(subset_with_fraud_label(details, tables.labels))


def scan_cost_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: TimestampLike = YEAR_START,
    end: TimestampLike = YEAR_END,
) -> DataFrame:
    """Compare how much data the same one-year query scans on the raw and optimized layouts."""
    transactions = Tables(spark, data_dir).typed("card_transactions")
    output = Tables.for_output(spark, output_dir)
    layouts = {"raw": None, "optimized": get_fact_layout().sized_for(transactions)}

    def benchmark_layout(name: str) -> DataFrame:
        table = output.stored(f"{name}_layout").replace(transactions, layouts[name])
        return measure_scan_cost(table, start, end).select(
            F.lit(name).alias("layout"), "*"
        )

    return union_all(run_concurrently(spark, benchmark_layout, layouts))

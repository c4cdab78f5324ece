"""Data quality checks on the fraud rate. A rate far from its baseline indicates a faulty load."""

import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardsieve.analytics.standing import overall_rate
from cardsieve.functions.times import year_start
from cardsieve.operators.labels import count_label_pairs, fraud_rate_by
from cardsieve.schemas import TRANSACTION_COLUMNS
from cardsieve.session import bounded_tasks, run_concurrently, create_small_df
from cardsieve.sources.layout import get_fact_layout
from cardsieve.sources.stored_table import StoredTable
from cardsieve.sources.tables import Tables

log = logging.getLogger(__name__)

# A calendar year, or None for transactions with a null date.
Year = int | None

_PUBLICATION_REPORT_SCHEMA = (
    "txn_year int, total_txns long, fraud_txns long, fraud_rate_pct double, "
    "passed boolean, published_rows long, held_rows long"
)


@dataclass(frozen=True)
class Band:
    """An inclusive range of acceptable fraud rates, in percent."""

    low_pct: float
    high_pct: float

    def __post_init__(self) -> None:
        if self.low_pct > self.high_pct:
            raise ValueError(f"The band {self} ends before it begins")

    def __str__(self) -> str:
        return f"{self.low_pct}:{self.high_pct}"

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a `low:high` string, such as `0.1:0.2`."""
        low, high = text.split(":")
        return cls(float(low), float(high))

    def holds(self, rate: Column) -> Column:
        """Check whether the rate is within the band. A null rate (no labelled rows) evaluates to false."""
        return F.coalesce(rate.between(self.low_pct, self.high_pct), F.lit(False))


# About 0.15% of labelled transactions are fraud.
EXPECTED_BAND = Band(0.10, 0.20)


class FraudRateError(ValueError):
    """Raised when the overall fraud rate is outside the expected band."""

    def __init__(self, rate_pct: float | None, band: Band):
        rate_text = (
            "undefined, as nothing is labelled" if rate_pct is None else f"{rate_pct}%"
        )
        super().__init__(
            f"The fraud rate is {rate_text}; it must lie from {band.low_pct}% to {band.high_pct}%"
        )


def evaluate_fraud_rate(
    transactions: DataFrame, labels: DataFrame, band: Band = EXPECTED_BAND
) -> DataFrame:
    """Return one row with the overall counts, the rounded fraud rate, the band, and whether the rate `passed`."""
    return overall_rate(count_label_pairs(transactions, labels)).withColumns(
        {
            "low_pct": F.lit(float(band.low_pct)),
            "high_pct": F.lit(float(band.high_pct)),
            "passed": band.holds(F.col("fraud_rate_pct")),
        }
    )


def report_fraud_rate(
    transactions: DataFrame, labels: DataFrame, band: Band = EXPECTED_BAND
) -> Row:
    """Run `evaluate_fraud_rate`, log the counts and the rate, and return the result row."""
    with bounded_tasks(labels.sparkSession, max(transactions.count(), labels.count())):
        result = evaluate_fraud_rate(transactions, labels, band).first()
    log.info(
        "%d of %d labelled rows are fraud: %s%%",
        result.fraud_txns,
        result.total_txns,
        result.fraud_rate_pct,
    )
    return result


def enforce_fraud_rate(
    transactions: DataFrame, labels: DataFrame, band: Band = EXPECTED_BAND
) -> Row:
    """Like `report_fraud_rate`, but raise `FraudRateError` if validation fails."""
    result = report_fraud_rate(transactions, labels, band)
    if not result.passed:
        raise FraudRateError(result.fraud_rate_pct, band)
    return result


def publish_years(
    transactions: DataFrame,
    labels: DataFrame,
    published: StoredTable,
    quarantine: StoredTable,
    band: Band = EXPECTED_BAND,
) -> DataFrame:
    """Publish the calendar years whose fraud rate is within the band, quarantine the rest, and return a per-year report.

    All years are validated before anything is written. Previously published data for a year that now
    fails is left unchanged, and a year that now passes is removed from `quarantine`.
    """
    pair_counts = count_label_pairs(
        transactions.withColumn("txn_year", F.year("date")),
        labels,
        keep_unlabelled=True,
    )
    year_results = (
        fraud_rate_by(pair_counts, "txn_year")
        .withColumn("passed", band.holds(F.col("fraud_rate_pct")))
        .collect()
    )
    all_years = {row.txn_year for row in year_results}
    valid_years = {row.txn_year for row in year_results if row.passed}

    spark = transactions.sparkSession
    df = transactions.select(*TRANSACTION_COLUMNS)
    layout = get_fact_layout("month").sized_for(df)
    for table in (published, quarantine):
        table.create_if_missing(df.schema, layout)
    write_specs = [
        (published, valid_years, valid_years),
        (quarantine, all_years - valid_years, all_years),
    ]
    table_counts = run_concurrently(
        spark, lambda spec: _replace_years(df, *spec), write_specs
    )
    report = [
        (*row, *[counts.get(row.txn_year, 0) for counts in table_counts])
        for row in year_results
    ]
    return create_small_df(spark, report, _PUBLICATION_REPORT_SCHEMA)


def _replace_years(
    df: DataFrame, table: StoredTable, years_to_add: set[Year], years_to_drop: set[Year]
) -> dict[Year, int]:
    """Atomically delete `years_to_drop` and insert `years_to_add` from `df`. Return the table's row count per year."""
    txn_time = F.col("date")
    # Unlike a filter on year(date), timestamp range predicates let the scan skip files from other years.
    range_filters = [
        (txn_time >= year_start(year)) & (txn_time < year_start(year + 1))
        for year in years_to_add - {None}
    ]
    should_add = reduce(
        or_, range_filters, txn_time.isNull() & F.lit(None in years_to_add)
    )
    months = {
        None if year is None else f"{year:04}-{month:02}-01"
        for year in years_to_drop
        for month in range(1, 13)
    }
    table.replace_periods(df.where(should_add), months)
    return dict(table.read().groupBy(F.year("txn_month")).count().collect())


def validate_fraud_rate(
    spark: SparkSession, data_dir: str, band: Band = EXPECTED_BAND
) -> DataFrame:
    """Return the overall fraud rate and whether it is within the expected band."""
    tables = Tables(spark, data_dir)
    return evaluate_fraud_rate(tables.transactions, tables.labels, band)


def publish_validated_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    band: Band = EXPECTED_BAND,
) -> DataFrame:
    """Publish the years that pass fraud rate validation and quarantine the rest."""
    tables = Tables(spark, data_dir)
    output = Tables.for_output(spark, output_dir)
    published = output.stored("published_transactions")
    quarantine = output.stored("held_transactions")
    return publish_years(
        tables.transactions, tables.labels, published, quarantine, band
    )

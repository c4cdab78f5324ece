"""Forecast next year's monthly transaction counts per merchant category.

A category's level is always its own previous-year total. The default is a seasonal naive forecast, which
repeats that year's monthly counts. Most categories are too small to estimate their own seasonality or
trend, so the total can instead follow the global seasonality, with or without global growth. A category
uses one of these alternatives only if it clearly beats the default in a backtest on earlier years.
"""

from collections import defaultdict
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.operators.relational import filter_not_null, deduplicate_transactions
from cardsieve.scratch import materialize
from cardsieve.session import create_small_df
from cardsieve.sources.tables import Tables

MONTHS = range(12)

# Weight of each year's backtest error relative to the following year's.
_YEARLY_DECAY = 0.6
# Global seasonality and growth are medians over this many years, for robustness to a single outlier year.
_COMMON_PATTERN_YEARS = 3
# Keep the seasonal naive baseline unless another method's backtest error is below this fraction of its error.
_MAX_ERROR_RATIO = 0.95
_FORECAST_METHODS = ("repeated", "seasonal", "growing")


def forecast_volumes(transactions: DataFrame, year: int) -> DataFrame:
    """Return `forecast_txns` and `actual_txns` for all twelve months of `year`, for each MCC seen in earlier years."""
    deduplicated = deduplicate_transactions(
        filter_not_null(transactions, "mcc", "date").where(F.year("date") <= year),
        "mcc",
        "date",
    )
    monthly_counts = F.array(
        *[F.count_if(F.month("date") == month + 1) for month in MONTHS]
    ).alias("months")
    counts = materialize(
        deduplicated.groupBy("mcc", F.year("date").alias("year")).agg(monthly_counts),
        "monthly-volumes",
    )

    years_ago = year - F.col("year")
    zeros = F.array_repeat(F.lit(0), len(MONTHS))
    # Each window partition holds only one row per year.
    next_row = F.lead(F.struct("year", "months")).over(
        Window.partitionBy("mcc").orderBy("year")
    )
    next_year_counts = F.when(
        next_row["year"] == F.col("year") + 1, next_row["months"]
    ).otherwise(zeros)

    def backtest(rank: int, method: str) -> Column:
        error = _array_sum(
            F.zip_with(
                method, "outcome", lambda forecast, actual: F.abs(forecast - actual)
            )
        )
        # Sum as decimals so that method selection does not depend on row order.
        backtest_error = F.sum(
            F.when(years_ago > 1, F.pow(_YEARLY_DECAY, years_ago) * error)
            .otherwise(0)
            .cast("decimal(24,6)")
        )
        forecast = F.coalesce(F.max(F.when(years_ago == 1, F.col(method))), zeros)
        adjusted_error = backtest_error * (1.0 if rank else _MAX_ERROR_RATIO)
        return F.struct(
            adjusted_error.alias("error"),
            F.lit(rank).alias("rank"),
            forecast.alias("months"),
        )

    categories = (
        _with_forecasts(counts, year)
        .withColumn("outcome", next_year_counts)
        .groupBy("mcc")
        .agg(
            F.least(
                *[
                    backtest(rank, method)
                    for rank, method in enumerate(_FORECAST_METHODS)
                ]
            )["months"].alias("forecast"),
            F.coalesce(F.max(F.when(years_ago == 0, F.col("months"))), zeros).alias(
                "actual"
            ),
            F.min("year").alias("first_year"),
        )
        .where(F.col("first_year") < year)
    )
    return categories.select(
        "*", F.posexplode("actual").alias("month_index", "actual_txns")
    ).select(
        "mcc",
        F.make_date(F.lit(year), F.col("month_index") + 1, F.lit(1)).alias("month"),
        F.get("forecast", "month_index").alias("forecast_txns"),
        "actual_txns",
    )


def _with_forecasts(counts: DataFrame, year: int) -> DataFrame:
    """Add each method's one-year-ahead forecast for every category and year before `year`."""
    history_by_year = counts.where(F.col("year") < year).groupBy("year")
    monthly_totals = dict(
        history_by_year.agg(
            F.array(*[F.sum(F.get("months", month)) for month in MONTHS])
        ).collect()
    )
    estimates = [
        (yr, *_estimate_seasonality_and_growth(monthly_totals, yr))
        for yr in monthly_totals
    ]
    # Safe to broadcast: the table has only one row per year.
    patterns = F.broadcast(
        create_small_df(
            counts.sparkSession,
            estimates,
            "year int, season array<double>, growth double",
        )
    )
    with_level = counts.join(patterns, "year", "left").withColumn(
        "level", _array_sum(F.col("months"))
    )
    return with_level.withColumns(
        {
            "repeated": F.col("months").cast("array<double>"),
            "seasonal": F.transform("season", lambda share: share * F.col("level")),
            "growing": F.transform(
                "season", lambda share: share * F.col("level") * F.col("growth")
            ),
        }
    )


def _estimate_seasonality_and_growth(
    monthly_totals: dict[int, list[int]], year: int
) -> tuple[list[float], float]:
    """Estimate monthly volume shares and year-over-year growth across all categories, as of the end of `year`."""
    volumes = defaultdict(
        int, {yr: sum(counts) for yr, counts in monthly_totals.items()}
    )
    recent_years = range(year - _COMMON_PATTERN_YEARS + 1, year + 1)
    shares = [
        median(
            monthly_totals[yr][month] / volumes[yr]
            for yr in recent_years
            if volumes[yr]
        )
        for month in MONTHS
    ]
    growth = median(
        volumes[yr] / volumes[yr - 1] if volumes[yr - 1] else 1.0 for yr in recent_years
    )
    return [share / (sum(shares) or 1) for share in shares], growth


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def category_volume_forecast(
    spark: SparkSession, data_dir: str, year: int = 2019
) -> DataFrame:
    """Forecast each category's monthly transaction count from earlier years."""
    return forecast_volumes(Tables(spark, data_dir).transactions, year)

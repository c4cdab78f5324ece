"""Date partitioning, clustering and partition pruning for stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.times import TimestampLike, month_of, timestamp_literal

# Maps each grain to its partition column and the function that derives it from a timestamp.
GRAINS = {
    "day": ("txn_date", F.to_date),
    "month": ("txn_month", month_of),
    "year": ("txn_year", F.year),
}

# A partition value as a string, such as "2015-03-01" or "2015"; None is the partition for null timestamps.
Period = str | None

# Skewed partitions are written in splits of about this fraction of all rows, subject to a minimum row count.
_SPLIT_SHARE = 1 / 64
_MIN_SPLIT_ROWS = 50_000
# Partitions below this row count do not benefit from multiple files.
_SMALL_PERIOD_ROWS = 10_000


@dataclass(frozen=True)
class Layout:
    """Table layout partitioned by calendar period of `time_column`, with files range-clustered on `cluster_by`.

    `pieces` lists the partitions that are too large for one write task, with the number of splits for each.
    `is_quiet` means every partition being written is small enough for a single file. It is not persisted.
    """

    grain: str = "month"
    time_column: str = "date"
    cluster_by: Sequence[str] = ()
    pieces: Sequence[tuple[Period, int]] = ()
    is_quiet: bool = False

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(
                f"Unknown grain {self.grain!r}; choose from {', '.join(GRAINS)}"
            )

    @property
    def partition_column(self) -> str:
        return GRAINS[self.grain][0]

    def period_of(self, timestamp: Column | str) -> Column:
        return GRAINS[self.grain][1](timestamp)

    def periods(self, rows: DataFrame) -> set[Period]:
        """Return the distinct partition values of `rows`."""
        return set(self._sizes(rows))

    def sized_for(self, rows: DataFrame) -> Self:
        """Return a copy of this layout with `pieces` and `is_quiet` derived from the partition row counts.

        Adaptive query execution (AQE) also splits skewed partitions, but by compressed size, which
        underestimates partitions with many duplicates.
        """
        row_counts = self._sizes(rows)
        rows_per_split = max(
            int(_SPLIT_SHARE * sum(row_counts.values())), _MIN_SPLIT_ROWS
        )
        splits = [
            (period, size // rows_per_split)
            for period, size in row_counts.items()
            if size >= 2 * rows_per_split
        ]
        return replace(
            self,
            pieces=splits,
            is_quiet=all(size < _SMALL_PERIOD_ROWS for size in row_counts.values()),
        )

    def arrange(self, rows: DataFrame, distinct: bool = False) -> DataFrame:
        """Repartition and sort `rows` so that file counts scale with partition size. `distinct` drops duplicates."""
        df = rows.withColumn(self.partition_column, self.period_of(self.time_column))
        if self.cluster_by:
            sort_columns = (self.partition_column, *self.cluster_by, self.time_column)
            if self.is_quiet and not distinct:
                return df.repartition(self.partition_column).sortWithinPartitions(
                    *sort_columns
                )
            return (clustered_once if distinct else clustered)(
                df, *sort_columns, may_merge=not self.pieces
            )
        df = df.distinct() if distinct else df
        rebalanced_df = df.withColumn("_piece", self._piece()).hint(
            "rebalance", self.partition_column, "_piece"
        )
        return rebalanced_df.drop("_piece").sortWithinPartitions(self.partition_column)

    def _sizes(self, rows: DataFrame) -> dict[Period, int]:
        """Count rows per partition. Safe to collect because there is only one row per calendar period."""
        counts_df = rows.groupBy(
            self.period_of(self.time_column).alias("period")
        ).count()
        return dict(counts_df.select(F.col("period").cast("string"), "count").collect())

    def _piece(self) -> Column:
        row_period = self.period_of(self.time_column)
        salts = [
            F.when(row_period.eqNullSafe(period), F.pmod(_deterministic_salt(), count))
            for period, count in self.pieces
        ]
        return F.coalesce(*salts, F.lit(0))


def clustered(
    rows: DataFrame, *columns: str, may_merge: bool = True, count: int | None = None
) -> DataFrame:
    """Range-partition and sort by `columns` so that readers can skip files using Parquet statistics.

    Hot keys are split across tasks. The number of ranges is `count` if given. Otherwise it is the number
    of shuffle partitions, and `may_merge` lets AQE coalesce ranges with a small compressed size.
    """
    partition_args = [count] if count else _num_partitions_args(rows, may_merge)
    return repartition_by_salted_range(
        rows, columns, *partition_args
    ).sortWithinPartitions(*columns)


def clustered_once(rows: DataFrame, *columns: str, may_merge: bool = True) -> DataFrame:
    """Deduplicate and cluster in one shuffle. Identical rows go to one task, so reduce heavy duplication first."""
    other_columns = [name for name in rows.columns if name not in columns]
    partitioned_df = rows.repartitionByRange(
        *_num_partitions_args(rows, may_merge), *columns, *other_columns[:1]
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy(*columns, *other_columns).orderBy(columns[0])
        )
        == 1
    )
    return (
        partitioned_df.withColumn("_is_first", is_first)
        .where("_is_first")
        .drop("_is_first")
        .sortWithinPartitions(*columns)
    )


def _num_partitions_args(rows: DataFrame, may_merge: bool) -> list[int]:
    return (
        []
        if may_merge
        else [int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))]
    )


def repartition_by_salted_range(
    rows: DataFrame, columns: Sequence[str], count: int | None = None
) -> DataFrame:
    """Range-partition by `columns` into `count` partitions (Spark decides by default), salting to split hot keys.

    The salt is a hash of the row and its input partition id. It would compress poorly, so it is not
    added as a column; only the partition id is included in the shuffle.
    """
    salt = F.xxhash64(
        *["`" + name.replace("`", "``") + "`" for name in rows.columns], "_task"
    )
    with_task_df = rows.withColumn("_task", F.spark_partition_id())
    return with_task_df.repartitionByRange(
        *([count] if count else []), *columns, salt
    ).drop("_task")


def _deterministic_salt() -> Column:
    """Hash the row with its input partition id, which spreads duplicates and is stable across task retries."""
    return F.xxhash64("*", F.spark_partition_id())


def get_fact_layout(grain: str = "month") -> Layout:
    """Return the fact table layout: partitioned by date, clustered by merchant category and state."""
    return Layout(grain, "date", ("mcc", "merchant_state"))


def prune_partitions(
    rows: DataFrame, start: TimestampLike | None, end: TimestampLike | None
) -> DataFrame:
    """Filter to the partitions that overlap [start, end). Unpartitioned input is returned unchanged."""
    for column, period_of in GRAINS.values():
        if column in rows.columns:
            rows = _filter_between(rows, column, period_of, start, end)
    return rows


def filter_by_date_range(
    transactions: DataFrame, start: TimestampLike | None, end: TimestampLike | None
) -> DataFrame:
    """Return the transactions dated in [start, end), using partition pruning.

    A bound of None is open-ended. Spark does not know that the partition column is derived from `date`,
    so both columns are filtered.
    """
    return _filter_between(
        prune_partitions(transactions, start, end),
        "date",
        lambda timestamp: timestamp,
        start,
        end,
    )


def _filter_between(
    rows: DataFrame,
    column: str,
    transform: Callable[[Column], Column],
    start: TimestampLike | None,
    end: TimestampLike | None,
) -> DataFrame:
    if start is not None:
        rows = rows.where(F.col(column) >= transform(timestamp_literal(start)))
    if end is not None:
        rows = rows.where(
            F.col(column)
            <= transform(timestamp_literal(end) - F.lit(timedelta(microseconds=1)))
        )
    return rows

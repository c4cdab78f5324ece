"""General-purpose filters, joins and aggregations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.scratch import materialize

# Maximum id ranges pushed down to a scan, and the minimum gap worth skipping (about one Parquet page of rows).
_MAX_ID_RANGES = 64
_MIN_ID_GAP = 20_000

# A hash table of this many integer keys takes about 64 MB.
MAX_BROADCAST_KEYS = 1_000_000


class KeySet:
    """A materialized column of ids for semi-join and anti-join filtering. Nulls never match.

    The row count determines whether the ids are broadcast. Spark would use the file size, which is
    only a few megabytes even for millions of ids.
    """

    def __init__(self, ids: DataFrame):
        self.fits_broadcast = ids.count() <= MAX_BROADCAST_KEYS
        self._ids = ids.toDF("_key").hint(
            "broadcast" if self.fits_broadcast else "merge"
        )

    def pick(self, df: DataFrame, column: str) -> DataFrame:
        return df.join(self._ids, F.col(column) == F.col("_key"), "left_semi")

    def drop(self, df: DataFrame, column: str) -> DataFrame:
        return df.join(self._ids, F.col(column) == F.col("_key"), "left_anti")


def without(df: DataFrame, excluded_keys: Mapping[str, KeySet]) -> DataFrame:
    """Drop rows where any column matches one of its `excluded_keys`."""
    for column, keys in excluded_keys.items():
        df = keys.drop(df, column)
    return df


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return df.where(
        reduce(
            lambda left, right: left & right,
            [F.col(name).isNotNull() for name in columns],
        )
    )


def deduplicate_transactions(
    transactions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return one row per transaction with its id and `columns`, or all columns if none are given.

    Rows with the same id are exact duplicates, so whole rows are compared. Deduplicating by id would give
    the same result, but string columns would force a sort-based aggregation.
    """
    return (transactions.select("id", *columns) if columns else transactions).distinct()


def filter_by_id_bounds(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Keep rows whose `column` is between the minimum and maximum `id` of `lookup_df`, inclusive.

    Ids increase over time, so applying this before a join with one period's transactions keeps most
    other rows out of the shuffle and lets the scan skip files based on their statistics.
    """
    min_id, max_id = lookup_df.agg(F.min("id"), F.max("id")).first()
    return df.where(F.col(column).between(min_id, max_id))


def filter_by_id_ranges(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Keep rows whose `id` is in one of a few ranges covering all ids of the materialized `lookup_df`.

    Unlike `filter_by_id_bounds`, one old id among many recent ones does not select everything in between.
    """
    min_id, max_id = lookup_df.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return df.limit(0)
    bucket = F.shiftright(
        "id", ((max_id - min_id) // (_MAX_ID_RANGES - 1)).bit_length()
    ).alias("block")
    ranges: list[list[int]] = []
    for _, start, end in sorted(
        lookup_df.groupBy(bucket).agg(F.min("id"), F.max("id")).collect()
    ):
        if ranges and start - ranges[-1][1] < _MIN_ID_GAP:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    return df.where(
        reduce(
            lambda left, right: left | right,
            [F.col("id").between(*bounds) for bounds in ranges],
        )
    )


def semi_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose `keys` occur in `lookup_df`.

    The distinct join keys are materialized first so Spark plans with their actual size. If they can be
    broadcast, `df` is not shuffled; otherwise a hot key can be split across tasks.
    """
    return df.join(
        materialize(lookup_df.select(*keys).distinct(), "wanted-keys"),
        list(keys),
        "left_semi",
    )


def join_skewed(
    df: DataFrame, summary_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a summary with one row per key to a DataFrame whose join keys may be skewed.

    Adaptive query execution splits a hot key across tasks only when both sides come directly from a
    shuffle. A summary just grouped by the join key would skip its shuffle and prevent the split, so
    a no-op `coalesce` hides its partitioning. A small summary is still broadcast.
    """
    return df.join(summary_df.coalesce(2**31 - 1), on, how)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by `order`, with nulls sorting lowest.

    Partial aggregation discards older records before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(df.columns)


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `fill`, missing columns are allowed and filled with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill), dfs
    )

"""Detecting hot keys that are too large for one task and range-partitioning them into ordered slices."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config for the approximate minimum number of rows per slice.
MIN_SLICE_ROWS_SETTING = "spark.cardsieve.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

# Slicing adds a few jobs, so it only pays off for a key with this many minimum-size slices or this share of all rows.
_HOT_KEY_MIN_SLICES = 20
_HOT_KEY_MIN_SHARE = 1 / 7

# Caps the size of the sample, the boundary array and every per-slice table, regardless of data volume.
MAX_SLICES = 16_384
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for hot keys. The boundaries (`cuts`) are literals, so task retries are deterministic.

    `is_hot` is true for the rows of sliced keys. `is_flooded` indicates that duplicates of a single
    sort key (`position`) fill an entire slice, so no boundary can separate them.
    """

    is_hot: Column
    is_flooded: bool
    position: Column
    cuts: Column
    cut_count: int

    def spread(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries at or before the row, and give each slice its own partition."""
        sliced_df = with_bucket_index(
            df, "_slice", self.position, self.cuts, self.cut_count
        )
        return sliced_df.repartitionById(self.cut_count + 1, "_slice")


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    value: Column,
    boundaries: Column,
    num_boundaries: int,
) -> DataFrame:
    """Add `output_col`, the number of elements in the constant, sorted array `boundaries` that are <= `value`.

    Uses a binary search in generated code, which replaces a range join and avoids a shuffle.
    """
    bucket_index = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for power in reversed(range(num_boundaries.bit_length())):
        reaches_boundary = F.get(boundaries, bucket_index + 2**power - 1) <= value
        df = df.withColumn(
            output_col, bucket_index + F.when(reaches_boundary, 2**power).otherwise(0)
        )
    return df


def plan_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SlicePlan | None:
    """Compute slice boundaries from a bounded sample, or return None if no key needs slicing.

    A boundary is placed at the end of each full slice of the sorted sample that a single key spans.
    """
    conf = df.sparkSession.conf
    row_count = df.count()
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    num_slices = min(
        row_count // min_slice_rows,
        _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICES,
    )
    if num_slices < 2:
        return None

    key_hash = F.xxhash64(*keys) if keys else F.lit(0)
    sort_key = F.struct(key_hash.alias("_key"), *order)
    stride = min(_SAMPLES_PER_SLICE, row_count // num_slices)
    sample_df = df.select(*keys, *order).sample(stride * num_slices / row_count, seed=0)
    sorted_samples = sample_df.agg(
        F.sort_array(F.collect_list(sort_key)).alias("probes")
    )

    def is_slice_boundary(sample: Column, index: Column) -> Column:
        return (index % stride == 0) & (
            F.get("probes", index - stride)["_key"] == sample["_key"]
        )

    boundaries = F.slice(F.filter("probes", is_slice_boundary), 1, MAX_SLICES)
    unsplittable_samples = F.filter(
        "probes", lambda sample, index: F.get("probes", index - stride) == sample
    )
    boundary_keys, boundaries_json, has_duplicate_skew = sorted_samples.select(
        boundaries["_key"],
        F.to_json(boundaries, _LOSSLESS_JSON_OPTIONS),
        F.size(unsplittable_samples) > 0,
    ).first()
    hot_key_threshold = min(
        _HOT_KEY_MIN_SLICES * min_slice_rows, _HOT_KEY_MIN_SHARE * row_count
    )
    hot_keys = [
        key
        for key, count in Counter(boundary_keys).items()
        if count * row_count / num_slices >= hot_key_threshold
    ]
    if not hot_keys:
        return None
    literal_boundaries = F.from_json(
        F.lit(boundaries_json),
        sorted_samples.schema["probes"].dataType,
        _LOSSLESS_JSON_OPTIONS,
    )
    return SlicePlan(
        key_hash.isin(hot_keys),
        has_duplicate_skew,
        sort_key,
        literal_boundaries,
        len(boundary_keys),
    )


def deduplicate_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate the rows of keys that are too large for one task, without shuffling any other rows."""
    slice_plan = plan_slices(df, [key], [])
    return (
        df
        if slice_plan is None
        else df.where(~slice_plan.is_hot).union(df.where(slice_plan.is_hot).distinct())
    )

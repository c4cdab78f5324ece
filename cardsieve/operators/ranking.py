"""Exact top-percent selection by score for tables of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.measures import sum_before
from cardsieve.operators.sequences import annotate
from cardsieve.scratch import materialize

# Log-scale score buckets are 0.5% wide, down to this resolution. Fewer than 300,000 buckets cover all doubles.
_SCORE_RESOLUTION = 1e-9
_BAND_WIDTH = 0.005


def mark_top_percent(df: DataFrame, score_col: str, percent: int) -> DataFrame:
    """Add `is_top`, true for exactly the top `percent` of rows by score (rounded up), breaking ties by lowest `id`.

    A score histogram identifies the bucket containing the cutoff, so only that bucket's rows
    need to be ranked. Materialize `df` first, as it is read more than once.
    """
    bucket = F.floor(
        F.signum(score_col)
        * F.log1p(F.abs(score_col) / _SCORE_RESOLUTION)
        / _BAND_WIDTH
    )
    buckets = sorted(
        df.groupBy(bucket.alias("number")).agg(F.count("*").alias("size")).collect()
    )
    remaining = -(-sum(size for _, size in buckets) * percent // 100)
    if remaining == 0:
        return df.withColumn("is_top", F.lit(False))
    while remaining > buckets[-1].size:
        remaining -= buckets.pop().size

    sort_key = F.struct((-F.col(score_col)).alias("highest_first"), "id")
    candidates = materialize(
        df.where(bucket == buckets[-1].number).select(sort_key.alias("standing")),
        "contenders",
    )
    ranked = annotate(
        candidates, keys=[], order=["standing"], ahead=sum_before(F.lit(1))
    )
    (cutoff_row,) = (
        ranked.where(F.col("ahead") == remaining - 1).select("standing.*").collect()
    )
    cutoff_score = -cutoff_row.highest_first
    is_top = (F.col(score_col) > cutoff_score) | (
        (F.col(score_col) == cutoff_score) & (F.col("id") <= cutoff_row.id)
    )
    return df.withColumn("is_top", is_top)

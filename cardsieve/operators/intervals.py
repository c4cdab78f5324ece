"""Sessionization: merging overlapping or nearby time intervals per key."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.measures import max_before
from cardsieve.operators.relational import sums
from cardsieve.operators.sequences import Sequences, apply_over_sequences


def merge_intervals(
    intervals: DataFrame, key: str, max_gap: timedelta, like: DataFrame | None = None
) -> DataFrame:
    """Merge each key's intervals (`id`, `started_at`, `ended_at`) that overlap or are at most `max_gap` apart.

    A merged interval has the minimum `id` of its inputs and the sums of all their other columns.
    Events are zero-length intervals, and the result can be merged again with additional intervals.
    Either materialize `intervals`, or pass a materialized, similarly distributed DataFrame as `like`
    for hot key detection.
    """
    sum_cols = [
        name
        for name in intervals.columns
        if name not in (key, "id", "started_at", "ended_at")
    ]
    is_session_start = F.coalesce(
        F.col("started_at") - F.col("reached") > F.lit(max_gap), F.lit(True)
    )
    session_start = F.when(is_session_start, F.col("started_at"))

    def sessionize(df: DataFrame, sequences: Sequences) -> DataFrame:
        with_max_end = sequences.annotate(df, reached=max_before(F.col("ended_at")))
        return (
            replace(sequences, has_copies=False)
            .annotate(with_max_end, last_opening=max_before(session_start))
            .groupBy(key, F.coalesce(session_start, "last_opening").alias("started_at"))
            .agg(
                F.max("ended_at").alias("ended_at"),
                F.min("id").alias("id"),
                *sums(*sum_cols)
            )
        )

    return apply_over_sequences(
        intervals, [key], ["started_at", "id"], sessionize, like
    )

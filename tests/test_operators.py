"""Check the generic operators against brute-force reference results on data skewed by a hot key."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardsieve.operators.graphs import bipartite_pagerank, connected_components
from cardsieve.operators.intervals import merge_intervals
from cardsieve.operators.measures import (
    max_before,
    min_after,
    next_value,
    previous_value,
    sum_before,
    trailing_sum,
)
from cardsieve.operators.ranking import mark_top_percent
from cardsieve.operators.sequences import annotate, apply_over_sequences
from cardsieve.operators.slicing import plan_slices
from cardsieve.session import create_small_df
from tests.compare import sort_rows, rows_of

EVENT_SCHEMA = "key long, time long, id long, value long"


@pytest.fixture(params=["whole keys", "sliced keys"])
def events(request) -> list[tuple]:
    """Return events sorted by time, with frequent ties. Both key 1 and the null key are hot keys."""
    if request.param == "sliced keys":
        request.getfixturevalue("tiny_slices")
    rng = random.Random(3)
    keys = [1] * 10 + [None] * 5 + list(range(2, 12))
    rows = [
        (
            rng.choice(keys),
            rng.randrange(-20, 60),
            id_,
            rng.choice([None, *range(-5, 9)]),
        )
        for id_ in range(700)
    ]
    return sorted(rows, key=lambda row: row[1:3])


def test_window_measures_use_correct_frames_and_ignore_duplicates(spark, events):
    value = F.col("value")
    result_df = annotate(
        create_small_df(spark, events + events[::7] + events[:1] * 300, EVENT_SCHEMA),
        keys=["key"],
        order=["time", "id"],
        previous=previous_value(F.col("id")),
        next=next_value(F.col("id")),
        highest=max_before(value),
        lowest=min_after(value),
        total=sum_before(value),
    )
    expected = []
    for index, row in enumerate(events):
        preceding = [other for other in events[:index] if other[0] == row[0]]
        following = [other for other in events[index + 1 :] if other[0] == row[0]]
        values_before, values_after = (
            [other[3] for other in frame if other[3] is not None]
            for frame in (preceding, following)
        )
        adjacent_ids = (
            preceding[-1][2] if preceding else None,
            following[0][2] if following else None,
        )
        expected.append(
            (
                *row,
                *adjacent_ids,
                max(values_before, default=None),
                min(values_after, default=None),
                sum(values_before),
            )
        )
    assert rows_of(result_df) == sort_rows(expected)


def test_trailing_sums_include_ties_and_span_any_number_of_slices(spark, events):
    windows = {"short": (1, 0), "long": (50, 0), "delayed": (5, 1)}
    measures = {
        name: trailing_sum(length, F.col("value"), delay)
        for name, (length, delay) in windows.items()
    }
    result_df = apply_over_sequences(
        create_small_df(spark, events, EVENT_SCHEMA),
        ["key"],
        ["time", "id"],
        lambda df, sequence: sequence.trailing_sums(df, **measures),
    )

    def window_sum(key: int | None, end: int, length: int) -> int:
        return sum(
            value or 0
            for row_key, time, _, value in events
            if row_key == key and end - length < time <= end
        )

    expected = [
        (
            *row,
            *[
                window_sum(row[0], row[1] - delay, length)
                for length, delay in windows.values()
            ],
        )
        for row in events
    ]
    assert rows_of(result_df) == sort_rows(expected)


def test_only_hot_key_is_split_into_balanced_slices(spark):
    df = spark.range(3_000_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "id"
    )
    slice_plan = plan_slices(df, ["key"], ["id"])
    slice_counts = (
        slice_plan.spread(df.where(slice_plan.is_hot))
        .groupBy("key", F.spark_partition_id())
        .count()
        .collect()
    )
    assert {row.key for row in slice_counts} == {-1}
    assert max(row["count"] for row in slice_counts) < 250_000
    assert plan_slices(df.where("key >= 0"), ["key"], ["id"]) is None


def test_merge_intervals_handles_nested_intervals(spark):
    def at_minute(minute: int) -> datetime:
        return datetime(2019, 1, 1) + timedelta(minutes=minute)

    bounds = [(0, 100), (10, 20), (105, 105), (111, 111)]
    intervals = [
        (1, id_, at_minute(start), at_minute(end), 1)
        for id_, (start, end) in enumerate(bounds)
    ]
    df = create_small_df(
        spark,
        intervals,
        "key long, id long, started_at timestamp_ntz, ended_at timestamp_ntz, n long",
    )
    expected = [
        (1, at_minute(0), at_minute(105), 0, 3),
        (1, at_minute(111), at_minute(111), 3, 1),
    ]
    assert rows_of(merge_intervals(df, "key", timedelta(minutes=5))) == expected


@pytest.mark.parametrize(
    ("size", "distinct"), [(1, 3), (100, 3), (101, 3), (1500, 3), (1500, 400)]
)
def test_top_percent_rounds_up_and_breaks_ties_by_lowest_id(
    spark, tiny_slices, size, distinct
):
    scores = [(id_, 2.0 - id_ % distinct) for id_ in range(size)]
    flagged_df = mark_top_percent(
        create_small_df(spark, scores, "id long, score double"), "score", 1
    )
    ranked_scores = sorted(scores, key=lambda row: (-row[1], row[0]))
    assert rows_of(flagged_df.where("is_top").drop("is_top")) == sorted(
        ranked_scores[: -(-size // 100)]
    )


def test_connected_components_handles_long_chains_and_disjoint_subgraphs(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, leaf) for leaf in range(1001, 1050)],
        (-1, -2),
        (-2, -1),
        (77, 77),
    ]
    labels = dict(
        rows_of(
            connected_components(
                create_small_df(spark, edges, "node long, neighbour long")
            )
        )
    )
    components = [chain, range(1000, 1050), [-1, -2]]
    assert Counter(labels.values()) == {
        labels[component[0]]: len(component) for component in components
    }
    assert all(
        labels[node] == labels[component[0]]
        for component in components
        for node in component
    )


@pytest.mark.parametrize("iterations", [1, 2, 3])
def test_pagerank_matches_reference_power_iteration(spark, iterations):
    edges = [
        (0, 10, True),
        (0, 11, False),
        (1, 10, False),
        (2, 11, False),
        (2, 12, True),
        (3, 13, False),
    ]
    directed_edges = [(left, right) for left, right, _ in edges] + [
        (right, left) for left, right, _ in edges
    ]
    degree = Counter(src for src, _ in directed_edges)
    scores = seed_scores = {node: 0.5 * (node in (0, 2)) for node in degree}
    for _ in range(iterations):
        contributions = {
            node: sum(
                scores[src] / degree[src] for src, dst in directed_edges if dst == node
            )
            for node in degree
        }
        scores = {
            node: 0.2 * seed_scores[node] + 0.8 * contributions[node] for node in degree
        }
    edges_df = create_small_df(
        spark, edges, "left long, right long, marks_seed boolean"
    )
    left_df, right_df = bipartite_pagerank(edges_df, iterations, 0.8)
    assert dict(rows_of(left_df.union(right_df))) == pytest.approx(scores)

"""Tests that fingerprint collision rates match the generalised Jaccard similarity of the texts."""

import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from cardsieve.llm.fingerprints import compute_fingerprints, estimate_similarity
from tests.compare import get_physical_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    numbered,
    with_conflicting_columns,
)


def similarity(left: str, right: str) -> float:
    left_counts = Counter(left.split())
    right_counts = Counter(right.split())
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


def compute_similarities(
    spark, pairs: list[tuple[str, str]], num_samples: int
) -> list[float]:
    fingerprints = compute_fingerprints(
        numbered(spark, [text for pair in pairs for text in pair]), samples=num_samples
    )
    by_pair = fingerprints.groupBy(F.expr("doc_id DIV 2").alias("pair"))
    pairs_df = by_pair.agg(
        F.min("fingerprint").alias("first"), F.max("fingerprint").alias("second")
    )
    return [
        value
        for _, value in rows_of(
            pairs_df.select("pair", estimate_similarity("first", "second"))
        )
    ]


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    generator = TextGenerator()
    text = generator.text(400)
    pairs = [
        (text, generator.edited(text, num_edits)) for num_edits in (0, 20, 100, 400)
    ]
    pairs += [
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a " * 1000, "a " * 300),
        ("a", "a a"),
        ("a b", "c d"),
    ]
    for estimate, pair in zip(
        compute_similarities(spark, pairs, 4096), pairs, strict=True
    ):
        exact = similarity(*pair)
        assert estimate == pytest.approx(
            exact, abs=0.001 + 4 * math.sqrt(exact * (1 - exact) / 4096)
        )


def test_default_size_estimate_is_unbiased_with_binomial_variance(spark):
    pairs = [(f"a{n} a{n} a{n} b{n} c{n}", f"a{n} a{n} b{n} d{n}") for n in range(600)]
    estimates = compute_similarities(spark, pairs, 64)
    assert fmean(estimates) == pytest.approx(0.5, abs=0.01)
    assert fmean((value - 0.5) ** 2 for value in estimates) == pytest.approx(
        0.25 / 64, rel=0.2
    )


def test_computes_one_fingerprint_per_distinct_edge_case_row(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "One two"),
        (20, "One two"),
        (20, "other"),
        (None, "\ttwo  ONE\n"),
    ]
    fingerprints = compute_fingerprints(
        with_conflicting_columns(documents(spark, rows))
    )
    (_, null_id_fingerprint), *actual = rows_of(fingerprints)
    assert [id_ for id_, _ in actual] == [*range(len(EDGE_CASE_TEXTS)), 20, 20] and (
        20,
        null_id_fingerprint,
    ) in actual
    assert (
        actual[0][1] == actual[1][1] == actual[2][1]
        and len({value for _, value in actual[2:]}) == len(actual) - 2
    )
    assert {len(value) for _, value in actual} == {
        256
    } and "Python" not in get_physical_plan(fingerprints)
    assert compute_fingerprints(numbered(spark, [])).collect() == []

"""Tests for near-duplicate detection against brute force, with single-task and oversized buckets."""

import math
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm.near_duplicates import (
    DedupSettings,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from cardsieve.llm.probminhash import Shingles
from cardsieve.llm.sieve import split_by_bloom_filter
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    numbered,
    with_conflicting_columns,
)

tiny_texts = st.lists(st.sampled_from("abA"), min_size=1, max_size=30).map(" ".join)


def weights(text: str, shingle_size: int = 5) -> dict[tuple, float]:
    words = text.lower().split()
    counts = Counter(
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x: dict, y: dict) -> float:
    union = x.keys() | y.keys()
    return sum(
        1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in union)
        for i in x.keys() & y.keys()
    )


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    """Build near-threshold groups, an edit chain with dissimilar ends, exact duplicates and texts sharing a passage."""
    generator = TextGenerator()
    texts = [generator.text(40) for _ in range(20)]
    for base in (generator.text(90) for _ in range(2)):
        texts += [
            base,
            base.upper(),
            *[generator.edited(base, 1 + i % 3) for i in range(24)],
        ]
    texts.append(generator.text(70))
    for _ in range(12):
        texts.append(generator.edited(texts[-1], 1))
    shared_passage = generator.text(50)
    texts += [f"{shared_passage} {generator.text(4 + i)}" for i in range(16)] + [
        texts[25]
    ] * 60
    generator.random.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def brute_force(corpus) -> list[int]:
    class_ids = {text: corpus.index(text) for text in corpus}
    for (left, x), (right, y) in combinations(
        [(text, weights(text)) for text in class_ids], 2
    ):
        if (
            class_ids[left] != class_ids[right]
            and probability_jaccard(x, y) >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted((class_ids[left], class_ids[right]))
            class_ids = {
                text: min_id if class_id == max_id else class_id
                for text, class_id in class_ids.items()
            }
    return [class_ids[text] for text in corpus]


@pytest.mark.parametrize("block_load", [512, 2])
def test_classes_match_all_pairs_comparison(spark, corpus, brute_force, block_load):
    actual = rows_of(
        find_near_duplicate_classes(
            numbered(spark, corpus), DedupSettings(block_load=block_load)
        )
    )
    assert actual == [
        (id_, class_id, id_ == class_id) for id_, class_id in enumerate(brute_force)
    ]


def test_deduplicates_edge_case_rows_and_pairs_at_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "X",
        EDGE_CASE_TEXTS[-1] + "so",
        *[" ".join(words[:count]) for count in (14, 12, 10)],
    ]
    rows = [
        *enumerate(texts),
        (3, "x"),
        (None, "x"),
        (None, "x"),
        (20, "a" * 20_000),
        (20, "two"),
        (21, "two"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    duplicate_to_class = {2: 1, 10: 3, 11: 8, 13: 12, 20: 7, 21: 7}
    ids = [None, *range(len(texts)), 20, 21]
    assert rows_of(find_near_duplicate_classes(docs)) == [
        (id_, duplicate_to_class.get(id_, id_), id_ not in duplicate_to_class)
        for id_ in ids
    ]
    deduplicated_rows = rows_of(drop_near_duplicates(docs))
    assert [row[0] for row in deduplicated_rows] == [
        None,
        *[id_ for id_ in ids if id_ not in duplicate_to_class],
    ]
    assert set(deduplicated_rows) <= set(rows_of(docs))


def test_empty_table_has_no_classes(spark):
    assert find_near_duplicate_classes(numbered(spark, [])).collect() == []


@given(tiny_texts, tiny_texts)
@settings(deadline=None, database=None)
def test_similarity_matches_probability_jaccard(left, right):
    expected = probability_jaccard(weights(left, 3), weights(right, 3))
    assert Shingles.of(pa.array([left, right]), 3).similarity(0, 1) == pytest.approx(
        expected
    )


def test_sketches_estimate_similarity_and_are_batch_independent():
    generator = TextGenerator()
    long_text = generator.text(30_000)
    texts = [
        long_text,
        generator.edited(long_text, 5000),
        "a " * 50 + "b c",
        "a a " + "b " * 50,
        None,
    ]
    shingles = Shingles.of(pa.array(texts), 2)
    sketches = shingles.sketches(4096)
    for left, right in [(0, 1), (2, 3), (0, 2)]:
        expected = shingles.similarity(left, right)
        assert (sketches[left] == sketches[right]).mean() == pytest.approx(
            expected + (1 - expected) / 256, abs=0.03
        )
    assert (Shingles.of(pa.array(texts[2:3]), 2).sketches(4096) == sketches[2]).all()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(50_000), spark.range(0, 50_000, 10), "id"
    )
    candidate_ids = {id_ for (id_,) in rows_of(candidates_df)}
    assert (
        candidate_ids >= set(range(0, 50_000, 10))
        and len(candidate_ids) < 5050
        and unmatched_df.count() == 50_000 - len(candidate_ids)
    )

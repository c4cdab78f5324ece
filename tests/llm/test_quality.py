"""Tests for the quality classifier: unseen texts, edge-case rows and parity with the FTRL paper's update rule."""

import math

import numpy as np
import pytest

from cardsieve.llm.examples import sample_labelled_examples
from cardsieve.llm.quality import (
    QualitySettings,
    drop_low_quality,
    fit_quality_model,
    ftrl_step,
    ftrl_weights,
)
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    collect_in_id_order,
    labels,
    numbered,
    with_conflicting_columns,
)

# Deliberate corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    " | ".join,
    lambda words: " ".join([max(words, key=len)] * len(words)),
]


def examples(language: str, count: int, seed: int) -> list[tuple[str, int]]:
    generator = TextGenerator(language, seed)
    positives = [(generator.text(20 + i % 100), 1) for i in range(count)]
    return positives + [
        (TEXT_CORRUPTIONS[i % 3](generator.words(20 + i)), 0) for i in range(count // 3)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, true_labels = zip(*examples("north", 240, seed=0), strict=True)
    docs = with_conflicting_columns(numbered(spark, texts))
    return fit_quality_model(
        docs,
        labels(spark, enumerate(true_labels)),
        QualitySettings(examples_per_shard=100),
    )


@pytest.mark.parametrize("language", ["north", "cyrillic"])
def test_classifies_unseen_texts_in_seen_and_unseen_languages(spark, model, language):
    texts, true_labels = zip(*examples(language, 60, seed=1), strict=True)
    assert (
        tuple(
            score >= 0.5
            for score in collect_in_id_order(
                numbered(spark, texts), model.score("text")
            )
        )
        == true_labels
    )


def test_score_uses_full_text(spark, model):
    generator = TextGenerator(seed=2)
    text = f"{generator.text(5000)} {TEXT_CORRUPTIONS[0](generator.words(50_000))}"
    assert collect_in_id_order(numbered(spark, [text]), model.score("text"))[0] < 0.5


def test_edge_case_scores_are_probabilities_and_null_is_treated_as_empty(spark, model):
    scores = collect_in_id_order(numbered(spark, EDGE_CASE_TEXTS), model.score("text"))
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )


def test_filter_keeps_high_quality_rows_unchanged(spark, model):
    (clean_text, _), *_, (corrupted_text, _) = examples("north", 3, seed=3)
    docs = with_conflicting_columns(
        documents(
            spark,
            [(1, clean_text), (1, clean_text), (None, clean_text), (2, corrupted_text)],
        )
    )
    assert rows_of(drop_low_quality(docs, model)) == rows_of(
        docs.where(docs["text"] == clean_text)
    )


def test_model_fit_on_empty_table_scores_one_half(spark):
    empty_model = fit_quality_model(numbered(spark, []), labels(spark, []))
    assert collect_in_id_order(
        numbered(spark, ["some words", None]), empty_model.score("text")
    ) == [0.5, 0.5]


def test_sample_is_capped_per_label_and_skips_invalid_labels(spark):
    docs = documents(
        spark,
        [
            *[(id_, f"text {id_}") for id_ in range(10)],
            (10, None),
            (10, None),
            (None, "no id"),
        ],
    )
    label_rows = [
        *[(id_, 1) for id_ in range(7)],
        (7, 0),
        (7, 1),
        (8, None),
        (9, 2),
        (10, 0),
        (10, 0),
        (99, 0),
        (None, 0),
    ]
    with sample_labelled_examples(
        docs, labels(spark, label_rows), per_label=4
    ) as sample_df:
        negative, *positives = rows_of(sample_df)
    assert (
        negative == ("", 0)
        and len(positives) == 4
        and set(positives) < {(f"text {id_}", 1) for id_ in range(7)}
    )


def test_ftrl_step_matches_per_coordinate_update_from_paper():
    settings = QualitySettings(l1=0.3)
    alpha = settings.learning_rate
    beta = settings.rate_damping
    z = [0.0] * 4
    n = [0.0] * 4
    state = np.zeros((2, 4))

    def compute_weights() -> list[float]:
        return [
            (
                0
                if abs(zi) <= 0.3
                else -(zi - math.copysign(0.3, zi))
                / ((beta + math.sqrt(ni)) / alpha + settings.l2)
            )
            for zi, ni in zip(z, n, strict=True)
        ]

    for features in np.random.default_rng(0).normal(size=(60, 4)) * [1, 1, 1, 0.001]:
        label = int(features[0] > features[1])
        weights = compute_weights()
        error = 1 / (1 + math.exp(-np.dot(weights, features))) - label
        for i, gradient in enumerate(error * features):
            z[i] += (
                gradient
                - weights[i] * (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / alpha
            )
            n[i] += gradient**2
        state = ftrl_step(state, features, label, settings)
    assert (
        ftrl_weights(state, settings) == pytest.approx(compute_weights())
        and compute_weights()[3] == 0
    )

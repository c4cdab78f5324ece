"""Tests for toxicity scoring on unseen texts and edge-case rows. All insults and texts are synthetic."""

import pyarrow as pa
import pytest

from cardsieve.llm.compression import DictionaryPair
from cardsieve.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    collect_in_id_order,
    labels,
    numbered,
    with_conflicting_columns,
)

INSULTS = ["dimwit", "Nitwit!", "OAF", "grubbling", "grubbler", "grubbled"]


def examples(count: int, seed: int) -> list[tuple[str, int]]:
    generator = TextGenerator(seed=seed)
    texts = [generator.text(30 + 7 * (i % 40)) for i in range(count)]
    toxic_examples = [
        (generator.edited(text, 2 + len(text) // 400, INSULTS), 1)
        for text in texts[: count // 5]
    ]
    return toxic_examples + [(text, 0) for text in texts[count // 5 :]]


@pytest.fixture(scope="module")
def model(spark):
    texts, true_labels = zip(
        *examples(300, seed=0), *[(text, 0) for text in EDGE_CASE_TEXTS], strict=True
    )
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, "no id")])
    )
    return fit_toxicity_model(docs, labels(spark, enumerate(true_labels)))


def test_classifies_unseen_texts(spark, model):
    texts, true_labels = zip(*examples(200, seed=1), strict=True)
    assert (
        tuple(
            score >= 0.5
            for score in collect_in_id_order(
                numbered(spark, texts), model.score("text")
            )
        )
        == true_labels
    )


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    generator = TextGenerator(seed=2)
    clean_text = generator.text(20_000)
    toxic_passage = generator.edited(generator.text(600), 60, INSULTS)
    clean_score, toxic_score = collect_in_id_order(
        numbered(spark, [clean_text, f"{clean_text} {toxic_passage}"]),
        model.score("text"),
    )
    assert clean_score < 0.5 <= toxic_score


def test_edge_case_texts_are_non_toxic(spark, model):
    assert all(
        0 <= score < 0.5
        for score in collect_in_id_order(
            numbered(spark, EDGE_CASE_TEXTS), model.score("text")
        )
    )


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)]])
def test_model_fit_without_toxic_examples_predicts_non_toxic(spark, marks):
    baseline_model = fit_toxicity_model(
        numbered(spark, ["calm words", "more words"][: len(marks)]),
        labels(spark, marks),
    )
    insult_score, null_score = collect_in_id_order(
        numbered(spark, ["dimwit", None]), baseline_model.score("text")
    )
    assert insult_score == null_score < 0.5
    assert numbered(spark, []).select(baseline_model.score("text")).collect() == []


def test_compression_gain_is_positive_only_for_windows_with_full_stem():
    dictionaries = DictionaryPair.of_fragments([" dimwit "], [" dimwi", "imwit "])
    gains = dictionaries.gains(
        pa.array(["one two, DIMWIT! four dimwink five six", None, "dimwit"]),
        window_words=2,
    )
    assert [[gain > 0 for gain in gains[i]] for i in range(3)] == [
        [False, True, False, False],
        [],
        [True],
    ]

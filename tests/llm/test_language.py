"""Tests for language identification on unseen texts, saturated filters and edge-case rows."""

from dataclasses import replace

import pytest

from cardsieve.llm.language import (
    LanguageSettings,
    fit_language_model,
    filter_by_language,
)
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TextGenerator,
    documents,
    collect_in_id_order,
    numbered,
    with_conflicting_columns,
)

DOCS_PER_LANGUAGE = {"north": 120, "east": 40, "south": 20, "cyrillic": 10}


@pytest.fixture(scope="module")
def training(spark):
    generators = {lang: TextGenerator(lang) for lang in DOCS_PER_LANGUAGE}
    rows = [
        (None, generators[lang].text(80), lang)
        for lang, size in DOCS_PER_LANGUAGE.items()
        for _ in range(size)
    ]
    return with_conflicting_columns(
        documents(
            spark,
            [*rows, rows[0], (1, None, "east"), (2, "ä ü", None), (3, "", "south")],
        )
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


@pytest.fixture(scope="module")
def unseen(spark):
    generators = [(lang, TextGenerator(lang, seed=1)) for lang in SYLLABLES] * 25
    return documents(
        spark,
        [
            (id_, generator.text(12).title(), lang)
            for id_, (lang, generator) in enumerate(generators)
        ],
    )


def test_identifies_language_of_unseen_texts(model, unseen):
    predictions = collect_in_id_order(unseen, model.identify("text"))
    assert [prediction.lang for prediction in predictions] == collect_in_id_order(
        unseen, "lang"
    )
    assert all(0.7 < prediction.score <= 1 for prediction in predictions)


def test_prediction_uses_full_text(spark, model):
    text = f"{TextGenerator('east').text(20_000)} {TextGenerator('south').text(60_000)}"
    assert (
        collect_in_id_order(numbered(spark, [text]), model.identify("text"))[0].lang
        == "south"
    )


def test_corrects_for_false_positives_in_saturated_filters(spark, training, unseen):
    saturated_model = fit_language_model(
        training, replace(LanguageSettings(), filter_rows=4096)
    )
    assert max(saturated_model.false_positive_rates()) > 0.3
    assert collect_in_id_order(
        unseen, saturated_model.identify("text")["lang"]
    ) == collect_in_id_order(unseen, "lang")
    greek_text = (
        TextGenerator("cyrillic")
        .text(3000)
        .translate({0x430 + offset: 0x3B1 + offset for offset in range(32)})
    )
    assert (
        collect_in_id_order(
            numbered(spark, [greek_text]), saturated_model.identify("text")
        )[0].score
        < 0.2
    )


def test_supports_more_than_eight_languages(spark):
    docs = documents(spark, [(i, chr(0x4E00 + i) * 5, f"lang{i}") for i in range(20)])
    assert collect_in_id_order(
        docs, fit_language_model(docs).identify("text")["lang"]
    ) == collect_in_id_order(docs, "lang")


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_in_id_order(
        numbered(spark, [*EDGE_CASE_TEXTS, "中文"]), model.identify("text")
    )
    assert [prediction.lang == "und" for prediction in predictions[:-1]] == [
        not any(map(str.isalpha, t or "")) for t in EDGE_CASE_TEXTS
    ]
    assert all(0 <= prediction.score <= 1 for prediction in predictions)
    assert tuple(predictions[-1]) == ("north", 0.0)


def test_filter_keeps_rows_in_requested_languages_unchanged(spark, model):
    docs = with_conflicting_columns(
        numbered(
            spark,
            [
                TextGenerator("east").text(30),
                TextGenerator("south").text(30),
                "中文",
                "42",
                None,
            ],
        )
    )
    assert rows_of(filter_by_language(docs.union(docs), model)) == rows_of(
        docs.union(docs).where("doc_id < 2")
    )
    assert rows_of(filter_by_language(docs, model, ["south"])) == rows_of(
        docs.where("doc_id = 1")
    )


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    empty_model = fit_language_model(numbered(spark, []))
    assert tuple(
        collect_in_id_order(numbered(spark, ["word"]), empty_model.identify("text"))[0]
    ) == ("und", 0.0)
    assert collect_in_id_order(
        filter_by_language(numbered(spark, ["42", "word", None]), empty_model), "text"
    ) == ["word"]

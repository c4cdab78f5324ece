"""Tests for the array helpers against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import batches
from cardsieve.llm.words import Ragged, code_points, split_words

texts = st.lists(
    st.none() | st.text(" \t\n\v\x1c\xa0abé😀", max_size=12), min_size=1, max_size=6
)
nested_int_lists = st.lists(
    st.lists(st.integers(1, 4), max_size=6), min_size=1, max_size=6
)


def make_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged.of_lengths(
        np.array([value for row in rows for value in row], np.int64),
        [len(row) for row in rows],
    )


def unpacked(ragged: Ragged) -> list[list]:
    return [ragged[i].tolist() for i in range(len(ragged))]


@given(texts)
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace(values):
    vocabulary, word_ids = split_words(pa.array(["skipped", *values], pa.string())[1:])
    actual = [
        [vocabulary[word_id].as_py() for word_id in row] for row in unpacked(word_ids)
    ]
    assert actual == [re.findall(r"[^ \t-\r]+", text or "") for text in values]
    assert unpacked(code_points(vocabulary)) == [
        list(map(ord, word)) for word in vocabulary.to_pylist()
    ]


@given(nested_int_lists)
@settings(deadline=None, database=None)
def test_ragged_sums_where_and_take_preserve_row_boundaries(rows):
    ragged = make_ragged(rows)
    assert ragged.sums().tolist() == list(map(sum, rows))
    assert unpacked(ragged.where(ragged.values > 2)) == [
        [value for value in row if value > 2] for row in rows
    ]
    assert unpacked(ragged.take(np.arange(len(rows))[::-1])) == rows[::-1]


@given(nested_int_lists)
@settings(deadline=None, database=None)
def test_hashes_match_iff_ngrams_are_equal(rows):
    ngrams = [
        tuple(row[max(0, end - 3) : end])
        for row in rows
        for end in range(1, len(row) + 1)
    ]
    hashes = make_ragged(rows).ngram_hashes(3)[-1].tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_slices_are_bounded_and_preserve_all_rows():
    values = ["x" * 500_000] * 20 + [None] * 9000 + ["y" * 5_000_000]
    slices = [
        batch["text"].to_pylist()
        for batch in batches.iter_text_slices([pa.record_batch({"text": values})])
    ]
    assert [text for text_slice in slices for text in text_slice] == values
    assert all(
        sum(len(text or "") for text in text_slice[1:]) <= batches.SLICE_BYTES
        and len(text_slice) < 5000
        for text_slice in slices
    )


def test_invalid_utf8_does_not_fail_task(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT string(X'41FF42') AS text")
    assert (
        malformed_df.select(batches.map_texts(pc.utf8_lower, "text", "string")).first()[
            0
        ]
        == "a\ufffdb"
    )

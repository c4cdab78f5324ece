"""Tests for sequence packing: parity with naive first-fit and the reference tokenizer, and exact round trips."""

import json
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsieve.llm.packing import (
    PackingSettings,
    TournamentTree,
    assemble_sequences,
    pack_documents,
)
from cardsieve.llm.queries import tokenizer_file
from cardsieve.llm.tokens import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    numbered,
    with_conflicting_columns,
)

SETTINGS = PackingSettings(end_id=1, capacity=64, docs_per_group=150)

FRAGMENTS = [*"aZéÉßÿİΣ×'s.,!<|7 \n\v\xa0\u0301\u0338😀", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = (
        tokenizer_file().with_name(request.param).read_text(encoding="utf-8")
    )
    truncation = {"max_length": 3, "strategy": "LongestFirst", "stride": 0}
    return Encoder(
        json.dumps(json.loads(tokenizer_json) | {"truncation": truncation})
    ), Tokenizer.from_str(tokenizer_json)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@given(
    st.lists(
        st.text(max_size=20) | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, database=None, max_examples=400)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [actual[i].tolist() for i in range(len(texts))] == expected


@given(st.lists(st.integers(1, 20), max_size=80))
@settings(deadline=None, database=None)
def test_tournament_tree_matches_naive_first_fit(lengths):
    tree = TournamentTree(20)
    bin_loads = [0] * len(lengths)
    for length in lengths:
        expected_bin = next(
            i for i, load in enumerate(bin_loads) if load + length <= 20
        )
        assert tree.place(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_packs_each_token_exactly_once_into_nearly_full_sequences(spark):
    generator = TextGenerator()
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *[generator.text(1 + i % 50) for i in range(500)]])
    )
    rows += [(None, "no id"), rows[20], rows[20]]
    pieces = pack_documents(
        with_conflicting_columns(documents(spark, rows)), tokenizer_file(), SETTINGS
    ).collect()

    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    encoded = [
        (id_, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for id_, text in rows
    ]
    expected = [
        (id_, start, len(token_ids), *token_ids[start : start + 64])
        for id_, token_ids in encoded
        for start in range(0, len(token_ids), 64)
    ]
    assert Counter(
        (p.doc_id, p.start, p.doc_tokens, *unpack_token_ids(p.ids)) for p in pieces
    ) == Counter(expected)

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.length == len(unpack_token_ids(piece.ids))
        sequence_lengths[piece.sequence_id] += piece.length
    remainder_tokens = sum(piece.length for piece in pieces if piece.length < 64)
    assert (
        max(sequence_lengths.values()) == 64
        and 64 * len(sequence_lengths) - sum(sequence_lengths.values())
        < 0.08 * remainder_tokens
    )


def test_duplicate_rows_do_not_skew_groups(spark):
    packed_df = pack_documents(
        documents(spark, [(1, "same words")] * 900), tokenizer_file(), SETTINGS
    )
    group_sizes = Counter(piece.sequence_id % 6 for piece in packed_df.collect())
    assert sum(group_sizes.values()) == 900 and max(group_sizes.values()) < 200


@pytest.mark.parametrize(
    ("texts", "width"), [(["a a a", "a"], 64), (["a a a a", "a a"], 8)]
)
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, texts, width
):
    packed_df = pack_documents(numbered(spark, texts), tokenizer_file(), SETTINGS)
    (sequence,) = assemble_sequences(packed_df, SETTINGS, pad_id=258).collect()
    word_token_id = unpack_token_ids(sequence.ids)[0]
    expected = [
        id_ for text in texts for id_ in [*[word_token_id] * len(text.split()), 1]
    ]
    assert unpack_token_ids(sequence.ids) == expected + [258] * (width - len(expected))
    assert (sequence.doc_ids, sequence.offsets) == (
        [0, 1],
        [0, len(texts[0].split()) + 1],
    )


def test_empty_table_produces_no_pieces(spark):
    assert (
        pack_documents(numbered(spark, []), tokenizer_file(), SETTINGS).collect() == []
    )

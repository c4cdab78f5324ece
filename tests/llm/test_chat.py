"""Tests for the chat template compiler and conversation formatting. All chat turns are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm.chat import (
    TURN_END,
    TURN_START,
    build_chatml_template,
    format_conversations,
)
from cardsieve.llm.template_syntax import Loop, Output, TemplateError, Text, Variable
from cardsieve.llm.templates import ChatTemplate
from cardsieve.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

adversarial_texts = st.lists(
    st.sampled_from([TURN_START, TURN_END, "<", "\\", "|im_end|>", "<|", "\n", "😀"])
).map("".join)


def wrap_in_message_loop(body: str) -> str:
    return "{% for message in messages %}" + body + "{% endfor %}"


def turns(spark, rows):
    return create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_chatml_loss_spans_cover_only_assistant_output():
    messages = [("user", "Hi 😀"), ("assistant", "Hello")]
    text, spans = build_chatml_template().render(messages)
    assert (
        text
        == "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert [text[start:end] for start, end in spans] == ["Hello"]
    prompt, spans = build_chatml_template(
        learn_to_stop=True, add_generation_prompt=True
    ).render(messages)
    assert prompt == text + "<|im_start|>assistant\n"
    assert [prompt[start:end] for start, end in spans] == ["Hello<|im_end|>"]


def test_folds_constants_and_eliminates_dead_branches():
    source = "{{ bos + 'x' | upper }} {#- note -#} {% if 7 % 2 == 0 %}{{ missing }}{% elif on %}!{% endif %}"
    template = ChatTemplate(
        source + wrap_in_message_loop("{{ 1 + 1 }}:{{ message.content }}"),
        [],
        {"bos": "<s>", "on": True},
    )
    assert template.tree == (
        Text("<S>X!"),
        Loop((Text("2:"), Output(Variable("message.content")))),
    )


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ loop.index }}/{{ loop.length }}{{ '' if loop.last else ',' }}", "1/2,2/2"),
        ("{% if loop.first %}a{% elif loop.index0 > 5 %}b{% else %}c{% endif %}", "ac"),
        ("{{ message.content | trim | capitalize or '-' }}", "Hi-"),
        ("{{ message.role in ['user', 'tool'] and not false }}", "TrueFalse"),
        (" \n{{- message.role | length -}}\n ", "49"),
    ],
)
def test_renders_expressions_and_blocks(body, expected):
    assert (
        ChatTemplate(wrap_in_message_loop(body), []).render(
            [("user", " hi "), ("assistant", "")]
        )[0]
        == expected
    )


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ message.__class__ }}"),
        wrap_in_message_loop("{{ message.content.upper() }}"),
        wrap_in_message_loop("{{ __import__('os') }}"),
        wrap_in_message_loop("{{ 'x' * 10 ** 10 }}"),
        wrap_in_message_loop("{{ '%999999999s' % 'x' }}"),
        wrap_in_message_loop("{{ [c for c in 'abc'] }}"),
        wrap_in_message_loop("{{ message.content | eval }}"),
        wrap_in_message_loop("{% include 'file' %}"),
        wrap_in_message_loop("{% if true %}"),
        wrap_in_message_loop("{{ 1 "),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop(
            "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}"
        ),
        "{{ message.role }}" + wrap_in_message_loop(""),
        "no loop",
    ],
)
def test_rejects_unsupported_template_syntax(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source, [])


@given(adversarial_texts, adversarial_texts)
@settings(deadline=None, database=None)
def test_escaping_prevents_turn_injection_and_round_trips(role, content):
    template = build_chatml_template()
    text, [(start, end)] = template.render([(role, content), ("assistant", content)])
    assert text.count(TURN_START) == text.count(TURN_END) == 2
    assert template.unescape(text[start:end]) == content


def test_escaping_preserves_ordinary_backslashes_and_brackets():
    assert build_chatml_template().escape(r"a\\b <| <\n") == r"a\\b <| <\n"


def test_long_conversation_chunks_concatenate_to_full_render(spark):
    turn_template = (
        "{{ loop.index }}{% generation %}{{ message.content }}{% endgeneration %}"
    )
    template = ChatTemplate(f"[{wrap_in_message_loop(turn_template)}]", [])
    turn_numbers = [None, -3, *range(0, 60, 3), *[70] * 25]
    rows = [
        (1, turn_number, "user", f"<{index:02}>")
        for index, turn_number in enumerate(turn_numbers)
    ]
    chunks = (
        format_conversations(turns(spark, rows[::-1]), template, stretch_turns=10)
        .orderBy("first_turn")
        .collect()
    )
    assert (
        "".join(chunk.text for chunk in chunks)
        == template.render([row[2:] for row in rows])[0]
    )
    assert [
        chunk.text[start:end] for chunk in chunks for start, end in chunk.loss_spans
    ] == [row[3] for row in rows]
    assert max(chunk.turns for chunk in chunks) == 10 and {
        chunk.total_turns for chunk in chunks
    } == {len(rows)}


def test_renders_nulls_duplicates_and_edge_case_texts(spark):
    rows = [(None, 0, None, "b"), (None, 0, None, "a"), (None, 0, None, "a")]
    rows += [(7, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    null_id_row, edge_case_row = (
        format_conversations(
            with_conflicting_columns(turns(spark, rows)), build_chatml_template()
        )
        .orderBy("conv_id")
        .collect()
    )
    assert (null_id_row.conv_id, null_id_row.text) == (
        None,
        build_chatml_template().render([("", "a"), ("", "a"), ("", "b")])[0],
    )
    assert [
        edge_case_row.text[start:end] for start, end in edge_case_row.loss_spans
    ] == [text or "" for text in EDGE_CASE_TEXTS]
    assert (
        format_conversations(turns(spark, []), build_chatml_template()).collect() == []
    )

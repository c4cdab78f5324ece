"""Format conversations as training text, with spans for loss masking."""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardsieve.llm.batches import SLICE_BYTES, clean_text, iter_text_slices
from cardsieve.llm.templates import ChatTemplate

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# The role is percent-encoded so that the first newline in a turn always marks the end of the role.
CHATML = """
{%- for message in messages -%}
  {{ turn_start }}{{ message.role | urlencode }}{{ '\\n' }}
  {%- if message.role == 'assistant' -%}
    {% generation %}{{ message.content }}{% if learn_to_stop %}{{ turn_end }}{% endif %}{% endgeneration %}
    {%- if not learn_to_stop %}{{ turn_end }}{% endif -%}
  {%- else -%}
    {{ message.content }}{{ turn_end }}
  {%- endif -%}
  {{ '\\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start + 'assistant\\n' }}{% endif -%}
"""

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "turns": pa.int64(),
        "total_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
    }
)


def build_chatml_template(
    learn_to_stop: bool = False, add_generation_prompt: bool = False
) -> ChatTemplate:
    """Build a ChatML template. Loss spans cover assistant messages, including end markers if `learn_to_stop` is set."""
    options = {
        "learn_to_stop": learn_to_stop,
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatTemplate(
        CHATML,
        [TURN_START, TURN_END],
        options | {"turn_start": TURN_START, "turn_end": TURN_END},
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, stretch_turns: int = 1024
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` into `text`, with `loss_spans` as code point offsets.

    Returns one row per conversation, unless it exceeds `stretch_turns`. It is then split into chunks rendered
    by different tasks, which can be concatenated in `first_turn` order. Each row has the number of `turns`
    in the chunk and the `total_turns` in the conversation.

    A null role or text is treated as empty. Null turns sort first, ties are ordered by role and text, and
    duplicates are kept. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    messages_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.floor(F.greatest("turn", F.lit(0)) / stretch_turns).alias("stretch"),
        "turn",
        *[clean_text(name).alias(name) for name in ("role", "text")],
    )
    # Prepend a header row to each chunk with its position in the conversation.
    conv_window = Window.partitionBy("conv_id")
    headers_df = messages_df.groupBy("conv_id", "stretch").agg(
        (F.sum(F.count("*")).over(conv_window.orderBy("stretch")) - F.count("*")).alias(
            "first_turn"
        ),
        F.sum(F.count("*")).over(conv_window).alias("total_turns"),
    )
    partitioned_df = messages_df.unionByName(
        headers_df, allowMissingColumns=True
    ).repartition("conv_id", "stretch")
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", "stretch", F.isnull("first_turn"), "turn", "role", "text"
    )
    return sorted_df.drop("turn").mapInArrow(
        partial(_render_batches, template, stretch_turns),
        from_arrow_schema(_FORMATTED_SCHEMA),
    )


def _render_batches(
    template: ChatTemplate, stretch_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in iter_text_slices(batches) for row in batch.to_pylist())
    buffer: list[dict] = []
    buffered_chars = 0
    for (conv_id, _), chunk in groupby(
        rows, lambda row: (row["conv_id"], row["stretch"])
    ):
        header = next(chunk)
        first_turn = header["first_turn"]
        total_turns = header["total_turns"]
        while messages := [
            (row["role"], row["text"]) for row in islice(chunk, stretch_turns)
        ]:
            text, spans = template.render(messages, first_turn, total_turns)
            buffer.append(
                dict(
                    zip(
                        _FORMATTED_SCHEMA.names,
                        (conv_id, first_turn, len(messages), total_turns, text, spans),
                    )
                )
            )
            first_turn += len(messages)
            buffered_chars += len(text)
            if buffered_chars >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _FORMATTED_SCHEMA)
                buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _FORMATTED_SCHEMA)

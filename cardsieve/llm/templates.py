"""Compile chat templates into Python closures that render messages and record the spans the model should generate."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from cardsieve.llm import template_syntax as syntax


@dataclass
class RenderState:
    """State for rendering `messages`, (role, content) pairs starting at `index` in a conversation of length `total`."""

    messages: Sequence[tuple[str, str]]
    index: int
    total: int
    role: str = ""
    content: str = ""
    length: int = 0
    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


Step = Callable[[RenderState], object]

_LOOP_VARIABLES: Mapping[str, Step] = {
    "message.role": lambda state: state.role,
    "message.content": lambda state: state.content,
    "loop.index": lambda state: state.index + 1,
    "loop.index0": lambda state: state.index,
    "loop.first": lambda state: state.index == 0,
    "loop.last": lambda state: state.index == state.total - 1,
    "loop.length": lambda state: state.total,
}


class ChatTemplate:
    """A compiled chat template, which must have exactly one top-level loop. See `template_syntax` for the language.

    Data-dependent output is escaped during rendering so that messages cannot inject any of the
    `control_strings`. To emit a control string, write it as literal text or a constant.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str],
        constants: Mapping[str, object] | None = None,
    ):
        if any(len(token) < 2 or "\\" in token for token in control_strings):
            raise syntax.TemplateError(
                "A control string needs two or more characters and no backslash"
            )
        lookarounds = [
            (rf"(?<={re.escape(token[0])})", rf"(?=\\*{re.escape(token[1:])})")
            for token in control_strings
        ]
        self._openers = {token[0] for token in control_strings}
        self._gap = re.compile(
            "|".join(behind + ahead for behind, ahead in lookarounds) or "(?!)"
        )
        self._filled_gap = re.compile(
            "|".join(rf"{behind}\\{ahead}" for behind, ahead in lookarounds) or "(?!)"
        )

        self.tree = syntax.fold(syntax.parse(source), constants or {})
        loop_indices = [
            index
            for index, node in enumerate(self.tree)
            if isinstance(node, syntax.Loop)
        ]
        if len(loop_indices) != 1:
            raise syntax.TemplateError(
                "A template needs exactly one loop over the messages, outside other blocks"
            )
        self._opening = self._compile(self.tree[: loop_indices[0]], {})
        self._turn = self._compile(self.tree[loop_indices[0]].body, _LOOP_VARIABLES)
        self._closing = self._compile(self.tree[loop_indices[0] + 1 :], {})

    def render(
        self,
        messages: Sequence[tuple[str, str]],
        offset: int = 0,
        total: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and the (start, end) code point spans of its generation blocks.

        Pass `offset` and `total` to render one slice of a longer conversation. Concatenating the rendered slices
        gives the same text as rendering the whole conversation.
        """
        state = RenderState(messages, offset, len(messages) if total is None else total)
        if state.index == 0:
            self._opening(state)
        for state.role, state.content in messages:
            self._turn(state)
            state.index += 1
        if state.index == state.total:
            self._closing(state)
        return "".join(state.pieces), state.spans

    def escape(self, text: str) -> str:
        """Insert a backslash after the first character of each control string, including already escaped ones."""
        return (
            self._gap.sub(r"\\", text)
            if any(first_char in text for first_char in self._openers)
            else text
        )

    def unescape(self, text: str) -> str:
        return self._filled_gap.sub("", text) if "\\" in text else text

    def _compile(
        self,
        nodes: Sequence[syntax.Node],
        variables: Mapping[str, Step],
        generating: bool = False,
    ) -> Step:
        steps = [self._compile_node(node, variables, generating) for node in nodes]

        def run_steps(state: RenderState) -> None:
            for step in steps:
                step(state)

        return steps[0] if len(steps) == 1 else run_steps

    def _compile_node(
        self, node: syntax.Node, variables: Mapping[str, Step], generating: bool
    ) -> Step:
        match node:
            case syntax.Text(text):
                return lambda state: state.write(text)
            case syntax.Output(expression):
                evaluate = _compile_expression(expression, variables)
                return lambda state: state.write(self.escape(str(evaluate(state))))
            case syntax.If(expression, body, else_body):
                condition = _compile_expression(expression, variables)
                then_step, else_step = (
                    self._compile(branch, variables, generating)
                    for branch in (body, else_body)
                )
                return lambda state: (
                    then_step(state) if condition(state) else else_step(state)
                )
            case syntax.Generation(body) if not generating:
                return _with_loss_span(self._compile(body, variables, generating=True))
        raise syntax.TemplateError(
            f"A {type(node).__name__.lower()} block cannot be nested there"
        )


def _with_loss_span(body: Step) -> Step:
    def record_span(state: RenderState) -> None:
        start = state.length
        body(state)
        state.spans.append((start, state.length))

    return record_span


def _compile_expression(
    expression: syntax.Expression, variables: Mapping[str, Step]
) -> Step:
    match expression:
        case syntax.Constant(value):
            return lambda state: value
        case syntax.Variable(name) if name in variables:
            return variables[name]
        case syntax.Apply(function, arguments):
            steps = [_compile_expression(argument, variables) for argument in arguments]
            return lambda state: function(*[step(state) for step in steps])
    raise syntax.TemplateError(f"{expression.name!r} is not defined there")

"""Parsing and constant folding for chat templates.

A template is text with `{{ expression }}`, `{# comment #}` and the following blocks. A `-` just inside a tag's
delimiter strips the whitespace on that side:

    {% for message in messages %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}

Expressions support literals, named constants, `message.role`, `message.content`, `loop.index`, `loop.index0`,
`loop.first`, `loop.last`, `loop.length`, comparisons, `in`, `and`, `or`, `not`, `+`, `-`, `%`, `a if b else c`
and the `FILTERS`, as in `message.content | trim`. This allowlist acts as the sandbox: nothing else parses, so a
template cannot call functions, access Python objects or loop over the messages more than once.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote


class TemplateError(ValueError):
    """Raised when a template is malformed or uses unsupported syntax."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Text:
    value: str


@dataclass(frozen=True)
class Output:
    value: "Expression"


@dataclass(frozen=True)
class If:
    test: "Expression"
    body: tuple["Node", ...]
    otherwise: tuple["Node", ...]


@dataclass(frozen=True)
class Loop:
    body: tuple["Node", ...]


@dataclass(frozen=True)
class Generation:
    body: tuple["Node", ...]


Expression = Constant | Variable | Apply
Node = Text | Output | If | Loop | Generation

FILTERS: Mapping[str, Callable] = {
    "capitalize": str.capitalize,
    "length": len,
    "lower": str.lower,
    "trim": str.strip,
    "upper": str.upper,
    "urlencode": quote,
}

_OPERATORS: Mapping[type, Callable] = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
    ast.And: lambda *values: next((value for value in values if not value), values[-1]),
    ast.Or: lambda *values: next((value for value in values if value), values[-1]),
}

_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_END_TOKEN = ""


def parse(source: str) -> tuple[Node, ...]:
    return _parse_block(_tokenize(source), {_END_TOKEN})[0]


def fold(nodes: tuple[Node, ...], constants: Mapping[str, object]) -> tuple[Node, ...]:
    """Substitute `constants`, evaluate constant expressions, remove dead branches and merge adjacent text nodes."""
    folded: list[Node] = []
    for part in (
        part
        for node in nodes
        for part in _fold_node(node, constants)
        if part != Text("")
    ):
        if isinstance(part, Text) and folded and isinstance(folded[-1], Text):
            part = Text(folded.pop().value + part.value)
        folded.append(part)
    return tuple(folded)


def _fold_node(node: Node, constants: Mapping[str, object]) -> tuple[Node, ...]:
    match node:
        case Output(value):
            value = _fold_expression(value, constants)
            return (
                (
                    Text(str(value.value))
                    if isinstance(value, Constant)
                    else Output(value)
                ),
            )
        case If(condition, body, else_body):
            condition = _fold_expression(condition, constants)
            if isinstance(condition, Constant):
                return fold(body if condition.value else else_body, constants)
            return (If(condition, fold(body, constants), fold(else_body, constants)),)
        case Loop(body) | Generation(body):
            return (type(node)(fold(body, constants)),)
    return (node,)


def _fold_expression(
    expression: Expression, constants: Mapping[str, object]
) -> Expression:
    match expression:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case Apply(function, arguments):
            arguments = tuple(
                _fold_expression(argument, constants) for argument in arguments
            )
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Apply(function, arguments)
            try:
                return Constant(function(*[argument.value for argument in arguments]))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(f"A constant expression fails: {error}") from error
    return expression


def _tokenize(source: str) -> Iterator[Text | Output | str]:
    """Yield text and outputs as nodes and statements as strings, followed by `_END_TOKEN`."""
    parts = _TAG_PATTERN.split(source)
    tags = ["", *parts[1::2], ""]
    for text, prev_tag, tag in zip(parts[::2], tags, tags[1:], strict=False):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield Text(text.rstrip() if tag[2:3] == "-" else text)
        content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield Output(_parse_expression(content))
        elif tag.startswith("{%"):
            yield content or tag
    yield _END_TOKEN


def _parse_block(
    tokens: Iterator[Text | Output | str], terminators: set[str]
) -> tuple[tuple[Node, ...], str, str]:
    """Parse up to a keyword in `terminators`, returning the nodes, that keyword and the rest of its statement."""
    nodes: list[Node] = []
    while True:
        token = next(tokens)
        if not isinstance(token, str):
            nodes.append(token)
            continue
        keyword, rest, *_ = *token.split(maxsplit=1), "", ""
        if keyword in terminators:
            return tuple(nodes), keyword, rest
        if keyword == "if":
            nodes.append(_parse_if(tokens, rest))
        elif token.split() == ["for", "message", "in", "messages"]:
            nodes.append(Loop(_parse_block(tokens, {"endfor"})[0]))
        elif token == "generation":
            nodes.append(Generation(_parse_block(tokens, {"endgeneration"})[0]))
        else:
            raise TemplateError(
                f"Unexpected statement {token!r}" if token else "A block is not closed"
            )


def _parse_if(tokens: Iterator[Text | Output | str], condition: str) -> If:
    body, keyword, rest = _parse_block(tokens, {"elif", "else", "endif"})
    if keyword == "elif":
        return If(_parse_expression(condition), body, (_parse_if(tokens, rest),))
    return If(
        _parse_expression(condition),
        body,
        _parse_block(tokens, {"endif"})[0] if keyword == "else" else (),
    )


def _parse_expression(source: str) -> Expression:
    try:
        return _translate_ast(ast.parse(f"({source})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"Cannot parse {source!r}") from error


def _translate_ast(node: ast.expr) -> Expression:
    """Convert a Python AST node to a template expression, raising `TemplateError` for unsupported syntax."""

    def make_apply(function: Callable, *arguments: ast.expr) -> Apply:
        return Apply(function, tuple(map(_translate_ast, arguments)))

    match node:
        case ast.Constant(str() | int() as value):
            return Constant(value)
        case ast.Name("true" | "false" as name):
            return Constant(name == "true")
        case ast.Name() | ast.Attribute(ast.Name()):
            return Variable(ast.unparse(node))
        case ast.List(items) | ast.Tuple(items) if items:
            return make_apply(lambda *values: values, *items)
        case ast.BinOp(value, ast.BitOr(), ast.Name(name)) if name in FILTERS:
            return make_apply(FILTERS[name], value)
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return make_apply(_OPERATORS[type(op)], left, right)
        case ast.BoolOp(op, values):
            return make_apply(_OPERATORS[type(op)], *values)
        case ast.UnaryOp(ast.Not(), value):
            return make_apply(operator.not_, value)
        case ast.IfExp(test, body, orelse):
            return make_apply(
                lambda cond, if_true, if_false: if_true if cond else if_false,
                test,
                body,
                orelse,
            )
    raise TemplateError(f"{ast.unparse(node)!r} is not allowed in a template")

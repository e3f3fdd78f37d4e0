"""A small, sandboxed template language for conversations, compiled to closures.

    {{ message.text | escape }}          an expression: names, 'strings', == != ~ and or not, filters
    {% if ... %} {% elif ... %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}
    {% generation %} {% endgeneration %}  marks what a model should learn to write

Templates reach nothing but the names they are given, the fields of a message
and the filters listed here.  A template is parsed into a syntax tree, constant
parts of the tree are folded, and each remaining node becomes one closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

#: What rendering yields: text and whether it is marked for learning; None ends a turn of a loop.
Piece = tuple[str, bool] | None
Scope = dict[str, object]

_PARTS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"\s*('[^']*'|[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)?|==|!=|[~|()])")
_BLOCKS = {"if": ("elif", "else", "endif"), "for": ("endfor",), "generation": ("endgeneration",)}


class TemplateError(ValueError):
    """The template is not well formed or uses a name it may not."""


@dataclass
class Node:
    """``kind`` with its operands: ``text``, ``name``, ``op``, ``filter``, ``block``, ``if``, ``for``, ``generation``."""

    kind: str
    value: object = None
    parts: list[Node] = field(default_factory=list)


class _Expression:
    """Recursive descent over one expression, loosest operator first."""

    LEVELS = (("or",), ("and",), ("==", "!="), ("~",))

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found[1])
            at = found.end()

    def parse(self) -> Node:
        node = self._level(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return node

    def _next(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def _level(self, level: int) -> Node:
        if level == len(self.LEVELS):
            return self._operand()
        node = self._level(level + 1)
        while op := self._next(*self.LEVELS[level]):
            node = Node("op", op, [node, self._level(level + 1)])
        return node

    def _operand(self) -> Node:
        if self._next("not"):
            return Node("op", "not", [self._operand()])
        if self._next("("):
            node = self._level(0)
            if not self._next(")"):
                raise TemplateError("missing )")
        elif not self.tokens:
            raise TemplateError("an expression ends too early")
        else:
            token = self.tokens.pop(0)
            node = Node("text", token[1:-1]) if token[0] == "'" else Node("name", token)
        while self._next("|"):
            if not self.tokens:
                raise TemplateError("a filter is missing")
            node = Node("filter", self.tokens.pop(0), [node])
        return node


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    parts = [p for p in _PARTS.split(source) if p]
    tree, end = _block(parts, ())
    return tree


def _block(parts: list[str], ends: tuple[str, ...]) -> tuple[Node, str]:
    """Nodes up to one of the tags ``ends``, which is returned with its argument."""
    nodes = []
    while parts:
        part = parts.pop(0)
        if part.startswith("{{"):
            nodes.append(Node("print", None, [_Expression(part[2:-2]).parse()]))
        elif part.startswith("{%"):
            tag = part[2:-2].strip()
            word = tag.split(maxsplit=1)[0] if tag else ""
            if word in ends:
                return Node("block", None, nodes), tag
            if word not in _BLOCKS:
                raise TemplateError(f"unexpected tag {tag!r}")
            nodes.append(_tag(word, tag[len(word) :], parts))
        else:
            nodes.append(Node("text", part))
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return Node("block", None, nodes), ""


def _tag(word: str, argument: str, parts: list[str]) -> Node:
    if word == "if":
        condition = _Expression(argument).parse()
        then, end = _block(parts, _BLOCKS["if"])
        if end.startswith("elif"):
            return Node("if", None, [condition, then, _tag("if", end[4:], parts)])
        other = _block(parts, ("endif",))[0] if end == "else" else Node("block")
        return Node("if", None, [condition, then, other])
    if word == "for":
        names = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+([A-Za-z_]\w*)\s*", argument)
        if not names:
            raise TemplateError(f"cannot read for{argument}")
        return Node("for", names.groups(), [_block(parts, _BLOCKS["for"])[0]])
    return Node("generation", None, [_block(parts, _BLOCKS["generation"])[0]])


OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "~": lambda a, b: f"{a}{b}",
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}


def fold(node: Node, filters: dict[str, Callable]) -> Node:
    """``node`` with constant expressions computed, dead branches cut and neighbouring text joined."""
    parts = [fold(p, filters) for p in node.parts]
    constant = bool(parts) and all(p.kind == "text" for p in parts)
    if node.kind == "op" and constant:
        return Node("text", OPERATORS[str(node.value)](*(p.value for p in parts)))
    if node.kind == "filter":
        if node.value not in filters:
            raise TemplateError(f"no filter {node.value!r}")
        if constant:
            return Node("text", filters[str(node.value)](parts[0].value))
    if node.kind == "print" and constant:
        return Node("text", str(parts[0].value))
    if node.kind == "if" and parts[0].kind == "text":
        return parts[1] if parts[0].value else parts[2]
    if node.kind == "block":
        joined: list[Node] = []
        for part in (x for p in parts for x in (p.parts if p.kind == "block" else [p])):
            if part.kind == "text" and joined and joined[-1].kind == "text":
                joined[-1] = Node("text", f"{joined[-1].value}{part.value}")
            else:
                joined.append(part)
        parts = joined
    return Node(node.kind, node.value, parts)


def _value(node: Node, filters: dict[str, Callable]) -> Callable[[Scope], object]:
    """A closure that computes an expression."""
    if node.kind == "text":
        return lambda scope: node.value
    if node.kind == "name":
        name, _, key = str(node.value).partition(".")
        return (lambda scope: scope[name][key]) if key else (lambda scope: scope[name])
    operands = [_value(p, filters) for p in node.parts]
    function = filters[str(node.value)] if node.kind == "filter" else OPERATORS[str(node.value)]
    if len(operands) == 1:
        (only,) = operands
        return lambda scope: function(only(scope))
    left, right = operands
    return lambda scope: function(left(scope), right(scope))


def _writer(node: Node, filters: dict[str, Callable], marked: bool) -> Callable[[Scope], Iterator[Piece]]:
    """A closure that renders a node, piece by piece."""
    if node.kind == "text":
        piece = (str(node.value), marked)
        return lambda scope: iter((piece,))
    if node.kind == "print":
        value = _value(node.parts[0], filters)
        return lambda scope: iter(((str(value(scope)), marked),))
    if node.kind == "generation":
        return _writer(node.parts[0], filters, True)
    if node.kind == "if":
        condition = _value(node.parts[0], filters)
        then, other = (_writer(p, filters, marked) for p in node.parts[1:])
        return lambda scope: then(scope) if condition(scope) else other(scope)
    if node.kind == "for":
        name, many = node.value
        body = _writer(node.parts[0], filters, marked)

        def loop(scope: Scope) -> Iterator[Piece]:
            for item in scope[many]:
                yield from body({**scope, name: item})
                yield None

        return loop
    writers = [_writer(p, filters, marked) for p in node.parts]

    def block(scope: Scope) -> Iterator[Piece]:
        for write in writers:
            yield from write(scope)

    return block


def compile_template(source: str, filters: dict[str, Callable] | None = None) -> Callable[[Scope], Iterator[Piece]]:
    """A function that renders ``source`` for the names it is given, without holding the whole output."""
    filters = filters or {}
    return _writer(fold(parse(source), filters), filters, False)

"""A small, sandboxed template language for chat formats, compiled to Python closures.

    {{ expression }}    {% if a %} .. {% elif b %} .. {% else %} .. {% endif %}
    {% for m in messages %} .. {% endfor %}    {% generation %} .. {% endgeneration %}

Expressions hold strings, whole numbers, names, ``a.b``, ``a['b']``, ``==``,
``!=``, ``+``, ``and``, ``or``, ``not``, parentheses and filters (``text |
trim``).  Templates reach mapping keys only, never attributes or calls of Python
objects, and loop only over what they are given.  In a loop, ``loop.first``,
``loop.last`` and ``loop.index`` are set.

A template is parsed to a tree, constant parts of the tree are folded, and each
node becomes a closure.  Text inside ``generation`` is marked as written by the
model.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Any

Piece = tuple[str, bool]  # text, and whether the model is to generate it
END_OF_ITEM: Piece = ("", False)  # follows every item of an outermost loop


class TemplateError(ValueError):
    """The template does not follow the language."""


@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter on argument expressions."""

    name: str
    args: tuple


@dataclass(frozen=True)
class Output:
    value: Any


@dataclass(frozen=True)
class If:
    branches: tuple  # of (condition, body)


@dataclass(frozen=True)
class For:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _item(value: Any, key: Any) -> Any:
    return value.get(key) if isinstance(value, dict) else None


FUNCTIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b),
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
    "item": _item,
    "trim": lambda a: _text(a).strip(),
    "upper": lambda a: _text(a).upper(),
    "lower": lambda a: _text(a).lower(),
}

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|.()\[\]]))")


class _Expression:
    """Recursive descent over one expression's tokens."""

    def __init__(self, source: str, filters: Iterable[str]) -> None:
        self.tokens, self.filters, at = [], filters, 0
        source = source.strip()
        while at < len(source):
            if not (m := _TOKEN.match(source, at)):
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((("string", "number", "name", "sign")[m.lastindex - 1], m[m.lastindex]))
            at = m.end()
        self.tokens.append(("end", ""))

    def take(self, *wanted: str) -> str | None:
        kind, value = self.tokens[0]
        if value in wanted and kind in ("sign", "name"):
            self.tokens.pop(0)
            return value
        return None

    def expect(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"expected {wanted!r} before {self.tokens[0][1]!r}")

    def whole(self) -> Any:
        out = self.binary(0)
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return out

    LEVELS = (("or",), ("and",), ("==", "!="), ("+",))

    def binary(self, level: int) -> Any:
        if level == len(self.LEVELS):
            return self.filtered()
        left = self.binary(level + 1)
        while sign := self.take(*self.LEVELS[level]):
            left = Apply(sign, (left, self.binary(level + 1)))
        return left

    def filtered(self) -> Any:
        if self.take("not"):
            return Apply("not", (self.binary(2),))
        out = self.value()
        while self.take("|"):
            kind, name = self.tokens.pop(0)
            if kind != "name" or name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            out = Apply(name, (out,))
        return out

    def value(self) -> Any:
        kind, token = self.tokens.pop(0)
        if token == "(":
            out = self.binary(0)
            self.expect(")")
        elif kind == "string":
            out = Const(token[1:-1])
        elif kind == "number":
            out = Const(int(token))
        elif kind == "name":
            out = Name(token)
        else:
            raise TemplateError(f"unexpected {token!r}")
        while sign := self.take(".", "["):
            if sign == ".":
                kind, key = self.tokens.pop(0)
                if kind != "name":
                    raise TemplateError("a name must follow '.'")
                out = Apply("item", (out, Const(key)))
            else:
                out = Apply("item", (out, self.binary(0)))
                self.expect("]")
        return out


def parse(source: str, filters: Iterable[str] = ("trim", "upper", "lower")) -> tuple:
    """The syntax tree of a template: a tuple of nodes."""
    parts: list[tuple[str, str]] = []
    at = 0
    for m in _TAG.finditer(source):
        parts += [("text", source[at : m.start()]), ("output", m[1]) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    parts.append(("text", source[at:]))
    parts.reverse()

    def block(*ends: str) -> tuple[tuple, str]:
        """Nodes up to a tag that starts with one of ``ends``, and that tag."""
        nodes: list[Any] = []
        while parts:
            kind, value = parts.pop()
            word = value.split(None, 1)[0] if kind == "tag" and value else ""
            if kind == "text":
                nodes.append(Output(Const(value)))
            elif kind == "output":
                nodes.append(Output(_Expression(value, filters).whole()))
            elif word in ends:
                return tuple(nodes), value
            elif word == "if":
                nodes.append(condition(value[2:]))
            elif m := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", value, re.S):
                items = _Expression(m[2], filters).whole()
                nodes.append(For(m[1], items, block("endfor")[0]))
            elif value == "generation":
                nodes.append(Generation(block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {value!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return tuple(nodes), ""

    def condition(test: str) -> If:
        branches = []
        while True:
            body, end = block("elif", "else", "endif")
            branches.append((_Expression(test, filters).whole(), body))
            if end.startswith("elif"):
                test = end[4:]
                continue
            if end == "else":
                branches.append((Const(True), block("endif")[0]))
            return If(tuple(branches))

    return block()[0]


def fold(node: Any, functions: dict[str, Callable]) -> Any:
    """The same tree with constant expressions computed and branches that cannot run removed."""
    if isinstance(node, Apply):
        args = tuple(fold(a, functions) for a in node.args)
        if all(isinstance(a, Const) for a in args):
            return Const(functions[node.name](*(a.value for a in args)))
        return Apply(node.name, args)
    if isinstance(node, Output):
        value = fold(node.value, functions)
        return Output(Const(_text(value.value)) if isinstance(value, Const) else value)
    if isinstance(node, For):
        return For(node.name, fold(node.items, functions), fold(node.body, functions))
    if isinstance(node, Generation):
        return Generation(fold(node.body, functions))
    if isinstance(node, If):
        kept = []
        for test, body in node.branches:
            test = fold(test, functions)
            if not isinstance(test, Const) or test.value:
                kept.append((test, fold(body, functions)))
            if isinstance(test, Const) and test.value:
                break
        return If(tuple(kept))
    if isinstance(node, tuple):
        out: list[Any] = []
        for n in (fold(n, functions) for n in node):
            if isinstance(n, If) and n.branches and isinstance(n.branches[0][0], Const):
                new = n.branches[0][1]
            else:
                new = () if isinstance(n, If) and not n.branches else (n,)
            for x in new:
                constant = isinstance(x, Output) and isinstance(x.value, Const)
                if constant and out and isinstance(out[-1], Output) and isinstance(out[-1].value, Const):
                    out[-1] = Output(Const(out[-1].value.value + x.value.value))
                elif not constant or x.value.value:
                    out.append(x)
        return tuple(out)
    return node


def _value(node: Any, functions: dict[str, Callable]) -> Callable[[dict], Any]:
    if isinstance(node, Const):
        return lambda env, value=node.value: value
    if isinstance(node, Name):
        return lambda env, name=node.name: env.get(name)
    args = [_value(a, functions) for a in node.args]
    if node.name == "and":
        return lambda env: args[0](env) and args[1](env)
    if node.name == "or":
        return lambda env: args[0](env) or args[1](env)
    function = functions[node.name]
    return lambda env: function(*[a(env) for a in args])


def _with_last(items: Iterable) -> Iterator[tuple[Any, bool]]:
    """Each item and whether it is the last, looking one item ahead only."""
    items = iter(items)
    for item in items:
        for following in items:
            yield item, False
            item = following
        yield item, True


def _body(nodes: tuple, functions: dict[str, Callable], generated: bool, outermost: bool) -> Callable[[dict], Iterator[Piece]]:
    steps = [_step(n, functions, generated, outermost) for n in nodes]
    return lambda env: chain.from_iterable(step(env) for step in steps)


def _step(node: Any, functions: dict[str, Callable], generated: bool, outermost: bool) -> Callable[[dict], Iterable[Piece]]:
    if isinstance(node, Output):
        value = _value(node.value, functions)
        return lambda env: ((_text(value(env)), generated),)
    if isinstance(node, Generation):
        return _body(node.body, functions, True, outermost)
    if isinstance(node, If):
        branches = [(_value(t, functions), _body(b, functions, generated, outermost)) for t, b in node.branches]
        return lambda env: next((body(env) for test, body in branches if test(env)), ())
    items, body = _value(node.items, functions), _body(node.body, functions, generated, False)

    def loop(env: dict) -> Iterator[Piece]:
        for index, (item, last) in enumerate(_with_last(items(env) or ()), 1):
            yield from body({**env, node.name: item, "loop": {"index": index, "first": index == 1, "last": last}})
            if outermost:
                yield END_OF_ITEM

    return loop


class Controls:
    """Control strings of a chat format, and a reversible escape that keeps them out of texts.

    A backslash goes behind the first character of every control string in a
    text; where backslashes already stand there, one is added, so taking one
    away again gives the text back exactly.
    """

    def __init__(self, strings: Iterable[str]) -> None:
        strings = list(strings)
        firsts = {s[0] for s in strings}
        if any(len(s) < 2 or (firsts | {"\\"}) & set(s[1:]) for s in strings):
            raise TemplateError("the first characters of control strings must not occur later in any of them")
        behind = "|".join(rf"(?<={re.escape(s[0])})(?=\\*{re.escape(s[1:])})" for s in strings)
        self._insert = re.compile(behind)
        self._remove = re.compile("|".join(rf"(?<={re.escape(s[0])})\\(?=\\*{re.escape(s[1:])})" for s in strings))

    def escape(self, text: Any) -> str:
        return self._insert.sub(r"\\", _text(text))

    def unescape(self, text: str) -> str:
        return self._remove.sub("", text)


class Template:
    """A compiled template; ``render`` yields its pieces one by one, so inputs of any length fit."""

    def __init__(self, source: str, controls: Iterable[str] = ()) -> None:
        functions = dict(FUNCTIONS)
        filters = ["trim", "upper", "lower"]
        if controls := tuple(controls):
            functions["escape"] = Controls(controls).escape
            filters.append("escape")
        self.tree = fold(parse(source, filters), functions)
        self.render: Callable[[dict], Iterator[Piece]] = _body(self.tree, functions, False, True)

"""Syntax tree, operations and parser for the chat template language.

The syntax is a small subset of Jinja::

    {{ expression }}   {# comment #}   {% set name = expression %}
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% for name in items %} ... {% endfor %}
    {% generation %} ... {% endgeneration %}

A ``-`` inside a tag's delimiter strips the whitespace on that side. Expressions support strings, integers, lists,
``true``, ``false``, ``none``, ``a.b``, ``a[b]``, ``a | filter(arguments)``, ``+ - % ~``, comparisons, ``in``,
``not``, ``and``, ``or`` and ``a if test else b``.

Templates are sandboxed by construction: they can only call the functions in ``OPERATIONS``, and ``a.b`` is always a
key lookup, never a Python attribute access.
"""

import operator
import re
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template cannot be parsed, compiled or rendered."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    operation: str
    arguments: tuple


@dataclass(frozen=True)
class Conditional:
    """A conditional expression. A missing branch evaluates to the test value, as in ``and`` and ``or``."""

    test: "Expression"
    then: "Expression | None"
    otherwise: "Expression | None"


@dataclass(frozen=True)
class Emit:
    value: "Expression"


@dataclass(frozen=True)
class Assign:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class If:
    test: "Expression"
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class For:
    name: str
    items: "Expression"
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


Expression = Constant | Name | Apply | Conditional
Statement = Emit | Assign | If | For | Generation


class OneLine(str):
    """A string whose newlines are also escaped on output."""


def as_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    if (
        isinstance(container, (list, tuple, str))
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    ):
        return container[key]
    return None


FILTERS = {
    "trim": lambda value: as_text(value).strip(),
    "lower": lambda value: as_text(value).lower(),
    "upper": lambda value: as_text(value).upper(),
    "capitalize": lambda value: as_text(value).capitalize(),
    "length": lambda value: len(value or ()),
    "default": lambda value, fallback: fallback if value is None else value,
    "oneline": lambda value: OneLine(as_text(value)),
}
COMPARISONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda value, container: value in container,
}
OPERATIONS = {
    **FILTERS,
    **COMPARISONS,
    "~": lambda left, right: as_text(left) + as_text(right),
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "not": operator.not_,
    "item": _get_item,
    "list": lambda *items: items,
}

KEYWORDS = {"true": True, "false": False, "none": None}
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
STRING = r""" "(?:[^"\\]|\\.)*" | '(?:[^'\\]|\\.)*' """
TAG_PATTERN = re.compile(
    rf"""(\{{\#.*?\#\}} | \{{[{{%] (?:{STRING} | [^'"])*? [}}%]\}})""", re.S | re.X
)
TOKEN_PATTERN = re.compile(rf"{STRING} | \w+ | [=!<>]= | \S", re.S | re.X)


class _TagParser:
    """Recursive descent parser for the contents of one tag, from lowest to highest operator precedence."""

    def __init__(self, source: str):
        self.source = source.strip()
        self.left = TOKEN_PATTERN.findall(source)[::-1]

    def take(self, *expected: str) -> str | None:
        return self.left.pop() if self.left and self.left[-1] in expected else None

    def fail(self, expected: str) -> TemplateError:
        return TemplateError(
            f"Expected {expected} before {self.left[-1] if self.left else 'the end'} in: {self.source}"
        )

    def expect(self, expected: str) -> None:
        if not self.take(expected):
            raise self.fail(expected)

    def finish(self) -> None:
        if self.left:
            raise self.fail("the end of the tag")

    def name(self) -> str:
        if not (self.left and self.left[-1].isidentifier()) or self.left[-1].startswith(
            "_"
        ):
            raise self.fail("a name")
        return self.left.pop()

    def whole_expression(self) -> Expression:
        value = self.expression()
        self.finish()
        return value

    def expression(self) -> Expression:
        value = self.either()
        if not self.take("if"):
            return value
        return Conditional(
            self.either(),
            value,
            self.expression() if self.take("else") else Constant(None),
        )

    def either(self) -> Expression:
        value = self.both()
        return Conditional(value, None, self.either()) if self.take("or") else value

    def both(self) -> Expression:
        value = self.comparison()
        return Conditional(value, self.both(), None) if self.take("and") else value

    def comparison(self) -> Expression:
        if self.take("not"):
            return Apply("not", (self.comparison(),))
        value = self.chain()
        if self.take("not"):
            self.expect("in")
            return Apply("not", (Apply("in", (value, self.chain())),))
        return (
            Apply(op, (value, self.chain()))
            if (op := self.take(*COMPARISONS))
            else value
        )

    def chain(self, levels: tuple = (("~",), ("+", "-"), ("%",))) -> Expression:
        if not levels:
            return (
                Apply("-", (Constant(0), self.lookup()))
                if self.take("-")
                else self.lookup()
            )
        value = self.chain(levels[1:])
        while op := self.take(*levels[0]):
            value = Apply(op, (value, self.chain(levels[1:])))
        return value

    def lookup(self) -> Expression:
        value = self.atom()
        while op := self.take(".", "[", "|"):
            if op == ".":
                value = Apply("item", (value, Constant(self.name())))
            elif op == "[":
                value = Apply("item", (value, self.expression()))
                self.expect("]")
            elif filter_name := self.take(*FILTERS):
                value = Apply(
                    filter_name, (value, *(self.items(")") if self.take("(") else ()))
                )
            else:
                raise self.fail(f"one of the filters {', '.join(FILTERS)}")
        return value

    def items(self, end_token: str) -> tuple:
        items = []
        while not self.take(end_token):
            if items:
                self.expect(",")
            items.append(self.expression())
        return tuple(items)

    def atom(self) -> Expression:
        if self.take("("):
            value = self.expression()
            self.expect(")")
            return value
        if self.take("["):
            return Apply("list", self.items("]"))
        if self.left and self.left[-1].isdecimal():
            return Constant(int(self.left.pop()))
        if self.left and self.left[-1][0] in "'\"":
            return Constant(
                re.sub(
                    r"\\(.)",
                    lambda match: ESCAPES.get(match[1], match[1]),
                    self.left.pop()[1:-1],
                )
            )
        name = self.name()
        return Constant(KEYWORDS[name]) if name in KEYWORDS else Name(name)


def _split_template(source: str) -> list[Emit | _TagParser]:
    """Return ``Emit`` statements for literal text and output tags, and parsers for block tags, in reverse order."""
    fragments = ["", *TAG_PATTERN.split(source), ""]
    parts = []
    for previous_tag, text, tag in zip(
        fragments[0::2], fragments[1::2], fragments[2::2]
    ):
        if re.search(r"\{[{%#]", text) or tag[1:2] + tag[-2:-1] not in (
            "",
            "{}",
            "%%",
            "##",
        ):
            raise TemplateError(f"A tag is not closed in: {text}{tag}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        parts.append(Emit(Constant(text.rstrip() if tag[2:3] == "-" else text)))
        parser = _TagParser(tag[2:-2].removeprefix("-").removesuffix("-"))
        if tag.startswith(("{{", "{%")):
            parts.append(Emit(parser.whole_expression()) if tag[1] == "{" else parser)
    return parts[::-1]


def _block(
    parts: list[Emit | _TagParser], *end_keywords: str
) -> tuple[tuple, str | None, _TagParser | None]:
    """Parse up to one of ``end_keywords``. Return the statements, the matched keyword and the closing tag's parser."""
    body = []
    while parts:
        part = parts.pop()
        if isinstance(part, Emit):
            body.append(part)
        elif end_keyword := part.take(*end_keywords):
            if end_keyword != "elif":
                part.finish()
            return tuple(body), end_keyword, part
        else:
            body.append(_parse_statement(part.name(), part, parts))
    if end_keywords:
        raise TemplateError(f"The template ends before {end_keywords[-1]}.")
    return tuple(body), None, None


def _parse_statement(
    keyword: str, tag: _TagParser, parts: list[Emit | _TagParser]
) -> Statement:
    if keyword == "if":
        test = tag.whole_expression()
        then, end_keyword, end_tag = _block(parts, "elif", "else", "endif")
        if end_keyword == "elif":
            return If(test, then, (_parse_statement("if", end_tag, parts),))
        return If(
            test, then, _block(parts, "endif")[0] if end_keyword == "else" else ()
        )
    if keyword == "generation":
        tag.finish()
        return Generation(_block(parts, "endgeneration")[0])
    if keyword in ("for", "set"):
        name = tag.name()
        tag.expect("in" if keyword == "for" else "=")
        value = tag.whole_expression()
        return (
            For(name, value, _block(parts, "endfor")[0])
            if keyword == "for"
            else Assign(name, value)
        )
    raise TemplateError(f"Unexpected tag: {tag.source}")


def parse(source: str) -> tuple[Statement, ...]:
    """Parse a template into a syntax tree."""
    return _block(_split_template(source))[0]

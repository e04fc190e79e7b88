"""Parser and AST for chat templates, a small subset of Jinja.

    {{ expression }}    {# comment #}    {% set name = expression %}
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% for name in items %} ... {% endfor %}    with loop.index, index0, first, last and length
    {% generation %} ... {% endgeneration %}    marks text that the model is trained to produce

A dash inside a tag delimiter strips the whitespace on that side. Expressions support literals,
lists, names, `a.b`, `a[b]`, `a[b:c]`, `+ - % ~`, comparisons, `in`, `and or not`, `a if b else c`,
filters (`a | trim`), tests (`a is defined`) and `raise_exception(message)`.
"""

import ast
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
TAG_CONTENT_PATTERN = rf"""(?:{STRING_PATTERN}|[^'"])*?"""
TAG_PATTERN = re.compile(
    rf"(\{{\{{{TAG_CONTENT_PATTERN}\}}\}}|\{{%{TAG_CONTENT_PATTERN}%\}}|\{{#.*?#\}})",
    re.DOTALL,
)
TOKEN_PATTERN = re.compile(rf"{STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
LITERALS = {"true": True, "false": False, "none": None}
COMPARISONS = ("==", "!=", "<", "<=", ">", ">=", "in")
# Operators from lowest to highest precedence.
PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("not",),
    COMPARISONS,
    ("+", "-"),
    ("~",),
    ("%",),
)


class TemplateError(ValueError):
    """Raised when a template is malformed, violates the sandbox, or rejects a conversation."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator, filter, test or lookup with its operands."""

    operation: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    """A short-circuiting conditional expression, also used to represent `and` and `or`."""

    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class Output:
    value: "Expression"


@dataclass(frozen=True)
class Assign:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class If:
    test: "Expression"
    then: "Body"
    otherwise: "Body"


@dataclass(frozen=True)
class For:
    name: str
    items: "Expression"
    body: "Body"


@dataclass(frozen=True)
class Generation:
    body: "Body"


Expression = Constant | Name | Apply | Conditional
Statement = Output | Assign | If | For | Generation
Body = tuple[Statement, ...]


def parse(source: str) -> Body:
    """Parse a template into an AST."""
    return _parse_body(_tokenize_template(source))[0]


def _tokenize_template(source: str) -> Iterator["Output | _Tag"]:
    parts = ["", *TAG_PATTERN.split(source), ""]
    for previous_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield Output(Constant(text.rstrip() if tag[2:3] == "-" else text))
        tag_parser = _Tag(tag[2:-2].removeprefix("-").removesuffix("-"))
        if tag.startswith("{{"):
            yield Output(tag_parser.rest())
        elif tag.startswith("{%"):
            yield tag_parser


def _parse_body(tokens: Iterator, *end_keywords: str) -> tuple[Body, "_Tag | None"]:
    """Parse up to a tag starting with one of `end_keywords`. Return the statements and that tag."""
    statements = []
    for token in tokens:
        if isinstance(token, _Tag) and token.peek() in end_keywords:
            return tuple(statements), token
        statements.append(
            _parse_statement(token, tokens) if isinstance(token, _Tag) else token
        )
    if end_keywords:
        raise TemplateError(f"{end_keywords[-1]} is missing")
    return tuple(statements), None


def _parse_statement(tag: "_Tag", tokens: Iterator) -> Statement:
    if tag.accept("if"):
        return _parse_if(tag, tokens)
    if tag.accept("for"):
        return For(tag.name(then="in"), tag.rest(), _parse_body(tokens, "endfor")[0])
    if tag.accept("set"):
        return Assign(tag.name(then="="), tag.rest())
    if tag.accept("generation"):
        return Generation(_parse_body(tokens, "endgeneration")[0])
    raise TemplateError(f"unexpected statement {tag.peek()!r}")


def _parse_if(tag: "_Tag", tokens: Iterator) -> If:
    test = tag.rest()
    then, end_tag = _parse_body(tokens, "elif", "else", "endif")
    if end_tag.accept("elif"):
        return If(test, then, (_parse_if(end_tag, tokens),))
    return If(
        test, then, _parse_body(tokens, "endif")[0] if end_tag.accept("else") else ()
    )


class _Tag:
    """Recursive descent parser for the tokens inside a single tag."""

    def __init__(self, source: str):
        self._tokens = deque(TOKEN_PATTERN.findall(source))

    def peek(self) -> str:
        return self._tokens[0] if self._tokens else ""

    def accept(self, *options: str) -> str | None:
        return self._tokens.popleft() if self.peek() in options else None

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise TemplateError(f"expected {token!r} but found {self.peek()!r}")

    def name(self, then: str | None = None) -> str:
        if not self.peek().isidentifier() or self.peek().startswith("_"):
            raise TemplateError(f"expected a name but found {self.peek()!r}")
        name = self._tokens.popleft()
        if then:
            self.expect(then)
        return name

    def rest(self) -> Expression:
        """Parse all remaining tokens as a single expression."""
        value = self._expression()
        if self._tokens:
            raise TemplateError(f"unexpected {self.peek()!r}")
        return value

    def _expression(self) -> Expression:
        value = self._operation(0)
        if not self.accept("if"):
            return value
        test = self._operation(0)
        return Conditional(
            test, value, self._expression() if self.accept("else") else Constant(None)
        )

    def _operation(self, level: int) -> Expression:
        if level == len(PRECEDENCE_LEVELS):
            return self._with_suffixes(self._atom())
        if PRECEDENCE_LEVELS[level] == ("not",):
            if self.accept("not"):
                return Apply("not", (self._operation(level),))
            return self._operation(level + 1)
        left = self._operation(level + 1)
        if "in" in PRECEDENCE_LEVELS[level] and self.accept("not"):
            self.expect("in")
            return Apply("not", (Apply("in", (left, self._operation(level + 1))),))
        while operator := self.accept(*PRECEDENCE_LEVELS[level]):
            right = self._operation(level + 1)
            short_circuit_ops = {
                "and": Conditional(left, right, left),
                "or": Conditional(left, left, right),
            }
            left = short_circuit_ops.get(operator) or Apply(operator, (left, right))
        return left

    def _atom(self) -> Expression:
        token = self.peek()
        if self.accept("("):
            value = self._expression()
            self.expect(")")
            return value
        if self.accept("["):
            return Apply("list", self._listed("]"))
        if self.accept("-"):
            return Apply("-", (Constant(0), self._with_suffixes(self._atom())))
        if token.isdecimal():
            return Constant(int(self._tokens.popleft()))
        if re.fullmatch(STRING_PATTERN, token, re.DOTALL):
            return Constant(
                ast.literal_eval(self._tokens.popleft().replace("\n", r"\n"))
            )
        name = self.name()
        if self.accept("("):
            return Apply(f"{name}()", self._listed(")"))
        return (
            Constant(LITERALS[name.lower()]) if name.lower() in LITERALS else Name(name)
        )

    def _with_suffixes(self, value: Expression) -> Expression:
        while suffix := self.accept(".", "[", "|", "is"):
            if suffix == ".":
                value = Apply("item", (value, Constant(self.name())))
            elif suffix == "[":
                value = self._subscript(value)
            elif suffix == "|":
                name = self.name()
                value = Apply(
                    f"|{name}",
                    (value, *(self._listed(")") if self.accept("(") else ())),
                )
            else:
                negated = self.accept("not")
                value = Apply(f"is {self.name()}", (value,))
                value = Apply("not", (value,)) if negated else value
        return value

    def _subscript(self, value: Expression) -> Expression:
        bounds = [Constant(None) if self.peek() == ":" else self._expression()]
        if self.accept(":"):
            bounds.append(Constant(None) if self.peek() == "]" else self._expression())
        self.expect("]")
        return Apply("item" if len(bounds) == 1 else "slice", (value, *bounds))

    def _listed(self, end_token: str) -> tuple[Expression, ...]:
        items = []
        while not self.accept(end_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)

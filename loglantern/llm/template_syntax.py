"""Parser for chat templates, which use a small, sandboxed, Jinja-style language.

    {{ expression }}   {# comment #}   {% set name = expression %}
    {% if ... %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% for name in expression %} ... {% endfor %}
    {% generation %} ... {% endgeneration %}

A hyphen inside a delimiter, as in `{%-`, strips the whitespace on that side. Expressions support
literals, lists, names, `a.b`, `a[b]`, `a | filter(b)`, `+ - % ~`, comparisons, `in`, `not`, `and`,
`or` and `a if b else c`. Function calls are not supported and `a.b` is only a key lookup, so a
template cannot access arbitrary Python objects.
"""

import re
from typing import NamedTuple

_STRING_PATTERN = r""""(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'"""
_COMMENT_PATTERN = r"\{\#(-?).*?(-?)\#\}"
_TAG_PATTERN = re.compile(
    rf"""{_COMMENT_PATTERN}|\{{([{{%])(-?)((?:{_STRING_PATTERN}|[^"'])*?)(-?)([}}%])\}}""",
    re.DOTALL,
)
_LEXEME_PATTERN = re.compile(
    rf"\s*(\d+|[A-Za-z]\w*|{_STRING_PATTERN}|[=!<>]=|[-+%~<>=|.,()\[\]])", re.DOTALL
)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_KEYWORDS = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence. `not` binds between levels 1 and 2.
_PRECEDENCE_LEVELS = [
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("~",),
    ("+", "-"),
    ("%",),
]


class TemplateError(ValueError):
    """Raised when a template fails to compile or performs an invalid operation."""


class Node(NamedTuple):
    """A syntax tree node. `value` is a constant, or the name of a variable or operation."""

    kind: str
    value: object = None
    children: tuple["Node", ...] = ()


def parse_template(source: str) -> Node:
    """Parse a template into a syntax tree."""
    tokens = _tokenize_template(source)[::-1]
    return _block(tokens, ())[0]


def _tokenize_template(source: str) -> list[tuple[str, str]]:
    """Split a template into (kind, content) tokens, where kind is `text`, `{` or `%`.

    Drops comments and applies whitespace control.
    """
    tokens, start, strip_next = [], 0, False
    for match in [*_TAG_PATTERN.finditer(source), None]:
        text = source[start : match.start() if match else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if strip_next else text
        tokens.append(
            ("text", text.rstrip() if match and (match[1] or match[4]) else text)
        )
        if match:
            if match[3]:
                if (match[3] == "%") != (match[7] == "%"):
                    raise TemplateError(f"the delimiters of {match[0]!r} do not match")
                tokens.append((match[3], match[5]))
            start = match.end()
            strip_next = bool(match[2] or match[6])
    return tokens


def _block(
    tokens: list[tuple[str, str]], end_keywords: tuple[str, ...]
) -> tuple[Node, str, "_Reader"]:
    """Consume `tokens` up to one of `end_keywords`; return the block, keyword and its tag parser."""
    statements = []
    while tokens:
        kind, content = tokens.pop()
        if kind == "text":
            statements.append(Node("output", None, (Node("constant", content),)))
            continue
        parser = _Reader(content)
        if kind == "{":
            statements.append(Node("output", None, (parser.last_expression(),)))
            continue
        keyword = parser.name()
        if keyword in end_keywords:
            if keyword != "elif":
                parser.finish()
            return Node("block", None, tuple(statements)), keyword, parser
        statements.append(_parse_statement(keyword, parser, tokens))
    if end_keywords:
        raise TemplateError(f"{end_keywords[-1]} is missing")
    return Node("block", None, tuple(statements)), "", _Reader("")


def _parse_statement(
    keyword: str, parser: "_Reader", tokens: list[tuple[str, str]]
) -> Node:
    if keyword == "if":
        condition = parser.last_expression()
        body, end_keyword, parser = _block(tokens, ("elif", "else", "endif"))
        if end_keyword == "elif":
            return Node(
                "if", None, (condition, body, _parse_statement("if", parser, tokens))
            )
        else_body = (
            _block(tokens, ("endif",))[0] if end_keyword == "else" else Node("block")
        )
        return Node("if", None, (condition, body, else_body))
    if keyword == "generation":
        parser.finish()
        return Node("generation", None, (_block(tokens, ("endgeneration",))[0],))
    if keyword not in ("for", "set"):
        raise TemplateError(f"unexpected statement {keyword!r}")
    name = parser.name()
    parser.expect("in" if keyword == "for" else "=")
    value = parser.last_expression()
    return Node(
        keyword,
        name,
        (value, _block(tokens, ("endfor",))[0]) if keyword == "for" else (value,),
    )


class _Reader:
    """A recursive-descent parser for the contents of a single tag."""

    def __init__(self, content: str):
        if _LEXEME_PATTERN.sub("", content).strip():
            raise TemplateError(f"unexpected character in {content!r}")
        self._lexemes = ["", *_LEXEME_PATTERN.findall(content)[::-1]]

    def accept(self, *choices: str) -> str | None:
        return self._lexemes.pop() if self._lexemes[-1] in choices else None

    def expect(self, lexeme: str) -> None:
        if self.accept(lexeme) is None:
            raise TemplateError(
                f"expected {lexeme or 'the end'!r}, found {self._lexemes[-1]!r}"
            )

    def finish(self) -> None:
        self.expect("")

    def name(self) -> str:
        if not self._lexemes[-1].isidentifier():
            raise TemplateError(f"expected a name, found {self._lexemes[-1]!r}")
        return self._lexemes.pop()

    def last_expression(self) -> Node:
        value = self._expression()
        self.finish()
        return value

    def _expression(self) -> Node:
        value = self._binary(0)
        if not self.accept("if"):
            return value
        condition = self._binary(0)
        self.expect("else")
        return Node("choice", None, (condition, value, self._expression()))

    def _binary(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._postfix()
        if level == 2 and self.accept("not"):
            return Node("operation", "not", (self._binary(level),))
        left = self._binary(level + 1)
        while True:
            if level == 2 and self.accept("not"):
                self.expect("in")
                left = Node("operation", "not in", (left, self._binary(level + 1)))
            elif operator := self.accept(*_PRECEDENCE_LEVELS[level]):
                kind = operator if level < 2 else "operation"
                left = Node(kind, operator, (left, self._binary(level + 1)))
            else:
                return left

    def _postfix(self) -> Node:
        value = self._atom()
        while operator := self.accept(".", "[", "|"):
            if operator == "|":
                name = self.name()
                arguments = self._items(")") if self.accept("(") else ()
                value = Node("operation", f"|{name}", (value, *arguments))
            elif operator == ".":
                value = Node("operation", "[]", (value, Node("constant", self.name())))
            else:
                value = Node("operation", "[]", (value, self._expression()))
                self.expect("]")
        return value

    def _atom(self) -> Node:
        if self.accept("("):
            value = self._expression()
            self.expect(")")
            return value
        if self.accept("["):
            return Node("operation", "list", self._items("]"))
        if self.accept("-"):
            return Node("operation", "-", (Node("constant", 0), self._atom()))
        if self._lexemes[-1].isdigit():
            return Node("constant", int(self._lexemes.pop()))
        if self._lexemes[-1].startswith(("'", '"')):
            literal = self._lexemes.pop()[1:-1]
            return Node(
                "constant",
                re.sub(r"(?s)\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), literal),
            )
        name = self.name()
        return (
            Node("constant", _KEYWORDS[name])
            if name in _KEYWORDS
            else Node("name", name)
        )

    def _items(self, closing_delimiter: str) -> tuple[Node, ...]:
        items: list[Node] = []
        while not self.accept(closing_delimiter):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)

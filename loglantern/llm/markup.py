"""A lenient HTML parser that produces a sequence of tag and text tokens and an element tree."""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect text extraction.
_RAW_TEXT_TAGS = {"script", "style", "title", "textarea", "noscript", "iframe", "xmp"}
_VOID_TAGS = {*"area base br col embed hr img input link meta source track wbr".split()}
INLINE_TAGS = {
    *"a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp".split(),
    *"small span strike strong sub sup time tt u var wbr".split(),
}
BLOCK_TAGS = {
    *"address article aside blockquote body br dd details div dl dt figcaption figure".split(),
    *"footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td".split(),
    *"th tr ul".split(),
}
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "p": {"p"},
    "li": {"li", "p"},
    "td": {"td", "p"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}


class Element(NamedTuple):
    """An HTML element. `parent` and `block` (the nearest non-inline element) are indices."""

    name: str
    attributes: str
    parent: int
    block: int
    linked: bool


class Token(NamedTuple):
    """A start or end tag of an element (`text` is None), or a text node directly inside it."""

    element: int
    text: str | None
    words: int
    breaks: bool


class Page(NamedTuple):
    """A parsed page, with tokens and elements in document order. Element 0 is the root."""

    tokens: list[Token]
    elements: list[Element]


def parse_html(html: str) -> Page:
    """Parse any string as HTML, even if malformed. Scripts, styles and comments are skipped."""
    tokens = []
    elements = [Element("body", "", 0, 0, False)]
    current_idx, open_by_tag = 0, {}

    def close_element(element_idx: int) -> int:
        """Close an element and its open descendants, and return the index of its parent."""
        open_idx = current_idx
        while open_idx >= element_idx:
            open_by_tag[elements[open_idx].name].pop()
            open_idx = elements[open_idx].parent
        return open_idx

    for text, is_end_tag, name, attributes in _tokenize_html(html):
        if text:
            text = unescape(text)
            tokens.append(Token(current_idx, text, len(text.split()), False))
        if not name:
            continue
        is_block = name not in INLINE_TAGS
        if is_end_tag:
            open_stack = open_by_tag.get(name)
            tokens.append(
                Token(open_stack[-1] if open_stack else current_idx, None, 0, is_block)
            )
            current_idx = close_element(open_stack[-1]) if open_stack else current_idx
            continue
        while elements[elements[current_idx].block].name in _IMPLIED_END_TAGS.get(
            name, ()
        ):
            current_idx = close_element(elements[current_idx].block)
        element_idx, parent = len(elements), elements[current_idx]
        in_link = name == "a" or (parent.linked and not is_block)
        elements.append(
            Element(
                name,
                attributes,
                current_idx,
                element_idx if is_block else parent.block,
                in_link,
            )
        )
        tokens.append(Token(element_idx, None, 0, is_block))
        # A trailing slash only self-closes elements outside the HTML standard, such as `<svg/>`.
        if name not in _VOID_TAGS and not (
            attributes.endswith("/") and is_block and name not in BLOCK_TAGS
        ):
            current_idx = element_idx
            open_by_tag.setdefault(name, []).append(element_idx)
    return Page(tokens, elements)


def parse_attributes(text: str) -> dict[str, str]:
    """Parse an element's attribute string into a dict keyed by lowercase attribute name."""
    return {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(text)
    }


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield `(text, is_end_tag, name, attributes)` for each text run and the tag after it."""
    start = 0
    while match := _MARKUP_PATTERN.search(html, start):
        end_slash, name, attributes = match.groups("")
        text = html[start : match.start()]
        start = match.end()
        name = name.lower()
        if name in _RAW_TEXT_TAGS and not end_slash:
            start = _RAW_TEXT_END_PATTERNS[name].search(html, start).end()
            name = ""
        yield text, bool(end_slash), name, attributes
    yield html[start:], False, "", ""

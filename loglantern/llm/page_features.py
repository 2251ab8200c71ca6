"""Element features and token kinds used by the main-text extraction model.

Whether a tag or class word indicates content or boilerplate is learned, not hard-coded here.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from loglantern.llm.markup import (
    BLOCK_TAGS,
    INLINE_TAGS,
    Element,
    Page,
    parse_attributes,
)

BOILERPLATE = "furniture"

# Purely structural elements. Without attributes they carry no signal about their content.
_NEUTRAL_TAGS = (
    INLINE_TAGS | BLOCK_TAGS | {"caption", "center", "head", "html", "tbody", "thead"}
) - {"aside", "footer", "form", "header", "nav"}
# Elements that group blocks belonging to the same text.
_GROUPING_TAGS = {*"blockquote dl figure li ol table tbody thead tr ul".split()}
# Bit flags for elements whose presence is a feature of their ancestors.
_LANDMARK_BITS = {"h1": 1, "article": 2, "main": 4, "p": 8}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]{1,30}|[A-Z]{1,30}(?![a-z])")


class PageAnalysis(NamedTuple):
    """Per-token annotations used by the extraction scan.

    `kinds` has one entry per token. It is None for boilerplate embedded in the text, which the
    scan skips. `marked` flags the tokens that the page's markup identifies as its article, and is
    None if the markup identifies no article.
    """

    kinds: list[str | None]
    marked: list[bool] | None


def extract_element_features(page: Page) -> dict[int, tuple[str, ...]]:
    """Return tag, attribute and structural features, keyed by element index.

    Elements with a neutral tag and no attribute features are omitted.
    """
    elements = page.elements
    word_counts, link_word_counts, landmark_masks = (
        [0] * len(elements) for _ in range(3)
    )
    for token in page.tokens:
        word_counts[token.element] += token.words
        link_word_counts[token.element] += token.words * elements[token.element].linked
    in_article, paragraph_parents = [False], set()
    for element in elements[1:]:
        in_article.append(
            in_article[element.parent] or element.name in ("article", "main")
        )
        if element.name == "p":
            paragraph_parents.add(element.parent)
    features = {}
    total_words = sum(word_counts)
    for idx in range(len(elements) - 1, 0, -1):
        name, attributes, parent, _, _ = elements[idx]
        word_counts[parent] += word_counts[idx]
        link_word_counts[parent] += link_word_counts[idx]
        landmark_masks[parent] |= landmark_masks[idx] | _LANDMARK_BITS.get(name, 0)
        attr_features = (
            _extract_attribute_features(attributes)
            if attributes and name not in ("html", "body")
            else []
        )
        if attr_features or name not in _NEUTRAL_TAGS:
            landmarks = [
                landmark
                for landmark, bit in _LANDMARK_BITS.items()
                if landmark_masks[idx] & bit
            ]
            context = (
                "text" if in_article[parent] or parent in paragraph_parents else "page"
            )
            flags = {
                "links": 2 * link_word_counts[idx] > word_counts[idx],
                "titled text": "h1" in landmarks and "p" in landmarks,
                "all text": "p" in landmarks and word_counts[idx] == total_words,
            }
            tag = "<custom>" if "-" in name else f"<{name[:30]}>"
            features[idx] = (
                *["bias", tag, f"{tag} in {context}", *attr_features],
                *[f"holds {landmark}" for landmark in landmarks],
                *[flag for flag, is_set in flags.items() if is_set],
            )
    return features


def read(
    page: Page, features: Mapping[int, Sequence[str]], odds: Mapping[str, float]
) -> PageAnalysis:
    """Assign each token a kind of the form `<word or tag> <region>/<element>`.

    An element and its descendants are boilerplate if the log `odds` of its features sum to more
    than zero. For all other tokens, the region says whether the token is inside the marked article
    or, if the page has none, where it is relative to the longest series of blocks.
    """
    tokens, elements = page
    is_boilerplate = [False]
    for element_idx, element in enumerate(elements[1:], 1):
        is_flagged = (
            element_idx in features
            and sum(odds.get(name, 0) for name in features[element_idx]) > 0
        )
        is_boilerplate.append(is_flagged or is_boilerplate[element.parent])
    content_positions = [
        pos
        for pos, token in enumerate(tokens)
        if token.words and not is_boilerplate[token.element]
    ]
    regions, in_article = _assign_token_regions(page, content_positions, is_boilerplate)
    content_range = (
        range(content_positions[0], content_positions[-1])
        if content_positions
        else range(0)
    )
    kinds: list[str | None] = []
    for pos, (element_idx, text, _, _) in enumerate(tokens):
        element = elements[element_idx]
        name = element.name
        if text is not None:
            name = "a" if element.linked else elements[element.block].name
        token_type = "tag" if text is None else "word"
        if is_boilerplate[element_idx]:
            kinds.append(
                None if pos in content_range else f"{token_type} {BOILERPLATE}/"
            )
        else:
            kinds.append(
                f"{token_type} {regions[pos]}/{name if name in _NEUTRAL_TAGS else ''}"
            )
    if in_article is None:
        return PageAnalysis(kinds, None)
    return PageAnalysis(
        kinds,
        [
            in_article[element_idx] and not is_boilerplate[element_idx]
            for element_idx, *_ in tokens
        ],
    )


def _assign_token_regions(
    page: Page, content_positions: list[int], is_boilerplate: list[bool]
) -> tuple[list[str], list | None]:
    """Return each token's region and a mask of the elements in the marked article, if any."""
    tokens, elements = page
    container, series = _find_longest_block_series(page, content_positions)
    titles = [
        pos
        for pos in content_positions
        if elements[elements[tokens[pos].element].block].name == "h1"
    ]
    lead = (
        content_positions[content_positions.index(titles[-1]) + 1 :][:1]
        if titles
        else []
    )
    article = _find_article_element(
        page, content_positions, is_boilerplate, titles and titles + lead + series[:1]
    )
    if article:
        in_article = _compute_subtree_mask(elements, article)
        # An article that lacks the title, or even the longest block series, may be a teaser.
        evidence_by_suffix = {"": titles, " untitled": lead + series[:1]}
        region_suffix = next(
            (
                suffix
                for suffix, positions in evidence_by_suffix.items()
                if any(in_article[tokens[pos].element] for pos in positions)
            ),
            " minor",
        )
        region_names = f"outside{region_suffix}", f"inside{region_suffix}"
        return [region_names[in_article[token.element]] for token in tokens], in_article
    in_container = _compute_subtree_mask(
        elements, container if elements[container].name != "body" else -1
    )
    regions = ["beside" if in_container[token.element] else "apart" for token in tokens]
    if series:
        regions[series[0] : series[-1] + 1] = ["among"] * (series[-1] + 1 - series[0])
        title_pos = max((pos for pos in titles if pos <= series[0]), default=series[0])
        for pos in range(title_pos, series[0]):
            regions[pos] = "under title"
    return regions, None


def _find_longest_block_series(
    page: Page, content_positions: list[int]
) -> tuple[int, list[int]]:
    """Return the element whose blocks have the most non-link words, and their token positions."""
    tokens, elements = page
    containers = [0]
    for idx, (name, _, parent, block, _) in enumerate(elements[1:], 1):
        is_nested_section = name == "section" and elements[parent].name != "body"
        containers.append(
            containers[parent]
            if name in _GROUPING_TAGS or is_nested_section or block < idx
            else idx
        )
    positions_by_container = {}
    word_counts = Counter()
    for pos in content_positions:
        element = elements[tokens[pos].element]
        if not element.linked:
            container = containers[elements[element.block].parent]
            positions_by_container.setdefault(container, []).append(pos)
            word_counts[container] += tokens[pos].words
    container = max(word_counts, key=word_counts.get, default=0)
    return container, positions_by_container.get(container, [])


def _find_article_element(
    page: Page,
    content_positions: list[int],
    is_boilerplate: list[bool],
    anchor_positions: list[int],
) -> int:
    """Return the index of the `article` (or else `main`) around the first anchor that has one.

    Without anchor tokens, pick the one with the most words. Returns 0 if there is no match.
    """
    enclosing_article = [0]
    for idx, element in enumerate(page.elements[1:], 1):
        parent_article = enclosing_article[element.parent]
        starts_article = (
            element.name in ("article", "main")
            and page.elements[parent_article].name != "article"
        )
        enclosing_article.append(
            idx if starts_article and not is_boilerplate[idx] else parent_article
        )
    if anchor_positions:
        return next(
            filter(
                None,
                (
                    enclosing_article[page.tokens[pos].element]
                    for pos in anchor_positions
                ),
            ),
            0,
        )
    word_counts: Counter = Counter()
    for pos in content_positions:
        word_counts[enclosing_article[page.tokens[pos].element]] += page.tokens[
            pos
        ].words
    return max(filter(None, word_counts), key=word_counts.get, default=0)


def _compute_subtree_mask(elements: Sequence[Element], root_idx: int) -> list[bool]:
    mask = [False]
    for idx, element in enumerate(elements[1:], 1):
        mask.append(idx == root_idx or mask[element.parent])
    return mask


def _extract_attribute_features(text: str) -> list[str]:
    """Return features for the words in an element's classes, id and role, and for being hidden.

    The first word of each class, id or role also gets a separate feature.
    """
    attributes = parse_attributes(text)
    features = set()
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        features.add("hidden")
    for label in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        features.add("named")
        if words := [word.lower() for word in _NAME_WORD_PATTERN.findall(label)]:
            features.update(f".{word}" for word in words)
            features.add(f".{words[0]}-" if words[1:] else f"={words[0]}")
    return sorted(features)

"""Main-text extraction using the maximum-scoring subsequence (Pasternack and Roth, 2009).

A page is a sequence of tokens. A word's score is its kind's content ratio: the fraction of tokens
of that kind inside the content region of labelled pages. A tag's score is the logarithm of that
ratio. Words therefore score positive and tags negative, and a linear scan finds the best span.

A token's kind depends on whether it is inside boilerplate, such as a menu or a comment. This is
predicted by a logistic regression on tag and class names, trained on the same pages. Boilerplate
around the main text is scored normally. It is skipped only where it interrupts the text, since a
contiguous span could not exclude it.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import cache, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from loglantern.llm.markup import Page, Token, parse_attributes, parse_html
from loglantern.llm.page_features import BOILERPLATE, extract_element_features, read
from loglantern.llm.sample_pages import LABEL_ATTRIBUTE, generate_sample_pages
from loglantern.llm.tasks import Rows, map_rows, save, to_utf8_bytes
from loglantern.operators.scaling import repartition_if_few_files

# Pseudo-count for smoothing a token kind's content ratio towards that of its region.
_PRIOR_TOKEN_COUNT = 5
_EPSILON = 1e-9
# Minimum score of the best span, in content words. Below this, the page has no main text.
_LEAST_SCORE = 0.5
_MAX_BUFFERED_PATTERNS = 100_000
_FITTING_STEPS, _RATE, _L2 = 400, 1.5, 0.003


class ExtractionWeights(NamedTuple):
    """Boilerplate log-odds by element feature (`odds`) and content ratios by kind (`shares`)."""

    odds: Mapping[str, float]
    shares: Mapping[str, float]


def fit_weights(pages: DataFrame, max_patterns: int = 50_000) -> ExtractionWeights:
    """Train on the built-in sample pages and on every row of `pages` with labelled `html`.

    Labels come from manual annotations, as in the samples, or else from the page's `article` or
    `main` element, excluding boilerplate detected by the model trained on the samples. Unlabelled
    pages and null html are skipped. Tokens are counted over all pages. The logistic regression is
    fitted on the `max_patterns` most frequent combinations of element features.
    """
    sample_counts, sample_weights = _fit_sample_pages()
    count_fn = partial(_count_partition_patterns, odds=sample_weights.odds)
    schema = "is_token boolean, pattern array<string>, content boolean, n bigint"
    counts = map_rows(
        repartition_if_few_files(pages.select(to_utf8_bytes("html"))), count_fn, schema
    )
    keys = counts.columns[:3]
    counts = save(counts.groupBy(*keys).agg(F.sum("n").alias("n")), "patterns")
    top_patterns = (
        counts.filter("NOT is_token").orderBy(desc("n"), *keys).limit(max_patterns)
    )
    # Safe to collect: there are fewer than a thousand token kinds, regardless of the input.
    count_rows = counts.filter("is_token").union(top_patterns).collect()
    return _fit_logistic_regression(
        sample_counts + Counter({(t, tuple(p), c): n for t, p, c, n in count_rows})
    )


def get_default_weights() -> ExtractionWeights:
    """Return the weights trained only on the built-in sample pages."""
    return _fit_sample_pages()[1]


def extract_main_text(pages: DataFrame, weights: ExtractionWeights) -> DataFrame:
    """Return `page_id`, `url`, the main `text` of the full `html`, and its `n_chars` for each row.

    Character references are decoded, ASCII whitespace is collapsed, and blocks are joined with a
    space. Null html or a page without content gives empty text, and ties go to the first span.
    Rows are processed independently and not deduplicated. Other columns are ignored, and empty
    input gives empty output. Pages are repartitioned only if there are fewer files than cores.
    """
    weights_bc = pages.sparkSession.sparkContext.broadcast(tuple(weights))

    def extract_partition(rows: Rows) -> Rows:
        local_weights = ExtractionWeights(*weights_bc.value)
        for page_id, url, html in rows:
            text = extract_page_text(html.decode(errors="replace"), local_weights)
            yield page_id, url, text, len(text)

    input_df = pages.select(
        col("page_id").cast("bigint"), col("url").cast("string"), to_utf8_bytes("html")
    )
    schema = "page_id bigint, url string, text string, n_chars bigint"
    return map_rows(repartition_if_few_files(input_df), extract_partition, schema)


def extract_page_text(html: str, weights: ExtractionWeights) -> str:
    """Return the text of a page's highest-scoring token span."""
    page = parse_html(html)
    tokens = page.tokens
    kinds = read(page, extract_element_features(page), weights.odds).kinds
    score_by_kind = {
        kind: score_token(kind, weights) if kind else 0.0 for kind in set(kinds)
    }
    scores = [score_by_kind[kind] * _size(token) for token, kind in zip(tokens, kinds)]
    start, end = best_run(scores)
    if sum(scores[start:end]) < _LEAST_SCORE:
        return ""

    def can_extend_to(idx: int) -> bool:
        in_block = 0 <= idx < len(tokens) and not tokens[idx].breaks
        return in_block and BOILERPLATE not in (kinds[idx] or "")

    # The span starts and ends on words, so extend it to the enclosing block boundaries.
    while can_extend_to(start - 1):
        start -= 1
    while can_extend_to(end):
        end += 1
    span = zip(tokens[start:end], kinds[start:end])
    text = "".join(
        " " if token.breaks else (kind and token.text) or "" for token, kind in span
    )
    return b" ".join(text.encode(errors="replace").split()).decode()


def score_token(kind: str, weights: ExtractionWeights) -> float:
    """Score one word or tag of the given kind. Unknown kinds fall back to their region's ratio."""
    ratio = weights.shares.get(kind, weights.shares.get(_get_region(kind), 0.5))
    ratio = min(max(ratio, _EPSILON), 1 - _EPSILON)
    return ratio if kind.startswith("word") else math.log(ratio)


def best_run(scores: Iterable[float]) -> tuple[int, int]:
    """Return `[start, end)` of the first span with the largest positive sum (Kadane's algorithm)."""
    best_total = 0.0
    best_span = (0, 0)
    total = 0.0
    start = 0
    for idx, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, idx
        total += score
        if total > best_total:
            best_total, best_span = total, (start, idx + 1)
    return best_span


@cache
def _fit_sample_pages() -> tuple[Counter, ExtractionWeights]:
    """Train on the sample pages in two passes, as token kinds depend on the boilerplate model."""
    pages = [parse_html(html) for html in generate_sample_pages()]
    odds = {}
    for _ in range(2):
        counts: Counter = Counter()
        for page in pages:
            _count_page_patterns(page, odds, counts)
        odds = odds or _fit_logistic_regression(counts).odds
    return counts, ExtractionWeights(odds, _compute_content_ratios(counts))


def _count_partition_patterns(rows: Rows, odds: Mapping[str, float]) -> Rows:
    counts: Counter = Counter()
    for (html,) in rows:
        _count_page_patterns(parse_html(html.decode(errors="replace")), odds, counts)
        if len(counts) >= _MAX_BUFFERED_PATTERNS:
            yield from ((*key, n) for key, n in counts.items())
            counts.clear()
    yield from ((*key, n) for key, n in counts.items())


def _count_page_patterns(
    page: Page, odds: Mapping[str, float], counts: Counter
) -> None:
    """Count tokens by whether they are in the content, and elements by whether they contain any."""
    features = extract_element_features(page)
    kinds, markup_labels = read(page, features, odds)
    labels = _get_manual_labels(page) or markup_labels or ()
    content_indices = [
        idx for idx, label in enumerate(labels) if label and page.tokens[idx].words
    ]
    if not content_indices:
        return
    for idx, (token, kind) in enumerate(zip(page.tokens, kinds)):
        if kind and (size := _size(token)):
            counts[
                True,
                (kind,),
                content_indices[0] <= idx <= content_indices[-1] or labels[idx],
            ] += size
    content_ancestors = {0}
    for idx in content_indices:
        element_id = page.tokens[idx].element
        while element_id not in content_ancestors:
            content_ancestors.add(element_id)
            element_id = page.elements[element_id].parent
    # Skip elements nested in boilerplate: their label says nothing about their own features.
    for element_id, pattern in features.items():
        if page.elements[element_id].parent in content_ancestors:
            counts[False, pattern, element_id in content_ancestors] += 1


def _get_manual_labels(page: Page) -> list[bool] | None:
    if not any(LABEL_ATTRIBUTE in element.attributes for element in page.elements):
        return None
    is_content = [False]
    for element in page.elements[1:]:
        label = parse_attributes(element.attributes).get(LABEL_ATTRIBUTE)
        is_content.append(label == "content" if label else is_content[element.parent])
    return [is_content[token.element] for token in page.tokens]


def _fit_logistic_regression(counts: Counter) -> ExtractionWeights:
    """Fit the boilerplate logistic regression with AdaGrad.

    Each pattern is weighted by the logarithm of its count, so that one large site cannot dominate.
    """
    examples = sorted((*key[1:], n) for key, n in counts.items() if not key[0])
    feature_names, col_idx = np.unique(
        [name for row in examples for name in row[0]], return_inverse=True
    )
    row_idx = np.repeat(np.arange(len(examples)), [len(row[0]) for row in examples])
    is_boilerplate = np.array([not is_content for _, is_content, _ in examples])
    example_weights = np.log2([1 + n for _, _, n in examples])
    coefs = np.zeros(len(feature_names))
    grad_sq_sum = np.ones(len(feature_names))
    for _ in range(_FITTING_STEPS):
        probs = (1 + np.tanh(np.bincount(row_idx, coefs[col_idx]) / 2)) / 2
        gradient = (
            np.bincount(col_idx, (example_weights * (probs - is_boilerplate))[row_idx])
            + _L2 * coefs
        )
        grad_sq_sum += gradient**2
        coefs -= _RATE * gradient / np.sqrt(grad_sq_sum)
    return ExtractionWeights(
        dict(zip(feature_names.tolist(), coefs.tolist())),
        _compute_content_ratios(counts),
    )


def _compute_content_ratios(counts: Counter) -> dict[str, float]:
    """Return the smoothed content ratio of each token kind and each region."""
    content_counts, totals = Counter(), Counter()
    for (is_token, pattern, is_content), n in counts.items():
        for key in (pattern[0], _get_region(pattern[0])) if is_token else ():
            totals[key] += n
            content_counts[key] += n * is_content
    priors = {
        key: _PRIOR_TOKEN_COUNT
        * content_counts[_get_region(key)]
        / totals[_get_region(key)]
        for key in totals
    }
    return {
        key: (content_counts[key] + priors[key]) / (totals[key] + _PRIOR_TOKEN_COUNT)
        for key in totals
    }


def _get_region(kind: str) -> str:
    return kind.partition("/")[0]


def _size(token: Token) -> int:
    return 1 if token.text is None else token.words

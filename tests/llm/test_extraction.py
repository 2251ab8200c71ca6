"""Tests for main text extraction on synthetic pages with known article text."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loglantern.llm import extraction
from loglantern.llm.extraction import (
    ExtractionWeights,
    best_run,
    extract_main_text,
    fit_weights,
    extract_page_text,
    get_default_weights,
    score_token,
)
from tests.llm.support import random_text, table
from tests.support import assert_same_rows, collect_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)


def page(seed: int, wrapper_tag: str) -> tuple[str, str]:
    """Return a page's HTML, with its article inside `wrapper_tag`, and the article text."""
    first = random_text(seed, 40)
    second = random_text(-seed, 25)
    html = f"""<!DOCTYPE html><html><head><title>Title</title><style>p {{}}</style>
        <script>var tag = "</p><p>{random_text(0, 99)}";</script></head><body class="has-sidebar">
        <header><h2>The site</h2></header><nav>{LINKS_HTML}</nav><div>{LINKS_HTML}</div>
        <div id="cookie-notice"><p>{random_text(1, 30)}</p></div><!-- <p>old</p> -->
        <{wrapper_tag}><h1>Fish &amp; chips</h1><p title="a > b">{first}<br>un<b>broken</b> 1 < 2
        <div class="ad">{random_text(2, 12)}</div><p>{second}<form><input>Search</form></p><p>End.</p>
        </{wrapper_tag}><aside><p>{random_text(3, 80)}</aside>
        <section class="comments"><article><p>{random_text(4, 300)}</article></section>
        <footer>&copy; The site</footer>"""
    return html, f"Fish & chips {first} unbroken 1 < 2 {second} End."


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_best_run_finds_maximum_subarray(scores):
    start, end = best_run(scores)
    bounds = range(len(scores) + 1)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_weights_fitted_on_labeled_pages_generalize_to_unlabeled_pages(spark):
    train_df = table(
        spark, [(n, None, page(n, "article")[0]) for n in range(10, 60)], PAGE_SCHEMA
    )
    weights = fit_weights(train_df)
    scores = {kind: score_token(kind, weights) for kind in weights.shares}
    assert all((score > 0) == kind.startswith("word") for kind, score in scores.items())
    assert scores["word inside/p"] > scores["word apart/a"]
    assert scores["tag apart/h1"] > scores["tag apart/li"]
    held_out = [
        page(70 + n, tag) for n, tag in enumerate(["article", "main", "div", "section"])
    ]
    pages = table(
        spark, [(n, "u", html) for n, (html, _) in enumerate(held_out)], PAGE_SCHEMA
    )
    expected = [(n, "u", text, len(text)) for n, (_, text) in enumerate(held_out)]
    assert_same_rows(extract_main_text(pages, weights), expected)


ONE = random_text("one", 30)
TWO = random_text("two", 20)
OTHER = random_text("other", 160)
ARTICLE = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title {ONE} {TWO}"
TABLE_ROWS_HTML = "<tr><td>a</td><td>1</td></tr>" * 10
LAYOUTS = [
    (f'<article class="post tag-social">{ARTICLE}</article>', TEXT),
    (
        f'<div class="content-sidebar-wrap"><article>{ARTICLE}</article><aside>a</aside></div>',
        TEXT,
    ),
    (f'<form id="page"><nav>{LINKS_HTML}</nav><div>{ARTICLE}</div></form>', TEXT),
    (
        f'<article>{ARTICLE}<section id="related-work"><h2>Work</h2><p>{TWO}</section></article>',
        f"{TEXT} Work {TWO}",
    ),
    (
        f"<div>{ARTICLE}<table>{TABLE_ROWS_HTML}</table><p>End.</p></div>",
        f"{TEXT}{' a 1' * 10} End.",
    ),
    (f"<div>{ARTICLE}<table>{TABLE_ROWS_HTML}</table></div>", f"{TEXT}{' a 1' * 10}"),
    (f'<article>{ARTICLE}<div id="disqus_thread"><p>{OTHER}</p></div></article>', TEXT),
    (f"<article>{ARTICLE}</article><div>{f'<p>{OTHER}</p>' * 50}</div>", TEXT),
    (f'<div>{ARTICLE}</div><ol class="commentList">{f"<li>{OTHER}" * 50}</ol>', TEXT),
    (
        f"<div>{ARTICLE}</div><div><article><h2>Next</h2><p>A teaser</p></article></div>",
        TEXT,
    ),
]


def wrap_in_boilerplate(html: str) -> str:
    return f"<body><header><h1>Site</h1></header><nav>{LINKS_HTML}</nav>{html}<footer>Ours</footer>"


@pytest.mark.parametrize("html, text", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_common_layouts(html, text):
    assert extract_page_text(html, get_default_weights()) == text
    assert extract_page_text(wrap_in_boilerplate(html), get_default_weights()) == text


def test_extraction_depends_on_weights_and_maximum_subarray_scan(monkeypatch):
    html = wrap_in_boilerplate(
        f'<article>{ARTICLE}</article><div class="ad">{TWO}</div>'
    )
    assert (
        extract_page_text(html, get_default_weights())
        == TEXT
        != extract_page_text(html, ExtractionWeights({}, {}))
    )
    monkeypatch.setattr(extraction, "best_run", lambda scores: (0, len(scores)))
    monkeypatch.setattr(extraction, "_LEAST_SCORE", float("-inf"))
    assert extract_page_text(html, get_default_weights()).endswith(f"{TEXT} {TWO} Ours")


def test_learned_css_class_generalizes_to_another_layout(spark):
    comments_html = f'<div class="leserbriefe"><p>{OTHER}</p></div>'
    train_df = table(
        spark,
        [(1, None, f"<article>{ARTICLE}</article>{comments_html}")] * 30,
        PAGE_SCHEMA,
    )
    held_out = f"<section>{ARTICLE}</section>{comments_html}"
    assert extract_page_text(held_out, get_default_weights()) != TEXT
    assert extract_page_text(held_out, fit_weights(train_df)) == TEXT


def test_excludes_unlabeled_comments_by_position():
    paragraphs = [random_text(seed, 50) for seed in range(3)]
    comment = f"<div><div>reader</div><p>{random_text('comment', 25)}</p></div>"
    paragraphs_html = "".join(f"<p>{text}</p>" for text in paragraphs)
    html = f"<div>{LINKS_HTML}</div><div><h1>Title</h1>{paragraphs_html}</div><div>{comment * 4}</div>"
    assert extract_page_text(html, get_default_weights()) == " ".join(
        ["Title", *paragraphs]
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("just\n  words", "just words"),
        ("<nav>only a menu</nav>", ""),
        ("<article><p>&lt;b&gt; &#x1F600;<script>never closed", "<b> 😀"),
        ("<article><p>first one</article><article><p>other one</article>", "first one"),
        (
            "<main><h2>More</h2><article><header><h1>A</h1></header>b</article></main>",
            "A b",
        ),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000, "deep"),
    ],
    ids=range(6),
)
def test_handles_markup_edge_cases(html, text):
    assert extract_page_text(html, get_default_weights()) == text


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = random_text("long", 200_000)
    rows = [
        (1, None, None),
        (1, None, ""),
        (None, "u", f"<article><p>{long_text}"),
        (2, "u", "😀"),
    ]
    pages = table(spark, rows, PAGE_SCHEMA)
    expected = [
        (1, None, "", 0),
        (1, None, "", 0),
        (None, "u", long_text, len(long_text)),
        (2, "u", "😀", 1),
    ]
    assert_same_rows(extract_main_text(pages, fit_weights(pages)), expected)
    assert (
        collect_rows(extract_main_text(pages.limit(0), fit_weights(pages.limit(0))))
        == []
    )

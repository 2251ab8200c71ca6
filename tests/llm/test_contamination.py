"""Tests for containment-based contamination detection against a brute-force reference."""

import random

import pytest

from loglantern.llm.contamination import drop_contaminated, find_contamination
from loglantern.llm.words import tokenize_normalized
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    preserves_extra_columns,
    documents,
    random_text,
    table,
)
from tests.support import assert_same_rows, collect_rows

ITEM_SCHEMA = "item_id bigint, text string"


def shingle_set(text: str | None, shingle_size: int) -> set:
    words = tokenize_normalized((text or "").encode())
    return {
        tuple(words[i : i + shingle_size]) for i in range(len(words) - shingle_size + 1)
    }


@pytest.mark.parametrize("index_bytes", [2**23, 2000])
def test_detects_benchmark_items_of_any_length_at_any_position(spark, index_bytes):
    rng = random.Random(2)
    items = [
        random_text(("item", size), size)
        for size in (2, 5, 6, 9, 14, 21, 37, 59, 130, 400)
    ]
    texts = [items[0], None, "", random_text("clean", 3000)]
    for seed in range(120):
        words = rng.choice(items).split()
        excerpt = " ".join(words[: round(len(words) * rng.choice([1, 0.9, 0.82, 0.7]))])
        texts.append(
            f"{random_text(seed, rng.randrange(700))} {excerpt} {random_text(-seed, 30)}"
        )
    texts.append(
        f"{random_text('long', 40_000)} “ {items[4].upper().replace(' ', ', ')}"
    )
    expected = []
    for item_id, text in enumerate(items):
        shingle_size = min(5, len(text.split()))
        item_shingles = shingle_set(text, shingle_size)
        for doc_id, doc_shingles in enumerate(
            shingle_set(text, shingle_size) for text in texts
        ):
            if 100 * len(item_shingles & doc_shingles) >= 80 * len(item_shingles):
                expected.append(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles),
                        len(item_shingles & doc_shingles),
                    )
                )
    assert 50 < len(expected) < 110
    benchmark = table(spark, enumerate(items), ITEM_SCHEMA)
    matches = find_contamination(
        documents(spark, texts), benchmark, index_bytes=index_bytes
    )
    assert_same_rows(matches, expected)


def test_detects_items_shorter_than_a_shingle_in_long_documents(spark):
    items = table(
        spark,
        enumerate(["Who wrote this sonnet?", "zyzzyva", random_text("item", 9)]),
        ITEM_SCHEMA,
    )
    excerpts = ["who wrote this sonnet", "who wrote a sonnet", "Zyzzyva!"]
    docs = documents(
        spark,
        [
            f"{random_text(1, 5000)} {excerpt} {random_text(2, 5000)}"
            for excerpt in excerpts
        ],
    )
    assert_same_rows(find_contamination(docs, items), [(0, 0, 1, 1), (2, 1, 1, 1)])


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    item = random_text("item", 12)
    items = table(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, "")], ITEM_SCHEMA
    )
    rows = [
        (5, item, None),
        (5, item, None),
        (None, item, None),
        (None, "clean", None),
        (6, None, None),
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    expected_pairs = [
        (doc_id, item_id) for doc_id in (5, 5, None) for item_id in (1, None)
    ]
    assert_same_rows(
        find_contamination(docs, items).select("doc_id", "item_id"), expected_pairs
    )
    clean_docs = drop_contaminated(docs, items)
    assert_same_rows(clean_docs.select("doc_id", "text"), [(None, "clean"), (6, None)])
    assert preserves_extra_columns(clean_docs, docs)
    assert collect_rows(find_contamination(docs, items.limit(0))) == []
    assert collect_rows(find_contamination(docs.limit(0), items)) == []

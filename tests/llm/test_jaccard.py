"""Tests comparing the Jaccard similarity join and inverted index search with brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loglantern.llm.divide_skip import InvertedIndex
from loglantern.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    preserves_extra_columns,
    documents,
    random_text,
    table,
)
from tests.support import assert_same_rows, collect_rows


def shingle_sets(texts: list[str | None], similarity: SimilarityConfig) -> list[set]:
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - similarity.width + 1)) if words else ()
        sets.append(
            {tuple(words[start : start + similarity.width]) for start in starts}
        )
    return sets


def all_links(sets: list[set], similarity: SimilarityConfig) -> list[tuple]:
    return [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if left and 100 * len(left & right) >= similarity.percent * len(left | right)
    ]


def brute_force_clusters(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple]:
    sets, labels = shingle_sets(texts, similarity), list(range(len(texts)))
    for a, b, _ in all_links(sets, similarity):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [(doc_id, len(sets[doc_id]), label) for doc_id, label in enumerate(labels)]


def mutate_text(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(30)}"
    return " ".join(words)


@given(
    st.lists(st.sets(st.integers(0, 60), min_size=1), min_size=2, max_size=25),
    st.integers(1, 9),
)
def test_search_returns_exactly_the_sets_meeting_min_overlap(sets, min_overlap):
    index = InvertedIndex([np.array(sorted(elements)) for elements in sets])
    thresholds = min_overlap + np.arange(len(sets)) % 3
    candidates = list(range(0, len(sets) - 1, 2))
    expected = [n for n in candidates if len(sets[n] & sets[-1]) >= thresholds[n]]
    assert list(index.search(len(sets) - 1, thresholds, candidates)) == expected


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return near duplicates, texts sharing a passage, successive edits, and edge cases."""
    rng = random.Random(5)
    texts = [
        mutate_text(random_text("family", 90), rng.randrange(4), rng) for _ in range(70)
    ]
    texts += [
        f"{random_text('quoted', 40)} {random_text(n, rng.randrange(2, 40))}"
        for n in range(40)
    ]
    edited_text = random_text("chain", 120)
    for _ in range(12):
        texts.append(edited_text := mutate_text(edited_text, 2, rng))
    texts += [random_text(n, rng.randrange(1, 12), vocabulary=2) for n in range(40)]
    texts += [None, "", " \t", "", "A  b", "a\vB", "É", "é", "a b"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, block_shingles",
    [
        (SimilarityConfig(4, 85), 500_000),
        (SimilarityConfig(4, 85), 600),
        (SimilarityConfig(2, 50), 300),
    ],
)
def test_groups_match_brute_force_across_block_sizes(
    spark, texts, similarity, block_shingles
):
    groups = find_near_duplicate_groups(
        documents(spark, texts), similarity, block_shingles
    )
    assert_same_rows(groups, brute_force_clusters(texts, similarity))


@pytest.mark.parametrize(
    "similarity, block_shingles",
    [(SimilarityConfig(4, 85), 500_000), (SimilarityConfig(2, 50), 600)],
)
def test_pairs_match_brute_force_across_block_sizes(
    spark, texts, similarity, block_shingles
):
    sets = shingle_sets(texts, similarity)
    pairs = all_links(sets, similarity)
    canonical_ids = [
        sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    ]
    degrees = Counter(doc_id for pair in pairs for doc_id in pair[:2])
    result = find_similar_pairs(documents(spark, texts), similarity, block_shingles)
    assert_same_rows(
        result.pairs,
        [
            (a, b, score)
            for a, b, score in pairs
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )
    assert_same_rows(
        result.documents,
        [(n, len(sets[n]), canonical_ids[n], degrees[n]) for n in range(len(texts))],
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(20)]
    long_text = random_text("long", 30_000, 10**6)
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    texts += [
        long_text,
        f"{long_text} more",
        f"{long_text} {random_text('tail', 9000, 10**6)}",
    ]
    groups = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(1, 85)
    )
    assert [row[2] for row in sorted(collect_rows(groups))] == [0, 0, 2, 3, 3, 5]


def test_handles_edge_case_rows_and_keeps_one_row_per_group(spark):
    text = random_text(1, 50)
    rows = [
        (7, text, None),
        (7, text, None),
        (None, text, None),
        (9, f"{text} more", None),
    ]
    rows += [(None, "alone", None), (3, None, None), (4, "", None)]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    expected = [
        (7, 46, 7),
        (7, 46, 7),
        (None, 46, 7),
        (9, 47, 7),
        (None, 1, None),
        (3, 0, 3),
        (4, 0, 4),
    ]
    assert_same_rows(find_near_duplicate_groups(docs), expected)
    result = find_similar_pairs(docs)
    assert_same_rows(result.pairs, [(7, 9, 46 / 47)])
    assert_same_rows(
        result.documents.drop("n_shingles"),
        [
            (7, 7, 3),
            (7, 7, 3),
            (None, 7, 3),
            (9, 9, 3),
            (None, None, 0),
            (3, 3, 0),
            (4, 4, 0),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(7, text), (None, "alone"), (3, None), (4, "")],
    )
    assert preserves_extra_columns(deduplicated_df, docs)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicate_groups(documents(spark, []))) == []
    assert [collect_rows(df) for df in find_similar_pairs(documents(spark, []))] == [
        [],
        [],
    ]

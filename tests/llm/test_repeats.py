"""Tests comparing suffix sorting and repeated passage removal with brute force."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loglantern.llm import repeats, suffix_order
from loglantern.llm.difference_cover import build_suffix_array
from loglantern.llm.repeats import find_repeats, remove_repeats
from loglantern.session import default_settings
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    preserves_extra_columns,
    documents,
    random_text,
    table,
)
from tests.support import assert_same_rows, collect_dicts, collect_rows


def brute_force_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text, _ in rows]
    window_counts = Counter(
        data[start : start + length]
        for data in texts
        for start in range(len(data) - length + 1)
    )
    result = []
    for (doc_id, _, _), data in zip(rows, texts):
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            removed[start : start + length] |= (
                window_counts[data[start : start + length]] > 1
            )
        n_spans = sum(is_removed for is_removed, _ in groupby(removed.tolist()))
        result.append(
            (
                doc_id,
                len(data),
                n_spans,
                np.frombuffer(data, np.uint8)[~removed].tobytes(),
            )
        )
    return result


def collect_repeats(
    spark, rows: list[tuple], length: int, **options: int | None
) -> list[tuple]:
    result = collect_dicts(
        find_repeats(table(spark, rows, DOCUMENT_SCHEMA), length, **options)
    )
    return [
        (row["doc_id"], row["n_bytes"], len(row["spans"]), row["kept"])
        for row in result
    ]


@given(st.lists(st.integers(1, 3), max_size=80), st.sampled_from([1, 2**22]))
def test_suffixes_are_sorted(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


@pytest.mark.parametrize(
    "length, shard_bytes", [(400, 2**20), (40, 2**20), (40, 160), (1, 2000)]
)
def test_removal_matches_brute_force_across_shard_sizes(spark, length, shard_bytes):
    passage = random_text("passage", 120)
    rng = random.Random(1)
    texts = [
        f"{random_text(n, 30)} {passage[rng.randrange(200) : rng.randrange(450, 650)]} {n}"
        for n in range(1, 30)
    ]
    texts += ["".join(rng.choices("ab", weights=[9, 1], k=300)) for _ in range(6)]
    texts += [
        None,
        "",
        "short",
        "a" * 401,
        "é\0" * 250,
        *[random_text("copy", 100)] * 5,
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    rows += [
        rows[3],
        (4, random_text("same id", 90), None),
        (None, passage, None),
        (None, random_text(0, 99), None),
    ]
    assert_same_rows(
        collect_repeats(spark, rows, length, shard_bytes=shard_bytes),
        brute_force_repeats(rows, length),
    )


@pytest.mark.parametrize(
    "word, task_symbols", [("a" * 27, 19), ("mississippi" * 2, 16)]
)
def test_suffixes_are_ranked_across_partitions(spark, monkeypatch, word, task_symbols):
    monkeypatch.setattr(suffix_order, "TASK_SYMBOLS", task_symbols)
    symbols = table(spark, enumerate(word.encode()), "place bigint, symbol bigint")
    ranks = suffix_order.compute_suffix_ranks(
        symbols.select("place", "symbol"), len(word)
    )
    expected = sorted(range(len(word)), key=lambda start: word[start:])
    assert_same_rows(ranks, [(pos, rank) for rank, pos in enumerate(expected, 1)])


def test_removal_with_global_suffix_array_matches_brute_force(spark, monkeypatch):
    passage = random_text("passage", 20)
    texts = [f"{random_text(n, 9)} {passage[n * 7 :]}é\0" for n in range(12)]
    rows = [
        (n, text, None) for n, text in enumerate([*texts, None, "", "short", "a" * 41])
    ]
    rows += [rows[3], (None, passage, None), (4, random_text("same id", 20), None)]
    n_chars = sum(len(text or "") for _, text, _ in rows)
    monkeypatch.setattr(suffix_order, "TASK_SYMBOLS", n_chars * 3 // 4)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            collect_repeats(spark, rows, 40, shard_bytes=None),
            brute_force_repeats(rows, 40),
        )
    assert collect_repeats(spark, [], 40, shard_bytes=None) == []


def test_min_length_is_exact_and_matches_do_not_span_documents(spark):
    first = random_text(1, 200)
    second = random_text(2, 200)
    texts = [
        f"<{first[:399]}>",
        f"[{first[:399]}]",
        f"<{second[:400]}>",
        f"[{second[:400]}]",
    ]
    texts += [first[400:700], first[700:1000], first[400:1000]]
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in collect_dicts(find_repeats(documents(spark, texts)))
    }
    assert kept_by_id == dict(enumerate(text.encode() for text in texts)) | {
        2: b"<>",
        3: b"[]",
    }


def test_long_text_is_not_truncated(spark):
    suffix = random_text("ending", 100)
    long_text = random_text("long", 60_000)
    assert len(long_text) > repeats._WINDOW_HASH_BATCH_SIZE
    rows = [
        (0, f"{long_text}|{suffix}", None),
        (1, suffix, None),
        (2, long_text[261_900:262_700], None),
    ]
    assert_same_rows(collect_repeats(spark, rows, 400), brute_force_repeats(rows, 400))


def test_removal_preserves_valid_utf8_and_extra_columns(spark):
    shared = random_text("shared", 20)
    docs = documents(
        spark, [f"one ĩ{shared}é two", f"uno é{shared}è dos", shared, None, ""]
    )
    result = remove_repeats(docs, length=50)
    expected = [(0, "one  two"), (1, "uno  dos"), (3, None), (4, "")]
    assert_same_rows(result.select("doc_id", "text"), expected)
    assert preserves_extra_columns(result, docs)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_repeats(documents(spark, []))) == []

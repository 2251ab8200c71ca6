"""Tests comparing the filter audit with applying the filters sequentially in every order."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit

from loglantern.llm.filter_audit import (
    audit_filters,
    build_quality_filters,
    build_truth_table,
)
from loglantern.llm.popcount import positional_popcount
from tests.llm.support import documents, random_text, table
from tests.support import assert_same_rows, collect_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def get_failed_filters(doc_id: int | None, text: str, rows: list[tuple]) -> set[str]:
    words = text.encode().split()
    matching_ids = [
        other_id
        for other_id, body, _ in rows
        if (body or "") == text and other_id is not None
    ]
    failure_flags = [
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        bool(set(text) & set("#$%&*|")),
        any(doc_id is None or other_id < doc_id for other_id in matching_ids),
    ]
    return {
        filter_name for filter_name, failed in zip("ABCDE", failure_flags) if failed
    }


def brute_force_audit(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    filter_results = [
        (lang or "", doc_id, get_failed_filters(doc_id, text or "", rows))
        for doc_id, text, lang in rows
    ]
    report, shapley = [], Counter()
    for group_key in {row[0] for row in filter_results}:
        group_rows = [row[1:] for row in filter_results if row[0] == group_key]
        for order in permutations("ABCDE"):
            remaining = group_rows
            for step, filter_name in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_name in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_name not in failed
                ]
                failures = [failed for _, failed in group_rows if filter_name in failed]
                counts = len(remaining), len(removed), len(failures) - len(removed)
                removed_per_label = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                report.append(
                    (
                        group_key,
                        "".join(order),
                        step,
                        *counts,
                        failures.count({filter_name}),
                        *removed_per_label,
                    )
                )
                shapley[group_key, filter_name] += len(removed)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in report]


def run_audit(spark, rows: list[tuple], labels: list[tuple]):
    conflicting_columns = {
        name: lit("extra") for name in ("part", "failed", "marks", "word", "quality")
    }
    docs = (
        table(spark, rows, DOCUMENT_SCHEMA)
        .withColumns(conflicting_columns)
        .repartition(3)
    )
    tracked_labels = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    labels_df = table(spark, labels, LABEL_SCHEMA)
    return audit_filters(
        docs, build_quality_filters(), col("lang"), labels_df, tracked_labels
    )


@given(st.lists(st.integers(0, 2**32 - 1), max_size=40), st.integers(1, 300))
def test_positional_popcount_matches_naive_count(words, repetitions):
    expected = [
        repetitions * sum(word >> bit & 1 for word in words) for bit in range(32)
    ]
    assert (
        positional_popcount(np.array(words * repetitions, np.uint32)).tolist()
        == expected
    )


def test_truth_table_sets_bits_for_subsets_without_failed_filters():
    assert build_truth_table(2) == [0b1111, 0b0101, 0b0011, 0b0001]
    assert build_truth_table(5)[0] == 2**32 - 1


def test_audit_matches_brute_force_on_edge_cases_and_thresholds(spark):
    distinct = [f"w{n}" for n in range(100)]
    texts = [
        None,
        "",
        " \t\n",
        "A" + "é" * 9,
        "A" + "😀" * 8,
        "a b|",
        random_text(0, 200_000),
    ]
    texts += [
        "\x0b".join(distinct),
        " ".join(distinct[1:]),
        " ".join(distinct).upper() + "#",
    ]
    texts += [
        " ".join(distinct[:n_distinct] + ["w0"] * (100 - n_distinct))
        for n_distinct in (79, 80)
    ]
    langs = ["en", None, "", "de", "en"]
    rows = [(50 - n, text, langs[n % 5]) for n, text in enumerate(texts + texts[::2])]
    rows += [
        rows[3],
        rows[7],
        (None, texts[7], "fr"),
        (None, "alone", "fr"),
        (50, "again", "fr"),
    ]
    labels = [
        (50, 1, 0),
        (50, 0, 1),
        (49, None, 1),
        (47, 1, 1),
        (41, 1, None),
        (None, 1, 1),
    ]
    labels += [(999, 1, 1), (40, 2, 0)]
    assert_same_rows(run_audit(spark, rows, labels), brute_force_audit(rows, labels))


def test_handles_empty_tables(spark):
    assert collect_rows(run_audit(spark, [], [(1, 1, 1)])) == []
    assert_same_rows(
        run_audit(spark, [(1, "a", "en")], []), brute_force_audit([(1, "a", "en")], [])
    )


def test_audits_custom_filters_without_labels(spark):
    filters = {"short": length("text") < 3, "shouts": col("text").contains("!")}
    report = audit_filters(
        documents(spark, ["a", "a!", "abc", None]), filters, col("source")
    )
    assert_same_rows(
        report.drop("part"),
        [
            ("short,shouts", 1, 2, 2, 0, 1, 3),
            ("short,shouts", 2, 2, 0, 1, 0, 1),
            ("shouts,short", 1, 3, 1, 0, 0, 1),
            ("shouts,short", 2, 2, 1, 1, 1, 3),
        ],
    )
    with pytest.raises(ValueError, match="filters"):
        audit_filters(documents(spark, []), dict.fromkeys("ABCDEF", lit(True)), lit(""))

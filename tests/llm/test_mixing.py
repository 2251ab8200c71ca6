"""Tests for source mixing: per-source targets and balanced, unbiased sampling."""

import random
from collections import Counter

import pytest

from loglantern.llm import mixing
from loglantern.llm.mixing import assign_cyclic_weights, mix_documents, plan_mixture
from tests.llm.support import DOCUMENT_SCHEMA, preserves_extra_columns, table
from tests.support import assert_same_rows, collect_dicts, collect_rows

WEIGHT_SCHEMA = "source string, weight double"


def test_assigns_weights_to_sources_in_code_point_order(spark):
    sources = [None, "b", "B", "é", "", "b10", "b2", "b"]
    docs = table(spark, [(1, "", source) for source in sources], DOCUMENT_SCHEMA)
    expected = [
        ("", 3.0),
        ("B", 1.0),
        ("b", 2.0),
        ("b10", 3.0),
        ("b2", 1.0),
        ("é", 2.0),
        (None, 3.0),
    ]
    assert_same_rows(assign_cyclic_weights(docs, (3, 1, 2)), expected)


def test_redistributes_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 60, "c": 100, None: 230, "empty": 0, "unlisted": 0}
    rows = [(n, "w\t" * size, source) for n, (source, size) in enumerate(sizes.items())]
    weights = table(
        spark,
        [("a", 3), ("b", 1), ("c", 1), (None, 0.5), (None, 0.5), ("empty", 9)],
        WEIGHT_SCHEMA,
    )
    plan = plan_mixture(table(spark, rows, DOCUMENT_SCHEMA), weights, budget=1.5)
    # Of the 600-word budget, a is capped at 20, then b at 120 and c at 200, leaving 260.
    targets = [
        ("a", 20.0),
        ("b", 120.0),
        ("c", 200.0),
        (None, 260.0),
        ("empty", 0.0),
        ("unlisted", 0.0),
    ]
    assert_same_rows(plan.select("source", "target"), targets)


def test_targets_match_sequential_water_filling(spark):
    rng = random.Random(8)
    sizes = {f"s{n:02}": int(rng.lognormvariate(3, 1)) for n in range(30)}
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sizes)}
    budget, targets = 1.5 * sum(sizes.values()), {}
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        share = weights[source] / sum(
            weights[other] for other in sizes if other not in targets
        )
        targets[source] = min(
            2 * sizes[source], share * (budget - sum(targets.values()))
        )
    docs = table(
        spark,
        [(1, "w " * size, source) for source, size in sizes.items()],
        DOCUMENT_SCHEMA,
    )
    plan = plan_mixture(docs, assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5)
    assert dict(collect_rows(plan.select("source", "target"))) == pytest.approx(targets)


def test_balances_word_and_document_counts_across_blocks_and_partitionings(spark):
    rng = random.Random(4)
    rows = [
        (n, "w " * rng.randrange(60), "hot" if n % 3 else "cold") for n in range(900)
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    weights = table(spark, [("hot", 1), ("cold", 1)], WEIGHT_SCHEMA)
    plan = plan_mixture(docs, weights, budget=1.1, block_rows=20)
    for source in ("hot", "cold"):
        source_rows = [row for row in collect_dicts(plan) if row["source"] == source]
        rate = source_rows[0]["target"] / source_rows[0]["source_size"]
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= 30
        )
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows))
            <= 2
        )
        assert {row["copies"] for row in source_rows} == {int(rate), int(rate) + 1}
    assert_same_rows(
        plan_mixture(docs.repartition(7), weights, budget=1.1, block_rows=20), plan
    )


def test_flight_phase_preserves_inclusion_probabilities():
    rows = [(n, 0, size, 0.3) for n, size in enumerate([90, 40, 40, 40, 9, 5, 1, 0])]
    total_copies = Counter()
    for seed in range(3000):
        for _, doc_id, _, _, copies in mixing._run_block_flight_phase(
            ("web", 2, 0), iter(rows), seed
        ):
            total_copies[doc_id] += copies
    assert [count / 3000 for count in total_copies.values()] == pytest.approx(
        [0.3] * 8, abs=0.03
    )


def test_upsampling_preserves_edge_case_and_long_rows(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c " * 100_000, None),
        (2, None, None),
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    mixed_df = mix_documents(docs, assign_cyclic_weights(docs, [1]), budget=2)
    assert_same_rows(mixed_df.select("doc_id", "text", "source"), rows * 2)
    assert preserves_extra_columns(mixed_df, docs)
    assert (
        collect_rows(
            mix_documents(docs.limit(0), assign_cyclic_weights(docs.limit(0), [1]))
        )
        == []
    )

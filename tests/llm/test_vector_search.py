"""Tests for tiled top-k vector search, checked against a brute-force reference."""

import math
import random

import pytest
from pyspark.sql.functions import col

from loglantern.llm.vector_search import quantize, search_top_k
from tests.llm.support import table
from tests.support import assert_same_rows, collect_rows

INTEGER_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"
FLOAT_VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_knn(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    result = []
    for query_id, query in queries:
        neg_scores = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return result


@pytest.mark.parametrize(
    "count, sizes", [(5000, {}), (300, {"block_rows": 4, "shard_rows": 9, "fan_in": 3})]
)
def test_breaks_ties_by_smallest_id_across_tiles_shards_and_merges(spark, count, sizes):
    rng = random.Random(count)
    rows = [
        (n, [1, 1, 1] if n % 3 else rng.choices(range(-2, 3), k=3))
        for n in range(count)
    ]
    rng.shuffle(rows)
    queries = [row for row in rows if row[0] % 17 == 0]
    neighbors_df = search_top_k(
        table(spark, queries, INTEGER_VECTOR_SCHEMA),
        table(spark, rows, INTEGER_VECTOR_SCHEMA),
        20,
        True,
        **sizes
    )
    assert_same_rows(neighbors_df, brute_force_knn(queries, rows, 20))


def test_handles_invalid_ragged_and_duplicate_vectors(spark):
    valid_rows = [
        (0, [0.5, -0.01]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = table(spark, valid_rows + invalid_rows, FLOAT_VECTOR_SCHEMA)
    vectors_df = vectors_df.withColumn("embedding", quantize(col("embedding"), 64))
    neighbors_df = search_top_k(
        vectors_df.filter("vec_id IN (0, 4, 6)"), vectors_df, 20, exclude_self=True
    )
    assert sorted(collect_rows(neighbors_df)) == [
        (0, 1, 1, 2048),
        (0, 2, 1, 2048),
        (0, 3, 2, 0),
        (0, 4, 3, -64),
    ]
    assert collect_rows(search_top_k(vectors_df.limit(0), vectors_df, 3)) == []
    assert collect_rows(search_top_k(vectors_df, vectors_df.limit(0), 3)) == []


def test_large_integers_stay_exact_and_floats_stay_floats(spark):
    large_int_df = table(
        spark, [(0, [2**30 + 1]), (1, [2**30 + 3]), (2, [2**62])], INTEGER_VECTOR_SCHEMA
    )
    expected = [(0, 1, 2, 2**63 - 1), (0, 2, 1, (2**30 + 1) * (2**30 + 3))]
    assert (
        sorted(
            collect_rows(
                search_top_k(large_int_df.filter("vec_id = 0"), large_int_df, 2)
            )
        )
        == expected
    )
    float_df = table(spark, [(0, [0.5, 0.25])], FLOAT_VECTOR_SCHEMA)
    assert collect_rows(search_top_k(float_df, float_df, 1)) == [(0, 1, 0, 0.3125)]

"""Tests for k-means clustering and the threshold algorithm against a naive Lloyd's algorithm."""

import hashlib
import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loglantern.llm import queries
from loglantern.llm.clustering import KMeansConfig, cluster_vectors
from loglantern.llm.threshold_search import SortedCentroids, max_safe_component
from tests.llm.support import table
from tests.support import assert_same_rows, collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def nearest(vector: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    distances = [
        sum((a - b) ** 2 for a, b in zip(vector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def brute_force_clusters(rows: list[tuple], config: KMeansConfig) -> list[tuple]:
    def init_sort_key(row: tuple) -> tuple:
        digest = hashlib.sha256(f"{config.seed}:{row[0]}".encode()).hexdigest()
        return row[0] is None, digest, row[1]

    quantized_rows = [
        (vec_id, [math.floor(config.scale * x) for x in embedding])
        for vec_id, embedding in rows
        if len(embedding or ()) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    centroids = [
        vector
        for _, vector in sorted(quantized_rows, key=init_sort_key)[: config.clusters]
    ]
    for _ in range(config.rounds):
        labels = [nearest(vector, centroids)[0] for _, vector in quantized_rows]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(quantized_rows, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [nearest(vector, centroids) for _, vector in quantized_rows]
    inertias = [
        sum(d for label, d in assignments if label == i) for i in range(len(centroids))
    ]
    digests = [
        hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids
    ]
    return [
        (vec_id, label, distance, inertias[label], sum(inertias), digests[label])
        for (vec_id, _), (label, distance) in zip(quantized_rows, assignments)
    ]


@given(st.integers(1, 4), st.sampled_from([1, 3, 1000]), st.data())
def test_threshold_search_finds_nearest_centroid_and_breaks_ties_by_index(
    dimensions, bound, data
):
    point = st.lists(
        st.integers(-bound, bound), min_size=dimensions, max_size=dimensions
    )
    centroids, vectors = (
        data.draw(st.lists(point, min_size=1, max_size=20)) for _ in range(2)
    )
    clusters, distances, _ = SortedCentroids(np.array(centroids)).nearest(
        np.array(vectors)
    )
    assert list(zip(clusters, distances)) == [
        nearest(vector, centroids) for vector in vectors
    ]


def test_threshold_search_terminates_early():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-10_000, 10_000, (1000, 4))
    query_vectors = centroids + rng.integers(-20, 20, centroids.shape)
    clusters, _, num_evaluated = SortedCentroids(centroids).nearest(query_vectors)
    assert clusters.tolist() == list(range(1000)) and num_evaluated.mean() < 20


def test_max_safe_component_does_not_overflow():
    max_vector = np.full((1, 64), max_safe_component(64))
    assert (
        SortedCentroids(max_vector).nearest(-max_vector)[1][0]
        == 64 * (2 * max_safe_component(64)) ** 2
    )


@pytest.mark.parametrize("clusters, rounds", [(5, 4), (3, 0), (200, 2)])
def test_handles_nulls_duplicates_and_invalid_vectors(spark, clusters, rounds):
    rng = random.Random(1)
    rows = [(n, [rng.randint(-9, 9) / 4 for _ in range(3)]) for n in range(60)]
    rows += [(100 + n, [0.5, -0.3, 0.0]) for n in range(40)] + [
        rows[0],
        (1, [2.0, 2.0, 2.0]),
    ]
    rows += [
        (None, [1.0, 1.0, -1.0]),
        (None, [-0.0, 0.0, 1e-9]),
        (200, None),
        (201, []),
    ]
    rows += [
        (202, [1.0, None, 1.0]),
        (203, [math.nan, 0.0, 0.0]),
        (204, [0.0, -math.inf, 0.0]),
    ]
    rows += [(205, [1e30] * 4)]
    config = KMeansConfig(clusters, 3, rounds, scale=4, seed=7)
    result = cluster_vectors(table(spark, rows, VECTOR_SCHEMA).repartition(3), config)
    assert_same_rows(result.drop("centroid"), brute_force_clusters(rows, config))


def test_returns_no_rows_without_valid_vectors(spark):
    for rows in ([], [(1, None)]):
        assert (
            collect_rows(
                cluster_vectors(table(spark, rows, VECTOR_SCHEMA), KMeansConfig(2, 3))
            )
            == []
        )


def test_rejects_overflowing_components_and_oversized_broadcast(spark):
    with pytest.raises(Exception, match="choose a smaller scale"):
        cluster_vectors(table(spark, [(1, [1e30])], VECTOR_SCHEMA), KMeansConfig(1, 1))
    with pytest.raises(ValueError, match="components"):
        KMeansConfig(clusters=2**20, dimensions=64)


def test_embedding_clusters_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = collect_rows(
        queries.table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    expected = brute_force_clusters(
        rows, KMeansConfig(clusters=8, dimensions=64, seed=3)
    )
    assert_same_rows(queries.embedding_clusters(spark, data_dir), expected)

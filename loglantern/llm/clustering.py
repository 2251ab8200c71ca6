"""K-means clustering of embeddings, using integer arithmetic for deterministic results.

Each iteration is a single pass over the vectors and does not shuffle them. Each task finds the
nearest centroids with the threshold algorithm and emits only a partial sum and count per centroid,
so skewed cluster sizes add no cost. Only the centroids are collected to the driver.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    call_function,
    col,
    concat,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    raise_error,
    sha2,
    transform,
    when,
)

from loglantern.functions.numbers import exact_sum
from loglantern.llm.tasks import save
from loglantern.llm.threshold_search import SortedCentroids, max_safe_component

Batches = Iterator[pa.RecordBatch]

# The centroids are broadcast; this keeps them under 128 MiB.
MAX_CENTROID_COMPONENTS = 2**24

_MAX_COMPONENTS_PER_CHUNK = 2**19


@dataclass(frozen=True)
class KMeansConfig:
    """Settings for `rounds` iterations of Lloyd's algorithm on values quantized to `floor(scale * x)`.

    The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`, numbered
    in hash order.
    """

    clusters: int
    dimensions: int
    rounds: int = 10
    scale: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.clusters, self.dimensions, self.scale) < 1 or self.rounds < 0:
            raise ValueError("clusters, dimensions, scale or rounds is out of range")
        if self.clusters * self.dimensions > MAX_CENTROID_COMPONENTS:
            raise ValueError(
                f"the centroids may have {MAX_CENTROID_COMPONENTS} components in all"
            )


def cluster_vectors(embeddings: DataFrame, config: KMeansConfig) -> DataFrame:
    """Fit k-means on the `embedding` column and assign each vector to its nearest centroid.

    Returns `vec_id`, `cluster`, the squared `distance`, its sums `cluster_inertia` and `inertia`,
    and the cluster's `centroid` with its `centroid_sha256` (of the comma-joined components).

    Vectors that are null, have the wrong length, or contain a null or non-finite component are
    dropped. Ties go to the lowest cluster id, and an empty cluster keeps its previous centroid.
    Duplicate rows are not deduplicated, and null ids sort last during initialization. With fewer
    vectors than clusters, each vector seeds one cluster. Empty input gives empty output, and other
    columns are ignored. The job fails if a component is large enough to overflow 64-bit distances.
    """
    vectors = save(quantize_embeddings(embeddings, config), "vectors")
    centroids = fit_centroids(vectors, config)
    assigned = save(assign_vectors(vectors, centroids), "assigned")
    inertias = assigned.groupBy("cluster").agg(
        F.sum("distance").alias("cluster_inertia")
    )
    clusters = inertias.join(
        embeddings.sparkSession.createDataFrame(_centroids_to_table(centroids)),
        "cluster",
    )
    return assigned.join(broadcast(clusters), "cluster").select(
        *["vec_id", "cluster", "distance", "cluster_inertia"],
        assigned.agg(F.sum("distance")).scalar().alias("inertia"),
        *["centroid_sha256", "centroid"],
    )


def quantize_embeddings(embeddings: DataFrame, config: KMeansConfig) -> DataFrame:
    """Return `vec_id` and the quantized integer `vector` for each valid embedding."""
    values = col("embedding").cast("array<double>")
    limit = max_safe_component(config.dimensions)
    is_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    in_range = forall(values, lambda x: F.abs(x) * config.scale <= limit)
    vector = when(in_range, transform(values, lambda x: floor(x * config.scale)))
    overflow_error = raise_error(
        f"a scaled component exceeds {limit}; choose a smaller scale"
    )
    return embeddings.filter(
        (array_size(values) == config.dimensions) & is_finite
    ).select(
        col("vec_id").cast("bigint"), vector.otherwise(overflow_error).alias("vector")
    )


def fit_centroids(vectors: DataFrame, config: KMeansConfig) -> np.ndarray:
    """Run k-means on the output of `quantize_embeddings` and return one centroid per row."""
    id_hash = sha2(concat(lit(f"{config.seed}:"), col("vec_id").cast("string")), 256)
    seed_vectors = vectors.orderBy(id_hash.asc_nulls_last(), "vector").limit(
        config.clusters
    )
    centroids = np.array([row["vector"] for row in seed_vectors.collect()], np.int64)
    centroids = centroids.reshape(-1, config.dimensions)
    for _ in range(config.rounds):
        new_centroids = _update_centroids(vectors, centroids)
        # Stop on convergence: further iterations would not change the centroids.
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def assign_vectors(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return `vec_id`, the nearest `cluster` and squared `distance` for each quantized vector."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    schema = "vec_id bigint, cluster int, distance bigint"
    return vectors.mapInArrow(partial(_assign_batches, centroids=centroids_bc), schema)


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the floored mean of its assigned vectors."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    schema = "cluster bigint, n bigint, sums array<bigint>"
    partial_sums = vectors.select("vector").mapInArrow(
        partial(_sum_by_cluster, centroids=centroids_bc), schema
    )
    total = exact_sum(col("part"))
    count = F.sum("n")
    floored_mean = call_function("div", total - pmod(total, count), count)
    means = (
        partial_sums.select(
            "cluster", "n", posexplode("sums").alias("dimension", "part")
        )
        .groupBy("cluster", "dimension")
        .agg(floored_mean.alias("mean"))
        .toArrow()
    )
    centroids_bc.destroy()
    updated = centroids.copy()
    updated[means["cluster"].to_numpy(), means["dimension"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return updated


def _find_nearest_centroids(
    batches: Batches, centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded-size chunks, each with its vectors, nearest clusters and distances."""
    index = SortedCentroids(centroids)
    chunk_size = max(1, _MAX_COMPONENTS_PER_CHUNK // max(1, centroids.size))
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            chunk = batch.slice(offset, chunk_size)
            vectors = chunk["vector"].flatten().to_numpy().reshape(len(chunk), -1)
            clusters, distances, _ = index.nearest(vectors)
            yield chunk, vectors, clusters, distances


def _sum_by_cluster(batches: Batches, centroids: Broadcast) -> Batches:
    sums = np.zeros_like(centroids.value)
    counts = np.zeros(len(centroids.value), np.int64)
    for _, vectors, clusters, _ in _find_nearest_centroids(batches, centroids.value):
        np.add.at(sums, clusters, vectors)
        counts += np.bincount(clusters, minlength=len(counts))
    nonempty = np.flatnonzero(counts)
    if len(nonempty):
        yield pa.record_batch(
            {"cluster": nonempty, "n": counts[nonempty], "sums": list(sums[nonempty])}
        )


def _assign_batches(batches: Batches, centroids: Broadcast) -> Batches:
    for chunk, _, clusters, distances in _find_nearest_centroids(
        batches, centroids.value
    ):
        columns = {"cluster": clusters.astype(np.int32), "distance": distances}
        yield pa.record_batch({"vec_id": chunk["vec_id"]} | columns)


def _centroids_to_table(centroids: np.ndarray) -> pa.Table:
    serialized = (
        ",".join(map(str, centroid.tolist())).encode() for centroid in centroids
    )
    digests = [hashlib.sha256(text).hexdigest() for text in serialized]
    return pa.table(
        {
            "cluster": pa.array(range(len(centroids)), pa.int32()),
            "centroid_sha256": pa.array(digests, pa.string()),
            "centroid": pa.array(list(centroids), pa.list_(pa.int64())),
        }
    )

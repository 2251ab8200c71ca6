"""Cluster clients by behaviour using k-means.

MLlib initialises k-means from a sample that depends on how the rows are partitioned. This module
initialises from a fixed-size histogram instead, so the same rows always produce the same clusters,
and the centroids start close enough to convergence that few full passes are needed.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    stddev_pop,
    struct,
)

from loglantern.functions.metrics import is_error, is_slow, all_not_null
from loglantern.functions.numbers import safe_divide
from loglantern.session import materialize

_FEATURES = ["volume", "error_share", "slow_share", "variety"]
# The histogram has at most (_GRID_STEPS + 1) ^ 4 cells, regardless of the number of clients.
_GRID_STEPS = 16
_NUM_RESTARTS = 8
_SEEDING_ITERATIONS = 50
_SETTLED_SHARE = 0.005
# Centroids are rounded so that floating-point summation order does not affect them.
_DECIMALS = 8


def cluster_client_behaviour(
    logs: DataFrame, clusters: int = 5, min_requests: int = 10
) -> DataFrame:
    """Cluster clients with at least `min_requests`, numbering clusters by ascending error rate.

    The features are log request count, error rate, slow request rate and `variety` (distinct
    endpoints per request). Each feature is standardised.
    """
    clients = materialize(_build_client_features(logs, min_requests), "clients")
    points = _with_scaled_features(clients)
    initial_centroids = _init_centroids(points, clusters)
    cluster = (
        _nearest_centroid(_refine_centroids(points, initial_centroids, clusters))[
            "cluster"
        ]
        if len(initial_centroids)
        else lit(0)
    )
    return points.select(*clients.columns, cluster.alias("cluster"))


def _build_client_features(logs: DataFrame, min_requests: int) -> DataFrame:
    requests = F.sum("requests")
    return (
        logs.filter(all_not_null("client_ip"))
        .groupBy("client_ip", "endpoint")
        .agg(
            count("*").alias("requests"),
            count_if(is_error()).alias("errors"),
            count_if(is_slow()).alias("slow"),
        )
        .groupBy("client_ip")
        .agg(
            requests.alias("total_requests"),
            safe_divide(F.sum("errors"), requests).alias("error_share"),
            safe_divide(F.sum("slow"), requests).alias("slow_share"),
            safe_divide(count("endpoint"), requests).alias("variety"),
        )
        .filter(col("total_requests") >= min_requests)
    )


def _with_scaled_features(clients: DataFrame) -> DataFrame:
    """Add the standardised features `x0`, `x1`, ... and the histogram `cell` of each client."""
    clients = clients.withColumn("volume", log("total_requests"))
    agg_funcs = (avg, stddev_pop, F.min, F.max)
    stats = clients.agg(
        *[array(*[f(name) for f in agg_funcs]) for name in _FEATURES]
    ).first()
    scaled_cols, bin_indices = {}, []
    for axis, (name, (mean, stddev, min_value, max_value)) in enumerate(
        zip(_FEATURES, stats)
    ):
        if min_value == max_value:
            scaled_cols[f"x{axis}"] = lit(0.0)
        else:
            scaled_cols[f"x{axis}"] = (col(name) - mean) / stddev
            bin_indices.append(
                floor((col(name) - min_value) / (max_value - min_value) * _GRID_STEPS)
            )
    return clients.withColumns({**scaled_cols, "cell": array(lit(0), *bin_indices)})


def _scaled_feature_columns() -> list[Column]:
    return [col(f"x{axis}") for axis in range(len(_FEATURES))]


def _centroid() -> Column:
    return array(
        *[F.round(avg(x), _DECIMALS) for x in _scaled_feature_columns()]
    ).alias("centre")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `cluster` id."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids.tolist()):
        distance = sum(
            (x - c) * (x - c) for x, c in zip(_scaled_feature_columns(), centroid)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(cluster_id).alias("cluster"))
        )
    return array_min(array(*candidates))


def _init_centroids(points: DataFrame, clusters: int) -> np.ndarray:
    """Return the centroids from the best of several weighted k-means++ runs on histogram cells."""
    cells = sorted(
        points.groupBy("cell").agg(_centroid(), count("*").alias("weight")).collect()
    )
    if not cells:
        return np.empty((0, len(_FEATURES)))
    cell_means = np.array([cell["centre"] for cell in cells])
    weights = np.array([cell["weight"] for cell in cells], dtype=float)
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, cell_means.shape[1]))
        sampling_weights = weights
        while len(centroids) < clusters and sampling_weights.sum() > 0:
            index = rng.choice(
                len(cell_means), p=sampling_weights / sampling_weights.sum()
            )
            centroids = np.vstack([centroids, cell_means[index]])
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_SEEDING_ITERATIONS):
            assignments = squared_distances(centroids).argmin(axis=1)
            masks = [assignments == cluster for cluster in np.unique(assignments)]
            new_centroids = np.array(
                [np.average(cell_means[m], axis=0, weights=weights[m]) for m in masks]
            )
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        return centroids

    runs = [run_kmeans() for _ in range(_NUM_RESTARTS)]
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, clusters: int
) -> np.ndarray:
    """Run Lloyd's algorithm over all clients until almost none are reassigned.

    Each iteration lowers the within-cluster sum of squares, so the loop terminates. If rounding
    causes a cycle back to earlier centroids, raises `RuntimeError` rather than returning them.
    """
    prev_centroids, seen_states = None, set()
    while True:
        prev_cluster = (
            lit(-1)
            if prev_centroids is None
            else _nearest_centroid(prev_centroids)["cluster"]
        )
        summary = (
            points.withColumn("nearest", _nearest_centroid(centroids))
            .withColumn("cluster", col("nearest.cluster"))
            .groupBy("cluster")
            .agg(
                _centroid(),
                count("*").alias("size"),
                count_if(col("cluster") != prev_cluster).alias("moved"),
                F.max(array(col("nearest.distance"), *_scaled_feature_columns())).alias(
                    "farthest"
                ),
            )
            .collect()
        )
        summary.sort(key=lambda row: row["cluster"])
        max_distance, *farthest_point = max(row["farthest"] for row in summary)
        means = [row["centre"] for row in summary]
        reassigned_fraction = sum(row["moved"] for row in summary) / sum(
            row["size"] for row in summary
        )
        if len(summary) < clusters and max_distance > 1e-12:
            # Reinitialise an empty cluster at the client farthest from its centroid.
            prev_centroids = None
            centroids = np.array([*means, farthest_point])
        elif reassigned_fraction > _SETTLED_SHARE:
            prev_centroids = centroids
            centroids = np.array(means)
        else:
            return centroids[
                np.argsort(centroids[:, _FEATURES.index("error_share")], kind="stable")
            ]
        state = (
            prev_centroids is None or prev_centroids.tobytes(),
            centroids.tobytes(),
        )
        if state in seen_states:
            raise RuntimeError("the clusters do not settle")
        seen_states.add(state)

"""Exact top-k inner product search using tiled matrix multiplication.

Queries are partitioned into blocks and candidates into shards. Each task multiplies one block by
one shard, tile by tile, and keeps the top `k` per query by partial selection. The per-shard results
are then merged by tree reduction, so no step holds more than `fan_in` result lists per query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

_TILE_QUERIES = 256
_TILE_CANDIDATES = 4096
_INT64_MAX = 2**63 - 1


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x), or null if non-finite so search skips the row."""
    return transform(
        vector, lambda x: when(_is_finite(x), floor(x.cast("double") * scale))
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = False,
    block_rows: int = 8192,
    shard_rows: int = 16384,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Ties are broken by the
    smaller `vec_id`. `exclude_self` skips candidates with the same id as the query. If both inputs
    have integer embeddings, the score is an exact `bigint` that saturates on overflow; otherwise it
    is a double. Shorter vectors are treated as zero-padded.

    Rows with a null id, a null vector or a null or non-finite component are skipped. A duplicate
    candidate can occupy several ranks, and queries that share an id are ranked together. If either
    input is empty, so is the result. `block_rows`, `shard_rows` and `fan_in` only tune performance.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be positive and fan_in at least 2")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    query_blocks = _partition_and_replicate(
        queries, numeric_type, "block", num_blocks, "shard", num_shards
    )
    candidate_shards = _partition_and_replicate(
        candidates, numeric_type, "shard", num_shards, "block", num_blocks
    )

    def search(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(key[1].as_py(), block, shard, k, exclude_self)

    schema = f"query_id bigint, shard bigint, best array<struct<cost:{numeric_type},vec_id:bigint>>"
    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        candidate_shards.groupBy("block", "shard")
    )
    top_k = cogrouped.applyInArrow(search, schema)
    merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    while True:
        top_k = top_k.groupBy(
            "query_id", expr(f"shard div {fan_in}").alias("shard")
        ).agg(merged)
        num_shards = math.ceil(num_shards / fan_in)
        if num_shards == 1:
            break
    return top_k.select("query_id", posexplode("best").alias("place", "hit")).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "hit.vec_id",
        (-col("hit.cost")).alias("score"),
    )


def _is_finite(value: Column) -> Column:
    return coalesce(F.abs(value.cast("double")) < math.inf, lit(False))


def _partition_and_replicate(
    df: DataFrame,
    numeric_type: str,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition the valid rows and replicate each once per partition of the other side."""
    valid_rows = df.filter(col("vec_id").isNotNull() & forall("embedding", _is_finite))
    return valid_rows.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast(f"array<{numeric_type}>"),
        pmod(xxhash64("vec_id"), lit(num_partitions)).alias(partition_col),
        explode(sequence(lit(0).cast("bigint"), lit(num_replicas - 1))).alias(
            replica_col
        ),
    )


def _search_shard(
    shard_id: int, block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return each query's top `k` candidates in one shard, by ascending cost (negated score)."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    left, right = _to_matrix(block), _to_matrix(shard)
    dim = min(left.shape[1], right.shape[1])
    dtype = left.dtype
    matmul = _select_matmul(left, right, dim)
    # Over-fetch, because self-matches can occupy top-k slots and are only filtered out afterwards.
    extra_k = (
        np.unique(candidate_ids, return_counts=True)[1].max(initial=0)
        if exclude_self
        else 0
    )

    hit_counts = []
    hit_costs = [np.zeros(0, dtype)]
    hit_ids = [np.zeros(0, np.int64)]
    for query_start in range(0, len(left), _TILE_QUERIES):
        tile = left[query_start : query_start + _TILE_QUERIES, :dim]
        best_costs, best_ids = np.zeros((len(tile), 0), dtype), np.zeros(
            (len(tile), 0), np.int64
        )
        for candidate_start in range(0, len(right), _TILE_CANDIDATES):
            candidate_slice = slice(candidate_start, candidate_start + _TILE_CANDIDATES)
            tile_costs = -matmul(tile, right[candidate_slice, :dim])
            top_indices = _smallest_k_indices(tile_costs, k + extra_k)
            best_costs = np.hstack(
                [best_costs, np.take_along_axis(tile_costs, top_indices, 1)]
            )
            best_ids = np.hstack(
                [best_ids, candidate_ids[candidate_slice][top_indices]]
            )
            order = np.argsort(best_costs, axis=1, kind="stable")[:, : k + extra_k]
            best_costs, best_ids = (
                np.take_along_axis(a, order, 1) for a in (best_costs, best_ids)
            )
        keep = (
            best_ids != query_ids[query_start : query_start + _TILE_QUERIES, None]
        ) | (not exclude_self)
        keep &= keep.cumsum(axis=1) <= k
        hit_counts += keep.sum(axis=1).tolist()
        hit_costs.append(best_costs[keep])
        hit_ids.append(best_ids[keep])
    hits = pa.StructArray.from_arrays(
        [np.concatenate(hit_costs), np.concatenate(hit_ids)], ["cost", "vec_id"]
    )
    top_k = pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *hit_counts]), pa.int32()), hits
    )
    return pa.table(
        {
            "query_id": query_ids,
            "shard": np.full(len(query_ids), shard_id),
            "best": top_k,
        }
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _select_matmul(left: np.ndarray, right: np.ndarray, dim: int) -> partial:
    """Select the fastest exact matmul for these values; float64 is exact for integers < 2**53."""
    max_abs = [
        max(float(matrix.max(initial=0)), -float(matrix.min(initial=0)))
        for matrix in (left, right)
    ]
    fits_float64 = left.dtype.kind == "f" or dim * max_abs[0] * max_abs[1] < 2**53
    return partial(_matmul, through=np.float64 if fits_float64 else object)


def _matmul(left: np.ndarray, right: np.ndarray, through: type) -> np.ndarray:
    scores = left.astype(through) @ right.astype(through).T
    if through is object:
        scores = scores.clip(-_INT64_MAX, _INT64_MAX)
    elif left.dtype.kind == "f":
        scores = np.nan_to_num(scores, copy=False)
    return scores.astype(left.dtype, copy=False)


def _smallest_k_indices(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of each row's `k` smallest costs; ties go to the lower index."""
    k = min(k, costs.shape[1])
    kth_cost = np.partition(costs, k - 1, axis=1)[:, k - 1 : k]
    below, tied = costs < kth_cost, costs == kth_cost
    tied &= tied.cumsum(axis=1, dtype=np.int32) <= k - below.sum(axis=1, keepdims=True)
    return np.nonzero(below | tied)[1].reshape(-1, k)

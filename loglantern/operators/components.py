"""Connected components of a graph represented as a DataFrame of edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from loglantern.operators.scaling import join_lookup
from loglantern.session import materialize

_ORDERED_ITERATIONS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the two-column `edges` with a `component`, the id of one of its members.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is mapped to the node
    with the smallest hash among itself and its neighbours, and the edges are relabelled to match.
    Each iteration shrinks the graph by an expected constant factor, so even long chains converge in
    O(log n) iterations. The first two iterations use the smallest node id instead, which collapses
    a star centred on that node immediately. Each iteration is materialized in shared scratch space
    so that work can be recovered after executor loss. Nodes with only self-loops are excluded.
    """
    edges = _deduplicate_edges(edges)
    contraction_maps = []
    while not edges.isEmpty():
        mapping = materialize(
            _build_contraction_map(edges, seed=len(contraction_maps)), "moves"
        )
        contraction_maps.append(mapping)
        edges = _deduplicate_edges(
            relabel_nodes(relabel_nodes(edges, "low", mapping), "high", mapping)
        )
    if not contraction_maps:
        return edges.toDF("node", "component")
    components = contraction_maps.pop()
    for mapping in reversed(contraction_maps):
        components = relabel_nodes(mapping, "component", components)
    return components


def relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component, leaving unmatched nodes unchanged."""
    lookup = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined = join_lookup(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def with_group_id_and_size(members: DataFrame, id_column: str) -> DataFrame:
    """Replace `component` with `group_id` (its minimum `id_column` value) and `group_size`."""
    groups = members.groupBy("component").agg(
        F.min(id_column).alias("group_id"), count("*").alias("group_size")
    )
    return join_lookup(members, groups, ["component"]).drop("component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(least(*edges.columns), greatest(*edges.columns)).toDF(
        "low", "high"
    )
    return materialize(normalized.filter(col("low") != col("high")).distinct(), "links")


def _build_contraction_map(edges: DataFrame, seed: int) -> DataFrame:
    def build_candidate(node_column: str) -> Column:
        sort_key = (
            xxhash64(lit(seed), node_column) if seed >= _ORDERED_ITERATIONS else lit(0)
        )
        return struct(sort_key.alias("hash"), col(node_column).alias("node"))

    candidates = edges.select(
        explode(array("low", "high")).alias("node"),
        least(build_candidate("low"), build_candidate("high")).alias("candidate"),
    )
    return candidates.groupBy("node").agg(F.min("candidate")["node"].alias("component"))

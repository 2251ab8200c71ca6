"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Matching documents are found by T-occurrence search over posting lists. The inverted index is
partitioned into blocks so that every matching pair shares at least one block:

1. Documents with identical shingle sets are deduplicated into one node.
2. Prefix filtering: under any global shingle order, two matching sets share one of their first few
   shingles, the *prefix*. The order starts with a fixed hash-based sample of the shingles, rarest
   first, so only the sample needs frequency counts. For each shingle in its prefix, a node is
   assigned to the block of the first node in that shingle's posting list.
3. Nodes in oversized blocks are re-blocked using all their shingles. This separates documents
   that only quote the same passage.
4. A block that is still oversized is a large cluster of near-duplicates. It is split into buckets
   (the `portion` column) that all include its most typical member, the *pivot*. Only nodes left
   outside the pivot's component are then searched for in the other buckets.

When computing groups, the search skips nodes already connected to the query and so emits a
spanning forest. When computing pairs, every two buckets of a block are compared in a task instead.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from loglantern.llm.divide_skip import InvertedIndex
from loglantern.llm.tasks import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    Rows,
    select_keyed_texts,
    map_groups,
    map_rows,
    pack_join_key,
    hint_shuffle_join,
    save,
    select_keyed_rows,
)
from loglantern.llm.words import (
    distinct,
    isin_sorted,
    hash_shingles,
    tokenize_on_whitespace,
)
from loglantern.operators.components import connected_components, relabel_nodes
from loglantern.operators.scaling import join_lookup

_SKETCH_SCHEMA = "size bigint, digest binary, sampled int, sample array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `width`-word shingles reaches `percent`."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of a text as 64-bit hashes in ascending order."""
        return distinct(
            hash_shingles(tokenize_on_whitespace(text), self.width).view(np.int64)
        )

    def prefix_size(self, size: int) -> int:
        """Return the prefix length: one more than the most shingles a matching set can be missing."""
        return size * (100 - self.percent) // 100 + 1

    def overlap_needed(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size needed to match a set of each of `other_sizes`."""
        return -(-self.percent * (size + other_sizes) // (100 + self.percent))


class SimilarityJoinResult(NamedTuple):
    """Result of a similarity join, with one representative per distinct shingle set.

    `documents` has `doc_id`, `n_shingles`, `representative` and `n_links`, the number of other rows
    a row matches. `pairs` has `left_id`, `right_id` and `jaccard` for each pair of matching sets.
    """

    documents: DataFrame
    pairs: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shingles_per_block: int = 500_000,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles` and `component_id`, the smallest id in the row's component.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than the shingle
    width has one shingle; a null or blank text has none and matches nothing. Shingles are compared
    by 64-bit hash. The similarity threshold is inclusive.

    Every input row produces an output row, including duplicates and rows with a null id.
    `component_id` is null only if all ids in the component are null. Other columns are ignored, and
    empty input produces empty output. `shingles_per_block` limits the index size per task and does
    not affect the result.
    """
    return _assign_groups(docs, similarity, shingles_per_block).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shingles_per_block: int = 500_000,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    All columns are preserved. Null and blank texts are all kept. Duplicate rows are reduced to one.
    """
    groups = _assign_groups(docs, similarity, shingles_per_block)
    retained_keys = save(groups.filter("is_first").select(*DOCUMENT_KEY), "keepers")
    rows = pack_join_key(select_keyed_rows(docs), DOCUMENT_KEY, "row")
    retained_rows = rows.join(
        hint_shuffle_join(pack_join_key(retained_keys, DOCUMENT_KEY)), "key", "semi"
    )
    return retained_rows.dropDuplicates(["key"]).select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shingles_per_block: int = 500_000,
) -> SimilarityJoinResult:
    """Return all matching pairs underlying `find_near_duplicate_groups`, and each row's match count.

    The representative of a shingle set is its smallest id, or null if all its ids are null. Each
    pair has the smaller representative on the left. A null or blank text is its own representative
    and has no matches. Duplicate rows match each other. Other columns are ignored, and empty input
    produces empty output.

    Exact duplicates add no pairs, but `n` distinct, mutually similar texts produce
    `n * (n - 1) / 2`. Use `find_near_duplicate_groups` to avoid that cost if groups are enough.
    """
    texts, sketches, nodes = _sketch_documents(docs, similarity)
    distinct_sets = sketches.join(hint_shuffle_join(nodes), "node", "semi")
    members, _, texts = _generate_candidates(
        distinct_sets, texts, similarity, shingles_per_block
    )
    search_fn = partial(_find_tile_pairs, similarity=similarity)
    schema = "low bigint, high bigint, jaccard double"
    edges = save(
        _map_tiles(_build_pair_tiles(members), texts, search_fn, schema).distinct(),
        "pairs",
    )

    agg_exprs = [
        F.min("node").alias("node"),
        F.min("doc_id").alias("id"),
        count("*").alias("n"),
    ]
    set_stats = save(
        sketches.filter("size > 0").groupBy("digest").agg(*agg_exprs), "sets"
    )
    for endpoint in ("low", "high"):
        endpoint_stats = set_stats.select(
            col("node").alias(endpoint), struct("id", "n").alias(f"{endpoint}_set")
        )
        edges = edges.join(hint_shuffle_join(endpoint_stats), endpoint)
    ids = sort_array(array("low_set.id", "high_set.id"))
    pairs = edges.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard")

    neighbor_counts = edges.select("low", "high_set.n").union(
        edges.select("high", "low_set.n")
    )
    neighbor_counts = neighbor_counts.groupBy(col("low").alias("node")).agg(
        F.sum("n").alias("partners")
    )
    totals = save(
        set_stats.join(neighbor_counts, "node", "left").fillna(0, ["partners"]),
        "totals",
    )
    documents = sketches.join(hint_shuffle_join(totals), "digest", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("id", "doc_id").alias("representative"),
        coalesce(col("n") - 1 + col("partners"), lit(0)).alias("n_links"),
    )
    return SimilarityJoinResult(documents, pairs)


def _sketch_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the texts, their sketches with unique `node` ids, and the smallest node of each set."""
    texts = select_keyed_texts(docs)
    # Sample an extra 10% of the set beyond the prefix length, so prefixes can avoid frequent shingles.
    sample_fraction = min(1, (110 - similarity.percent) / 100)
    sketch_fn = partial(_compute_sketches, similarity=similarity, share=sample_fraction)
    sketches = map_rows(texts, sketch_fn, f"{DOCUMENT_KEY_SCHEMA}, {_SKETCH_SCHEMA}")
    sketches = save(
        sketches.withColumn("node", monotonically_increasing_id()), "sketches"
    )
    nodes = (
        sketches.filter("size > 0").groupBy("digest").agg(F.min("node").alias("node"))
    )
    return texts, sketches, save(nodes, "nodes")


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, shingles_per_block: int
) -> DataFrame:
    texts, sketches, nodes = _sketch_documents(docs, similarity)
    distinct_sets = sketches.join(hint_shuffle_join(nodes), "node", "semi")
    components = _find_connected_components(
        distinct_sets, texts, similarity, shingles_per_block
    )

    assignments = sketches.select(
        *DOCUMENT_KEY, "size", "digest", col("node").alias("own")
    ).join(relabel_nodes(nodes, "node", components), "digest", "left")
    assignments = save(
        assignments.withColumn("node", coalesce("node", "own")).drop("digest"), "placed"
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    representatives = save(
        assignments.groupBy("node").agg(F.min(sort_key).alias("first")), "firsts"
    )
    return assignments.join(representatives, "node").select(
        *DOCUMENT_KEY,
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def _compute_sketches(rows: Rows, similarity: SimilarityConfig, share: float) -> Rows:
    """Yield the size, digest and sample of each set, extending short samples to the prefix length."""
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63
    for *key, text in rows:
        shingles = similarity.shingle_set(text)
        sample_size = max(
            shingles.searchsorted(max_hash, "right"),
            similarity.prefix_size(len(shingles)),
        )
        sample = shingles[:sample_size]
        yield *key, len(shingles), xxh3_128_digest(shingles.tobytes()), len(
            sample
        ), sample


def _generate_candidates(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    shingles_per_block: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all block members, the members of blocks that remain oversized, and candidate texts."""
    members = _build_blocks(sketches, similarity, shingles_per_block)
    candidate_keys = save(
        sketches.select("node", *DOCUMENT_KEY).join(members, "node", "semi"), "wanted"
    )
    texts = join_lookup(texts, hint_shuffle_join(candidate_keys), DOCUMENT_KEY).select(
        "node", "text"
    )
    texts = save(texts.dropDuplicates(["node"]), "candidates")

    oversized = members.filter("portions > 1")
    if not oversized.isEmpty():
        sketch_fn = partial(_compute_sketches, similarity=similarity, share=1)
        full_sketches = map_rows(
            texts.join(oversized, "node", "semi"),
            sketch_fn,
            f"node bigint, {_SKETCH_SCHEMA}",
        )
        oversized = _build_blocks(
            save(full_sketches, "whole-sets"), similarity, shingles_per_block
        )
        oversized = oversized.withColumn("block", -1 - col("block"))
        members = members.filter("portions = 1").unionByName(oversized)
        oversized = oversized.filter("portions > 1")
    return members, oversized, texts


def _find_connected_components(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    shingles_per_block: int,
) -> DataFrame:
    """Return `node` and `component` for each distinct set that matches at least one other."""
    members, oversized, texts = _generate_candidates(
        sketches, texts, similarity, shingles_per_block
    )
    buckets = when(col("node") == col("pivot"), _all_buckets("portions")).otherwise(
        array(_hash_bucket("portions"))
    )
    tiles = members.withColumn("portion", explode(buckets)).withColumns(
        {"part": lit(0), "label": col("node"), "asks": lit(True), "answers": lit(True)}
    )
    edges = _search_tiles(tiles, texts, similarity)
    components = connected_components(edges)
    if oversized.isEmpty():
        return components
    components = save(components, "components")
    extra_edges = _search_tiles(
        _build_non_pivot_tiles(oversized, components, shingles_per_block),
        texts,
        similarity,
    )
    if extra_edges.isEmpty():
        return components
    return connected_components(components.union(extra_edges))


def _build_blocks(
    sketches: DataFrame, similarity: SimilarityConfig, shingles_per_block: int
) -> DataFrame:
    """Return `block`, `node`, `size`, `portions` and `pivot` per member of each multi-node block."""
    postings = sketches.select("node", explode("sample").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n"), F.min("node").alias("block")
    )
    shingle_stats = save(shingle_stats.filter("n > 1"), "lists")
    rarest_first = sort_array(collect_list(struct("n", "shingle", "block")))
    node_blocks = postings.join(hint_shuffle_join(shingle_stats), "shingle")
    node_blocks = node_blocks.groupBy("node").agg(rarest_first["block"].alias("blocks"))

    # Shingles unique to a node come first in its prefix and do not map to any block.
    num_unique = col("sampled") - F.size("blocks")
    remaining_prefix = (
        floor(col("size") * (100 - similarity.percent) / 100) + 1 - num_unique
    )
    members = (
        sketches.select("node", "size", "sampled")
        .join(node_blocks, "node")
        .filter(remaining_prefix > 0)
        .select(
            explode(
                array_distinct(F.slice("blocks", 1, remaining_prefix.cast("int")))
            ).alias("block"),
            "node",
            "size",
            (num_unique / col("sampled")).alias("oddness"),
        )
    )
    members = save(members, "members")
    blocks = members.groupBy("block").agg(
        count("*").alias("n"),
        ceil(F.sum("size") / shingles_per_block).alias("portions"),
        F.min(struct("oddness", "size", "node"))["node"].alias("pivot"),
    )
    blocks = blocks.filter("n > 1").withColumn(
        "portions", least("portions", col("n") - 1)
    )
    return save(
        members.join(save(blocks, "blocks"), "block").drop("oddness", "n"), "members"
    )


def _build_non_pivot_tiles(
    oversized: DataFrame, components: DataFrame, shingles_per_block: int
) -> DataFrame:
    """Bucket the nodes outside the pivot's component and pair them with every bucket of the block."""
    labelled = relabel_nodes(
        oversized.withColumn("label", col("node")), "label", components
    )
    labelled = save(relabel_nodes(labelled, "pivot", components), "labelled")
    is_outside = col("label") != col("pivot")
    bucket_counts = (
        labelled.filter(is_outside)
        .groupBy("block")
        .agg(ceil(F.sum("size") / shingles_per_block).alias("parts"))
    )
    labelled = labelled.join(save(bucket_counts, "parts"), "block")
    target_side = labelled.withColumn("portion", _hash_bucket("portions")).withColumns(
        {
            "part": explode(_all_buckets("parts")),
            "asks": lit(False),
            "answers": lit(True),
        }
    )
    query_side = (
        labelled.filter(is_outside)
        .withColumn("part", _hash_bucket("parts"))
        .withColumns(
            {
                "portion": explode(_all_buckets("portions")),
                "asks": lit(True),
                "answers": lit(False),
            }
        )
    )
    return target_side.unionByName(query_side)


def _build_pair_tiles(members: DataFrame) -> DataFrame:
    """Pair each bucket of a block with itself and with every later bucket."""
    own_bucket = _hash_bucket("portions")
    other_bucket = col("other")
    return members.withColumn("other", explode(_all_buckets("portions"))).withColumns(
        {
            "portion": least(own_bucket, other_bucket),
            "part": greatest(own_bucket, other_bucket),
            "label": col("node"),
            "asks": own_bucket >= other_bucket,
            "answers": own_bucket <= other_bucket,
        }
    )


def _hash_bucket(num_buckets_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_buckets_col))


def _all_buckets(num_buckets_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(num_buckets_col) - 1)


def _search_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Search each tile and return the edges found between labels."""
    search_fn = partial(_find_spanning_edges, similarity=similarity)
    return save(_map_tiles(tiles, texts, search_fn, "low bigint, high bigint"), "links")


def _map_tiles(
    tiles: DataFrame, texts: DataFrame, search_fn: partial, schema: str
) -> DataFrame:
    """Apply `search_fn` to the rows of each tile, with search targets (`answers`) sorted first."""
    keys = ["block", "portion", "part"]
    rows = (
        hint_shuffle_join(tiles)
        .join(texts, "node")
        .select(*keys, "label", "asks", "answers", "text")
    )
    return map_groups(
        rows, keys, [desc("answers"), length("text"), "label"], search_fn, schema
    )


def _find_spanning_edges(_: tuple, rows: Rows, similarity: SimilarityConfig) -> Rows:
    """Yield enough edges to connect each query row to all of its matches."""
    node_ids, is_query, is_target, sets = zip(
        *[(*row[:3], similarity.shingle_set(row[3])) for row in rows]
    )
    index = InvertedIndex(sets)
    labels = np.array(node_ids)
    for query, min_overlap, candidates in _iter_query_candidates(
        sets, is_query, sum(is_target), similarity
    ):
        unconnected = candidates[labels[candidates] != labels[query]].tolist()
        for match in (
            index.search(query, min_overlap, unconnected) if unconnected else ()
        ):
            low, high = sorted(labels[[query, match]])
            labels[labels == high] = low
            unconnected[:] = candidates[labels[candidates] != low].tolist()
    yield from {
        (node_id, label)
        for node_id, label in zip(node_ids, labels.tolist())
        if node_id != label
    }


def _find_tile_pairs(_: tuple, rows: Rows, similarity: SimilarityConfig) -> Rows:
    """Yield every match of each query row, with its Jaccard similarity."""
    node_ids, is_query, is_target, sets = zip(
        *[(*row[:3], similarity.shingle_set(row[3])) for row in rows]
    )
    index = InvertedIndex(sets)
    for query, min_overlap, candidates in _iter_query_candidates(
        sets, is_query, sum(is_target), similarity
    ):
        for match in (
            index.search(query, min_overlap, candidates.tolist())
            if len(candidates)
            else ()
        ):
            intersection_size = int(isin_sorted(sets[query], sets[match]).sum())
            union_size = len(sets[query]) + len(sets[match]) - intersection_size
            yield *sorted(
                [node_ids[query], node_ids[match]]
            ), intersection_size / union_size


def _iter_query_candidates(
    sets: Sequence[np.ndarray],
    is_query: Sequence[bool],
    num_targets: int,
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query, its minimum overlap per earlier target, and the targets that may reach it."""
    all_sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = _build_bitmaps(sets)
    for query in np.flatnonzero(is_query).tolist():
        query_size = all_sizes[query]
        target_sizes = all_sizes[: min(query, num_targets)]
        min_overlap = similarity.overlap_needed(query_size, target_sizes)
        hamming = np.bitwise_count(bitmaps[: len(target_sizes)] ^ bitmaps[query]).sum(
            1, np.int64
        )
        max_overlap = np.minimum(
            np.minimum(target_sizes, query_size),
            (target_sizes + query_size - hamming) // 2,
        )
        yield query, min_overlap, np.flatnonzero(min_overlap <= max_overlap)


def _build_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build an XOR bitmap for each set, using about two bits per shingle.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes et al., 2020). This prunes most candidates just below the threshold in a
    cluster of near-duplicates, where all posting lists are long.
    """
    num_bits = 64 * (1 + sum(map(len, sets)) // (32 * len(sets)))
    parities = [
        np.bincount(shingles % num_bits, minlength=num_bits) % 2 for shingles in sets
    ]
    return np.packbits(np.array(parities, np.uint8), axis=1).view(np.uint64)

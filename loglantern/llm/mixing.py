"""Mix sources to target weights using balanced sampling with the cube method.

Each document's expected copy count is `target / source_size`. The integer part of that rate is
selected deterministically. The fractional parts go through the flight phase of the cube method
(Deville and Tillé, 2004, in the fast form of Chauvet and Tillé, 2006), which rounds them
randomly while preserving the source's expected word and document totals exactly. Each block of a
source is processed in its own task and leaves at most two documents undecided. Those are regrouped
and the flight phase is repeated until at most two per source remain for the landing phase.
"""

import math
import random
from collections.abc import Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loglantern.llm.tasks import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    Rows,
    document_key_columns,
    map_groups,
    pack_join_key,
    hint_shuffle_join,
    save,
    select_texts,
    select_keyed_rows,
)
from loglantern.operators.scaling import join_lookup, with_running_total

# At this block size, each flight phase leaves about 0.1% of its documents undecided.
BLOCK_ROWS = 2000

_INTEGER_TOLERANCE = 1e-9
# In Java regexes, whitespace is only the space and the characters from tab to carriage return.
_WORD_PATTERN = r"\S+"
_SAMPLING_UNIT_SCHEMA = (
    f"source string, {DOCUMENT_KEY_SCHEMA}, size bigint, copies double"
)
_SIZE, _COPIES = -2, -1


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    sort_key = struct(col("source").isNull(), "source")
    # Range partitioning samples the data, so it avoids skew even if most names share a prefix.
    partitioned = sources.repartitionByRange(asc_nulls_last("source"))
    partitioned = save(
        partitioned.withColumn("range", spark_partition_id()), "source-ranges"
    )
    ranked = with_running_total(partitioned, [], sort_key, lit(1), col("range"))
    weight_idx = ((col("running_total") - 1) % len(weight_cycle)).cast("int")
    weights = lit([float(weight) for weight in weight_cycle])
    return ranked.select("source", weights[weight_idx].alias("weight"))


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute how many copies of each document to include in the mixture.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `taken` per input row.

    Sizes are word counts, splitting on ASCII whitespace. A total of `budget` times the corpus size
    is allocated to sources in proportion to `weight`. Each source is capped at `max_repeats` times
    its own size, and the excess is redistributed. Documents are sampled whole, `copies` times, and
    a source's `taken` total is within half the size of one of its documents of its `target`.

    A null source is treated like any other, and null text has size 0. Sources without a positive
    weight are not sampled, and multiple weights for one source are summed. Duplicate rows and rows
    with a null id are sampled normally, and ties in size are broken by id. Other columns are
    ignored, and empty input gives empty output. The result is deterministic regardless of how the
    input is partitioned.
    """
    return _build_mixture_plan(
        docs, weights, budget, max_repeats, seed, block_rows
    ).drop(*DOCUMENT_KEY[1:])


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the rows of `docs`, with all columns, each replicated according to `plan_mixture`."""
    join_keys = [*DOCUMENT_KEY, "source"]
    plan = _build_mixture_plan(docs, weights, budget, max_repeats, seed, block_rows)
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy(*join_keys)
        .agg(F.sum("copies").alias("copies"))
    )
    copy_counts = save(copy_counts, "taken")
    rows = select_keyed_rows(docs).withColumn(
        "source", col("row.source").cast("string")
    )
    rows = pack_join_key(rows, join_keys, "row").join(
        hint_shuffle_join(pack_join_key(copy_counts, join_keys, "copies")), "key"
    )
    rows = rows.dropDuplicates(["key"])
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _build_mixture_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    max_repeats: float,
    seed: int,
    block_rows: int,
) -> DataFrame:
    if budget < 0 or max_repeats <= 0 or block_rows < 4:
        raise ValueError("budget, max_repeats or block_rows is out of range")

    word_count = regexp_count(col("text").cast("string"), lit(_WORD_PATTERN)).cast(
        "bigint"
    )
    texts = select_texts(docs, col("source").cast("string"))
    doc_sizes = save(
        texts.select("source", *document_key_columns(), word_count.alias("size")),
        "sizes",
    )
    targets = save(
        _compute_source_targets(doc_sizes, weights, budget, max_repeats), "targets"
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    units = join_lookup(
        doc_sizes, targets.select("source", sampling_rate.alias("copies")), ["source"]
    )
    sampled = join_lookup(
        _draw_balanced_sample(units, seed, block_rows), targets, ["source"]
    )
    copies = col("copies").cast("bigint")
    return sampled.select(
        *DOCUMENT_KEY,
        *["source", "size", "source_size", "target"],
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Compute per-source word targets by water-filling until the budget or every cap is reached."""
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = save(
        join_lookup(sources, source_weights, ["source"], "left").fillna({"weight": 0}),
        "sources",
    )
    cap = col("source_size") * float(max_repeats)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * words_per_weight >= cap)
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        words_per_weight = (budget * total_size - capped_size) / float(uncapped_weight)
        prev_n_capped = n_capped
    target = least(col("weight") * words_per_weight, cap)
    return sources.select("source", "source_size", target.alias("target"))


def _draw_balanced_sample(units: DataFrame, seed: int, block_rows: int) -> DataFrame:
    """Round `copies` in every row, running as many flight phases as the largest source needs."""
    is_integral = col("copies") == floor("copies")
    decided_dfs = []
    while True:
        block_counts = units.groupBy("source").agg(
            ceil(count("*") / block_rows).alias("blocks")
        )
        block_counts = save(block_counts, "blocks")
        block_id = pmod(xxhash64(lit(len(decided_dfs)), *DOCUMENT_KEY), col("blocks"))
        bucketed = join_lookup(units, block_counts, ["source"]).withColumn(
            "block", block_id
        )
        # Process large documents first so that mostly small ones remain for the landing phase.
        sort_order = [desc("size"), *DOCUMENT_KEY, "copies"]
        run_flight = partial(_run_block_flight_phase, seed=seed)
        rounded = save(
            map_groups(
                bucketed,
                ["source", "blocks", "block"],
                sort_order,
                run_flight,
                _SAMPLING_UNIT_SCHEMA,
            ),
            "flight",
        )
        decided_dfs.append(rounded.filter(is_integral))
        units = rounded.filter(~is_integral)
        if units.isEmpty():
            return reduce(DataFrame.union, decided_dfs)


def _run_block_flight_phase(key: tuple, rows: Rows, seed: int) -> Rows:
    """Round `copies` in all but at most two rows of a block.

    If this is the source's only block, the landing phase rounds the remaining rows.
    """
    source, n_blocks, _ = key
    rng = random.Random(repr((seed, key)))
    undecided: list[list] = []
    for row in rows:
        undecided.append(list(row))
        if len(undecided) == 3:
            _run_flight_step(undecided, rng)
        for unit in [unit for unit in undecided if _is_integral(unit[_COPIES])]:
            undecided.remove(unit)
            yield source, *unit[:_COPIES], float(round(unit[_COPIES]))
    if n_blocks == 1:
        _run_landing_phase(undecided)
    for unit in undecided:
        yield source, *unit


def _is_integral(copies: float) -> bool:
    return abs(copies - round(copies)) < _INTEGER_TOLERANCE


def _run_flight_step(units: list[list], rng: random.Random) -> None:
    """Move three units along the null space of both constraints until one count is an integer."""
    size_a, size_b, size_c = (unit[_SIZE] for unit in units)
    # The cross product of the sizes with (1, 1, 1) preserves both the word and document totals.
    direction = (size_b - size_c, size_c - size_a, size_a - size_b)
    if not any(direction):
        direction = (1, -1, 0)
    max_forward = max_backward = math.inf
    for unit, slope in zip(units, direction):
        if slope:
            to_floor = unit[_COPIES] % 1
            to_ceil = -unit[_COPIES] % 1
            max_forward = min(
                max_forward, (to_ceil if slope > 0 else to_floor) / abs(slope)
            )
            max_backward = min(
                max_backward, (to_floor if slope > 0 else to_ceil) / abs(slope)
            )
    # These probabilities preserve each unit's expected copy count.
    step = (
        max_forward
        if rng.random() * (max_forward + max_backward) < max_backward
        else -max_backward
    )
    for unit, slope in zip(units, direction):
        unit[_COPIES] += step * slope


def _run_landing_phase(units: list[list]) -> None:
    """Round to the cube vertex that minimises word count error, then document count error."""

    def compute_imbalance(vertex: tuple[int, ...]) -> tuple[float, float]:
        deltas = [copies - unit[_COPIES] for copies, unit in zip(vertex, units)]
        word_delta = sum(delta * unit[_SIZE] for delta, unit in zip(deltas, units))
        return abs(word_delta), abs(sum(deltas))

    vertices = product(
        *[(math.floor(unit[_COPIES]), math.ceil(unit[_COPIES])) for unit in units]
    )
    for unit, copies in zip(units, min(vertices, key=compute_imbalance)):
        unit[_COPIES] = float(copies)

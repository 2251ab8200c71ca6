"""Audit the overlap of up to five document filters and what each removes in every filter order.

A subset of the filters is a bitmask in which bit i represents filter i, so there are at most 32
subsets. A document's *survival mask* has bit s set if it passes every filter in subset s. A
positional popcount over these masks gives the survivor counts of all subsets at once, and every
metric for every order is derived from differences of these counts. The texts are scanned once.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    from_json,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    transform,
    unhex,
    when,
)

from loglantern.llm.popcount import WORD_BITS, positional_popcount
from loglantern.llm.tasks import hint_shuffle_join, save, to_utf8_bytes
from loglantern.operators.scaling import join_lookup

Batches = Iterator[pa.RecordBatch]

MAX_FILTERS = 5
MAX_LABELS = 30

_STEPS_SCHEMA = "array<struct<filter_order:string, step:int, own:int, earlier:int>>"


class ExactDuplicateFilter:
    """Rejects a document if one with a smaller id, in any part, has identical text."""


Filters = Mapping[str, Column | ExactDuplicateFilter]


def build_quality_filters() -> Filters:
    """Return five common filters. Words are split on ASCII whitespace; null text counts as empty.

    A text fails A with under 100 words, B if under 80 percent of its words are distinct, C if over
    10 percent of its characters are A to Z, D with any of `#$%&*|`, and E if it duplicates a
    document with a smaller id.
    """
    text = coalesce(col("text"), lit(""))
    words = regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)
    return {
        "A": size(words) < 100,
        "B": size(array_distinct(words)) * 100.0 < size(words) * 80.0,
        "C": length(regexp_replace(text, "[^A-Z]+", "")) * 100.0 > length(text) * 10.0,
        "D": text.rlike("[#$%&*|]"),
        "E": ExactDuplicateFilter(),
    }


def audit_filters(
    docs: DataFrame,
    filters: Filters,
    group_col: Column,
    labels: DataFrame | None = None,
    label_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return filter metrics per `part`, `filter_order` and `step`, including zero counts.

    `group_col` defines each document's `part`. `filters` maps each filter name to the condition
    under which a row of `docs` fails it. `label_conditions` maps label names to conditions on the
    rows of `labels`, which are joined to documents on `doc_id`. The metrics are:

    * `kept` and `removed`: documents remaining after the step, and removed by it;
    * `redundant`: documents that fail the step's filter but were already removed;
    * `unique_fails`: documents that fail only that filter;
    * `<name>_lost` for each label name: documents with that label removed by the step;
    * `shapley`: the filter's `removed` summed over all orders, which is its Shapley value times
      the number of orders.

    A null part becomes the empty string, and a null condition is treated as false. A document has
    a label if any of its rows in `labels` does. Repeated rows are each counted and are not flagged
    as duplicates of each other. A null id sorts last and has no labels. Texts are not truncated,
    other columns are ignored, and empty input gives empty output.
    """
    label_conditions = label_conditions or {}
    survivors = count_subset_survivors(
        docs, filters, group_col, labels, label_conditions
    )
    return build_order_report(survivors, list(filters), list(label_conditions))


def count_subset_survivors(
    docs: DataFrame,
    filters: Filters,
    group_col: Column,
    labels: DataFrame | None = None,
    label_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count each filter subset's `survivors` per `part` and `label`; a null label means all rows."""
    label_conditions = label_conditions or {}
    if not 0 < len(filters) <= MAX_FILTERS or len(label_conditions) > MAX_LABELS:
        raise ValueError(
            f"audit 1 to {MAX_FILTERS} filters and at most {MAX_LABELS} labels"
        )
    if label_conditions and labels is None:
        raise ValueError("tracked conditions need a table of labels")
    results = _evaluate_filters(docs, filters, group_col)
    label_mask = lit(0)
    if label_conditions:
        doc_labels = labels.groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        doc_labels = doc_labels.agg(
            bit_or(_to_bitmask(label_conditions.values())).alias("marks")
        )
        results = results.join(hint_shuffle_join(doc_labels), "doc_id", "left")
        label_mask = coalesce("marks", label_mask)
    survival_mask = get(
        lit(build_truth_table(len(filters))).cast("array<bigint>"), col("failed")
    )
    partial_counts = results.select(
        "part", label_mask.alias("marks"), survival_mask.alias("word")
    ).mapInArrow(
        partial(_count_survivors, labels=list(label_conditions)),
        "part string, label string, survivors array<bigint>",
    )
    totals = [F.sum(col("survivors")[subset]) for subset in range(2 ** len(filters))]
    return partial_counts.groupBy("part", "label").agg(
        array(*totals).alias("survivors")
    )


def build_order_report(
    survivors: DataFrame, filter_names: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Build the `audit_filters` report from the output of `count_subset_survivors`."""

    def get_label_counts(label: str | None) -> Column:
        return F.max(when(col("label").eqNullSafe(label), col("survivors")))

    filter_bit = col("own")
    prior_mask = col("earlier")
    total_counts = col("everyone")

    def count_removed_after(subset: Column, counts: Column = total_counts) -> Column:
        removed = get(counts, subset) - get(counts, subset.bitwiseOR(filter_bit))
        return coalesce(removed, lit(0))

    # For each subset, the number of orders in which exactly its filters precede a given other one.
    order_counts = [
        math.factorial(subset.bit_count())
        * math.factorial(len(filter_names) - subset.bit_count() - 1)
        for subset in range(2 ** len(filter_names) - 1)
    ]
    shapley_terms = transform(
        lit(order_counts), lambda weight, subset: weight * count_removed_after(subset)
    )
    label_counts = array(*map(get_label_counts, labels)).alias("labelled")
    part_counts = survivors.groupBy("part").agg(
        get_label_counts(None).alias("everyone"), label_counts
    )
    steps = from_json(
        lit(json.dumps(list(_enumerate_order_steps(filter_names)))), _STEPS_SCHEMA
    )
    return part_counts.select("*", inline(steps)).select(
        *["part", "filter_order", "step"],
        get(total_counts, prior_mask.bitwiseOR(filter_bit)).alias("kept"),
        count_removed_after(prior_mask).alias("removed"),
        (count_removed_after(lit(0)) - count_removed_after(prior_mask)).alias(
            "redundant"
        ),
        count_removed_after(filter_bit.bitwiseXOR(2 ** len(filter_names) - 1)).alias(
            "unique_fails"
        ),
        *[
            count_removed_after(prior_mask, col("labelled")[idx]).alias(f"{label}_lost")
            for idx, label in enumerate(labels)
        ],
        aggregate(shapley_terms, lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "shapley"
        ),
    )


def build_truth_table(n_filters: int) -> list[int]:
    """Return the survival mask for each bitmask of failed filters."""
    subsets = range(2**n_filters)
    return [
        sum(1 << subset for subset in subsets if not subset & failed)
        for failed in subsets
    ]


def _evaluate_filters(
    docs: DataFrame, filters: Filters, group_col: Column
) -> DataFrame:
    """Return `doc_id`, `part` and the bitmask of `failed` filters for each row."""
    rules = list(filters.values())
    duplicate_mask = sum(
        1 << bit
        for bit, rule in enumerate(rules)
        if isinstance(rule, ExactDuplicateFilter)
    )
    row_level_rules = [
        lit(False) if isinstance(rule, ExactDuplicateFilter) else rule for rule in rules
    ]
    results = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(group_col.cast("string"), lit("")).alias("part"),
        _to_bitmask(row_level_rules).alias("failed"),
        unhex(sha2(to_utf8_bytes(), 256)).alias("digest"),
    )
    if not duplicate_mask:
        return results
    results = save(results, "verdicts")
    # Avoid skew: partial aggregation collapses duplicates to one row per task, and including the
    # id in the join key spreads them across partitions.
    canonical_docs = results.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(0).alias("copy")
    )
    joined = join_lookup(
        results, hint_shuffle_join(canonical_docs), ["digest", "doc_id"], "left"
    )
    return joined.withColumn(
        "failed", col("failed") + coalesce("copy", lit(duplicate_mask))
    )


def _to_bitmask(conditions: Sequence[Column]) -> Column:
    bits = (
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )
    return sum(bits, lit(0))


def _count_survivors(batches: Batches, labels: Sequence[str]) -> Batches:
    """Aggregate each batch's survival masks into per-subset counts by part and label."""
    schema = pa.schema(
        {"part": pa.string(), "label": pa.string(), "survivors": pa.list_(pa.int64())}
    )
    for batch in batches:
        groups = pa.table(batch).group_by(["part", "marks"], use_threads=False)
        groups = groups.aggregate([("word", "list")])
        totals: dict[tuple, np.ndarray] = {}
        for part, label_mask, survival_masks in zip(
            groups["part"], groups["marks"], groups["word_list"]
        ):
            counts = positional_popcount(
                survival_masks.values.to_numpy().astype(np.uint32)
            )
            matched_labels = [
                label
                for bit, label in enumerate(labels)
                if label_mask.as_py() >> bit & 1
            ]
            for label in [None, *matched_labels]:
                key = part.as_py(), label
                totals[key] = totals.get(key, np.zeros(WORD_BITS, np.int64)) + counts
        if totals:
            yield pa.record_batch(
                [*map(list, zip(*totals)), list(totals.values())], schema
            )


def _enumerate_order_steps(filter_names: Sequence[str]) -> Iterator[dict]:
    """Yield each step of every order, with bitmasks for its `own` filter and the `earlier` ones."""
    separator = "" if all(len(name) == 1 for name in filter_names) else ","
    for order in permutations(range(len(filter_names))):
        order_name = separator.join(filter_names[idx] for idx in order)
        prior_mask = 0
        for step, idx in enumerate(order, 1):
            yield {
                "filter_order": order_name,
                "step": step,
                "own": 1 << idx,
                "earlier": prior_mask,
            }
            prior_mask |= 1 << idx

"""Route template inference from logged paths, without hard-coded id patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    split,
    transform,
    when,
    xxhash64,
)

from loglantern.functions.addresses import normalize_path
from loglantern.functions.metrics import all_not_null, sum_columns
from loglantern.operators.groups import NOT_FOUND
from loglantern.operators.scaling import join_lookup
from loglantern.session import materialize

VARIABLE_PLACEHOLDER = "{var}"

_SLOT_KEY = ["prefix", "kinds"]


def discover_route_templates(
    logs: DataFrame,
    min_values: int = 5,
    min_novelty: float = 0.1,
    min_recurrence: int = 10,
) -> DataFrame:
    """Map each endpoint to a `route_template` with variable segments replaced by `{var}`.

    A slot is the set of segments with the same prefix and character classes, which separates a
    literal such as `nearby` from numeric ids at the same position. Static segments have low
    cardinality and recur, whereas new ids keep appearing. A slot with at least `min_values`
    distinct values is therefore variable if at least a fraction `min_novelty` of its requests have
    a value seen only once, or if most of its values have fewer than `min_recurrence` requests.
    Slots whose values all recur stay literal regardless of cardinality. Paths that mostly return
    404 are evaluated separately, so scanner traffic cannot turn static segments into variables.

    Replacing a variable merges the prefixes below it, so this iterates until no new one is found.
    """
    endpoint_counts = logs.groupBy("endpoint").agg(
        count("*").alias("total_requests"),
        count_if(col("status_code") == NOT_FOUND).alias("not_found"),
    )
    segments = F.slice(split(normalize_path(), "/"), 2, 2**30)
    paths = materialize(endpoint_counts.withColumn("segments", segments), "paths")
    while True:
        literals = _explode_literal_segments(paths)
        variable_slots = _find_variable_slots(
            literals, min_values, min_novelty, min_recurrence
        )
        variable_slots = materialize(variable_slots, "slots")
        variable_positions = (
            join_lookup(literals, variable_slots, _SLOT_KEY)
            .filter(col("of_real_paths") | _is_mostly_not_found())
            .groupBy("endpoint")
            .agg(collect_list("position").alias("positions"))
        )
        if variable_slots.isEmpty():
            break
        templated_segments = transform(
            "segments",
            lambda segment, i: when(
                array_contains("positions", i), VARIABLE_PLACEHOLDER
            ).otherwise(segment),
        )
        paths = join_lookup(paths, variable_positions, ["endpoint"], "left").withColumn(
            "segments", templated_segments
        )
        paths = materialize(paths.drop("positions"), "paths")
    template = concat(lit("/"), array_join("segments", "/"))
    return paths.select("endpoint", template.alias("route_template"), "total_requests")


def _is_mostly_not_found() -> Column:
    return col("not_found") * 2 > col("total_requests")


def _explode_literal_segments(paths: DataFrame) -> DataFrame:
    """Return one row per segment not yet replaced by a variable, with its slot key."""
    segment = col("value")
    char_class_mask = sum(
        segment.rlike(pattern).cast("int") * 2**bit
        for bit, pattern in enumerate([r"\p{N}", r"\p{L}", r"[^\p{N}\p{L}\p{M}]"])
    )
    return (
        paths.filter(all_not_null("endpoint"))
        .select("*", posexplode("segments").alias("position", "value"))
        .filter(segment != VARIABLE_PLACEHOLDER)
        .withColumn("prefix", xxhash64(F.slice("segments", 1, col("position"))))
        .withColumn("kinds", char_class_mask)
        .drop("segments")
    )


def _find_variable_slots(
    literals: DataFrame, min_values: int, min_novelty: float, min_recurrence: int
) -> DataFrame:
    """Return the variable slots, flagging those that vary among paths that are not mostly 404s."""
    value_count = count("*")
    novelty = count_if(col("total_requests") == 1) / F.sum("total_requests")
    is_mostly_rare = count_if(col("total_requests") < min_recurrence) * 2 > value_count
    is_variable = (value_count >= min_values) & (
        (novelty >= min_novelty) | is_mostly_rare
    )
    return (
        literals.groupBy(*_SLOT_KEY, "value")
        .agg(*sum_columns("total_requests", "not_found"))
        .groupBy(*_SLOT_KEY, _is_mostly_not_found().alias("missing"))
        .agg(is_variable.alias("varies"))
        .filter("varies")
        .groupBy(*_SLOT_KEY)
        .agg(bool_or(~col("missing")).alias("of_real_paths"))
    )

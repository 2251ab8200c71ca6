"""Clustering of clients and endpoints to detect scanning campaigns and shared back ends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from loglantern.functions.metrics import is_server_error, is_success, all_not_null
from loglantern.functions.times import MICROS_PER_HOUR, periods_since_epoch
from loglantern.operators.components import (
    connected_components,
    relabel_nodes,
    with_group_id_and_size,
)
from loglantern.operators.scaling import join_lookup
from loglantern.session import materialize

NOT_FOUND = 404

# Two endpoints are connected if they share at least two failing hours and the Jaccard similarity
# of their failing hours is at least the reciprocal of this value.
_INVERSE_MIN_JACCARD = 4
_SIGNATURE_KEY = ["hour_1", "hour_2"]
# Maximum hours in a short pattern. A pattern that matches one has at most four times as many.
_SHORT_PATTERN_HOURS = 8
_BLOCKING_KEY = [*_SIGNATURE_KEY, "size_grade", "partner_grade"]
_SIZE_BINS_PER_DOUBLING = 4
_TILE_SIZE = 2048


def probing_client_groups(logs: DataFrame) -> DataFrame:
    """Group clients connected, directly or transitively, by requests for the same missing paths.

    A path is missing if no request for it ever succeeded. Each client of a path is connected to
    that path's minimum client IP, which takes one edge per client rather than one per pair.
    """
    not_found = (
        logs.filter(
            (col("status_code") == NOT_FOUND) & all_not_null("endpoint", "client_ip")
        )
        .select("endpoint", "client_ip")
        .distinct()
    )
    served_endpoints = logs.filter(is_success()).select("endpoint").distinct()
    probes = materialize(not_found.join(served_endpoints, "endpoint", "anti"), "probes")
    anchors = probes.groupBy("endpoint").agg(F.min("client_ip").alias("anchor"))
    edges = join_lookup(probes, anchors, ["endpoint"]).select("client_ip", "anchor")
    clients = probes.groupBy("client_ip").agg(count("*").alias("probed_paths"))
    members = clients.withColumn("component", col("client_ip"))
    return with_group_id_and_size(
        relabel_nodes(members, "component", connected_components(edges)), "client_ip"
    )


def cofailing_endpoint_groups(
    logs: DataFrame, min_requests: int = 5, max_failure_percent: int = 30
) -> DataFrame:
    """Group endpoints connected, directly or transitively, by failures in the same hours.

    An endpoint is failing in an hour if it has at least `min_requests` requests and more than
    `max_failure_percent` of them are server errors. During an outage all endpoints share the same
    failing hours, so an all-pairs comparison is avoided. The result is still exact:

    1. Deduplicate endpoints with identical failing hours, connecting each to one representative.
    2. Index each representative by the hours that could be the rarest it shares with a match
       (prefix filtering), and compare it with each signature's pivot, the endpoint with the fewest
       failing hours. Where a match could have few failing hours, index by pairs of hours, which
       are then few as well.
    3. Compare only the endpoints still outside a signature's largest component with its other
       members, and only with blocks whose sizes allow a match.
    """
    endpoints = materialize(
        _collect_failing_hours(logs, min_requests, max_failure_percent), "bad-hours"
    )
    eligible_endpoints = endpoints.filter(F.size("hours") >= 2)
    patterns = eligible_endpoints.groupBy("hours").agg(
        F.min("endpoint").alias("pattern")
    )
    exact_match_edges = join_lookup(eligible_endpoints, patterns, ["hours"]).select(
        "pattern", "endpoint"
    )

    signature_index = materialize(_build_index_with_pivots(patterns), "signatures")
    pivot_edges = _confirmed(
        signature_index.select("pattern", col("pivot").alias("partner")), endpoints
    )
    components = connected_components(pivot_edges.union(exact_match_edges))

    cross_edges = _confirmed(
        _find_cross_component_pairs(signature_index, components), endpoints
    )
    cross_edges = relabel_nodes(
        relabel_nodes(cross_edges, "pattern", components), "partner", components
    )
    merged_components = connected_components(cross_edges)
    members = endpoints.select(
        "endpoint",
        F.size("hours").cast("bigint").alias("bad_hours"),
        col("endpoint").alias("component"),
    )
    members = relabel_nodes(
        relabel_nodes(members, "component", components), "component", merged_components
    )
    return with_group_id_and_size(members, "endpoint")


def _collect_failing_hours(
    logs: DataFrame, min_requests: int, max_failure_percent: int
) -> DataFrame:
    """Collect each endpoint's failing hours into an array, rarest across all endpoints first."""
    request_count = col("requests")
    failing_hours = (
        logs.filter(all_not_null("timestamp", "endpoint"))
        .groupBy(
            "endpoint", periods_since_epoch("timestamp", MICROS_PER_HOUR).alias("hour")
        )
        .agg(
            count("*").alias("requests"), count_if(is_server_error()).alias("failures")
        )
        .filter(request_count >= min_requests)
        .filter(col("failures") * 100 > request_count * max_failure_percent)
    )
    hours_by_frequency = sort_array(collect_list(struct("count", "hour")))["hour"]
    return (
        join_lookup(failing_hours, failing_hours.groupBy("hour").count(), ["hour"])
        .groupBy("endpoint")
        .agg(hours_by_frequency.alias("hours"))
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column
) -> Column:
    return overlap * _INVERSE_MIN_JACCARD >= size + other_size - overlap


def _build_signature_index(patterns: DataFrame) -> DataFrame:
    """Return one row per pattern and signature, with `reach` as the maximum overlap from there on.

    A signature is a pair of distinct hours or a single hour repeated. A pattern has at most a few
    hundred pair signatures and at most one single-hour signature per hour.
    """
    size, position = col("size"), col("at")
    with_size = patterns.withColumn("size", F.size("hours"))
    min_overlap = greatest(lit(2), ceil(size / _INVERSE_MIN_JACCARD).cast("int"))
    prefix_length = size - min_overlap + 1
    pair_signatures = (
        with_size.filter(size <= _SHORT_PATTERN_HOURS * _INVERSE_MIN_JACCARD)
        .select(
            "*", posexplode(F.slice("hours", 2, prefix_length)).alias("at", "hour_2")
        )
        .withColumn("hour_1", explode(F.slice("hours", 1, position + 1)))
    )
    single_signatures = (
        with_size.filter(size > _SHORT_PATTERN_HOURS)
        .select(
            "pattern",
            size,
            posexplode(F.slice("hours", 1, prefix_length)).alias("at", "hour_1"),
        )
        .withColumn("hour_2", col("hour_1"))
    )
    columns = ["pattern", size, (size - position).alias("reach"), *_SIGNATURE_KEY]
    return pair_signatures.select(*columns).union(single_signatures.select(*columns))


def _build_index_with_pivots(patterns: DataFrame) -> DataFrame:
    signature_index = _build_signature_index(patterns)
    size = col("size")
    pivots = signature_index.groupBy(*_SIGNATURE_KEY).agg(
        F.min(struct(size, "pattern")).alias("smallest"), count("*").alias("members")
    )
    return (
        join_lookup(signature_index, pivots.filter(col("members") > 1), _SIGNATURE_KEY)
        .filter(_meets_jaccard_threshold(col("reach"), size, col("smallest.size")))
        .select(*signature_index.columns, col("smallest.pattern").alias("pivot"))
    )


def _find_cross_component_pairs(
    signature_index: DataFrame, components: DataFrame
) -> DataFrame:
    """Return candidate pairs that are still in different components after the pivot comparison.

    Rows with a `reach` of two can be skipped: if an overlap of two hours is enough for a pair to
    match, both patterns have already matched the pivot, which is no larger than either.
    """
    members = signature_index.filter(col("reach") > 2).withColumn(
        "component", col("pattern")
    )
    members = materialize(
        _assign_blocks(relabel_nodes(members, "component", components)), "members"
    )
    blocks = members.groupBy(*_BLOCKING_KEY).agg(
        F.min("size").alias("least_size"),
        F.max("max_partner").alias("largest_partner"),
        ceil(count("*") / _TILE_SIZE).alias("tiles"),
    )
    salt = pmod(xxhash64("pattern"), col("tiles"))
    salted_members = join_lookup(members, blocks, _BLOCKING_KEY).withColumn(
        "tile", salt
    )
    max_overlap = least("one.reach", "other.reach")
    return (
        _visits(members, blocks)
        .alias("one")
        .join(salted_members.alias("other"), [*_BLOCKING_KEY, "tile"])
        .filter(col("one.component") != col("other.component"))
        .filter(
            _meets_jaccard_threshold(max_overlap, col("one.size"), col("other.size"))
        )
        .select("one.pattern", col("other.pattern").alias("partner"))
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Bin members by size and by `max_partner`, the largest pattern size they can match.

    The bins are logarithmic, so a signature has few blocks regardless of its member count.
    """

    def log_bin(column: str) -> Column:
        return floor(log2(column) * _SIZE_BINS_PER_DOUBLING)

    max_partner_size = col("reach") * (_INVERSE_MIN_JACCARD + 1) - col("size")
    bin_columns = {
        "size_grade": log_bin("size"),
        "partner_grade": log_bin("max_partner"),
    }
    return (
        members.drop("pivot")
        .withColumn("max_partner", max_partner_size)
        .withColumns(bin_columns)
    )


def _visits(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate members outside their signature's largest component to each candidate tile."""
    largest_components = (
        members.groupBy(*_SIGNATURE_KEY, "component")
        .count()
        .groupBy(*_SIGNATURE_KEY)
        .agg(F.max(struct("count", "component"))["component"].alias("largest"))
    )
    remaining = join_lookup(members, largest_components, _SIGNATURE_KEY).filter(
        col("component") != col("largest")
    )
    return (
        remaining.drop("size_grade", "partner_grade")
        .join(blocks, _SIGNATURE_KEY)
        .filter("least_size <= max_partner AND size <= largest_partner")
        .withColumn("tile", explode(sequence(lit(0).cast("bigint"), col("tiles") - 1)))
    )


def _confirmed(pairs: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Keep the (`pattern`, `partner`) pairs that meet the overlap and Jaccard thresholds."""
    pairs = pairs.filter(col("pattern") != col("partner")).distinct()
    for side in ("pattern", "partner"):
        hours_lookup = endpoints.select(
            col("endpoint").alias(side), col("hours").alias(f"{side}_hours")
        )
        pairs = join_lookup(pairs, hours_lookup, [side])
    overlap = F.size(array_intersect("pattern_hours", "partner_hours"))
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("pattern_hours"), F.size("partner_hours")
    )
    return pairs.filter(is_similar & (overlap >= 2)).select("pattern", "partner")

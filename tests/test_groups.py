"""Tests for connected components and the groupings built on them, checked against brute force."""

import random

import pytest

from loglantern.operators import groups
from loglantern.operators.components import connected_components
from tests.support import time_at, make_df, make_request, collect_rows


def test_connected_components_of_chain_star_and_pair(spark):
    nodes = [f"n{node_id}" for node_id in random.Random(1).sample(range(10**6), 300)]
    chain = nodes[:200]
    star = nodes[200:298]
    pair = nodes[298:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        ("x", "x"),
    ]
    components = {}
    edges_df = spark.createDataFrame(edges, "a string, b string")
    for node, component in collect_rows(connected_components(edges_df)):
        components.setdefault(component, set()).add(node)
    assert sorted(components.values(), key=len) == [set(pair), set(star), set(chain)]
    assert all(component in members for component, members in components.items())


def make_failed_requests(bad_hours: dict[str, set[int]]) -> list[dict]:
    return [
        make_request(timestamp=time_at(hours=hour), endpoint=endpoint, status_code=500)
        for endpoint, hours in bad_hours.items()
        for hour in hours
        for _ in range(5)
    ]


def generate_bad_hours(seed: int, outage_hours: set[int]) -> dict[str, set[int]]:
    rng = random.Random(seed)
    sizes = [0, 1, 2, 3, 5, 6, 8, 9, 12, 20, 32, 33, 45]
    bad_hours = {
        f"/{n}": outage_hours | set(rng.sample(range(150), rng.choice(sizes)))
        for n in range(90)
    }
    # Add long patterns that overlap only with each other and with much shorter patterns.
    for n in range(12):
        shared_hours = set(range(200 + n * 5, 205 + n * 5))
        bad_hours[f"/long/{n}/a"] = shared_hours | set(
            range(300 + n * 20, 307 + n * 20)
        )
        bad_hours[f"/long/{n}/b"] = shared_hours | set(
            range(310 + n * 20, 316 + n * 20 + n % 4)
        )
        bad_hours |= {
            f"/short/{n}/{hour}": {min(shared_hours), hour}
            for hour in sorted(shared_hours)[1:]
        }
    return bad_hours


def test_signature_index_size_is_bounded_by_hour_count_for_year_long_patterns(spark):
    patterns = [(f"/{n}", list(range(n, n + 8760))) for n in range(2)]
    index_df = groups._build_signature_index(
        spark.createDataFrame(patterns, "pattern string, hours array<bigint>")
    )
    assert index_df.count() <= 2 * 8760


def test_shared_outage_avoids_all_pairs_comparison(spark, monkeypatch):
    bad_hours = {f"/{n}": {*range(12), 100 + n} for n in range(300)}
    pair_counts = []
    original_confirmed = groups._confirmed

    def spy_confirmed(pairs, sets):
        pair_counts.append(pairs.select("pattern", "partner").distinct().count())
        return original_confirmed(pairs, sets)

    monkeypatch.setattr(groups, "_confirmed", spy_confirmed)
    groups_df = groups.cofailing_endpoint_groups(
        make_df(spark, make_failed_requests(bad_hours))
    )
    assert {row[1:] for row in collect_rows(groups_df)} == {(13, "/0", 300)}
    assert pair_counts == [300, 0]


def test_patterns_just_below_similarity_threshold_skip_self_join(spark, monkeypatch):
    bad_hours = {
        f"/{n}": {*range(12), *range(100 + 21 * n, 121 + 21 * n)} for n in range(60)
    }
    bad_hours["/small"] = {*range(3), *range(20, 26)}
    probed_sizes, original_visits = [], groups._visits

    def spy_visits(members, blocks):
        probed_sizes.extend(
            collect_rows(original_visits(members, blocks).select("size", "least_size"))
        )
        return original_visits(members, blocks)

    monkeypatch.setattr(groups, "_visits", spy_visits)
    groups_df = groups.cofailing_endpoint_groups(
        make_df(spark, make_failed_requests(bad_hours))
    )
    assert {row[3] for row in collect_rows(groups_df)} == {1}
    assert (33, 33) not in probed_sizes

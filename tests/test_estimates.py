"""Tests that compare sketch estimates and sampling against exact results."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds, when

from loglantern.operators import sketches
from loglantern.queries import estimates, inputs
from tests.support import (
    assert_same_rows,
    time_at,
    collect_dicts,
    make_df,
    make_request,
    collect_rows,
)


@pytest.fixture(scope="module", params=["generated", "awkward"])
def folder(request, data_root, awkward_folder) -> str:
    return awkward_folder if request.param == "awkward" else str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def rows(spark, folder) -> list[dict]:
    return collect_dicts(inputs.logs(spark, folder))


def is_error(row: dict) -> bool:
    return (row["status_code"] or 0) >= 400


def is_error_or_slow(row: dict) -> bool:
    return is_error(row) or (row["response_time_ms"] or 0) > 500


def test_percentiles_are_within_one_percent(spark, folder, rows):
    latencies = defaultdict(list)
    for row in rows:
        latency = row["response_time_ms"]
        if row["timestamp"] and latency is not None and latency >= 0:
            for date in (row["timestamp"].date(), None):
                latencies[row["endpoint"], date].append(latency)
    result = collect_rows(estimates.approx_latency_percentiles(spark, folder))
    assert len(result) == len(latencies)
    for endpoint, date, count, *approx_percentiles in result:
        sorted_latencies = sorted(latencies[endpoint, date])
        assert count == len(sorted_latencies)
        for percentile, estimate in zip((50, 95, 99), approx_percentiles):
            expected = sorted_latencies[-(-percentile * count // 100) - 1]
            assert 0.99 * expected <= estimate <= 1.01 * expected


def test_distinct_client_counts_are_exact_at_low_cardinality(spark, folder, rows):
    clients = defaultdict(list)
    for row in rows:
        if row["timestamp"] and row["client_ip"] is not None:
            clients[row["endpoint"], row["timestamp"].date()].append(row["client_ip"])
    expected = []
    for (endpoint, date), client_ips in clients.items():
        daily_ips = [
            clients.get((endpoint, date - dt.timedelta(days_ago)), [])
            for days_ago in range(7)
        ]
        expected.append(
            (
                endpoint,
                date,
                len(client_ips),
                len(set(client_ips)),
                len(set().union(*daily_ips)),
            )
        )
    assert_same_rows(estimates.approx_distinct_clients(spark, folder), expected)


def test_high_cardinality_estimates_are_independent_of_order_and_duplicates(spark):
    day = col("id") % 2
    logs_df = spark.range(200_000).select(
        timestamp_seconds(time_at().timestamp() + day * 86400).alias("timestamp"),
        lit("/a").alias("endpoint"),
        (floor(col("id") / 2) + day * 50_000).cast("string").alias("client_ip"),
    )
    baseline = sorted(
        collect_rows(sketches.approx_distinct_clients(logs_df).drop("total_requests"))
    )
    assert [row[2] for row in baseline] == pytest.approx([100_000, 100_000], rel=0.05)
    assert [row[3] for row in baseline] == pytest.approx([100_000, 150_000], rel=0.05)
    for num_partitions in (1, 7):
        shuffled_df = logs_df.union(logs_df).repartition(num_partitions)
        assert_same_rows(
            sketches.approx_distinct_clients(shuffled_df).drop("total_requests"),
            baseline,
        )


def assert_finds_heavy_hitters(result: list[tuple], exact_counts: Counter) -> None:
    total = sum(exact_counts.values())
    estimated_counts = {
        (client, endpoint): count for client, endpoint, count, _ in result
    }
    assert {row[3] for row in result} == {total}
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimated_counts)
    for pair, count in estimated_counts.items():
        assert exact_counts[pair] >= 0.001 * total
        assert abs(count - exact_counts[pair]) <= 0.001 * total


def test_heavy_error_sources(spark, folder, rows):
    pairs = [(row["client_ip"], row["endpoint"]) for row in rows if is_error(row)]
    exact_counts = Counter(pair for pair in pairs if None not in pair)
    assert_finds_heavy_hitters(
        collect_rows(estimates.approx_heavy_error_sources(spark, folder)), exact_counts
    )


def test_heavy_error_sources_when_cardinality_exceeds_sketch_capacity(spark):
    rank = floor(lit(300_000) / (col("id") + 1))
    client = when(col("id") < 100_000, rank).otherwise(col("id") + 10**6).cast("string")
    logs_df = (
        spark.range(300_000)
        .repartition(5)
        .select(
            client.alias("client_ip"),
            lit("1:/a").alias("endpoint"),
            lit(500).alias("status_code"),
        )
    )
    exact_counts = Counter(row[:2] for row in collect_rows(logs_df))
    assert_finds_heavy_hitters(
        collect_rows(sketches.approx_heavy_error_sources(logs_df)), exact_counts
    )


def test_sample_keeps_all_failures_and_ten_percent_of_other_rows(spark, folder, rows):
    logs_df = inputs.logs(spark, folder)
    sample = collect_rows(sketches.sample_logs_keep_failures(logs_df))
    error_or_slow_rows = [tuple(row.values()) for row in rows if is_error_or_slow(row)]
    normal_counts = Counter(
        tuple(row.values()) for row in rows if not is_error_or_slow(row)
    )
    assert_same_rows([row[:-1] for row in sample if row[-1] == 1], error_or_slow_rows)
    sampled_counts = Counter(row[:-1] for row in sample if row[-1] == 10)
    assert len(error_or_slow_rows) + sampled_counts.total() == len(sample)
    assert sampled_counts <= normal_counts
    assert abs(sampled_counts.total() - normal_counts.total() / 10) <= 2 * math.sqrt(
        normal_counts.total()
    )
    assert_same_rows(sketches.sample_logs_keep_failures(logs_df.repartition(7)), sample)


def test_duplicate_rows_are_downsampled_uniformly(spark):
    assert (
        sketches.sample_logs_keep_failures(
            make_df(spark, [make_request()] * 5000)
        ).count()
        == 500
    )

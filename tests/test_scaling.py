"""Tests for query plan properties that matter at scale and for shared scratch storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    rand,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from loglantern.operators import journeys, latency, scaling, snapshots
from loglantern.operators.versions import SNAPSHOT
from loglantern.queries import inputs
from loglantern.queries.catalog import discover_queries
from loglantern.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    run_concurrently,
    new_scratch_path,
)
from tests.support import (
    assert_same_rows,
    time_at,
    configured,
    make_df,
    make_request,
    collect_rows,
)

QUERIES = discover_queries()


def get_executed_plan(df: DataFrame, capsys) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_predicate_pushdown_and_column_pruning(spark, awkward_folder, capsys):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        slow_plan = get_executed_plan(
            QUERIES["slow_requests"](spark, awkward_folder), capsys
        )
        top_plan = get_executed_plan(
            QUERIES["top_error_clients"](spark, awkward_folder), capsys
        )
        batch_plan = get_executed_plan(
            QUERIES["unprocessed_batches"](spark, awkward_folder), capsys
        )
    assert "GreaterThan(response_time_ms,500)" in slow_plan
    assert "ReadSchema: struct<status_code:bigint,client_ip:string>" in top_plan
    assert "TakeOrderedAndProject" in top_plan
    assert "body" not in batch_plan


@pytest.mark.parametrize(
    "name", ["batch_endpoint_stats", "snapshot_alert_history", "message_field_profile"]
)
def test_json_is_parsed_once_in_jvm(spark, awkward_folder, capsys, name):
    plan = get_executed_plan(QUERIES[name](spark, awkward_folder), capsys)
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "endpoint_transitions",
        "client_peak_rates",
        "ingest_lag_by_hour",
        "alert_top_clients",
        "peak_concurrency",
    ],
)
def test_plan_branches_share_single_file_scan(spark, awkward_folder, capsys, name):
    assert (
        get_executed_plan(QUERIES[name](spark, awkward_folder), capsys).count(
            "FileScan"
        )
        == 1
    )


def test_transitions_shuffle_by_client_and_block_once(spark, awkward_folder, capsys):
    plan = get_executed_plan(
        QUERIES["endpoint_transitions"](spark, awkward_folder), capsys
    )
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(client_ip#\d+, _block#", plan))
        == 1
    )


@pytest.mark.parametrize("busy_rows", [0, 100])
def test_transitions_across_blocks_count_duplicates_and_skip_incomplete_rows(
    spark, busy_rows
):
    logs = [
        *[make_request()] * 2,
        *[
            make_request(**{name: None})
            for name in ("client_ip", "timestamp", "endpoint")
        ]
        * 2,
        make_request(timestamp=time_at(minutes=5), endpoint="", status_code=500),
        make_request(timestamp=time_at(minutes=5), endpoint="", status_code=None),
        make_request(timestamp=time_at(minutes=35), endpoint="/b"),
        make_request(timestamp=time_at(minutes=65, microseconds=1)),
    ]
    assert_same_rows(
        journeys.endpoint_transitions(make_df(spark, logs), busy_rows=busy_rows),
        [
            ("/a", False, "/a", 1, 0.5),
            ("/a", False, "", 1, 0.5),
            ("", False, "", 1, 1.0),
            ("", True, "/b", 1, 1.0),
        ],
    )
    assert journeys.endpoint_transitions(
        make_df(spark, []), busy_rows=busy_rows
    ).isEmpty()


def newest_snapshot_keys(spark, folder: str) -> DataFrame:
    objects_df = inputs.table(spark, folder, "snapshot_objects")
    return snapshots.get_latest_per_bucket(SNAPSHOT.select(objects_df.drop("body")))


@pytest.mark.parametrize(
    "query", [QUERIES["slowest_requests_per_endpoint"], newest_snapshot_keys]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, awkward_folder, capsys, query
):
    plan = get_executed_plan(query(spark, awkward_folder), capsys)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_join_lookup_uses_skew_join_when_not_broadcast(spark, capsys):
    key = when(col("id") % 3 > 0, col("id"))
    df = spark.range(90_000, numPartitions=8).select(
        key.alias("key"), rand(1).alias("filler")
    )
    counts_df = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with configured(spark, skew_join_conf):
        joined_df = scaling.join_lookup(df, counts_df, ["key"]).agg(
            F.sum("count"), F.sum("filler")
        )
        assert "skew=true" in get_executed_plan(joined_df, capsys)
    assert joined_df.first()[0] == 60_000 + 30_000**2


def test_split_hot_keys_isolates_only_keys_above_threshold(spark):
    key = (
        when(col("id") < 50, "gateway")
        .when(col("id") < 60, "ten")
        .otherwise(F.hex("id"))
    )
    normal_df, hot_df = scaling.split_hot_keys(
        spark.range(100).select(key.alias("key")), "key", 10
    )
    assert collect_rows(hot_df.groupBy("key").count()) == [("gateway", 50)]
    assert normal_df.count() == 50


def test_hot_key_count_never_exceeds_one_million(spark):
    normal_df, hot_df = scaling.split_hot_keys(
        spark.range(1_000_001), "id", busy_rows=0
    )
    assert (normal_df.count(), hot_df.count()) == (1_000_001, 0)


@pytest.mark.parametrize("size", [20_000, 80_000])
def test_session_partition_size_stays_bounded_as_input_grows(spark, size):
    logs_df = spark.range(size).select(
        F.hex(col("id") % (size // 2)).alias("client_ip"),
        timestamp_seconds("id").alias("timestamp"),
        lit("/a").alias("endpoint"),
        *[lit(200).alias(name) for name in ("status_code", "response_time_ms")],
    )
    sessions_df = journeys.client_sessions(logs_df, task_rows=1000)
    partitions = collect_rows(
        sessions_df.groupBy(spark_partition_id()).sum("total_requests")
    )
    assert sum(request_count for _, request_count in partitions) == size
    assert max(request_count for _, request_count in partitions) < 1300


def test_with_salt_splits_only_hot_keys(spark):
    key = when(col("id") % 100 > 0, "large").otherwise("small")
    df = spark.range(64_000, numPartitions=64).select(key.alias("key"))
    salt_counts = collect_rows(
        scaling.with_salt(df, "key", 8000).groupBy("key", "portion").count()
    )
    assert [row for row in salt_counts if row[0] == "small"] == [("small", 0, 640)]
    assert sum(row[2] for row in salt_counts) == 64_000
    assert max(row[2] for row in salt_counts) < 16_000


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    df = spark.createDataFrame(
        [("hot", 1_000_001), ("one", 1), ("none", -2)], "name string, n long"
    )
    repeated_df = scaling.repeat_rows(df, "n").select(
        "name", spark_partition_id().alias("task")
    )
    summary_df = repeated_df.groupBy("name").agg(count("*"), count_distinct("task") > 1)
    assert sorted(collect_rows(summary_df)) == [
        ("hot", 1_000_001, True),
        ("one", 1, False),
    ]


def test_baseline_state_is_preserved_across_arrow_batches(spark):
    means = [100, 1000, 100]
    logs_df = make_df(
        spark,
        [
            make_request(
                timestamp=time_at(hours=2 * hour),
                endpoint=endpoint,
                response_time_ms=mean,
            )
            for endpoint in ("/a", None)
            for hour, mean in enumerate(means)
        ],
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        baselines = collect_rows(
            latency.smoothed_latency_baseline(logs_df).select("baseline_ms")
        )
    assert [row[0] for row in baselines] == [100, 100, 125] * 2


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        shared_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "numbers")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(2).count())
        )
    assert results == [2]

"""End-to-end CLI tests that use each command's output as the next command's input."""

import json

import pytest
from pyspark.errors import AnalysisException

from loglantern.cli import main
from loglantern.schemas import LOG_SCHEMA, OBJECT_SCHEMA, RECORD_SCHEMA
from tests.support import time_at, make_request, collect_rows, write_parquet

BATCH_ID = "2025-03-03-00-00"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a CLI command and returns its output rows, if any."""

    def run_command(*args: object) -> list[tuple] | None:
        output = tmp_path / f"result-{len(list(tmp_path.iterdir()))}"
        main(["--output", str(output), *map(str, args)])
        return (
            collect_rows(spark.read.parquet(str(output))) if output.exists() else None
        )

    return run_command


@pytest.fixture
def logs(tmp_path):
    requests = [
        make_request(status_code=500),
        make_request(),
        make_request(timestamp=time_at(hours=2)),
    ]
    write_parquet(tmp_path / "logs" / "part.parquet", requests, LOG_SCHEMA)
    return tmp_path / "logs"


def test_pipeline_from_log_table_through_topic_to_alerts(
    run, spark, logs, tmp_path, zones
):
    topic = tmp_path / "topic"
    run("publish", logs, topic)
    alerts = run("topic-to-alerts", topic, zones.root, "--max-error-rate", 40)
    assert [row[-1] for row in alerts] == ["HIGH ERROR RATE: /a has 50.0% error rate"]
    assert run("health", zones.root, "--files") == [
        ("zones", "2025-03-03-02-00", "HEALTHY", 0)
    ]
    health_rows = run("topic-to-health", topic, zones.root, "--max-avg-ms", 99)
    assert health_rows == [("zones", "2025-03-03-02-00", "ALERT", 1)]
    run("ingest-topic", topic, tmp_path / "ingested")
    assert spark.read.json(str(tmp_path / "ingested" / "raw")).count() == 3
    for options in ([], ["--batch-id", BATCH_ID]):
        (load_summary,) = run("load-landed", tmp_path / "ingested", *options)
        assert load_summary[1:4] == (3, 1, 2)
    run("live-table", "top-error-clients", topic, zones.root)
    assert spark.read.parquet(zones.analytics("live_top_error_clients")).count() == 1
    run("flag-outliers", topic, logs, zones.root)


def test_log_table_commands(run, spark, logs, zones):
    assert run("sql", logs, "SELECT count(*) AS n FROM api_logs") == [(3,)]
    assert ("overall_error_rate", 1, 3) in run("sql-reports", logs, zones.root)
    run("land", logs, zones.root, "--batch-id", BATCH_ID)
    assert spark.read.json(f"{zones.raw()}/batch_id={BATCH_ID}").count() == 3
    message = "HIGH ERROR RATE: /a has 33.33% error rate"
    assert [row[-1] for row in run("hourly-landed", zones.root)] == [message]
    assert [
        row[-1] for row in run("check-alerts", zones.root, zones.root, "--files")
    ] == [message]
    assert run("land-to-alerts", logs, zones.root) == []
    run("monitor", "hourly-alerts", logs, zones.root)
    assert spark.read.parquet(zones.analytics("closed_hour_alerts")).count() == 1
    run("monitor", "hourly-stats", logs, zones.root, "--clock")
    assert spark.read.parquet(zones.analytics("closed_hour_stats")).count() == 2
    write_parquet(logs / "late.parquet", [make_request(request_id="late")], LOG_SCHEMA)
    run("monitor", "hourly-alerts", logs, zones.root)
    quarantined_df = spark.read.parquet(
        zones.quarantine("late_requests/closed_hour_alerts")
    )
    assert collect_rows(quarantined_df.select("request_id")) == [("late",)]


def test_pipeline_from_raw_batches_to_health_and_tables(run, spark, tmp_path, zones):
    record = make_request(timestamp="2025-03-03T00:00:00", response_time_ms=900)
    metadata = {
        "version_id": 1,
        "bucket": "site",
        "object_key": f"raw/logs_{BATCH_ID}.json",
    }
    raw_path = tmp_path / "raw"
    snapshots_path = zones.processed("snapshots")
    write_parquet(
        raw_path / "a.parquet",
        [metadata | {"last_modified": time_at(), "body": json.dumps([record])}],
        OBJECT_SCHEMA,
    )
    assert run("validate", raw_path, zones.root)[0][3] == "OK"
    message = "SLOW ENDPOINT: /a avg response 900.0ms"
    assert (
        run("hourly-batch", raw_path, zones.root, "--batch-id", BATCH_ID)[0][-1]
        == message
    )
    assert run("process-new-batches", raw_path, zones.root)[0][-1] == message
    assert run("check-alerts", snapshots_path, zones.root)[0][-1] == message
    run("export-snapshots", zones.root, tmp_path / "buckets")
    health_rows = run(
        "health", tmp_path / "buckets" / "*", "--files", "--max-avg-ms", 900
    )
    assert health_rows == [("site", BATCH_ID, "HEALTHY", 0)]

    run("import-history", snapshots_path, zones.root)
    run("backfill-history", raw_path, zones.root)
    assert (
        spark.read.parquet(zones.processed("endpoint_stats")).first()["origin"]
        == "RECOMPUTED"
    )
    assert run("load-table", raw_path, zones.root)[0][:2] == (time_at().date(), 1)
    input_path = tmp_path / "delivery.parquet"
    write_parquet(
        input_path,
        [record, record | {"timestamp": "2025-03-04T00:00:00"}],
        RECORD_SCHEMA,
    )
    assert run("process-logs", input_path, zones.root) == [("/a", 2, 0, 900.0)]
    assert sum(row[2] for row in run("merge", input_path, zones.root)) == 1
    assert (time_at().date(), 0, 1, 1, 0) in run("expire", zones.root, "--keep-days", 1)


def test_file_based_bucket_commands(run, tmp_path, zones):
    bucket = tmp_path / "sites" / "site"
    next_batch_id = "2025-03-03-01-00"
    (bucket / "raw").mkdir(parents=True)
    (bucket / "raw" / f"logs_{BATCH_ID}.json").write_text("[]")
    run("hourly-batch", bucket, zones.root, "--files")
    assert (bucket / "processed" / f"results_{BATCH_ID}.json").read_text() == "[]\n"
    # Intentionally truncated JSON.
    (bucket / "raw" / f"logs_{next_batch_id}.json").write_text("[{}, {")
    results = run("catch-up", tmp_path / "sites" / "*", zones.root)
    assert sorted((row[1], row[-1]) for row in results) == [
        (BATCH_ID, "SKIPPED"),
        (next_batch_id, "FAILED"),
    ]
    assert [row[-2:] for row in run("salvage", bucket, zones.root, "--files")] == [
        ("CUT_OFF", 1)
    ]


def test_commands_that_write_list_and_restore_files(run, spark, tmp_path, zones):
    metrics_sql = (
        "2L total_requests, 1L error_count, 50D error_rate, 9D avg_response_time_ms"
    )
    stats_df = spark.sql(
        f"SELECT 'site' bucket, '{BATCH_ID}' batch_id, '/a' endpoint, {metrics_sql}"
    )
    stats_df.write.parquet(str(tmp_path / "stats"))
    run("write-snapshots", tmp_path / "stats", tmp_path / "sites")
    snapshots = run("list-snapshots", tmp_path / "sites" / "*", "--period", "2025")
    assert [(*row[:2], row[-1]) for row in snapshots] == [("site", BATCH_ID, 1)]
    run("import-history", tmp_path / "sites" / "*", zones.root, "--files")
    imported_df = spark.read.parquet(zones.processed("endpoint_stats")).drop(
        "batch_date"
    )
    assert collect_rows(imported_df) == [
        ("site", BATCH_ID, "/a", 2, 1, 50.0, 9.0, "STORED")
    ]

    metadata = {
        "version_id": 1,
        "bucket": "site",
        "object_key": f"raw/logs_{BATCH_ID}.json",
    }
    objects_path = tmp_path / "stored.parquet"
    write_parquet(
        objects_path,
        [metadata | {"last_modified": time_at(), "body": "[{}, {}]"}],
        OBJECT_SCHEMA,
    )
    for as_of, expected_status in {
        "2025-03-03T00:59+01:00": "ABSENT",
        "2025-03-03": "CURRENT",
    }.items():
        assert (
            run("restore", objects_path, objects_path, as_of, tmp_path / "past")[0][2]
            == expected_status
        )
    assert len(run("read-batches", tmp_path / "past" / "*", zones.root, "--files")) == 2
    assert run("load-table", tmp_path / "past" / "*", zones.root, "--files")[0][:2] == (
        None,
        2,
    )
    run("backfill-history", tmp_path / "past" / "*", zones.root, "--files")
    assert (
        spark.read.parquet(zones.processed("endpoint_stats")).first()["total_requests"]
        == 2
    )


def test_clocked_alerts_replays_published_topic(run, logs, tmp_path, zones):
    run("publish", logs, tmp_path / "topic")
    checks = sorted(run("clocked-alerts", tmp_path / "topic", zones.root, "--replay"))
    assert [(row[1], row[3]) for row in checks] == [(3, "HIGH_ERROR_RATE"), (0, None)]


def test_named_queries_are_listed_and_shown(spark, awkward_folder, capsys):
    main(["list-queries"])
    assert "client_sessions" in capsys.readouterr().out
    main(["query", "overall_error_rate", awkward_folder])
    assert "error_rate_pct" in capsys.readouterr().out


@pytest.mark.parametrize(
    "options, error, text",
    [
        ([], AnalysisException, "PATH_NOT_FOUND"),
        (["--files"], FileNotFoundError, "no bucket at"),
    ],
)
def test_missing_input_is_allowed_only_for_snapshots(
    run, tmp_path, zones, options, error, text
):
    assert run("health", tmp_path / "absent", *options) == []
    with pytest.raises(error, match=text):
        run("hourly-batch", tmp_path / "absent", zones.root, *options)


@pytest.mark.parametrize("batch_id", ["2025-3-3-0-0", "2025-02-30-00-00", "../other"])
def test_rejects_invalid_batch_id(run, logs, zones, capsys, batch_id):
    with pytest.raises(SystemExit):
        run("land", logs, zones.root, "--batch-id", batch_id)
    assert "yyyy-MM-dd-HH-mm" in capsys.readouterr().err

"""Tests for batch job outputs, idempotency and recovery from interrupted runs."""

import json
import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from loglantern.operators import batches, delivery, oversight, snapshots
from loglantern.operators.alerts import Thresholds
from loglantern.operators.records import decode_messages, encode_messages
from loglantern.operators.versions import SNAPSHOT, get_current_versions
from loglantern.plans import history, hourly, log_table, reporting
from loglantern.queries import streams
from loglantern.schemas import (
    LOG_SCHEMA,
    LOG_COLUMNS,
    MESSAGE_SCHEMA,
    OBJECT_SCHEMA,
    RECORD_SCHEMA,
)
from loglantern.sources import objects, tables, topic
from loglantern.sources.zones import read_raw_zone, write_raw_batches
from tests.support import (
    assert_same_rows,
    time_at,
    bytes_read,
    collect_dicts,
    make_df,
    make_request,
    collect_rows,
    write_parquet,
)

TEN = "2025-03-03-10-00"
ELEVEN = "2025-03-03-11-00"
NOON = "2025-03-03-12-00"
SUCCESSFUL_REQUEST = {
    "timestamp": "2025-03-03T09:30:00",
    "endpoint": "/a",
    "status_code": 200,
}
FAILED = SUCCESSFUL_REQUEST | {"status_code": 500}
# Intentionally truncated.
CUT_OFF = '[{"endpoint": "/a'


def make_s3_object(
    version_id: int, key: str, content: object, bucket: str = "site"
) -> dict:
    body = content if isinstance(content, str) else json.dumps(content)
    identifiers = {"version_id": version_id, "bucket": bucket, "object_key": key}
    return identifiers | {"last_modified": time_at(), "body": body}


def make_batch_object(version_id: int, batch_id: str, content: object) -> dict:
    return make_s3_object(version_id, f"raw/logs_{batch_id}.json", content)


def make_snapshot_object(
    version_id: int, batch_id: str, content: object, bucket: str = "site"
) -> dict:
    return make_s3_object(
        version_id, f"processed/results_{batch_id}.json", content, bucket
    )


def read_snapshot_bodies(spark, zones) -> dict:
    current_df = get_current_versions(
        SNAPSHOT.select(hourly.read_saved_snapshots(spark, zones))
    )
    return {
        row["batch_id"]: json.loads(row["body"]) for row in collect_dicts(current_df)
    }


def test_rerun_overwrites_all_three_reports(spark, tmp_path, zones):
    slow_request = make_request(
        timestamp="2025-03-03T10:00:00+01:00", response_time_ms=501
    )
    write_parquet(
        tmp_path / "first.parquet",
        [slow_request | {"endpoint": "/old"}] * 3,
        RECORD_SCHEMA,
    )
    (tmp_path / "second.json").write_text(
        json.dumps([slow_request, slow_request | {"response_time_ms": 500}])
    )
    reporting.process_logs(spark, str(tmp_path / "first.parquet"), zones)
    reporting.process_logs(spark, str(tmp_path / "second.json"), zones, "json")
    saved_reports = {
        name: collect_rows(spark.read.parquet(zones.processed(name)))
        for name in ("error_rates", "status_codes", "slow_requests")
    }
    assert saved_reports == {
        "error_rates": [("/a", 2, 0, 500.5)],
        "status_codes": [(200, 2)],
        "slow_requests": [(time_at(hours=9), "/a", "GET", 200, 501)],
    }


def test_write_report_supports_single_file_output(spark, tmp_path):
    tables.write_report(
        spark.range(100).repartition(5), str(tmp_path / "one"), single_file=True
    )
    assert len(list((tmp_path / "one").glob("*.parquet"))) == 1


def test_published_messages_preserve_all_rows(spark, awkward_folder, awkward_tables):
    messages = collect_dicts(streams.publish_log_messages(spark, awkward_folder))
    for row in messages:
        assert row["topic"] == "api-logs"
        assert json.loads(row["message"]) == {name: row[name] for name in LOG_COLUMNS}
    expected = [
        (
            row["timestamp"] and row["timestamp"].replace(tzinfo=None).isoformat(),
            *list(row.values())[1:],
        )
        for row in awkward_tables["api_logs"]
    ]
    assert_same_rows(
        [tuple(row[name] for name in LOG_COLUMNS) for row in messages], expected
    )


def test_repeated_sends_do_not_reuse_offsets(spark, tmp_path):
    logs = make_df(
        spark,
        [make_request(), make_request(), make_request(timestamp=None, endpoint='"\t')],
    )
    for _ in range(2):
        topic.send_messages(encode_messages(logs), str(tmp_path / "topic"))
    messages = tables.read_table(spark, str(tmp_path / "topic"), MESSAGE_SCHEMA)
    assert messages.select("msg_partition", "msg_offset").distinct().count() == 6
    assert set(
        collect_rows(delivery.topic_delivery_audit(messages).select("missing_offsets"))
    ) == {(0,)}
    assert_same_rows(decode_messages(messages).select(*LOG_COLUMNS), logs.union(logs))


def test_parses_kafka_addresses_and_converts_rows(spark):
    assert topic.parse_kafka_address("kafka://a:1,b:2/logs") == ("a:1,b:2", "logs")
    assert topic.parse_kafka_address("kafka://a:1") == ("a:1", "api-logs")
    assert topic.parse_kafka_address("s3a://bucket/messages") is None
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    messages = topic.from_kafka_rows(
        spark.createDataFrame([(None, b"{}", 3, 9, time_at())], kafka_schema)
    )
    assert messages.schema == MESSAGE_SCHEMA
    assert collect_rows(messages) == [(3, 9, time_at(), b"{}")]


def test_rewriting_raw_batch_overwrites_only_that_batch(spark, zones):
    initial_rows = [
        make_request(timestamp=time_at(hours=10)),
        make_request(timestamp=time_at(hours=11)),
        make_request(timestamp=None),
    ]
    write_raw_batches(make_df(spark, initial_rows), zones)
    write_raw_batches(
        make_df(
            spark, [make_request(timestamp=time_at(hours=10), endpoint="/new")] * 2
        ),
        zones,
    )
    write_raw_batches(make_df(spark, [make_request(endpoint="/named")]), zones, NOON)
    assert_same_rows(
        read_raw_zone(spark, zones).select("batch_id", "endpoint"),
        [
            (TEN, "/new"),
            (TEN, "/new"),
            (ELEVEN, "/a"),
            (NOON, "/named"),
            ("undated", "/a"),
        ],
    )
    assert collect_rows(read_raw_zone(spark, zones, ELEVEN).select("timestamp")) == [
        (time_at(hours=11),)
    ]
    assert read_raw_zone(spark, zones, "2025-01-01-00-00").count() == 0


def test_hourly_pipeline_saves_snapshots_alerts_and_failures(spark, zones, caplog):
    raw_objects = [
        make_batch_object(1, TEN, [FAILED]),
        make_batch_object(2, ELEVEN, []),
        make_batch_object(3, NOON, CUT_OFF),
    ]
    hourly.run_hourly_pipeline(make_df(spark, raw_objects, OBJECT_SCHEMA), zones)
    error_stats = {
        "endpoint": "/a",
        "total_requests": 1,
        "error_count": 1,
        "error_rate": 100.0,
    }
    expected = {TEN: [error_stats | {"avg_response_time_ms": None}], ELEVEN: []}
    assert read_snapshot_bodies(spark, zones) == expected
    assert collect_rows(hourly.read_failed_batches(spark, zones)) == [("site", NOON, 3)]
    assert "1 failed batches" in caplog.text
    message = "HIGH ERROR RATE: /a has 100.0% error rate"
    assert collect_rows(hourly.read_batch_alerts(spark, zones).select("message")) == [
        (message,)
    ]

    updated_df = make_df(
        spark,
        [
            *raw_objects,
            make_batch_object(4, ELEVEN, [FAILED]),
            make_batch_object(5, NOON, []),
        ],
        OBJECT_SCHEMA,
    )
    hourly.run_hourly_pipeline(updated_df, zones, NOON)
    assert read_snapshot_bodies(spark, zones) == expected | {NOON: []}
    hourly.run_hourly_pipeline(updated_df, zones, TEN, Thresholds(max_error_rate=100))
    assert hourly.read_batch_alerts(spark, zones).count() == 0
    assert hourly.read_failed_batches(spark, zones).count() == 0


def test_failed_batch_stays_pending_and_reruns_are_idempotent(spark, zones):
    raw_objects = [
        make_batch_object(1, TEN, [FAILED]),
        make_batch_object(2, ELEVEN, CUT_OFF),
    ]
    for _ in range(2):
        hourly.run_hourly_pipeline(make_df(spark, raw_objects, OBJECT_SCHEMA), zones)
    snapshots_df = hourly.read_saved_snapshots(spark, zones)
    assert collect_rows(snapshots_df.select("version_id")) == [(1,)]
    assert spark.read.parquet(zones.analytics(hourly.BATCH_OUTCOMES)).count() == 2
    pending_df = oversight.unprocessed_batches(
        make_df(spark, raw_objects, OBJECT_SCHEMA), snapshots_df
    )
    assert collect_rows(pending_df.select("batch_id")) == [(ELEVEN,)]
    health_df = snapshots.health_status(snapshots.parse_latest_snapshots(snapshots_df))
    assert collect_rows(health_df) == [("site", TEN, "ALERT", 1)]

    hourly.run_hourly_pipeline(
        make_df(spark, [make_batch_object(3, TEN, CUT_OFF)], OBJECT_SCHEMA), zones
    )
    assert hourly.read_saved_snapshots(spark, zones).isEmpty()


def test_versions_are_selected_without_sorting_or_reading_bodies(spark, tmp_path):
    rows = [
        make_batch_object(1, TEN, []),
        make_batch_object(2, TEN, [SUCCESSFUL_REQUEST]),
        make_snapshot_object(3, TEN, []),
        make_snapshot_object(4, NOON, []),
    ]
    write_parquet(tmp_path / "objects.parquet", rows, OBJECT_SCHEMA)
    objects_df = objects.read_objects(spark, str(tmp_path))
    latest_df = snapshots.parse_latest_snapshots(objects_df)
    for df in (batches.get_current_batches(objects_df), latest_df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan and "Exchange hashpartitioning" not in plan
    assert f">= processed/results_{NOON}.json" in plan
    assert collect_rows(latest_df.select("version_id")) == [(4,)]


@pytest.mark.parametrize("max_ranges", [2, 32])
def test_inactive_bucket_does_not_widen_scan_range(
    spark, tmp_path, monkeypatch, max_ranges
):
    monkeypatch.setattr(snapshots, "MAX_RANGES", max_ranges)
    rng = random.Random(0)
    batch_ids = [f"2025-03-{day:02}-00-00" for day in range(1, 31)]
    for day, batch_id in enumerate(batch_ids):
        elements = [{"endpoint": rng.randbytes(200_000).hex()}]
        rows = [make_snapshot_object(10 * day, batch_id, elements, "busy")]
        rows += [make_snapshot_object(10 * day + 1, batch_id, [], "lagging")] * (
            day < 29
        )
        rows += [make_snapshot_object(10 * day + 2, batch_id, [], "retired")] * (
            day == 0
        )
        write_parquet(tmp_path / f"{day}.parquet", rows, OBJECT_SCHEMA)
    objects_df = objects.read_objects(spark, str(tmp_path))
    bytes_before = bytes_read(spark)
    health_df = snapshots.health_status(snapshots.parse_latest_snapshots(objects_df))
    latest_by_bucket = {
        "busy": batch_ids[29],
        "lagging": batch_ids[28],
        "retired": batch_ids[0],
    }
    assert_same_rows(
        health_df,
        [(*snapshot_key, "HEALTHY", 0) for snapshot_key in latest_by_bucket.items()],
    )
    assert (
        bytes_read(spark) - bytes_before < 4 * (tmp_path / "0.parquet").stat().st_size
    )


def test_skewed_hour_of_duplicate_rows_is_split_into_balanced_files(spark, zones):
    row_id = col("id")
    timestamp = timestamp_seconds(
        when(row_id % 3 == 0, 0).otherwise(3600 + row_id * 10)
    )
    columns = {name: lit(value).alias(name) for name, value in make_request().items()}
    logs = spark.range(9000, numPartitions=30).select(
        *(columns | {"timestamp": timestamp.alias("timestamp")}).values()
    )
    write_raw_batches(logs, zones, file_rows=500)
    row_counts = [
        len(file.read_text().splitlines())
        for file in Path(zones.raw()).glob("*/part-*")
    ]
    assert sum(row_counts) == 9000 and max(row_counts) <= 1000


def test_plain_files_are_processed_and_exported_end_to_end(spark, tmp_path, zones):
    bucket_dir = tmp_path / "in" / "site a+b"
    (bucket_dir / "raw").mkdir(parents=True)
    (bucket_dir / "raw" / f"logs_{TEN}.json").write_text(
        json.dumps([FAILED, SUCCESSFUL_REQUEST], indent=2)
    )
    (bucket_dir / "raw" / "notes.txt").write_text("no batch")
    raw_df = objects.read_object_files(spark, str(tmp_path / "in" / "*"), "raw")
    assert batches.read_raw_batches(raw_df, TEN).count() == 2
    hourly.run_hourly_pipeline(raw_df, zones)
    objects.export_object_files(
        hourly.read_saved_snapshots(spark, zones), str(tmp_path / "out")
    )

    export_path = tmp_path / "out" / "site a+b" / "processed" / f"results_{TEN}.json"
    assert json.loads(export_path.read_text())[0]["error_rate"] == 50.0
    processed_df = objects.read_object_files(
        spark, str(export_path.parents[1]), "processed"
    )
    health_df = snapshots.health_status(snapshots.parse_latest_snapshots(processed_df))
    assert collect_rows(health_df) == [("site a+b", TEN, "ALERT", 1)]


def test_export_rejects_path_traversal(spark, tmp_path):
    traversal_df = make_df(
        spark, [make_s3_object(1, "processed/x.json", [], bucket="..")], OBJECT_SCHEMA
    )
    with pytest.raises(Exception, match="not a safe file name"):
        objects.export_object_files(traversal_df, str(tmp_path / "out"))


def test_only_latest_snapshot_is_checked(spark, zones):
    breaching_stats = [
        {"endpoint": None, "error_rate": 31, "avg_response_time_ms": 500}
    ]
    rows = [
        make_snapshot_object(9, TEN, breaching_stats, "recovered"),
        make_snapshot_object(1, ELEVEN, [], "recovered"),
        make_snapshot_object(2, TEN, breaching_stats, "broken"),
        make_snapshot_object(3, ELEVEN, CUT_OFF, "broken"),
        make_snapshot_object(4, TEN, breaching_stats, "failing"),
        make_s3_object(5, "processed/", "", "new"),
    ]
    objects_df = make_df(spark, rows, OBJECT_SCHEMA)
    assert_same_rows(
        snapshots.health_status(snapshots.parse_latest_snapshots(objects_df)),
        [
            ("recovered", ELEVEN, "HEALTHY", 0),
            ("broken", ELEVEN, "UNREADABLE", 0),
            ("failing", TEN, "ALERT", 1),
            ("new", None, "NO_DATA", 0),
        ],
    )
    alerts_df = hourly.check_alerts(objects_df, zones).select("bucket", "message")
    assert collect_rows(alerts_df) == [
        ("failing", "HIGH ERROR RATE: None has 31.0% error rate")
    ]
    quarantined_df = spark.read.parquet(zones.quarantine(hourly.UNREADABLE_SNAPSHOTS))
    assert collect_rows(quarantined_df.select("bucket", "version_id")) == [
        ("broken", 3)
    ]
    assert snapshots.parse_snapshots(objects_df, TEN).count() == 3
    empty_df = objects.read_objects(spark, zones.processed("absent"))
    assert hourly.check_alerts(empty_df, zones).isEmpty()


def test_invalid_batches_are_quarantined_with_their_bodies(spark, zones):
    mistyped_body = json.dumps([SUCCESSFUL_REQUEST, {"status_code": "200"}])
    rows = [
        make_batch_object(1, TEN, CUT_OFF),
        make_batch_object(2, TEN, [SUCCESSFUL_REQUEST]),
        make_batch_object(3, ELEVEN, mistyped_body),
    ]
    hourly.validate_raw_zone(
        make_df(spark, [*rows, make_batch_object(4, NOON, "")], OBJECT_SCHEMA), zones
    )
    quarantined_df = spark.read.parquet(zones.quarantine(hourly.INVALID_BATCHES))
    assert_same_rows(
        quarantined_df.select("version_id", "verdict", "body"),
        [(3, "BAD_RECORDS", mistyped_body), (4, "MALFORMED", "")],
    )


def test_reloading_batch_replaces_its_rows_in_all_date_partitions(spark, zones):
    def read_batch_dates():
        return collect_rows(
            log_table.read_log_table(spark, zones).select("batch_id", "log_date")
        )

    late_record = SUCCESSFUL_REQUEST | {"timestamp": "2025-03-01T23:00:00"}
    undated_record = SUCCESSFUL_REQUEST | {"timestamp": "?"}
    raw_objects = [
        make_batch_object(1, TEN, [SUCCESSFUL_REQUEST, late_record, undated_record]),
        make_batch_object(2, ELEVEN, [SUCCESSFUL_REQUEST]),
        make_batch_object(3, NOON, CUT_OFF),
    ]
    monday = time_at().date()
    saturday = time_at(days=-2).date()
    for _ in range(2):
        log_table.load_log_table(make_df(spark, raw_objects, OBJECT_SCHEMA), zones)
        assert_same_rows(
            read_batch_dates(),
            [(TEN, monday), (TEN, saturday), (TEN, None), (ELEVEN, monday)],
        )
    malformed_df = spark.read.parquet(zones.quarantine(hourly.MALFORMED_BATCHES))
    assert collect_rows(malformed_df.select("batch_id")) == [(NOON,)]

    log_table.load_log_table(
        make_df(
            spark,
            [*raw_objects, make_batch_object(4, TEN, [SUCCESSFUL_REQUEST] * 2)],
            OBJECT_SCHEMA,
        ),
        zones,
        TEN,
    )
    assert_same_rows(
        read_batch_dates(), [(TEN, monday), (TEN, monday), (ELEVEN, monday)]
    )

    def read_quarantined_batch_ids():
        return collect_rows(
            hourly.read_parse_failures(spark, zones, hourly.MALFORMED_BATCHES).select(
                "batch_id"
            )
        )

    assert read_quarantined_batch_ids() == [(NOON,)]
    log_table.load_log_table(
        make_df(spark, [make_batch_object(5, NOON, [])], OBJECT_SCHEMA), zones
    )
    assert read_quarantined_batch_ids() == []


def test_retry_after_interrupted_overwrite_preserves_other_batches(
    spark, zones, monkeypatch
):
    raw_objects = [
        make_batch_object(1, TEN, [SUCCESSFUL_REQUEST]),
        make_batch_object(2, ELEVEN, [SUCCESSFUL_REQUEST] * 2),
    ]
    log_table.load_log_table(make_df(spark, raw_objects, OBJECT_SCHEMA), zones)

    def delete_partition_and_fail(_, path, *__):
        shutil.rmtree(f"{path}/log_date=2025-03-03")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "overwrite_partitions", delete_partition_and_fail)
        log_table.load_log_table(make_df(spark, raw_objects, OBJECT_SCHEMA), zones, TEN)
    log_table.load_log_table(make_df(spark, raw_objects, OBJECT_SCHEMA), zones, TEN)
    logs = log_table.read_log_table(spark, zones)
    assert_same_rows(logs.select("batch_id"), [(TEN,), (ELEVEN,), (ELEVEN,)])


def test_reload_merge_and_retention_handle_years_0_and_10000(spark, zones):
    timestamps = ["0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-01:00"]
    records = [make_request(timestamp=timestamp) for timestamp in timestamps]
    for _ in range(2):
        log_table.load_log_table(
            make_df(spark, [make_batch_object(1, TEN, records)], OBJECT_SCHEMA), zones
        )
    merge_stats = log_table.merge_records(
        make_df(spark, records * 2, RECORD_SCHEMA), zones
    )
    assert collect_rows(merge_stats.drop("log_date")) == [(1, 1, 2)] * 2
    log_table.expire_old_logs(spark, zones)
    retention_df = log_table.describe_retention(spark, zones)
    counts_df = retention_df.selectExpr(
        "string(log_date)", "rows_kept", "requests_summarised"
    )
    assert_same_rows(counts_df, [("0000-12-31", 0, 2), ("+10000-01-01", 2, 0)])


def test_loading_new_batch_does_not_rewrite_existing_files(spark, zones):
    log_table.load_log_table(
        make_df(
            spark, [make_batch_object(1, TEN, [SUCCESSFUL_REQUEST])], OBJECT_SCHEMA
        ),
        zones,
    )
    existing_files = set(log_table.read_log_table(spark, zones).inputFiles())
    log_table.load_log_table(
        make_df(
            spark, [make_batch_object(2, ELEVEN, [SUCCESSFUL_REQUEST])], OBJECT_SCHEMA
        ),
        zones,
    )
    assert existing_files < set(log_table.read_log_table(spark, zones).inputFiles())


def test_load_interrupted_before_append_can_be_retried(spark, zones, monkeypatch):
    raw_df = make_df(
        spark, [make_batch_object(1, TEN, [SUCCESSFUL_REQUEST] * 2)], OBJECT_SCHEMA
    )
    original_append = tables.append_partitions

    def fail_on_log_table_append(rows, path, column):
        return (
            1 / 0
            if path == zones.processed(log_table.LOG_TABLE)
            else original_append(rows, path, column)
        )

    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(tables, "append_partitions", fail_on_log_table_append)
            log_table.load_log_table(raw_df, zones)
        log_table.load_log_table(raw_df, zones)
        assert log_table.read_log_table(spark, zones).count() == 2


def test_reload_does_not_restore_expired_rows(spark, zones):
    expired_record = SUCCESSFUL_REQUEST | {"timestamp": "2025-01-01T00:00:00"}
    first_batch = make_batch_object(1, TEN, [SUCCESSFUL_REQUEST, expired_record])
    late_batch = make_batch_object(2, ELEVEN, [expired_record])
    for raw_objects in (
        [first_batch],
        [first_batch, late_batch],
        [first_batch, late_batch],
    ):
        log_table.load_log_table(make_df(spark, raw_objects, OBJECT_SCHEMA), zones)
        log_table.expire_old_logs(spark, zones)
    retention_df = log_table.describe_retention(spark, zones)
    assert_same_rows(
        retention_df.select("rows_kept", "requests_summarised"), [(1, 0), (0, 2)]
    )


def test_merge_keeps_larger_duplicate_count_and_is_idempotent(spark, zones):
    log_table.import_logs(
        make_df(spark, [make_request()] * 2 + [make_request(endpoint=None)] * 3), zones
    )
    raw_record = make_request(timestamp="2025-03-03T01:00:00+01:00")
    incoming_records = [raw_record] * 5 + [
        raw_record | {"endpoint": None},
        raw_record | {"timestamp": "?"},
    ]
    merge_stats = log_table.merge_records(
        make_df(spark, incoming_records, RECORD_SCHEMA), zones
    )
    assert_same_rows(merge_stats, [(time_at().date(), 5, 3, 8), (None, 0, 1, 1)])
    merge_stats = log_table.merge_records(
        make_df(spark, incoming_records, RECORD_SCHEMA), zones
    )
    assert_same_rows(merge_stats, [(time_at().date(), 8, 0, 8), (None, 1, 0, 1)])


@pytest.mark.parametrize(
    "stop_in", ["overwrite_partitions", "vacate_dates", "half_emptied"]
)
def test_retention_handles_interruption_and_late_arriving_rows(
    spark, tmp_path, zones, monkeypatch, stop_in
):
    expired_df = make_df(spark, [make_request(status_code=500), make_request()])
    log_table.import_logs(expired_df, zones)
    log_table.import_logs(expired_df, zones)
    recent_rows = [
        make_request(timestamp=time_at(days=1)),
        make_request(timestamp=time_at(days=14)),
        make_request(timestamp=None),
    ]
    log_table.import_logs(make_df(spark, recent_rows), zones)

    def simulate_interruption(*_):
        if stop_in == "half_emptied":
            next(
                (tmp_path / "zones/processed/api_logs").glob("*=2025-03-03/*.parquet")
            ).unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            tables,
            "vacate_dates" if stop_in == "half_emptied" else stop_in,
            simulate_interruption,
        )
        log_table.expire_old_logs(spark, zones)
    expected_retained = [
        (time_at(days=1).date(), 1, 0, 0, 0),
        (time_at(days=14).date(), 1, 0, 0, 0),
        (None, 1, 0, 0, 0),
    ]
    log_table.expire_old_logs(spark, zones)
    assert_same_rows(
        log_table.describe_retention(spark, zones),
        [(time_at().date(), 0, 1, 4, 2), *expected_retained],
    )

    log_table.import_logs(expired_df, zones)
    for _ in range(2):
        log_table.expire_old_logs(spark, zones)
    assert_same_rows(
        log_table.describe_retention(spark, zones),
        [(time_at().date(), 0, 1, 6, 3), *expected_retained],
    )
    assert log_table.read_hourly_summaries(spark, zones).first()["latency_sum"] == 600


def test_backfill_replaces_whole_batches_and_is_idempotent(spark, zones):
    elements = [{"endpoint": "/a", "total_requests": 9}, {"endpoint": "/gone"}]
    batch_ids = [TEN, ELEVEN, NOON, "2025-03-04-10-00"]
    snapshot_objects = [
        make_snapshot_object(version_id, batch_id, elements)
        for version_id, batch_id in enumerate(batch_ids)
    ]
    history.import_snapshots(make_df(spark, snapshot_objects, OBJECT_SCHEMA), zones)
    raw_objects = [
        make_batch_object(1, TEN, [SUCCESSFUL_REQUEST]),
        make_batch_object(2, NOON, CUT_OFF),
        make_batch_object(3, batch_ids[3], []),
    ]
    unchanged_rows = [
        (batch_id, endpoint, "STORED")
        for batch_id in (ELEVEN, NOON)
        for endpoint in ("/a", "/gone")
    ]
    for _ in range(2):
        history.backfill_batches(make_df(spark, raw_objects, OBJECT_SCHEMA), zones)
        history_df = history.read_history(spark, zones).select(
            "batch_id", "endpoint", "origin"
        )
        assert_same_rows(history_df, [(TEN, "/a", "RECOMPUTED"), *unchanged_rows])


def test_latency_sketches_persist_across_incremental_updates(spark, zones):
    reporting.update_latency_sketches(make_df(spark, [make_request()] * 2), zones)
    next_day_df = make_df(
        spark,
        [make_request(timestamp=time_at(days=1), response_time_ms=0)] * 3,
        LOG_SCHEMA,
    )
    stats_by_date = {
        row["log_date"]: row
        for row in collect_dicts(reporting.update_latency_sketches(next_day_df, zones))
    }
    assert len(stats_by_date) == 3
    assert (
        stats_by_date[None]["measured_requests"],
        stats_by_date[None]["p50_ms"],
    ) == (5, 0.0)
    assert stats_by_date[None]["p99_ms"] == pytest.approx(100, rel=0.01)

"""Tests for the file-based pipeline and failed batch recovery. Corrupt payloads are synthetic."""

import json
import os
from contextlib import suppress
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loglantern.operators.salvage import split_elements
from loglantern.plans import buckets, hourly, recovery
from loglantern.queries import inputs, storage
from loglantern.schemas import OBJECT_SCHEMA
from loglantern.sources import files, named_files
from loglantern.sources.zones import UNDATED_BATCH_ID, read_raw_zone
from tests.support import (
    assert_same_rows,
    time_at,
    bytes_read,
    with_read_counter,
    make_df,
    make_request,
    collect_rows,
    write_data_folder,
)
from tests.test_jobs import (
    ELEVEN,
    FAILED,
    SUCCESSFUL_REQUEST,
    NOON,
    TEN,
    make_batch_object,
)

JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | st.text('[]{}",:\\é\n')
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(st.text("a]"), inner),
    max_leaves=6,
)


def put_object(bucket: Path, key: str, body: str, mtime: int) -> Path:
    file = bucket / key
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(body)
    os.utime(file, (mtime, mtime))
    return file


def test_backfill_writes_only_pending_batches_and_resumes_after_failure(
    spark, tmp_path, zones, monkeypatch
):
    bucket = tmp_path / "sites" / "site a+b"
    corrupt_batch_id = "2025-03-03-13-00"
    for batch_id, body in {
        TEN: [FAILED],
        ELEVEN: [FAILED, SUCCESSFUL_REQUEST],
        NOON: [],
    }.items():
        put_object(bucket, f"raw/logs_{batch_id}.json", json.dumps(body), 100)
    put_object(bucket, f"raw/logs_{corrupt_batch_id}.json", "", 100)
    put_object(bucket, f"raw/logs_{TEN}.json.tmp", "[]", 100)
    current_snapshot = put_object(bucket, f"processed/results_{TEN}.json", "", 100)
    stale_snapshot = put_object(bucket, f"processed/results_{ELEVEN}.json", "[]", 99)

    def run_backfill() -> list[str]:
        result_df = buckets.process_pending_batches(
            spark, files.list_bucket_locations(spark, f"{bucket.parent}/*"), zones
        )
        return [
            row[0]
            for row in collect_rows(result_df.orderBy("batch_id").select("outcome"))
        ]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(named_files, "write_arrays", lambda *_: 1 / 0)
        run_backfill()
    assert run_backfill() == ["SKIPPED", "PROCESSED", "PROCESSED", "FAILED"]
    assert (current_snapshot.read_text(), current_snapshot.stat().st_mtime) == ("", 100)
    assert json.loads(stale_snapshot.read_text())[0]["error_rate"] == 50.0
    assert len(list((bucket / "processed").iterdir())) == 3
    assert collect_rows(hourly.read_batch_alerts(spark, zones).select("batch_id")) == [
        (ELEVEN,)
    ]
    assert collect_rows(
        hourly.read_failed_batches(spark, zones).select("batch_id")
    ) == [(corrupt_batch_id,)]

    put_object(bucket, f"raw/logs_{corrupt_batch_id}.json", "[]", 200)
    assert run_backfill() == ["SKIPPED", "SKIPPED", "SKIPPED", "PROCESSED"]


@pytest.mark.parametrize(
    "stops", [False, True], ids=["the run ends", "the run is stopped"]
)
def test_batch_overwritten_mid_run_is_reprocessed_on_next_run(
    spark, tmp_path, zones, monkeypatch, stops
):
    bucket = tmp_path / "site"
    key = f"raw/logs_{TEN}.json"
    original_write = named_files.write_arrays
    put_object(bucket, key, json.dumps([SUCCESSFUL_REQUEST, SUCCESSFUL_REQUEST]), 100)

    def overwrite_input_then_write(*args):
        put_object(
            bucket,
            key,
            json.dumps([FAILED, FAILED | {"endpoint": "/b"}]),
            101 if stops else 99,
        )
        original_write(*args)
        if stops:
            raise InterruptedError

    def run_backfill() -> list[tuple]:
        return collect_rows(
            buckets.process_pending_batches(spark, [str(bucket)], zones).select(
                "reason", "outcome"
            )
        )

    def read_error_count() -> int:
        elements = json.loads((bucket / f"processed/results_{TEN}.json").read_text())
        return sum(element["error_count"] for element in elements)

    with monkeypatch.context() as patch, suppress(InterruptedError):
        patch.setattr(named_files, "write_arrays", overwrite_input_then_write)
        run_backfill()
    assert read_error_count() == 0
    assert run_backfill() == [("UNFINISHED" if stops else "REWRITTEN", "PROCESSED")]
    assert (
        read_error_count() == 2 and hourly.read_batch_alerts(spark, zones).count() == 2
    )
    assert run_backfill() == [(None, "SKIPPED")]


def test_landing_rerun_overwrites_only_affected_snapshots(spark, zones):
    initial_logs = [
        make_request(timestamp=time_at(hours=10)),
        make_request(timestamp=time_at(hours=11)),
        make_request(timestamp=None),
    ]
    assert buckets.run_landing_pipeline(make_df(spark, initial_logs), zones).isEmpty()
    unaffected_snapshot = Path(zones.root, f"processed/results_{TEN}.json")
    original_mtime_ns = unaffected_snapshot.stat().st_mtime_ns
    alerts_df = buckets.run_landing_pipeline(
        make_df(spark, [make_request(timestamp=time_at(hours=11), status_code=400)]),
        zones,
    )
    assert collect_rows(alerts_df.select("batch_id", "rule")) == [
        (ELEVEN, "HIGH_ERROR_RATE")
    ]
    assert (
        unaffected_snapshot.stat().st_mtime_ns == original_mtime_ns
        and len(list(unaffected_snapshot.parent.iterdir())) == 2
    )


def test_landing_reads_logs_once_to_count_and_once_to_write(spark, zones):
    logs_df, rows_read = with_read_counter(
        make_df(spark, [make_request(timestamp=time_at(hours=n)) for n in range(3)])
    )
    buckets.run_landing_pipeline(logs_df, zones)
    assert rows_read.value == 2 * 3


def test_landed_batches_are_read_once_for_snapshots_and_counts(
    spark, tmp_path, zones, monkeypatch
):
    logs = [
        make_request(timestamp=time_at(hours=10)),
        make_request(timestamp=None),
    ] * 10_000
    folder = write_data_folder(tmp_path / "data", api_logs=logs)
    monkeypatch.setattr(inputs, "scratch_zones", lambda _: zones)
    bytes_before = bytes_read(spark)
    summary_df = storage.land_to_alerts_job(spark, folder).select(
        "batch_id", "landed_records"
    )
    assert_same_rows(summary_df, [(TEN, 10_000), (UNDATED_BATCH_ID, 10_000)])
    landed_bytes = sum(
        file.stat().st_size for file in Path(zones.raw()).glob("*/part-*")
    )
    assert landed_bytes <= bytes_read(spark) - bytes_before < 1.25 * landed_bytes


@pytest.mark.parametrize("hours_fit", [True, False], ids=["pinned", "saved"])
def test_landing_reports_written_record_count_per_batch(
    spark, zones, monkeypatch, hours_fit
):
    if not hours_fit:
        monkeypatch.setattr("loglantern.session.PINNED_ROWS", 0)
    null_record = dict.fromkeys(make_request())
    logs = [
        null_record,
        null_record | {"timestamp": time_at(hours=10)},
        make_request(timestamp=time_at(hours=10.5)),
    ] * 2
    runs = [
        (logs, [(TEN, 4), (UNDATED_BATCH_ID, 2)]),
        ([null_record], [(UNDATED_BATCH_ID, 1)]),
        ([], []),
    ]
    for rows, expected_counts in runs:
        buckets.run_landing_pipeline(make_df(spark, rows), zones)
        assert_same_rows(buckets.read_last_landing(spark, zones), expected_counts)
    raw_counts_df = read_raw_zone(spark, zones).groupBy("batch_id").count()
    assert_same_rows(raw_counts_df, [(TEN, 4), (UNDATED_BATCH_ID, 1)])


@given(st.lists(JSON_VALUES, max_size=4), st.data())
def test_recovers_complete_objects_from_truncated_array(values, data):
    body = json.dumps(values, indent=data.draw(st.sampled_from([None, 1])))
    corruption_type, all_elements = split_elements(body)
    assert (corruption_type, [json.loads(text) for text in all_elements]) == (
        "BAD_ELEMENT",
        values,
    )
    prefix_length = data.draw(st.integers(1, len(body) - 1))
    corruption_type, recovered_elements = split_elements(body[:prefix_length])
    assert corruption_type == "CUT_OFF"
    end = 0
    for index, text in enumerate(all_elements):
        end = body.index(text, end + 1) + len(text)
        if text.startswith("{"):
            assert (recovered_elements[index : index + 1] == [text]) == (
                end <= prefix_length
            )


@pytest.mark.parametrize(
    "body",
    ["", "7", '{"a": 1', "[{},]", "[{}] x", "[{} {}", "[{}, {1", "[{}, 01", "{} {}"],
)
def test_unrecoverable_json_yields_no_elements(body):
    assert split_elements(body) == ("UNREADABLE", [])


def test_recovered_records_are_written_counted_and_replaced_on_rerun(spark, zones):
    empty_batch_id = "2025-03-04-00-00"
    valid_batch_id = "2025-03-04-01-00"
    mixed_records = [
        SUCCESSFUL_REQUEST,
        {"status_code": "200"},
        7,
        [SUCCESSFUL_REQUEST],
        {"endpoint": "]", "timestamp": "?"},
        SUCCESSFUL_REQUEST,
    ]
    raw_objects = [
        make_batch_object(1, TEN, mixed_records),
        make_batch_object(2, ELEVEN, SUCCESSFUL_REQUEST),
        make_batch_object(3, NOON, json.dumps([FAILED, SUCCESSFUL_REQUEST])[:-2]),
    ]
    raw_objects += [
        make_batch_object(4, empty_batch_id, ""),
        make_batch_object(5, valid_batch_id, "[{},"),
        make_batch_object(6, valid_batch_id, [SUCCESSFUL_REQUEST]),
    ]
    recovery.salvage_batches(make_df(spark, raw_objects, OBJECT_SCHEMA), zones)

    def read_recovered():
        return recovery.read_recovered_records(spark, zones).select(
            "batch_id", "position", "damage", "timestamp"
        )

    event_time = time_at(hours=9, minutes=30)
    other_batch_rows = [
        (ELEVEN, 1, "LONE_OBJECT", event_time),
        (NOON, 1, "CUT_OFF", event_time),
    ]
    target_batch_rows = [
        (TEN, 1, "BAD_ELEMENT", event_time),
        (TEN, 5, "BAD_ELEMENT", None),
        (TEN, 6, "BAD_ELEMENT", event_time),
    ]
    assert_same_rows(read_recovered(), target_batch_rows + other_batch_rows)
    report_df = recovery.read_salvage_report(spark, zones).select(
        "batch_id", "recovered"
    )
    assert_same_rows(report_df, [(TEN, 3), (ELEVEN, 1), (NOON, 1), (empty_batch_id, 0)])
    recovery.salvage_batches(
        make_df(
            spark,
            [*raw_objects, make_batch_object(7, TEN, [SUCCESSFUL_REQUEST])],
            OBJECT_SCHEMA,
        ),
        zones,
        TEN,
    )
    assert_same_rows(read_recovered(), other_batch_rows)

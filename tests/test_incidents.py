"""Tests for incidents, error rate changes and site monitoring, using hand-computed cases."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loglantern.operators import incidents, oversight, reliability
from loglantern.plans import hourly
from loglantern.queries import inputs
from loglantern.schemas import OBJECT_SCHEMA
from tests.support import assert_same_rows, time_at, make_df, make_request, collect_rows


def make_s3_object(bucket: str, key: str, body: object = (), version: int = 1) -> dict:
    """Build a synthetic S3 object record."""
    metadata = {"version_id": version, "bucket": bucket, "object_key": key}
    return metadata | {"last_modified": time_at(), "body": json.dumps(body)}


@pytest.fixture(scope="module")
def two_incidents(spark):
    """Return logs with errors from one client in hours 0-1, none in hour 2 and two in hour 3."""
    failing_clients_by_hour = {0: ["a", "a"], 1: ["a"], 2: [], 3: ["a", "b"]}
    rows = []
    for hour, clients in failing_clients_by_hour.items():
        timestamp = time_at(hours=hour)
        rows += [
            make_request(timestamp=timestamp, client_ip=client, status_code=500)
            for client in clients
        ]
        rows += [make_request(timestamp=timestamp, client_ip="c")] * 2
    return make_df(spark, rows)


def test_impact_distinguishes_single_and_multi_client_incidents(two_incidents):
    assert_same_rows(
        incidents.alert_episode_impact(two_incidents).drop("endpoint", "rule"),
        [
            (time_at(), time_at(hours=2), 2, 1, 3, 1.0),
            (time_at(hours=3), time_at(hours=4), 3, 2, 2, 0.5),
        ],
    )


def test_higher_threshold_raises_fewer_alerts(two_incidents):
    backtest_df = incidents.alert_threshold_backtest(
        two_incidents, [30, 40, 50], [], [1]
    )
    actual = collect_rows(
        backtest_df.select("threshold", "alerts", "episodes", "endpoint_count")
    )
    assert actual == [(30, 3, 2, 1), (40, 2, 2, 1), (50, 0, 0, 0)]


def test_rate_and_mix_effects_sum_to_error_rate_change(spark, awkward_folder):
    effects_df = reliability.error_rate_change_drivers(
        inputs.logs(spark, awkward_folder)
    )

    def weighted_average(rate_col: str, weight_col: str):
        return F.sum(col(rate_col) * col(weight_col)) / F.sum(weight_col)

    previous_rate = weighted_average("previous_error_rate", "previous_requests")
    total_effect = F.sum(col("rate_effect") + col("mix_effect"))
    daily_df = effects_df.groupBy("log_date").agg(
        weighted_average("error_rate", "total_requests") - previous_rate, total_effect
    )
    changes = collect_rows(daily_df)
    assert len(changes) > 3
    assert all(change == pytest.approx(total) for _, change, total in changes)


def test_site_freshness_distinguishes_stale_and_current_sites(spark):
    raw_objects = [
        make_s3_object("current", "raw/logs_2025-03-03-12-00.json"),
        make_s3_object("stuck", "raw/logs_2025-03-03-10-59.json"),
        make_s3_object("silent", "raw/logs_2025-03-03-09-59.json"),
    ]
    snapshots = [
        make_s3_object("current", "processed/results_2025-03-03-11-00.json"),
        make_s3_object("stuck", "processed/results_2025-03-02-10-00.json"),
        make_s3_object("unused", "processed/"),
    ]
    sites_df = oversight.site_freshness(
        make_df(spark, raw_objects, OBJECT_SCHEMA),
        make_df(spark, snapshots, OBJECT_SCHEMA),
    )
    assert_same_rows(
        sites_df.drop("newest_batch", "newest_snapshot"),
        [
            ("current", 0, 1, "CURRENT"),
            ("stuck", 2, 26, "NOT_PROCESSING"),
            ("silent", 3, None, "NOT_LANDING"),
            ("unused", None, None, "NOT_LANDING"),
        ],
    )


def test_fresh_snapshots_reconcile_with_raw_batches(spark, zones, awkward_folder):
    raw_df = inputs.table(spark, awkward_folder, "raw_objects")
    hourly.run_hourly_pipeline(raw_df, zones)
    assert oversight.reconcile_snapshots(
        raw_df, hourly.read_saved_snapshots(spark, zones)
    ).isEmpty()

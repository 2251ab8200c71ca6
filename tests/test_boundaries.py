"""Boundary-value tests with hand-computed results for both sides of each query's boundary."""

import json
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from loglantern.queries.catalog import discover_queries
from tests.support import (
    assert_same_rows,
    time_at,
    make_request,
    collect_rows,
    write_data_folder,
)
from tests.test_jobs import (
    ELEVEN,
    NOON,
    TEN,
    make_batch_object,
    make_snapshot_object,
    make_s3_object,
)

MONDAY = time_at().date()
TUESDAY = time_at(days=1).date()
MICROS_PER_MINUTE = 60_000_000


class Case(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


def make_log_case(logs: list[dict], columns: str, expected: list[tuple]) -> Case:
    return Case({"api_logs": logs}, columns, expected)


def make_topic_case(messages: list[dict], columns: str, expected: list[tuple]) -> Case:
    return Case({"log_messages": messages}, columns, expected)


def make_requests(
    count: int, error_count: int = 0, error_status: int = 400, **overrides: object
) -> list[dict]:
    return [make_request(status_code=error_status, **overrides)] * error_count + [
        make_request(**overrides)
    ] * (count - error_count)


def make_requests_with_latencies(
    *latencies: int | None, **overrides: object
) -> list[dict]:
    return [
        make_request(response_time_ms=latency, **overrides) for latency in latencies
    ]


def make_message(offset: int, received_at=time_at(), **overrides: object) -> dict:
    payload = json.dumps(
        make_request(timestamp="2025-03-03T00:00:00") | overrides
    ).encode()
    return {
        "msg_partition": 0,
        "msg_offset": offset,
        "received_at": received_at,
        "payload": payload,
    }


def element(total_requests: int, avg_latency_ms: float | None) -> list[dict]:
    return [
        {
            "total_requests": total_requests,
            "error_count": 1,
            "avg_response_time_ms": avg_latency_ms,
        }
    ]


# A 30.005% error rate rounds down to the threshold; one more error in 20,000 exceeds it.
THRESHOLD_BOUNDARY_LOGS = make_requests(20_000, 6001, endpoint="/on") + make_requests(
    20_000, 6002, endpoint=None
)
WINDOW_CLOSING_LOGS = [make_request(timestamp=time_at(days=1), endpoint="/later")]

CASES = {
    "client_sessions": make_log_case(
        [
            make_request(timestamp=time_at(minutes=m, microseconds=u))
            for m, u in [(0, 0), (30, 0), (60, 1)]
        ]
        + [make_request(client_ip=None)],
        "started_at total_requests",
        [(time_at(), 2), (time_at(minutes=60, microseconds=1), 1)],
    ),
    "client_peak_rates": make_log_case(
        make_requests(20)
        + make_requests(1, timestamp=time_at(seconds=60))
        + make_requests(20, client_ip="b")
        + make_requests(
            1, client_ip="b", timestamp=time_at(seconds=60, microseconds=-1)
        ),
        "client_ip peak_load over_limit",
        [("10.0.0.1", 20, 0), ("b", 21, 1)],
    ),
    "endpoint_transitions": make_log_case(
        [
            make_request(endpoint="/b", status_code=400),
            make_request(endpoint="/b"),
            make_request(),
        ]
        + [
            make_request(timestamp=time_at(minutes=30)),
            make_request(timestamp=time_at(hours=1, microseconds=1)),
        ],
        "from_endpoint after_error to_endpoint transitions",
        [("/a", False, "/b", 1), ("/b", False, "/b", 1), ("/b", True, "/a", 1)],
    ),
    "failure_recovery": make_log_case(
        [
            make_request(status_code=500, timestamp=time_at(microseconds=u))
            for u in (-1, 0, 5 * MICROS_PER_MINUTE)
        ]
        + [make_request(timestamp=time_at(minutes=5), status_code=399)],
        "failures recovered max_wait_seconds",
        [(3, 1, 300.0)],
    ),
    "auth_failure_streaks": make_log_case(
        make_requests(11, 10, 401)
        + make_requests(1, 1, 404)
        + make_requests(9, 9, 403, timestamp=time_at(hours=1)),
        "denials succeeded_at",
        [(10, time_at())],
    ),
    "probing_client_groups": make_log_case(
        [
            make_request(client_ip=c, endpoint=e, status_code=404)
            for c, e in ["cx", "bx", "by", "ay", "dz", "aw", "ew"]
        ]
        + [make_request(endpoint="w", status_code=399)],
        "client_ip probed_paths group_id group_size",
        [("a", 1, "a", 3), ("b", 2, "a", 3), ("c", 1, "a", 3), ("d", 1, "d", 1)],
    ),
    "daily_top_error_clients": make_log_case(
        make_requests(1, 1, client_ip="a")
        + make_requests(1, 1, client_ip=None)
        + make_requests(5, 5, 399)
        + make_requests(1, 1, client_ip="a", timestamp=time_at(days=1)),
        "log_date place client_ip previous_place",
        [(MONDAY, 1, None, None), (MONDAY, 2, "a", None), (TUESDAY, 1, "a", 2)],
    ),
    "top_clients_by_error_rate": make_log_case(
        make_requests(19, 19)
        + make_requests(20, 10, client_ip="a")
        + make_requests(40, 20, client_ip="b")
        + make_requests(32, 1, client_ip=None),
        "place client_ip error_rate_pct",
        [(1, "b", 50.0), (2, "a", 50.0), (3, None, 3.13)],
    ),
    "subnet_error_counts": make_log_case(
        [
            make_request(client_ip=ip)
            for ip in [
                "1.2.3.0",
                "1.2.3.255",
                "1.2.3.256",
                "1.2.3.04",
                " 1.2.3.4",
                None,
            ]
        ],
        "subnet total_requests client_count",
        [("1.2.3.0/24", 2, 2), (None, 4, 3)],
    ),
    "alert_episodes": make_log_case(
        THRESHOLD_BOUNDARY_LOGS
        + [
            make_request(timestamp=time_at(hours=h), endpoint=None, status_code=400)
            for h in (1, 3)
        ],
        "endpoint started_at hours",
        [(None, time_at(), 2), (None, time_at(hours=3), 1)],
    ),
    "alert_top_clients": make_log_case(
        make_requests(10, 3)
        + [
            make_request(endpoint="/b", status_code=500, client_ip=ip)
            for ip in ["c", "c", "b", "a", None]
        ],
        "place client_ip error_share",
        [(1, "c", 0.4), (2, None, 0.2), (3, "a", 0.2)],
    ),
    "rolling_endpoint_health": make_log_case(
        make_requests(3, 3)
        + make_requests(1, timestamp=time_at(hours=23))
        + make_requests(1, timestamp=time_at(hours=24)),
        "hour_start requests_24h error_rate_24h",
        [
            (time_at(), 3, 100.0),
            (time_at(hours=23), 4, 75.0),
            (time_at(hours=24), 2, 0.0),
        ],
    ),
    "error_budget_burn": make_log_case(
        make_requests(1, 1, 500, timestamp=time_at(days=-3))
        + make_requests(20, 1, 500)
        + make_requests(1, 1, 499, timestamp=time_at(days=1)),
        "month_requests month_failures exhausted",
        [(1, 1, True), (20, 1, False), (21, 1, False)],
    ),
    "error_hotspots": make_log_case(
        make_requests(10, 10, timestamp=None, method=None, client_ip=None)
        + make_requests(
            9, 9, timestamp=None, method=None, client_ip=None, endpoint="/few"
        )
        + make_requests(19, timestamp=None, method=None, client_ip=None, endpoint=None),
        "endpoint error_count lift",
        [("/a", 10, 2.0)],
    ),
    "cofailing_endpoint_groups": make_log_case(
        [
            record
            for endpoint, hours in {
                "a": range(2),
                "b": range(8),
                "c": range(20, 22),
                "d": range(20, 29),
            }.items()
            for hour in hours
            for record in make_requests(
                5, 2, 500, endpoint=endpoint, timestamp=time_at(hours=hour)
            )
        ]
        + make_requests(10, 3, 500)
        + make_requests(4, 4, 500, endpoint="/few"),
        "endpoint group_id",
        [("a", "a"), ("b", "a"), ("c", "c"), ("d", "d")],
    ),
    "endpoint_latency_percentiles": make_log_case(
        make_requests_with_latencies(*range(481, 501), 501, -1, None, endpoint=None),
        "endpoint measured_requests p50_ms p95_ms p99_ms slow_share",
        [(None, 21, 491, 500, 501, 1 / 21)],
    ),
    "latency_histogram": make_log_case(
        make_requests_with_latencies(0, 50, 51, 10_000, 10_001, -1),
        "upper_ms request_count",
        [
            (50, 2),
            (100, 1),
            (250, 0),
            (500, 0),
            (1000, 0),
            (2000, 0),
            (10_000, 1),
            (None, 1),
        ],
    ),
    "latency_shift_dates": make_log_case(
        make_requests_with_latencies(*[500] * 50)
        + make_requests_with_latencies(*[501] * 50, timestamp=time_at(days=1))
        + make_requests_with_latencies(*[500] * 50, timestamp=time_at(days=2))
        + make_requests_with_latencies(*[0] * 49, endpoint="/few")
        + make_requests_with_latencies(
            *[900] * 50, endpoint="/few", timestamp=time_at(days=1)
        ),
        "endpoint shift_date requests_before slow_share_after",
        [("/a", TUESDAY, 50, 0.5)],
    ),
    "slowest_requests_per_endpoint": make_log_case(
        make_requests_with_latencies(500, 501, endpoint=None)
        + make_requests_with_latencies(*[600] * 5)
        + make_requests_with_latencies(600, timestamp=None),
        "endpoint place timestamp",
        [
            (None, 1, time_at()),
            ("/a", 1, None),
            *[("/a", rank, time_at()) for rank in range(2, 6)],
        ],
    ),
    "daily_status_rollup": make_log_case(
        [
            make_request(status_code=code, endpoint=None)
            for code in (199, 200, 299, 300, 599, 600, None)
        ],
        "level status_2xx status_3xx status_5xx status_other",
        [(level, 2, 1, 1, 3) for level in range(4)],
    ),
    "week_over_week_change": make_log_case(
        [
            make_request(
                endpoint=name, timestamp=time_at(days=days, microseconds=micros)
            )
            for name, days, micros in [
                ("old", 0, -1),
                ("gone", 7, -1),
                ("new", 7, 0),
                (None, 0, 0),
                (None, 13, 0),
            ]
        ],
        "endpoint presence",
        [("gone", "GONE"), ("new", "NEW"), (None, "BOTH")],
    ),
    "endpoint_silences": make_log_case(
        [
            make_request(timestamp=time_at(hours=h, microseconds=u))
            for h, u in [(0, 0), (1, 0), (2, 1)]
        ]
        + [make_request(endpoint="/b", timestamp=time_at(hours=1))],
        "endpoint silent_from silent_seconds ongoing",
        [("/a", time_at(hours=1), 3600, False), ("/b", time_at(hours=1), 3600, True)],
    ),
    "peak_concurrency": make_log_case(
        make_requests_with_latencies(1000, 1001, timestamp=time_at(seconds=-1))
        + make_requests_with_latencies(5, 0),
        "hour_start requests_started peak_in_flight",
        [(time_at(hours=-1), 2, 2), (time_at(), 1, 2)],
    ),
    "seasonal_traffic_anomalies": make_log_case(
        [
            record
            for day, n in enumerate([10, 10, 10, 15, 4])
            for record in make_requests(n, timestamp=time_at(days=day))
        ],
        "request_count verdict",
        [(10, "NORMAL")] * 3 + [(15, "NORMAL"), (4, "DROP")] + [(0, "NORMAL")] * 115,
    ),
    "log_quality_report": make_log_case(
        [
            make_request(),
            make_request(),
            make_request(status_code=600),
            make_request(status_code=100, method="get", request_id=""),
        ]
        + [
            make_request(
                status_code=None, method=None, response_time_ms=-1, request_id=None
            )
        ],
        "repeated_rows incomplete_rows invalid_status negative_latency "
        "unknown_method reused_request_ids",
        [(1, 1, 1, 1, 1, 1)],
    ),
    "topic_delivery_audit": make_topic_case(
        [make_message(offset) for offset in (62, 63, 64, 64, 66, 200)],
        "message_count redelivered_rows gap_count missing_offsets largest_gap",
        [(5, 1, 2, 134, 133)],
    ),
    "ingest_lag_by_hour": make_topic_case(
        [
            make_message(n, time_at(minutes=10, microseconds=u))
            for n, u in [(0, 0), (1, 1), (1, 1)]
        ]
        + [
            make_message(2, timestamp="2025-03-03T00:00:00.000001"),
            make_message(3, timestamp=None),
        ],
        "message_count early_count late_count median_lag_us",
        [(3, 1, 1, 10 * MICROS_PER_MINUTE)],
    ),
    "list_result_snapshots": Case(
        {
            "snapshot_objects": [
                make_snapshot_object(9, TEN, []),
                make_snapshot_object(1, NOON, ""),
                make_snapshot_object(2, NOON, "é"),
                make_s3_object(3, "processed/", ""),
            ]
        },
        "batch_id version_id version_count size_bytes recency",
        [(NOON, 2, 2, 2, 1), (TEN, 9, 1, 2, 2)],
    ),
    "snapshot_daily_rollup": Case(
        {
            "snapshot_objects": [
                make_snapshot_object(9, TEN, element(99, 99)),
                make_snapshot_object(1, "2025-03-03-10-59", element(3, 100)),
                make_snapshot_object(
                    2, ELEVEN, element(1, 500) + element(4, None) + element(0, 7)
                ),
            ]
        },
        "endpoint total_requests error_count avg_response_time_ms",
        [(None, 8, 3, 200.0)],
    ),
    "missed_hourly_runs": Case(
        {
            "raw_objects": [
                make_batch_object(n, f"2025-03-03-{time}", [])
                for n, time in enumerate(["00-59", "01-00", "04-00"])
            ]
        },
        "first_missed last_missed hours_missed",
        [(time_at(hours=2), time_at(hours=3), 2)],
    ),
    "unprocessed_batches": Case(
        {
            "raw_objects": [
                make_batch_object(1, TEN, []),
                make_batch_object(2, ELEVEN, [])
                | {"last_modified": time_at(seconds=1)},
                make_batch_object(3, NOON, []),
            ],
            "snapshot_objects": [
                make_snapshot_object(1, TEN, ""),
                make_snapshot_object(2, ELEVEN, []),
            ],
        },
        "batch_id reason",
        [(ELEVEN, "OUTDATED"), (NOON, "NO_SNAPSHOT")],
    ),
    "stream_endpoint_alerts": make_log_case(
        make_requests(10, 3)
        + make_requests_with_latencies(500, 501, endpoint=None)
        + WINDOW_CLOSING_LOGS,
        "message",
        [("SLOW ENDPOINT: None avg response 500.5ms",)],
    ),
    "stream_alert_transitions": make_log_case(
        THRESHOLD_BOUNDARY_LOGS
        + make_requests(1, 1, endpoint=None, timestamp=time_at(hours=2))
        + make_requests(1, endpoint=None, timestamp=time_at(hours=5))
        + WINDOW_CLOSING_LOGS,
        "endpoint hour_start state",
        [(None, time_at(), "FIRING"), (None, time_at(hours=5), "RESOLVED")],
    ),
    "stream_sliding_error_rate": make_log_case(
        make_requests(9, 4)
        + make_requests(1, timestamp=time_at(minutes=50))
        + make_requests(10, 3, endpoint="/on")
        + WINDOW_CLOSING_LOGS,
        "endpoint period_start error_rate",
        [("/a", time_at(), 40.0)],
    ),
    "stream_slow_requests": make_topic_case(
        [
            make_message(n, response_time_ms=ms)
            for n, ms in [(0, 500), (1, 501), (1, 501), (2, "501")]
        ],
        "msg_offset",
        [(1,)],
    ),
    "stream_status_distribution": make_topic_case(
        [make_message(n, status_code=200 if n else None) for n in range(32)],
        "status_code count percentage",
        [(200, 31, 96.88), (None, 1, 3.13)],
    ),
    "stream_top_error_clients": make_topic_case(
        [
            make_message(n, client_ip=ip, status_code=code)
            for n, (ip, code) in enumerate([("a", 400), (None, 500), ("b", 399)])
        ],
        "place client_ip",
        [(1, None), (2, "a")],
    ),
    "stream_late_records": make_topic_case(
        [
            make_message(0, time_at(minutes=70, microseconds=-1)),
            make_message(1, time_at(minutes=70), status_code=400),
            make_message(2, time_at(days=-1)),
        ],
        "on_time_requests late_requests late_errors",
        [(2, 1, 1)],
    ),
    "stream_latency_outliers": Case(
        {
            "api_logs": make_requests_with_latencies(*range(1, 101))
            + make_requests_with_latencies(*range(99), endpoint="/few"),
            "log_messages": [
                make_message(0, response_time_ms=99),
                make_message(1),
                make_message(2, endpoint="/few"),
            ],
        },
        "msg_offset limit_ms",
        [(1, 99)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since each is too small to saturate the cores."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    folders = {
        name: write_data_folder(tmp_path_factory.mktemp(name), **CASES[name].tables)
        for name in selected_names
    }

    def run_case(name: str):
        return (
            discover_queries()[name](spark, folders[name])
            .select(*CASES[name].columns.split())
            .toArrow()
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_case, name) for name in selected_names}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_expected_boundary_result(results: dict[str, Future], name: str):
    assert_same_rows(collect_rows(results[name].result()), CASES[name].expected)

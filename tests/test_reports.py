"""Tests for reports and alerts on small inputs with hand-calculated expected results."""

import pytest

from loglantern.operators import alerts, records, reports, statistics
from loglantern.operators.alerts import Thresholds
from tests.support import assert_same_rows, make_df, make_request, collect_rows

# Synthetic requests: (endpoint, status code, latency in ms).
SAMPLE_REQUESTS = [
    ("/lockers", 200, 40),
    ("/lockers", 304, 21),
    ("/topup", 502, 900),
    ("/topup", 201, 701),
    ("/topup", 201, 500),
    ("/session", 401, 30),
    ("/session", 400, None),
    ("/session", 399, 10),
]


@pytest.fixture(scope="module")
def logs(spark):
    raw_records = [
        make_request(
            timestamp=f"2025-03-0{3 + index % 2}T10:00:0{index}",
            endpoint=endpoint,
            status_code=status,
            response_time_ms=latency,
            client_ip=f"10.0.0.{index % 3}",
        )
        for index, (endpoint, status, latency) in enumerate(SAMPLE_REQUESTS)
    ]
    return records.logs_from_records(spark, raw_records)


def test_standard_reports(logs):
    assert collect_rows(reports.overall_error_rate(logs)) == [(8, 3, 37.5)]
    assert collect_rows(reports.endpoint_error_rates(logs)) == [
        ("/session", 3, 2, 66.67, 20.0),
        ("/topup", 3, 1, 33.33, 700.33),
        ("/lockers", 2, 0, 0.0, 30.5),
    ]
    assert collect_rows(reports.slowest_endpoints(logs))[0] == (
        "/topup",
        700.33,
        900,
        500,
    )
    assert collect_rows(reports.status_code_distribution(logs))[:2] == [
        (200, 1, 12.5),
        (201, 2, 25.0),
    ]
    assert collect_rows(reports.traffic_by_hour(logs)) == [(10, 8, 314.57)]
    assert collect_rows(reports.top_error_clients(logs)) == [
        ("10.0.0.2", 2, 2),
        ("10.0.0.0", 3, 1),
    ]
    assert [row[-1] for row in collect_rows(reports.slow_requests(logs))] == [900, 701]
    assert [row[-1] for row in collect_rows(records.flag_errors(logs))] == [
        0,
        0,
        1,
        0,
        0,
        1,
        1,
        0,
    ]


def test_reports_from_merged_totals_match_direct_aggregation(logs):
    subsets = [logs.filter("status_code < 300"), logs.filter("status_code >= 300")]
    first_totals, second_totals = map(reports.report_totals, subsets)
    merged_reports = reports.build_standard_reports(
        reports.merge_report_totals(first_totals.union(second_totals))
    )
    assert len(merged_reports) == 6
    for name, report in merged_reports.items():
        assert_same_rows(report, getattr(reports, name)(logs), ordered=True)


def test_alert_messages(logs):
    stats = statistics.batch_endpoint_stats(logs, keys=[])
    messages = (
        alerts.endpoint_alerts(stats).orderBy("endpoint", "rule").select("message")
    )
    assert collect_rows(messages) == [
        ("HIGH ERROR RATE: /session has 66.67% error rate",),
        ("HIGH ERROR RATE: /topup has 33.33% error rate",),
        ("SLOW ENDPOINT: /topup avg response 700.33ms",),
    ]
    assert alerts.high_error_rate_alerts(stats, max_rate=50).count() == 1
    assert alerts.slow_endpoint_alerts(stats, max_avg_ms=25).count() == 2
    assert alerts.endpoint_alerts(stats, Thresholds(66.67, 700.33)).count() == 0


@pytest.mark.parametrize(
    "errors, requests, in_report, in_snapshot, fires",
    [
        (1, 32, 3.13, 3.12, False),
        (23, 160, 14.38, 14.37, False),
        (7501, 25000, 30.0, 30.0, False),
        (301, 1000, 30.1, 30.1, True),
    ],
)
def test_reports_and_snapshots_round_differently(
    spark, errors, requests, in_report, in_snapshot, fires
):
    rows = [make_request(status_code=500)] * errors + [make_request()] * (
        requests - errors
    )
    logs = make_df(spark, rows)
    stats = statistics.hourly_endpoint_stats(logs)
    assert reports.endpoint_error_rates(logs).first()["error_rate_pct"] == in_report
    assert stats.first()["error_rate"] == in_snapshot
    assert alerts.endpoint_alerts(stats).count() == fires


def test_report_handles_extreme_latencies_without_overflow(spark):
    logs = make_df(spark, [make_request(response_time_ms=2**63 - 1)] * 3)
    assert collect_rows(reports.slowest_endpoints(logs)) == [
        ("/a", 2.0**63, 2**63 - 1, 2**63 - 1)
    ]


def test_query_logs_exposes_api_logs_view(logs):
    statement = "SELECT max(response_time_ms) FROM api_logs WHERE status_code < 400"
    assert collect_rows(reports.query_logs(logs, statement)) == [(701,)]

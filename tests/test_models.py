"""Model tests using held-out data and injected patterns."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loglantern.models import anomalies, clusters, forecast, requests, routes
from loglantern.models.holdout import hold_out_last_week
from loglantern.queries import inputs
from tests.support import (
    assert_same_rows,
    time_at,
    collect_dicts,
    make_df,
    make_request,
    collect_rows,
)


@pytest.fixture(scope="module")
def logs(spark, data_root):
    return inputs.logs(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def logs_with_other_outcomes(logs):
    """The same requests, with different statuses and latencies in the last week only."""
    split = hold_out_last_week(logs)
    latency = col("response_time_ms")
    modified_test_df = split.test.withColumns(
        {"status_code": 700 - col("status_code"), "response_time_ms": latency * 9}
    )
    return split.train.union(modified_test_df).repartition(3)


def test_error_model_beats_base_rate_baseline(logs, logs_with_other_outcomes):
    scored_df = requests.predict_request_errors(logs)
    labels, probabilities = np.array(
        collect_rows(scored_df.select("is_error", "error_probability"))
    ).T
    split = hold_out_last_week(logs.filter("status_code IS NOT NULL"))
    base_rate = split.train.filter("status_code >= 400").count() / split.train.count()

    def log_loss(p):
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    assert len(labels) == split.test.count()
    assert log_loss(probabilities) <= 0.9 * log_loss(base_rate)
    rescored_df = requests.predict_request_errors(logs_with_other_outcomes)
    assert Counter(collect_rows(rescored_df.drop("is_error"))) == Counter(
        collect_rows(scored_df.drop("is_error"))
    )


def test_latency_model_beats_median_baseline(logs, logs_with_other_outcomes):
    scored_df = requests.predict_response_time(logs)
    actual, predicted = np.log1p(
        collect_rows(scored_df.select("response_time_ms", "predicted_ms"))
    ).T
    split = hold_out_last_week(logs.filter("response_time_ms >= 0"))
    median = np.log1p(split.train.agg(F.median("response_time_ms")).first()[0])
    assert len(actual) == split.test.count()
    assert np.abs(predicted - actual).mean() <= 0.7 * np.abs(median - actual).mean()
    rescored_df = requests.predict_response_time(logs_with_other_outcomes).drop(
        "response_time_ms"
    )
    assert Counter(collect_rows(rescored_df)) == Counter(
        collect_rows(scored_df.drop("response_time_ms"))
    )


@pytest.mark.parametrize(
    "history", [[], [make_request(status_code=500, response_time_ms=0)] * 50]
)
def test_predictions_exist_for_unseen_values_and_without_history(spark, history):
    unseen_request = make_request(
        timestamp=time_at(days=9), endpoint=None, method=None, client_ip=None
    )
    logs = make_df(
        spark, [*history, unseen_request, make_request(timestamp=time_at(days=9))]
    )
    probabilities = [
        row[-1] for row in collect_rows(requests.predict_request_errors(logs))
    ]
    latencies = [row[-1] for row in collect_rows(requests.predict_response_time(logs))]
    assert len(probabilities) == 2 and all(
        0 < probability < 1 for probability in probabilities
    )
    assert latencies == [0.0, 0.0]


def test_forecast_beats_constant_baseline(spark, data_root):
    logs = inputs.logs(spark, str(data_root / "sf0.1")).dropna(
        subset=["timestamp", "endpoint"]
    )
    train_df = hold_out_last_week(logs).train
    request_counts = dict(collect_rows(train_df.groupBy("endpoint").count()))
    busy_endpoints = {
        endpoint
        for endpoint, count in request_counts.items()
        if count * 100 >= sum(request_counts.values())
    }
    result = collect_rows(forecast.forecast_hourly_traffic(logs))
    assert Counter(row[0] for row in result) == dict.fromkeys(busy_endpoints, 168)
    forecast_error = sum(abs(actual - predicted) for _, _, actual, predicted in result)
    baseline_error = sum(
        abs(actual - request_counts[endpoint] / (24 * 14))
        for endpoint, _, actual, _ in result
    )
    assert forecast_error <= 0.7 * baseline_error


def test_forecast_repeats_daily_pattern_and_ignores_test_week(spark):
    train_records = [
        make_request(timestamp=time_at(days=day, hours=9))
        for day in range(3)
        for _ in range(4)
    ]
    test_records = [make_request(timestamp=time_at(days=9, hours=15))] * 50 + [
        make_request(timestamp=None)
    ]
    result = collect_dicts(
        forecast.forecast_hourly_traffic(make_df(spark, train_records + test_records))
    )
    assert len(result) == 168
    for row in result:
        assert row["forecast_requests"] == (4 if row["hour_start"].hour == 9 else 0)
        assert row["actual_requests"] == (
            50 if row["hour_start"] == time_at(days=9, hours=15) else 0
        )
    assert forecast.forecast_hourly_traffic(make_df(spark, test_records)).isEmpty()


def test_clusters_are_compact_and_independent_of_row_order(logs):
    result = collect_rows(clusters.cluster_client_behaviour(logs))
    points = np.array([[np.log(row[1]), *row[2:5]] for row in result])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[5] for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()
    nearest_labels = (
        ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_labels == labels).mean() >= 0.99
    assert_same_rows(clusters.cluster_client_behaviour(logs.repartition(7)), result)


def test_clients_in_same_histogram_bin_still_populate_all_clusters(spark):
    request_counts = [100, 101, 102, 103, 104] * 4 + [30_000]
    records = [
        make_request(client_ip=str(client), endpoint=None)
        for client, count in enumerate(request_counts)
        for _ in range(count)
    ]
    result = collect_rows(clusters.cluster_client_behaviour(make_df(spark, records)))
    assert {row[5] for row in result} == set(range(5))
    identical_clients_df = make_df(
        spark, [make_request(client_ip=client) for client in "ab" * 10]
    )
    assert [
        row[5]
        for row in collect_rows(clusters.cluster_client_behaviour(identical_clients_df))
    ] == [0, 0]


def test_injected_anomalies_rank_first(spark):
    rng = random.Random(5)
    injected_signals = {
        30: "SERVER_ERRORS",
        80: "LATENCY",
        132: "TRAFFIC",
        200: "CLIENT_ERRORS",
    }
    records = [
        make_request(endpoint="/rare", status_code=500),
        make_request(timestamp=None),
    ]
    for hour in range(14 * 24):
        signal = injected_signals.get(hour)
        statuses = {"SERVER_ERRORS": [200, 503], "CLIENT_ERRORS": [200, 401]}.get(
            signal
        )
        baseline_count = (
            rng.randrange(50, 60) if 8 <= hour % 24 < 20 else rng.randrange(3, 8)
        )
        request_count = 20 if statuses and baseline_count < 8 else baseline_count
        for _ in range(0 if signal == "TRAFFIC" else request_count):
            latency = rng.lognormvariate(4.5, 0.4) * (3 if signal == "LATENCY" else 1)
            status = rng.choice(statuses or [200] * 60 + [404, 500, None])
            timestamp = time_at(hours=hour, seconds=rng.randrange(3600))
            records.append(
                make_request(
                    timestamp=timestamp,
                    status_code=status,
                    response_time_ms=int(latency),
                )
            )
    ranked = collect_dicts(anomalies.detect_anomalous_hours(make_df(spark, records)))
    ranks_by_endpoint = {
        endpoint: [row["place"] for row in ranked if row["endpoint"] == endpoint]
        for endpoint in ("/a", "/rare")
    }
    assert ranks_by_endpoint == {"/a": list(range(1, 14 * 24 + 1)), "/rare": [1, 2]}
    top_signals = {row["hour_start"]: row["main_signal"] for row in ranked[:4]}
    assert top_signals == {
        time_at(hours=hour): signal for hour, signal in injected_signals.items()
    }


def test_long_outages_inactive_endpoints_and_new_failing_endpoints_rank_first(spark):
    def calls(
        endpoint: str, hours: range, per_hour: int, status: int = 200
    ) -> list[dict]:
        timestamps = [time_at(hours=hour) for hour in hours for _ in range(per_hour)]
        return [
            make_request(timestamp=timestamp, endpoint=endpoint, status_code=status)
            for timestamp in timestamps
        ]

    logs = calls("/steady", range(600), 30) + calls("/dead", range(400), 10)
    logs += calls("/outage", range(200), 10) + calls("/outage", range(500, 600), 10)
    logs += calls("/new", range(580, 600), 50, status=500) + calls("/once", range(1), 1)
    ranked = collect_dicts(anomalies.detect_anomalous_hours(make_df(spark, logs)))
    traffic_gaps = [
        (row["endpoint"], row["hour_start"], row["hours"], row["usual_requests"])
        for row in ranked[:2]
    ]
    assert traffic_gaps == [
        ("/outage", time_at(hours=200), 300, 3000),
        ("/dead", time_at(hours=400), 200, 2000),
    ]
    assert {(row["endpoint"], row["main_signal"]) for row in ranked[2:22]} == {
        ("/new", "SERVER_ERRORS")
    }
    hours_by_endpoint = Counter()
    for row in ranked:
        hours_by_endpoint[row["endpoint"]] += row["hours"]
    assert hours_by_endpoint == {
        "/steady": 600,
        "/dead": 600,
        "/outage": 600,
        "/new": 20,
        "/once": 600,
    }


def test_forecast_uses_old_training_data(spark):
    train_records = [
        make_request(timestamp=time_at(days=day, hours=9))
        for day in range(7)
        for _ in range(4)
    ]
    result = forecast.forecast_hourly_traffic(
        make_df(spark, [*train_records, make_request(timestamp=time_at(days=200))])
    )
    assert sum(row["forecast_requests"] for row in collect_dicts(result)) == 28


def test_clustering_raises_when_centroids_do_not_converge(logs, monkeypatch):
    monkeypatch.setattr(clusters, "_SETTLED_SHARE", -1)
    monkeypatch.setattr(clusters, "_DECIMALS", 1)
    with pytest.raises(RuntimeError, match="do not settle"):
        clusters.cluster_client_behaviour(logs)


def test_frequent_static_segments_are_preserved_at_high_cardinality(spark):
    static_paths = [
        f"/api/{first}{second}"
        for first in "abcdefghij"
        for second in "klmnopqrstuvwxy"
    ]
    id_paths = [f"/parcels/{number}" for number in range(150)]
    records = [make_request(endpoint=path) for path in static_paths * 20 + id_paths * 3]
    templates = dict(
        row[:2]
        for row in collect_rows(
            routes.discover_route_templates(make_df(spark, records))
        )
    )
    assert templates == {path: path for path in static_paths} | dict.fromkeys(
        id_paths, "/parcels/{var}"
    )


def test_route_templates_are_inferred_from_paths(spark):
    rng = random.Random(6)
    expected = {None: None, "": "/", "/shop/items/search": "/shop/items/search"}
    expected |= {
        f"/shop/{segment}": f"/shop/{segment}"
        for segment in "cart help home news deals terms".split()
    }
    records = [make_request(endpoint=path) for path in expected for _ in range(30)]
    for item_id in range(60):
        name = "".join(rng.choices("abcdefgh", k=9))
        order_id = f"x{rng.getrandbits(40):x}-7"
        dynamic_routes = {
            f"/shop/items/{item_id}?page=2": "/shop/items/{var}",
            f"/users/{name}/orders/{order_id}": "/users/{var}/orders/{var}",
        }
        records += [make_request(endpoint=path) for path in dynamic_routes]
        records.append(make_request(endpoint=f"/shop/{name}", status_code=404))
        expected |= dynamic_routes | {f"/shop/{name}": "/shop/{var}"}
    result = collect_rows(routes.discover_route_templates(make_df(spark, records)))
    assert {endpoint: template for endpoint, template, _ in result} == expected
    assert sum(row[2] for row in result) == len(records)

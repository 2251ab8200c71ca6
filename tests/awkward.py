"""Small synthetic test tables with deliberately corrupted payloads and bodies.

Values are sampled from short lists of edge cases, so ties, duplicates and nulls are common. The
data is skewed, with a third of the requests coming from one client, and the dates span a month
boundary and a DST transition.
"""

import datetime as dt
import json
import random

from tests.support import time_at, make_request

ENDPOINTS = [
    *[
        "/a",
        "/b",
        "/login",
        "/a/1",
        "/A/0042/",
        " /a//7?x=1#y ",
        "/a/12x",
        "/a#?",
        "",
        " ",
        "None",
    ],
    *[
        "/0E3779B9-7f4a-7c15-f39c-c0605cedc835",
        "/İ/٣",
        "/～",
        "/📦",
        "/a\t",
        "/1\n",
        "/50%s",
    ],
    *['/q: "x" \\', "/" + "long/" * 400, None],
]
CLIENTS = [
    *[
        "10.0.0.1",
        "10.0.0.2",
        "10.0.1.255",
        "0.0.0.0",
        "10.0.0.256",
        "10.0.00.1",
        " 10.0.0.1",
    ],
    *["10.0.0.1\n", "10.0.0.1:80", "::1", "", "～", "📦", None],
]
STATUSES = [
    200,
    200,
    200,
    204,
    301,
    399,
    400,
    401,
    403,
    404,
    499,
    500,
    503,
    599,
    600,
    99,
    -1,
    None,
]
LATENCIES = [
    0,
    1,
    50,
    51,
    100,
    499,
    500,
    500,
    501,
    1000,
    10000,
    10001,
    60000,
    3600000,
    -7,
    None,
]
GAP_SECONDS = [
    0,
    0,
    0.000001,
    1,
    59.999999,
    60,
    60.000001,
    300,
    300.000001,
    1800,
    1800.000001,
    3600,
]
TIMESTAMPS = [
    *[
        "2025-03-30T02:30:00",
        "2025-03-30T23:59:59.5-05:00",
        "2025-04-01T00:00:00.000001+05:30",
    ],
    *[
        "2025-03-31T00:00:00Z",
        "2025-02-30T00:00:00",
        "2025-03-30T24:00:00",
        "2025-03-30",
        "",
        None,
    ],
    *["2025-03-30 10:00:00", "1742544900000", "2025-03-30T10:00:00.1234567"],
    "2025-03-30T10:00:00\n",
]
MALFORMED_RECORDS = [
    *[
        '{"status_code": "200"}',
        '{"status_code": 200.0}',
        '{"response_time_ms": true}',
        "17",
    ],
    "null",
    *[
        '{"endpoint": 7}',
        '{"method": ["GET"]}',
        '{"client_ip": {"v": "4"}}',
        '"{}"',
        "[]",
        '""',
    ],
    *['{"status_code": 9223372036854775808}', '{"timestamp": 1742544900000}'],
    '{"request_id": false}',
]
MALFORMED_TEXTS = [
    *["", " ", '{"endpoint": "/a', "{'endpoint': '/a'}"],
    *["{} {}", "{}]", "[{}] x", "[{}", "ok"],
]
BATCH_IDS = [
    f"2025-03-{day}-{hour:02}-{minute}"
    for day in (30, 31)
    for hour in (0, 2, 9)
    for minute in ("00", "05")
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all five tables, keyed by table name."""
    rng = random.Random(seed)
    logs = _random_logs(rng)
    sampled_records = [_to_raw_record(row) for row in rng.sample(logs, 150)]
    records = [
        *sampled_records,
        *sampled_records[:40],
        *(_random_record(rng) for _ in range(150)),
    ]
    return {
        "api_logs": logs,
        "log_records": records,
        "log_messages": _random_messages(rng, logs),
        "raw_objects": _random_objects(rng, "raw/logs_", _random_raw_body),
        "snapshot_objects": _random_objects(
            rng, "processed/results_", _random_snapshot_body
        ),
    }


def _random_logs(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(130):
        timestamp = time_at(
            days=rng.choice([13, 14, 15, 16, 21, 22, 27, 28, 29]),
            hours=rng.choice([0, 1, 2, 23]),
        )
        client_ip = "10.9.9.9" if rng.random() < 0.35 else rng.choice(CLIENTS)
        endpoints = rng.sample(ENDPOINTS[:3], 2) + rng.sample(
            ENDPOINTS, rng.choice([0, 3])
        )
        statuses = rng.choice(
            [STATUSES, STATUSES, [401, 403] * 8 + [200, 404], [500, 503, 200]]
        )
        gaps = rng.choice([GAP_SECONDS, GAP_SECONDS[:4], GAP_SECONDS[:6]])
        for _ in range(rng.choice([1, 5, 30, 45])):
            timestamp += dt.timedelta(seconds=rng.choice(gaps))
            row = make_request(
                timestamp=None if rng.random() < 0.02 else timestamp,
                endpoint=rng.choice(endpoints),
                method=rng.choice(["GET"] * 5 + ["POST", "get", "", None]),
                status_code=rng.choice(statuses),
                response_time_ms=rng.choice(LATENCIES),
                client_ip=client_ip,
                request_id=rng.choice([None, "", *map(str, range(300))]),
            )
            rows += [row] * rng.choice([1] * 12 + [2, 12])
    for i in range(40):
        scanner_request = make_request(
            timestamp=time_at(days=20), endpoint=f"/gone/{i // 2}", status_code=404
        )
        rows.append(
            scanner_request | {"client_ip": f"scanner-{(i + 1) // 2 + i // 14}"}
        )
    for i in range(3000):
        timestamp = time_at(days=rng.choice([15, 22, 27]), hours=5, seconds=i)
        baseline_request = make_request(
            timestamp=timestamp, endpoint="/calm", response_time_ms=i % 700
        )
        rows.append(
            baseline_request | {"client_ip": rng.choice(["10.9.9.9", *CLIENTS[:2]])}
        )
    rng.shuffle(rows)
    return rows


def _to_raw_record(row: dict) -> dict:
    timestamp = row["timestamp"]
    return row | {"timestamp": timestamp and timestamp.replace(tzinfo=None).isoformat()}


def _random_record(rng: random.Random) -> dict:
    return make_request(
        timestamp=rng.choice(TIMESTAMPS),
        endpoint=rng.choice(ENDPOINTS[:3] * 4 + ENDPOINTS),
        status_code=rng.choice(STATUSES),
        response_time_ms=rng.choice(LATENCIES),
        client_ip=rng.choice(CLIENTS),
    )


def _to_random_json(rng: random.Random, fields: dict) -> str:
    sampled_fields = {
        name: value for name, value in fields.items() if rng.random() < 0.97
    }
    extra_fields = rng.choice(
        [{}] * 6 + [{"up": {"status_code": "x"}}, {'a:"': 1.5, "": [":"]}, {"n": 1e3}]
    )
    format_options = rng.choice(
        [{}, {"separators": (",", ":")}, {"indent": 1, "separators": (" ,", " :\n\t")}]
    )
    return json.dumps(
        sampled_fields | extra_fields, ensure_ascii=rng.random() < 0.5, **format_options
    )


def _random_messages(rng: random.Random, logs: list[dict]) -> list[dict]:
    payloads = [_to_random_json(rng, _random_record(rng)).encode() for _ in range(250)]
    payloads += [
        text.encode() for text in [*MALFORMED_RECORDS, *MALFORMED_TEXTS, "{}", " {} \n"]
    ]
    payloads += [None, b'{"endpoint": "M\xfchle"}', b"\xef\xbb\xbf{}"]
    deliveries = [
        (payload, time_at(days=27, hours=rng.choice([2, 30, 80])))
        for payload in payloads
    ]
    for row in rng.sample([row for row in logs if row["timestamp"]], 350):
        hour_start = row["timestamp"].replace(minute=0, second=0, microsecond=0)
        received_at = hour_start + dt.timedelta(
            seconds=rng.choice([-5, 1800, 4199.999999, 4200, 90000])
        )
        deliveries.append(
            (_to_random_json(rng, _to_raw_record(row)).encode(), received_at)
        )
    for latency in range(688, 698):
        text = json.dumps({"endpoint": "/calm", "response_time_ms": latency})
        deliveries.append((text.encode(), time_at(days=27)))
    rng.shuffle(deliveries)
    rows = []
    offsets = {0: 2**32 - 70, 1: -3, 5: 2**40}
    for payload, received_at in deliveries:
        partition = rng.choice([0, 0, 1, 5])
        offsets[partition] += rng.choice([1] * 20 + [2, 3, 63, 64, 65, 2**23])
        position = {"msg_partition": partition, "msg_offset": offsets[partition]}
        message = position | {"received_at": received_at, "payload": payload}
        rows += [message] * rng.choice([1] * 9 + [2, 9])
    rng.shuffle(rows)
    return rows


def _random_raw_body(rng: random.Random) -> str:
    elements = [
        _to_random_json(rng, _random_record(rng))
        for _ in range(rng.choice([0, 1, 8, 32]))
    ]
    if rng.random() < 0.25:
        elements += rng.sample(MALFORMED_RECORDS, rng.choice([1, 3]))
    return "[" + rng.choice([",", ",\n "]).join(elements) + "]"


def _random_snapshot_body(rng: random.Random) -> str:
    elements = [
        _to_random_json(
            rng,
            {
                "endpoint": rng.choice(ENDPOINTS),
                "total_requests": rng.choice([1, 7, 40, 0, -1, None]),
                "error_count": rng.choice([0, 1, 5, None]),
                "error_rate": rng.choice([0.0, 30, 30.0, 30.004, 33.33, 100, None]),
                "avg_response_time_ms": rng.choice(
                    [12.5, 500, 500.01, 12000000.5, None]
                ),
            },
        )
        for _ in range(rng.choice([0, 2, 9, 9]))
    ]
    if rng.random() < 0.15:
        elements.append(
            rng.choice(['{"error_rate": "31"}', '{"error_count": 1.0}', "null", "3"])
        )
    return "[" + ",".join(elements) + "]"


def _random_objects(rng: random.Random, prefix: str, make_body) -> list[dict]:
    zone = prefix.split("/")[0]
    invalid_keys = [f"{zone}/", f"{prefix}latest.json"]
    invalid_keys += [f"{prefix}2025-02-30-00-00.json", f"{prefix}2025-04-01-24-00.json"]
    invalid_keys += [
        f"{prefix}2025-04-01-00-00.json{suffix}" for suffix in (".bak", "\n")
    ]
    invalid_keys += [
        f"old/{prefix}2025-04-01-00-00.json",
        f"{prefix.upper()}2025-04-01-00-00.json",
    ]
    locations = [("only-strays", key) for key in invalid_keys]
    for _ in range(160):
        key = (
            f"{prefix}{rng.choice(BATCH_IDS)}.json"
            if rng.random() < 0.95
            else rng.choice(invalid_keys)
        )
        locations.append(
            (rng.choice(["big"] * 6 + [f"site {n}/é" for n in range(12)]), key)
        )
    return [
        {
            "version_id": version,
            "bucket": bucket,
            "object_key": key,
            "last_modified": time_at(days=30, seconds=rng.randrange(4)),
            "body": (
                rng.choice([*MALFORMED_TEXTS, "{}"])
                if rng.random() < 0.12
                else make_body(rng)
            ),
        }
        for version, (bucket, key) in zip(
            rng.sample(range(10**6), len(locations)), locations
        )
    ]

"""Tests that element-wise JSON array parsing matches whole-body parsing, using synthetic data."""

import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, count, count_distinct, inline

from loglantern.functions.strict_json import with_element_validity, with_parsed_array
from loglantern.plans import buckets, hourly
from loglantern.schemas import OBJECT_SCHEMA, RECORD_SCHEMA
from loglantern.sources.files import list_files
from loglantern.sources.json_arrays import count_elements, find_separators, read_arrays
from tests.awkward import MALFORMED_RECORDS, MALFORMED_TEXTS
from tests.support import assert_same_rows, configured, make_df, collect_rows
from tests.test_buckets import JSON_VALUES, put_object
from tests.test_jobs import CUT_OFF, ELEVEN, SUCCESSFUL_REQUEST, TEN, make_batch_object

EDGE_CASE_RECORDS = [
    SUCCESSFUL_REQUEST,
    {},
    {"endpoint": '},{"endpoint":"\\', "method": "]"},
    {
        "endpoint": "é😀}}}}" * 30,
        "up": {"in": [{"a": {}}, {"status_code": "x"}], "b": "\\\\"},
    },
]
ARRAY_SYNTAX_CASES = [
    "[]",
    " [\n] \r\n",
    "[]}",
    "[]} ",
    "[]]",
    "[][]",
    "[,]",
    "[{},]",
    "[,{}]",
    "[{} {}]",
]
ARRAY_SYNTAX_CASES += [
    "}",
    "x[{}]",
    "[{}]x",
    "[{}}]",
    "[{]}",
    '[{"a":"\\}"}]',
    "[[{}]]",
    "{[]}",
    "﻿[]",
]


def build_sample_bodies() -> list[bytes]:
    rng = random.Random(5)
    valid_bodies = [
        json.dumps(
            rng.choices(EDGE_CASE_RECORDS, k=size), indent=indent, ensure_ascii=False
        ).encode()
        for size in (1, 2, 9)
        for indent in (None, 1)
    ]
    corrupted_bodies = []
    for body in valid_bodies * 6:
        offset = rng.randrange(len(body))
        corrupted_bodies += [
            body[:offset] + rng.choice([b"", b'"', b"}", b"\xff"]) + body[offset + 1 :]
        ]
    texts = [
        *ARRAY_SYNTAX_CASES,
        *MALFORMED_TEXTS,
        *[f"[{{}},{record}]" for record in MALFORMED_RECORDS],
    ]
    return [
        *valid_bodies,
        *corrupted_bodies,
        *[body[:-3] for body in valid_bodies],
        *[text.encode() for text in texts],
    ]


@given(st.lists(JSON_VALUES, min_size=1, max_size=4), st.sampled_from([None, 1]))
def test_finds_separators_across_chunks_split_at_closing_braces(values, indent):
    data = json.dumps(values, indent=indent).encode()
    state, separators, offset = (False, 0), [], 0
    for chunk in data.replace(b"}", b"}\0").split(b"\0"):
        positions, state = find_separators(chunk, state)
        separators += [offset + position for position in positions]
        offset += len(chunk)
    assert state == (False, 0)
    assert [
        json.loads(data[start + 1 : end])
        for start, end in zip(separators, separators[1:])
    ] == values


@pytest.mark.parametrize("block_bytes", ["128m", "700"])
def test_file_validity_and_records_match_whole_body_parsing(
    spark, tmp_path, block_bytes
):
    keyed_bodies = [
        (f"raw/{index}.json", body) for index, body in enumerate(build_sample_bodies())
    ]
    keyed_bodies.append(
        ("raw/long.json", json.dumps([{}, {"method": '}"\\' * 600}, {}]).encode())
    )
    (tmp_path / "raw").mkdir()
    for key, body in keyed_bodies:
        (tmp_path / key).write_bytes(body)
    reference_df = spark.createDataFrame(keyed_bodies, "object_key string, body binary")
    reference_df = with_parsed_array(
        reference_df, col("body").cast("string"), RECORD_SCHEMA, "records"
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.files.openCostInBytes": "10",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, small_partition_conf):
        arrays = read_arrays(list_files(spark, [str(tmp_path)], "raw/"), RECORD_SCHEMA)
    assert_same_rows(
        arrays.files.select("object_key", "readable"),
        reference_df.select("object_key", col("records").isNotNull()),
    )
    assert_same_rows(
        arrays.elements.select("object_key", *RECORD_SCHEMA.names),
        reference_df.select("object_key", inline("records")),
    )


def test_split_file_element_counts_match_whole_body_parsing(spark, tmp_path):
    mixed_body = json.dumps(
        [*EDGE_CASE_RECORDS, None, 1, "}", [{}], {"status_code": "x"}] * 4
    ).encode()
    keyed_bodies = [
        (f"raw/{index}.json", body)
        for index, body in enumerate([*build_sample_bodies(), mixed_body])
    ]
    (tmp_path / "raw").mkdir()
    for key, body in keyed_bodies:
        (tmp_path / key).write_bytes(body)
    reference_df = spark.createDataFrame(keyed_bodies, "object_key string, body binary")
    reference_df = with_element_validity(
        reference_df, col("body").cast("string"), RECORD_SCHEMA, "checks"
    ).dropna()
    listing = list_files(spark, [str(tmp_path)], "raw/")
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "10",
    }
    with configured(spark, small_partition_conf):
        counts_df = count_elements(listing, RECORD_SCHEMA)
    assert_same_rows(
        listing.join(counts_df, "path").select("object_key", "elements", "mistyped"),
        reference_df.select(
            "object_key", F.size("checks"), F.size(array_remove("checks", True))
        ),
    )


def test_file_validation_quarantines_invalid_batches(spark, tmp_path, zones):
    bodies = ["[{}, {}]", "[]", "", "[{}, {", '[{}, 7, {"status_code": "200"}]']
    for hour, body in enumerate(bodies):
        put_object(tmp_path / "site", f"raw/logs_2025-03-03-0{hour}-00.json", body, 100)
    put_object(tmp_path / "site", "raw/notes.txt", "[]", 100)
    audit_df = buckets.validate_batch_files(
        spark, [str(tmp_path / "site")], zones, max_body_bytes=20
    )
    assert [row[3:] for row in collect_rows(audit_df.orderBy("object_key"))] == [
        ("OK", 2, 0),
        ("EMPTY", 0, 0),
        ("MALFORMED", None, None),
        ("MALFORMED", None, None),
        ("BAD_RECORDS", 3, 2),
        ("NOT_A_BATCH", None, None),
    ]
    quarantined_df = spark.read.parquet(
        zones.quarantine(hourly.INVALID_BATCHES)
    ).orderBy("object_key")
    assert collect_rows(quarantined_df.select("body")) == [("",), ("[{}, {",), (None,)]


def test_large_file_is_split_across_tasks(spark, tmp_path, zones):
    records = [
        SUCCESSFUL_REQUEST | {"response_time_ms": latency} for latency in range(60_000)
    ]
    put_object(tmp_path / "site", f"raw/logs_{TEN}.json", json.dumps(records), 100)
    put_object(
        tmp_path / "site",
        f"raw/logs_{ELEVEN}.json",
        json.dumps(records).replace('"', "", 1),
        100,
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        logs = buckets.read_batch_files(spark, [str(tmp_path / "site")], zones).elements
    assert collect_rows(logs.agg(count_distinct("response_time_ms"), count("*"))) == [
        (60_000,) * 2
    ]
    assert len(logs.inputFiles()) >= 6
    failures_df = hourly.read_parse_failures(spark, zones, hourly.MALFORMED_BATCHES)
    assert collect_rows(failures_df.select("batch_id")) == [(ELEVEN,)]


def test_read_batches_does_not_reparse_bodies(spark, zones):
    raw_df = make_df(
        spark,
        [
            make_batch_object(1, TEN, [SUCCESSFUL_REQUEST, SUCCESSFUL_REQUEST]),
            make_batch_object(2, ELEVEN, CUT_OFF),
        ],
        OBJECT_SCHEMA,
    )
    logs = hourly.read_batches(raw_df, zones)
    assert "from_json" not in logs._jdf.queryExecution().executedPlan().toString()
    assert collect_rows(logs.select("batch_id")) == [(TEN,)] * 2
    assert (
        hourly.read_parse_failures(spark, zones, hourly.MALFORMED_BATCHES).count() == 1
    )


@pytest.mark.parametrize("small_bytes", ["4m", "200"], ids=["all small", "some small"])
def test_small_file_reads_match_split_file_reads(spark, tmp_path, small_bytes):
    (tmp_path / "raw").mkdir()
    for index, body in enumerate(build_sample_bodies()):
        (tmp_path / "raw" / f"{index}.json").write_bytes(body)
    listing = list_files(spark, [str(tmp_path)], "raw/")

    def read_with_open_cost(open_cost: str):
        with configured(spark, {"spark.sql.files.openCostInBytes": open_cost}):
            files, elements = read_arrays(
                listing, RECORD_SCHEMA, ["method", "endpoint"]
            )
        return [df.select(*sorted(df.columns)) for df in (files, elements)]

    for actual, expected in zip(
        read_with_open_cost(small_bytes), read_with_open_cost("1")
    ):
        assert_same_rows(actual, expected)


@pytest.mark.parametrize("small_bytes", ["4m", "200"], ids=["all small", "some small"])
def test_small_file_counts_match_split_file_counts(spark, tmp_path, small_bytes):
    (tmp_path / "raw").mkdir()
    for index, body in enumerate(build_sample_bodies()):
        (tmp_path / "raw" / f"{index}.json").write_bytes(body)
    listing = list_files(spark, [str(tmp_path)], "raw/")

    def count_with_open_cost(open_cost: str):
        with configured(spark, {"spark.sql.files.openCostInBytes": open_cost}):
            return count_elements(listing, RECORD_SCHEMA)

    assert_same_rows(count_with_open_cost(small_bytes), count_with_open_cost("1"))

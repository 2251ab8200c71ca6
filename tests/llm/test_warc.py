"""Tests for WARC round trips, gzip compatibility and revisit record resolution."""

import datetime as dt
import gzip
import hashlib
import random

import pytest
from pyspark.sql.functions import col

from loglantern.llm.key_filter import build_bloom_filter
from loglantern.llm.warc import (
    plan_records,
    read_archives,
    read_headers,
    resolve_revisits,
    write_archives,
)
from loglantern.llm.warc_records import decode_records, encode_record
from tests.llm.support import table
from tests.support import assert_same_rows, configured, collect_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic payload that mimics the boundary between two WARC records.
INJECTED_WARC_HEADERS = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0" * 5


def test_round_trip_restores_deduplicated_payloads(spark, tmp_path):
    rows = [
        (9, "http://a/9", INJECTED_WARC_HEADERS),
        (2, "http://a/\r\nx: y", INJECTED_WARC_HEADERS),
        (None, None, INJECTED_WARC_HEADERS),
    ]
    rows += [
        (3, "", "x" * 99),
        (4, None, "x" * 99),
        (5, None, "é" * 50),
        (6, None, "é" * 50),
    ]
    rows += [(7, None, None), (8, None, ""), (10, None, "y" * (2**24 + 1)), rows[0]]
    path = str(tmp_path / "archives")
    captured_at = dt.datetime(2025, 3, 3, 12, tzinfo=dt.timezone.utc)
    write_archives(
        table(spark, rows, PAGE_SCHEMA),
        path,
        captured_at=captured_at,
        file_bytes=16_000,
    )

    original_ids = {9: 2, None: 2, 6: 5}
    expected = [
        (
            page_id,
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
            len(payload),
        )
        + (hashlib.sha256(payload).hexdigest(),)
        for page_id, payload in (
            (page_id, (html or "").encode()) for page_id, _, html in rows
        )
    ]
    columns = ["page_id", "record_type", "refers_to", "payload_bytes"]
    assert_same_rows(
        resolve_revisits(read_headers(spark, path)).select(*columns, "payload_digest"),
        expected,
    )
    restored_df = resolve_revisits(read_archives(spark, path))
    assert_same_rows(restored_df.selectExpr(*columns, "sha2(payload, 256)"), expected)

    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "archives").glob("part-*")
    )
    assert decompressed.count(INJECTED_WARC_HEADERS.encode()) == 1
    headers_by_page_id = {
        header.get("page-id"): header for header, _ in decode_records(decompressed)
    }
    assert (
        headers_by_page_id["9"]["warc-refers-to"]
        == headers_by_page_id["2"]["warc-record-id"]
    )
    assert (
        headers_by_page_id["9"]["warc-refers-to-target-uri"] == "http://a/%0D%0Ax:%20y"
    )
    assert headers_by_page_id["9"]["warc-date"] == "2025-03-03T12:00:00Z"


def random_hex(seed: int, length: int) -> str:
    return random.Random(seed).randbytes(length // 2).hex()


def shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.mark.parametrize("filter_bytes", [8, 128, 2**20])
def test_records_are_independent_of_bloom_filter_false_positive_rate(
    spark, filter_bytes
):
    rows = [(n, None, random_hex(n % 3 and n % 250, 100)) for n in range(400)]
    rows += [rows[1], rows[3], (None, None, rows[2][2]), (1, None, rows[0][2])]
    rows += [(None, None, random_hex(999, 100))] * 2
    expected = []
    for page_id, _, html in rows:
        first_id = min(
            (n for n, _, other_html in rows if other_html == html and n is not None),
            default=None,
        )
        expected.append(
            (page_id, None, html.encode())
            if first_id == page_id
            else (page_id, first_id, None)
        )
    planned_df = plan_records(
        table(spark, rows, PAGE_SCHEMA), filter_bytes=filter_bytes
    )
    assert_same_rows(planned_df.select("page_id", "first_id", "payload"), expected)


def test_payloads_are_not_shuffled_and_file_size_is_bounded(spark, tmp_path):
    rows = [(n, None, random_hex(n % 3 and n, 20_000)) for n in range(900)]
    pages_path = str(tmp_path / "pages")
    archive_path = tmp_path / "archives"
    table(spark, rows, PAGE_SCHEMA).write.parquet(pages_path)
    bytes_before = shuffle_write_bytes(spark)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        write_archives(
            spark.read.parquet(pages_path), str(archive_path), file_bytes=400_000
        )
    assert 0 < shuffle_write_bytes(spark) - bytes_before < 500 * len(rows)
    assert max(file.stat().st_size for file in archive_path.glob("part-*")) <= 400_000
    type_counts_df = (
        read_headers(spark, str(archive_path)).groupBy("record_type").count()
    )
    assert_same_rows(type_counts_df, [("response", 601), ("revisit", 299)])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    might_contain = build_bloom_filter(spark.range(2000), col("id")).may_hold(col("id"))
    matched_keys = {
        key for (key,) in collect_rows(spark.range(50_000).filter(might_contain))
    }
    assert matched_keys >= set(range(2000)) and len(matched_keys) < 2050


def test_rejects_corrupt_records(spark, tmp_path):
    # The incorrect digest and truncated records are intentional.
    record = encode_record(
        {"WARC-Type": "response", "WARC-Payload-Digest": "sha256:" + "0" * 64}, b"x", 1
    )
    for corrupt_record in (
        record[:-3],
        gzip.decompress(record)[:-3],
        b"no archive\r\n\r\n",
    ):
        with pytest.raises(ValueError):
            list(decode_records(corrupt_record))
    (tmp_path / "wrong.warc.gz").write_bytes(record)
    with pytest.raises(Exception, match="does not match its digest"):
        read_headers(spark, str(tmp_path))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path / "none"))
    assert (
        collect_rows(resolve_revisits(read_headers(spark, str(tmp_path / "none"))))
        == []
    )

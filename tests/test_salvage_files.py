"""Tests that element-wise record recovery from plain files matches whole-body parsing."""

import json
import random
from contextlib import suppress
from pathlib import Path

import pytest

from loglantern.operators.salvage import (
    BAD_ELEMENT,
    CUT_OFF,
    UNREADABLE,
    split_elements,
)
from loglantern.plans import recovery
from loglantern.session import default_settings
from tests.support import assert_same_rows

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def make_json_record(index: int, padding: int = 0) -> str:
    nested = [{"request_id": "inner"}] * padding
    return json.dumps(
        {"request_id": f'{index}}}],"\\é', "more": nested}, ensure_ascii=False
    )


def batch_id(index: int) -> str:
    return f"2025-03-17-{index // 60:02}-{index % 60:02}"


def write_bucket(root: Path, bodies: list[str]) -> list[str]:
    (root / "site" / "raw").mkdir(parents=True, exist_ok=True)
    for index, body in enumerate(bodies):
        (root / "site" / "raw" / f"logs_{batch_id(index)}.json").write_bytes(
            body.encode()
        )
    return [str(root / "site")]


def build_corrupted_bodies() -> list[str]:
    """Build synthetic JSON bodies, most of them intentionally corrupted."""
    short_body = f' [{make_json_record(0)}, 7,{{"request_id": 1}} ,{{}}]'
    elements = [
        make_json_record(n, 70 * (n == 5)) if n % 9 else "[{}]" for n in range(24)
    ]
    long_body = f"[{', '.join(elements)}]"
    rng = random.Random(1)
    bodies = [short_body[:end] for end in range(len(short_body) + 1)]
    bodies += [
        long_body,
        long_body[:-1],
        *(long_body[: rng.randrange(800, len(long_body))] for _ in range(3)),
    ]
    bodies += [
        long_body[:offset] + long_body[offset + 1 :]
        for offset in rng.sample(range(len(long_body)), 3)
    ]
    bodies += [
        make_json_record(1),
        make_json_record(2, 70) + " ",
        make_json_record(3)[:-1],
        f"{make_json_record(4)}\n{make_json_record(5)}",
    ]
    bodies += [
        "[]",
        "[{}]",
        "[{}}",
        "[{},]",
        "[,{}",
        "[{}]x",
        "[{}][{}",
        "[{} {}",
        "\ufeff[{}",
        "7",
    ]
    return bodies


def salvage_whole_bodies(bodies: list[str]) -> tuple[list[tuple], list[tuple]]:
    records, report = [], []
    for index, body in enumerate(bodies):
        (corruption_type, elements), recovered = split_elements(body), []
        for position, text in enumerate(elements, 1):
            with suppress(AttributeError):
                if isinstance(
                    request_id := json.loads(text).get("request_id"), str | None
                ):
                    recovered.append(
                        (batch_id(index), position, corruption_type, request_id)
                    )
        if corruption_type != BAD_ELEMENT or len(recovered) < len(elements):
            records += recovered
            report.append((batch_id(index), corruption_type, len(recovered)))
    return records, report


def read_report_columns(spark, zones):
    return recovery.read_salvage_report(spark, zones).select(
        "batch_id", "damage", "recovered"
    )


@pytest.mark.parametrize(
    "settings", [{}, SMALL_PARTITION_CONF], ids=["whole files", "tiny blocks"]
)
def test_recovered_records_match_whole_body_parsing(spark, tmp_path, zones, settings):
    bodies = build_corrupted_bodies()
    with default_settings(spark, settings):
        recovery.salvage_batch_files(spark, write_bucket(tmp_path, bodies), zones)
    expected_records, expected_report = salvage_whole_bodies(bodies)
    recovered_df = recovery.read_recovered_records(spark, zones)
    assert_same_rows(read_report_columns(spark, zones), expected_report)
    assert_same_rows(
        recovered_df.select("batch_id", "position", "damage", "request_id"),
        expected_records,
    )


def test_reports_oversized_element_and_clears_results_for_repaired_batch(
    spark, tmp_path, zones
):
    bodies = [
        f"[{make_json_record(0)},",
        f"[{make_json_record(1)},{make_json_record(2, 150)}",
    ]
    locations = write_bucket(tmp_path, bodies)
    with default_settings(spark, SMALL_PARTITION_CONF):
        recovery.salvage_batch_files(spark, locations, zones, max_element_bytes=2000)
    oversized_report_row = batch_id(1), UNREADABLE, 0
    assert_same_rows(
        read_report_columns(spark, zones),
        [(batch_id(0), CUT_OFF, 1), oversized_report_row],
    )

    write_bucket(tmp_path, [f"[{make_json_record(0)}]"])
    recovery.salvage_batch_files(spark, locations, zones, period=batch_id(0))
    assert_same_rows(read_report_columns(spark, zones), [oversized_report_row])
    assert recovery.read_recovered_records(spark, zones).isEmpty()

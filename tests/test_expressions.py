"""Tests for rounding, timestamp, route and strict JSON expressions against plain Python."""

import datetime as dt
import json
import random
from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, timestamp_micros

from loglantern.functions import numbers, strict_json, times
from loglantern.functions.addresses import extract_route
from loglantern.schemas import LOG_COLUMNS, RECORD_SCHEMA
from tests.support import collect_rows

UTC = dt.timezone.utc


def evaluate_expressions(spark, rows, schema, *expressions):
    return collect_rows(spark.createDataFrame(rows, schema).select(*expressions))


def build_division_cases() -> list[tuple[int, int]]:
    rng = random.Random(1)
    near_ties = [
        (rng.randrange(-(10**5), 10**5), rng.choice([8, 40, 160, 200]))
        for _ in range(3000)
    ]
    return [
        *near_ties,
        (1, 200),
        (2**63 - 1, 3),
        (-(2**63), 7),
        (4_999_999_999, 10**12),
    ]


def test_divide_and_round_rounds_exact_quotient_half_away_from_zero(spark):
    def expected_quotient(numerator, denominator):
        hundredths = int(abs(Fraction(numerator, denominator)) * 100 + Fraction(1, 2))
        return float(Fraction(hundredths if numerator >= 0 else -hundredths, 100))

    rounded = numbers.divide_and_round(col("a"), col("b"))
    actual = evaluate_expressions(
        spark, [*build_division_cases(), (5, 0), (None, 3)], "a long, b long", rounded
    )
    assert [row[0] for row in actual] == [
        *(expected_quotient(*pair) for pair in build_division_cases()),
        None,
        None,
    ]


def test_round_double_matches_python_round(spark):
    values = [
        numerator / denominator for numerator, denominator in build_division_cases()
    ]
    actual = evaluate_expressions(
        spark, [(v,) for v in values], "x double", numbers.round_double(col("x"))
    )
    assert [row[0] for row in actual] == [round(value, 2) for value in values]


def test_quotient_at_rounding_tie_does_not_exceed_threshold(spark):
    rows = [(30, 1), (6001, 200), (60011, 2000), (None, 0)]
    exceeds = numbers.quotient_exceeds(col("a"), col("b"), 30)
    actual = evaluate_expressions(spark, rows, "a long, b long", exceeds)
    assert actual == [(False,), (False,), (True,), (False,)]


def test_sums_do_not_overflow(spark):
    values = [2**63 - 1] * 5 + [-(2**63), -3, None]
    total = evaluate_expressions(
        spark, [(v,) for v in values], "x long", numbers.exact_sum(col("x"))
    )
    assert total == [(Decimal(sum(filter(None, values))),)]


def test_format_plain_decimal_avoids_scientific_notation(spark):
    rows = [(50.0,), (33.33,), (12345678.5,), (0.0001,)]
    actual = evaluate_expressions(
        spark, rows, "x double", numbers.format_plain_decimal(col("x"))
    )
    assert [row[0] for row in actual] == ["50.0", "33.33", "12345678.5", "0.0001"]


def test_parse_iso_returns_utc_or_null_for_invalid_input(spark):
    valid_cases = {
        # This time falls in a daylight saving gap in the session time zone.
        "2025-03-09T02:30:00": dt.datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        "2025-03-09T02:30:00.5Z": dt.datetime(2025, 3, 9, 2, 30, 0, 500000, tzinfo=UTC),
        "2025-03-09T02:30:00.000001+05:30": dt.datetime(
            2025, 3, 8, 21, 0, 0, 1, tzinfo=UTC
        ),
    }
    invalid_cases = [
        None,
        "",
        "2025",
        "2025-02-29T00:00:00",
        "2025-03-09T10:00:60",
        "now",
    ]
    invalid_cases += [
        "2025-03-09T10:00:00 ",
        "2025-03-09T10:00:00EST",
        "2025-3-9T10:00:00",
    ]
    rows = [(text,) for text in [*valid_cases, *invalid_cases]]
    actual = evaluate_expressions(
        spark, rows, "text string", times.parse_iso(col("text"))
    )
    assert [row[0] for row in actual] == [
        *valid_cases.values(),
        *[None] * len(invalid_cases),
    ]


def test_timestamps_are_formatted_in_utc(spark):
    rng = random.Random(2)
    micros = [rng.randrange(-(10**15), 2 * 10**15) for _ in range(300)]
    micros += [0, -1, 1741487400 * 10**6]
    timestamp = timestamp_micros("micros")
    columns = (
        times.format_iso(timestamp),
        times.hourly_batch_id(timestamp),
        times.utc_date(timestamp),
    )
    actual = evaluate_expressions(
        spark, [(m,) for m in micros], "micros long", *columns
    )
    expected = [dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=m) for m in micros]
    assert actual == [
        (t.isoformat(), f"{t:%Y-%m-%d-%H}-00", t.date()) for t in expected
    ]


def test_extract_route_normalizes_ids_and_paths(spark):
    routes = {
        " /V2//Parcels/12/34/ ?a=/b": "/v2/parcels/{id}/{id}",
        "9E3779B9-7f4a-7c15-f39c-c0605cedc835#x?y": "/{id}",
        "/12a/É/٣": "/12a/É/٣",
        "": "/",
        None: None,
    }
    actual = evaluate_expressions(
        spark, [(path,) for path in routes], "endpoint string", extract_route()
    )
    assert [row[0] for row in actual] == list(routes.values())


def parse_strict_json(text: str) -> object:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return ValueError


def to_typed_record(value: object) -> dict | None:
    if not isinstance(value, dict):
        return None
    record = {name: value.get(name) for name in LOG_COLUMNS}
    for name, field in record.items():
        is_integer = type(field) is int and -(2**63) <= field < 2**63
        has_valid_type = (
            is_integer
            if name in ("status_code", "response_time_ms")
            else type(field) is str
        )
        if field is not None and not has_valid_type:
            return None
    return record


SPECIAL_CHAR_TEXT = st.text(alphabet=' :"\\{}[],\n1é📦', max_size=6)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**64), 2**64)
    | st.floats()
    | SPECIAL_CHAR_TEXT,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(SPECIAL_CHAR_TEXT, children, max_size=2),
    max_leaves=3,
)
JSON_OBJECTS = st.dictionaries(
    st.sampled_from(["endpoint", "status_code", "other", ":"]),
    SPECIAL_CHAR_TEXT | st.integers(0, 999) | JSON_VALUES,
)


@st.composite
def json_texts(draw) -> str:
    """Generate synthetic JSON strings, some intentionally truncated or with trailing characters."""
    value = draw(
        JSON_OBJECTS | st.lists(JSON_OBJECTS | JSON_VALUES, max_size=3) | JSON_VALUES
    )
    separators = draw(st.sampled_from([(",", ":"), (", ", ": "), (" ,", "\n:\t ")]))
    text = json.dumps(value, separators=separators, ensure_ascii=draw(st.booleans()))
    suffix = draw(
        st.sampled_from(
            ["", "", "", " ", "]", "}", ",null", ",null]}", "x", "{}", None]
        )
    )
    return text[: draw(st.integers(0, len(text)))] if suffix is None else text + suffix


def test_strict_json_matches_python_parser(spark):
    texts = [
        '{"endpoint": "a", "endpoint": "b"}',
        "[{},]",
        '{"status_code": 01}',
        '{"a": "\t"}',
    ]
    texts += [
        '["{}"]',
        '{"endpoint": "\\u0022 :\\""}',
        "{/**/}",
        '{"other": {"k": 1, "k": 2}}',
    ]
    texts += [
        '{"\\u0072equest_id": 1}',
        '{"endpoin\\u0074": true}',
        '{"m\\u0065thod": "a"}',
    ]
    texts += [
        '[{"method" : 1}]',
        '[{"other": {"method": 1}, "method": ": \\""}]',
        "[{}, null]",
    ]
    # Synthetic inputs crafted to close the parser's JSON wrapper early.
    texts += [
        '{"endpoint":"/a"},null],"complete":true} junk',
        '[],null],"complete":true} junk',
    ]
    texts += [
        '{"endpoint":"/a"}],"content":[{"endpoint":"/b"}',
        '{},{"timestamp":"end"}]}',
    ]
    texts += ['[{"status_code":500}],null],"complete":true} junk', '{},{}],"other":[{}']

    @settings(
        max_examples=1500,
        derandomize=True,
        database=None,
        suppress_health_check=HealthCheck,
    )
    @given(json_texts())
    def collect_examples(text):
        texts.append(text)

    collect_examples()
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    text_col = col("text")
    df = strict_json.with_parsed_object(df, text_col, RECORD_SCHEMA, "one")
    df = strict_json.with_parsed_array(df, text_col, RECORD_SCHEMA, "many")
    df = strict_json.with_element_validity(df, text_col, RECORD_SCHEMA, "checks")
    for source, parsed_object, parsed_array, validity_flags in collect_rows(df):
        value = parse_strict_json(source)
        elements = (
            [to_typed_record(element) for element in value]
            if isinstance(value, list)
            else None
        )
        assert parsed_object == to_typed_record(value), source
        assert parsed_array == (
            elements if elements is not None and all(elements) else None
        ), source
        assert validity_flags == (
            None if elements is None else [e is not None for e in elements]
        ), source


def test_field_types_use_literal_syntax_and_last_duplicate_key(spark):
    text = '{"a": 1, "b": 1.0, "c": 1e2, "d": 99999999999999999999, "e": "1", "a": {"a": []}, '
    text += '"f": [], "g": false, "h": null, "i:": "true"}'
    df = spark.createDataFrame([(text,), ("[1]",), ('{"a": 1} x',)], "text string")
    actual = collect_rows(strict_json.explode_field_types(df, col("text")).drop("text"))
    assert len(actual) == 9
    assert dict(actual) == {
        "a": "object",
        "b": "number",
        "c": "number",
        "d": "integer",
        "e": "string",
        "f": "array",
        "g": "boolean",
        "h": "null",
        "i:": "string",
    }

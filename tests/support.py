"""Helpers for building small tables and for comparing results."""

import datetime as dt
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglantern.queries.inputs import SCHEMAS, table_path
from loglantern.schemas import LOG_SCHEMA

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def time_at(**offset: float) -> dt.datetime:
    """Return the timestamp at the given offset from `START` (a Monday at 00:00 UTC)."""
    return START + dt.timedelta(**offset)


def make_request(**overrides: object) -> dict:
    """Build a log record for a successful request at `START`, with optional field overrides."""
    defaults = {
        "timestamp": START,
        "endpoint": "/a",
        "method": "GET",
        "status_code": 200,
        "response_time_ms": 100,
        "client_ip": "10.0.0.1",
        "request_id": "r",
    }
    return defaults | overrides


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = LOG_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(
    path: Path | str, rows: Iterable[Mapping], schema: StructType
) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(table_path(folder, name), tables.get(name, []), schema)
    return str(folder)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def bytes_read(spark: SparkSession) -> int:
    """Return the total bytes a local Spark session has read from files so far."""
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(stats.getBytesRead() for stats in fs_stats)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def run_duckdb_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `folder`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(folder, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, with timestamps normalized to UTC."""
    return list(zip(*[column.to_pylist() for column in _to_utc_table(result).columns]))


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    names = result.columns if isinstance(result, DataFrame) else result.column_names
    return [dict(zip(names, row)) for row in collect_rows(result)]


def assert_same_rows(
    actual: DataFrame | Sequence[tuple],
    expected: DataFrame | Sequence[tuple],
    ordered: bool = False,
) -> None:
    """Assert that the rows are equal, allowing a small relative tolerance for floats."""
    actual, expected = (
        collect_rows(r) if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, folder: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB result of `statement`."""
    assert_same_tables(result, run_duckdb_sql(statement, folder), ordered)


def assert_same_tables(
    result: DataFrame | pa.Table, wanted: pa.Table, ordered: bool = False
) -> None:
    """Assert that two tables have the same column names, types and rows."""
    actual = _to_utc_table(result)
    expected = _to_utc_table(wanted)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected), ordered)


def _to_utc_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted

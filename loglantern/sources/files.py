"""List and read buckets stored as directories on any file system accessible to the session.

A *listing* is an object table with metadata only: `bucket`, its `location`, `object_key`, and the
file's `path`, `size_bytes` and `last_modified`. `version_id` is `last_modified` in microseconds.
"""

import math
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    regexp_replace,
    sha2,
    timestamp_micros,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType

from loglantern.schemas import build_schema
from loglantern.session import (
    default_settings,
    create_local_df,
    materialize,
    run_concurrently,
    new_scratch_path,
)
from loglantern.sources import mounted
from loglantern.sources.hadoop import Storage
from loglantern.sources.tables import read_if_exists

# Maximum number of file names that a driver thread or a task holds in memory at once.
FILES_PER_PAGE = 20_000

_LISTING_THREADS = 8
# The driver can list this many buckets in less time than Python workers take to start.
_MAX_DRIVER_LISTED_BUCKETS = 32
_EMPTY_BUCKET_PLACEHOLDER = "%"
# Estimated cost of opening a file on a mounted file system, in equivalent bytes read.
_FILE_OPEN_COST_BYTES = 4096
_LISTING_SCHEMA = build_schema(
    bucket=StringType(),
    location=StringType(),
    object_key=StringType(),
    size_bytes=LongType(),
    version_id=LongType(),
)


def list_bucket_locations(spark: SparkSession, pattern: str) -> list[str]:
    """List the existing bucket at `pattern`, or those directly under it if it ends in `/*`."""
    storage = Storage(spark)
    root = storage.qualified(pattern.removesuffix("/*"))
    if not pattern.endswith("/*"):
        return [root] if storage.is_folder(root) else []
    return [
        f"{root}/{name}"
        for name in sorted(storage.folders(root))
        if name[0] not in "._"
    ]


def bucket_folder(root: str) -> Column:
    """Return a column with the location of each `bucket` under `root`.

    Names that could cause path traversal, hidden directories or invalid paths are percent-encoded.
    """
    bucket = col("bucket")
    encoded = regexp_replace(F.hex(bucket), "..", "%$0")
    is_path_safe = bucket.rlike(r"\A[A-Za-z0-9][A-Za-z0-9 +._-]*\z")
    dir_name = (
        when(is_path_safe, bucket)
        .when(bucket == "", _EMPTY_BUCKET_PLACEHOLDER)
        .otherwise(encoded)
    )
    return concat(lit(f"{root.rstrip('/')}/"), dir_name)


def bucket_name(location: str) -> str:
    """Decode the bucket name from its location."""
    dir_name = location.rstrip("/").rpartition("/")[2]
    return "" if dir_name == _EMPTY_BUCKET_PLACEHOLDER else unquote(dir_name)


def list_files(spark: SparkSession, locations: Sequence[str], prefix: str) -> DataFrame:
    """List the files in the given buckets whose key starts with `prefix`, including empty files.

    `prefix` is a directory plus a file name prefix, such as `raw/logs_2025-03` for one month.
    Buckets are listed in parallel, on executors if there are many and all are mounted. Entries
    spill to scratch storage, so neither the driver nor a task holds a large bucket's full listing.
    """
    buckets = [
        (bucket_name(location), location)
        for location in map(Storage(spark).qualified, locations)
    ]
    if len(dict(buckets)) < len(buckets):
        raise ValueError("two of the buckets have the same name")
    use_executors = len(buckets) > _MAX_DRIVER_LISTED_BUCKETS and all(
        mounted.to_local_path(location) for _, location in buckets
    )
    folder, _, name_prefix = prefix.rpartition("/")
    entries_df = (_list_on_executors if use_executors else _list_on_driver)(
        spark, buckets, folder, name_prefix
    )
    return entries_df.withColumns(
        {
            "path": concat_ws("/", "location", "object_key"),
            "last_modified": timestamp_micros("version_id"),
        }
    )


def read_listed_files(
    listing_df: DataFrame,
    read: Callable[[list[Row]], DataFrame],
    read_mounted: Callable[[DataFrame], DataFrame],
    schema: StructType,
) -> DataFrame:
    """Read only the listed files using the two readers and return the materialized result.

    `read_mounted` receives the `path` of every small `file:` file, partitioned across the tasks
    that open them. The rest use Spark's readers, which need their paths on the driver, so `read`
    receives one page of `path` and `size_bytes` at a time. As in Spark, empty files are skipped.
    """
    spark = listing_df.sparkSession
    output_path = new_scratch_path(listing_df.sparkSession, "read")
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
        # Keep file splits identical across scans, even if the cluster scales up between them.
        "spark.sql.files.minPartitionNum": str(parallelism),
    }
    non_empty_df = listing_df.filter("size_bytes > 0").select("path", "size_bytes")
    small_local_df, remaining_df = split_small_local_files(non_empty_df)
    if small_local_df is not None:
        read_mounted(small_local_df.select("path")).write.parquet(
            f"{output_path}/mounted"
        )
    if remaining_df is not None:
        for page_index, page in enumerate(
            paginate(remaining_df.hint("rebalance").toLocalIterator())
        ):
            with default_settings(spark, settings):
                read(page).write.parquet(f"{output_path}/{page_index}")
    return read_if_exists(spark, output_path, schema, recursiveFileLookup="true")


def split_small_local_files(
    listing_df: DataFrame,
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return small `file:` files, repartitioned by total size, and the rest; each None if empty."""
    spark = listing_df.sparkSession
    size = col("size_bytes")
    is_small_local = mounted.is_mounted() & (size <= max_unsplit_bytes(spark))
    read_cost_bytes, remaining_count = listing_df.agg(
        F.sum(when(is_small_local, size + _FILE_OPEN_COST_BYTES)),
        count_if(~is_small_local),
    ).first()
    remaining_df = listing_df.filter(~is_small_local) if remaining_count else None
    if not read_cost_bytes:
        return None, remaining_df
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(
        read_cost_bytes / spark._jconf.filesMaxPartitionBytes() / parallelism
    )
    return (
        listing_df.filter(is_small_local).repartition(
            min(num_partitions, read_cost_bytes // _FILE_OPEN_COST_BYTES)
        ),
        remaining_df,
    )


def max_unsplit_bytes(spark: SparkSession) -> int:
    """Return the largest file size that Spark is guaranteed not to split."""
    return min(
        spark._jconf.filesOpenCostInBytes(), spark._jconf.filesMaxPartitionBytes()
    )


def scan_files(
    spark: SparkSession,
    page: Sequence[Row],
    file_format: str,
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read exactly the files in `page`, escaping any glob characters in their paths."""
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in page]
    return spark.read.load(paths, format=file_format, schema=schema, **options)


def with_digests(listing_df: DataFrame) -> DataFrame:
    """Add a `sha256` column with the digest of each listed file."""
    digests_df = _derive_from_contents(listing_df, "sha256", sha2("content", 256))
    digest = when(col("size_bytes") == 0, sha2(lit(""), 256)).otherwise(col("sha256"))
    return listing_df.join(digests_df, "path", "left").withColumn("sha256", digest)


def with_bodies(listing_df: DataFrame, max_bytes: int) -> DataFrame:
    """Add a `body` column with each file's content, or null if the file exceeds `max_bytes`."""
    size = col("size_bytes")
    text = col("content").cast("string")
    bodies_df = _derive_from_contents(
        listing_df.filter(size <= max_bytes), "body", text
    )
    body = when(size == 0, "").otherwise(col("body"))
    return listing_df.join(bodies_df, "path", "left").withColumn("body", body)


def paginate(items: Iterable) -> Iterator[list]:
    """Yield lists of `FILES_PER_PAGE` items; only the last page may be shorter."""
    iterator = iter(items)
    while page := list(islice(iterator, FILES_PER_PAGE)):
        yield page


def _list_on_executors(
    spark: SparkSession, named: list[tuple[str, str]], folder: str, start: str
) -> DataFrame:
    existing_buckets = [
        pair
        for pair in named
        if os.path.isdir(f"{mounted.to_local_path(pair[1])}/{folder}")
    ]
    buckets_df = create_local_df(
        spark,
        existing_buckets,
        build_schema(bucket=StringType(), location=StringType()),
    )
    entries_df = mounted.list_folders(buckets_df, folder, start).select(
        "bucket",
        "location",
        concat(lit(f"{folder}/"), "name").alias("object_key"),
        col("size").alias("size_bytes"),
        (col("modified") * 1000).alias("version_id"),
    )
    return materialize(entries_df, "listing")


def _list_on_driver(
    spark: SparkSession, named: list[tuple[str, str]], folder: str, start: str
) -> DataFrame:
    storage = Storage(spark)
    spill_dir = new_scratch_path(spark, "listing")

    def iter_entries(buckets: list[tuple[str, str]]) -> Iterator[tuple]:
        return (
            (bucket, location, f"{folder}/{file.name}", file.size, file.modified * 1000)
            for bucket, location in buckets
            for file in storage.files(f"{location}/{folder}", start)
        )

    def spill_full_pages(entries: Iterable[tuple]) -> list[tuple]:
        for page in paginate(entries):
            if len(page) < FILES_PER_PAGE:
                return page
            page_path = f"{spill_dir}/{uuid.uuid4().hex}"
            create_local_df(spark, page, _LISTING_SCHEMA).coalesce(1).write.parquet(
                page_path
            )
        return []

    shards = [
        named[offset::_LISTING_THREADS]
        for offset in range(min(_LISTING_THREADS, len(named)))
    ]
    partial_pages = run_concurrently(
        spark, *[partial(spill_full_pages, iter_entries(shard)) for shard in shards]
    )
    # The driver reprocesses rows embedded in a plan for every job, so keep them under one page.
    entries_df = create_local_df(
        spark, spill_full_pages(chain.from_iterable(partial_pages)), _LISTING_SCHEMA
    )
    if storage.is_folder(spill_dir):
        entries_df = entries_df.union(
            spark.read.schema(_LISTING_SCHEMA).parquet(f"{spill_dir}/*")
        )
    return entries_df


def _derive_from_contents(
    listing_df: DataFrame, column_name: str, content_expr: Column
) -> DataFrame:
    """Return each non-empty file's `path` and a string column derived from its `content`."""
    columns = "path", content_expr.alias(column_name)
    return read_listed_files(
        listing_df,
        lambda page: scan_files(listing_df.sparkSession, page, "binaryFile").select(
            *columns
        ),
        lambda paths_df: mounted.with_contents(paths_df).select(*columns),
        build_schema(path=StringType(), **{column_name: StringType()}),
    )

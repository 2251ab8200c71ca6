"""Read and export objects from the sites' versioned buckets as `OBJECT_SCHEMA` rows.

Raw batches and snapshots consist of many small JSON documents. To avoid the small files problem,
jobs store them in an object table with one Parquet row per version. Plain files laid out as
`<root>/<bucket>/<object_key>` can be read as an object table or exported from one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    regexp_extract,
    replace,
    unix_micros,
    url_decode,
    when,
)

from loglantern.schemas import OBJECT_SCHEMA
from loglantern.sources.named_files import write_bodies
from loglantern.sources.tables import read_if_exists, read_table

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# The processed zone may also contain tables, which must not be listed or read.
_ZONE_FILE_GLOBS = {"raw": "", "processed": "/results_*.json"}
_BUCKET_AND_KEY_PATTERN = r"([^/]+)/((?:raw|processed)/[^/]+)\z"


def read_objects(spark: SparkSession, path: str, missing_ok: bool = True) -> DataFrame:
    """Read an object table. If `missing_ok`, a missing table is treated as empty."""
    return (
        read_if_exists(spark, path, OBJECT_SCHEMA)
        if missing_ok
        else read_table(spark, path, OBJECT_SCHEMA)
    )


def read_object_files(
    spark: SparkSession, buckets: str, zone: str, missing_ok: bool = True
) -> DataFrame:
    """Read the `raw` files or `processed` snapshots of the given buckets as an object table.

    `buckets` is a single bucket, such as `s3a://site-logs`, or a glob, such as `/data/sites/*`.
    Only a file's current content is visible; its modification time serves as `version_id`.
    """
    zone_glob = f"{buckets.rstrip('/')}/{zone}{_ZONE_FILE_GLOBS[zone]}"
    if missing_ok:
        files = read_if_exists(spark, zone_glob, _BINARY_FILE_SCHEMA, "binaryFile")
    else:
        files = spark.read.load(zone_glob, format="binaryFile")
    # The path is a URI, so a plus sign is literal and must not be decoded as a space.
    path = url_decode(replace("path", lit("+"), lit("%2B")))
    return files.select(
        unix_micros("modificationTime").alias("version_id"),
        regexp_extract(path, _BUCKET_AND_KEY_PATTERN, 1).alias("bucket"),
        regexp_extract(path, _BUCKET_AND_KEY_PATTERN, 2).alias("object_key"),
        col("modificationTime").alias("last_modified"),
        col("content").cast("string").alias("body"),
    )


def export_object_files(objects: DataFrame, root: str) -> None:
    """Write each object to `<root>/<bucket>/<object_key>` from the executors.

    `objects` must have one version per key. Path traversal outside `root` fails the job.
    """
    relative_path = concat_ws("/", "bucket", "object_key")
    is_unsafe = col("bucket").contains("/") | relative_path.rlike(
        r"(\A|/)\.{0,2}(/|\z)"
    )
    unsafe_path_error = raise_error(
        concat(lit("not a safe file name: "), relative_path)
    )
    path = when(is_unsafe, unsafe_path_error).otherwise(
        concat_ws("/", lit(root), relative_path)
    )
    write_bodies(objects.select(path.alias("path"), "body"), root)

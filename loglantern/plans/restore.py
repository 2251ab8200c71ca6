"""Point-in-time restore of batches and snapshots in versioned buckets, to roll back a bad run.

Stored versions are never modified, and nothing is deleted from the target. If the target contains
batches or snapshots that did not exist at the restore point, the job fails before writing any file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from loglantern.operators.versions import RAW_BATCH, SNAPSHOT, get_versions_as_of
from loglantern.plans.buckets import find_batches
from loglantern.plans.snapshot_files import find_snapshots
from loglantern.session import materialize
from loglantern.sources import files, named_files

_OBJECT_KEY_COLUMNS = ["bucket", "object_key"]
_MAX_EXAMPLES = 5


def restore_buckets(
    raw_objects: DataFrame, snapshot_objects: DataFrame, as_of: Column, target: str
) -> DataFrame:
    """Copy the version of each batch and snapshot that was current at `as_of` to its bucket folder.

    Returns each object with its `outcome` (ABSENT, ROLLED_BACK or CURRENT), the restored
    `version_id`, and the `size_bytes` and `sha256` of the resulting file under `target`.
    An interrupted run leaves no partial files, and a rerun completes the restore. The target may
    contain an earlier restore, but `FileExistsError` is raised if any of its batches or snapshots
    did not exist at `as_of`.
    """
    spark = raw_objects.sparkSession
    versions = RAW_BATCH.select(raw_objects).unionByName(
        SNAPSHOT.select(snapshot_objects)
    )
    restore_plan = materialize(get_versions_as_of(versions, as_of), "restore")
    to_restore = restore_plan.filter(col("version_id").isNotNull())
    extra_files = (
        _list_existing_objects(spark, target)
        .join(to_restore, _OBJECT_KEY_COLUMNS, "anti")
        .select("path")
    )
    if examples := [path for (path,) in extra_files.take(_MAX_EXAMPLES)]:
        raise FileExistsError(
            f"{extra_files.count()} files did not exist at that moment, such as {', '.join(examples)}; "
            "remove them or restore to a new location"
        )
    path = concat_ws("/", files.bucket_folder(target), "object_key").alias("path")
    bodies = versions.join(
        to_restore, [*_OBJECT_KEY_COLUMNS, "version_id"], "semi"
    ).select(path, "body")
    named_files.write_bodies(bodies, target)
    restored = files.with_digests(_list_existing_objects(spark, target)).select(
        *_OBJECT_KEY_COLUMNS, "size_bytes", "sha256"
    )
    return restore_plan.join(restored, _OBJECT_KEY_COLUMNS, "left")


def _list_existing_objects(spark: SparkSession, target: str) -> DataFrame:
    locations = files.list_bucket_locations(spark, f"{target}/*")
    return find_batches(spark, locations).union(find_snapshots(spark, locations))

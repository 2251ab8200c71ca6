"""The manifest that tracks which raw file version each snapshot file was built from.

Modification times alone cannot show whether a snapshot is current. A batch rewritten while a run is
reading it is older than the resulting snapshot, and would never be reprocessed. Each run therefore
records the modification time and size that each file had *before* it was read. It writes an entry
both before and after publishing the snapshots, so an interruption leaves the batch pending.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, desc, lit, struct, when

from loglantern.operators.scaling import top_n_per_group
from loglantern.sources.tables import read_if_exists
from loglantern.sources.zones import Zones

MANIFEST_TABLE = "snapshot_manifest"

_MANIFEST_KEY = ["location", "batch_id"]
_MANIFEST_SCHEMA = (
    "location string, batch_id string, made_from struct<version_id:bigint,size_bytes:bigint>, "
    "finished boolean, noted_at timestamp"
)


def read_manifest(spark: SparkSession, zones: Zones) -> DataFrame:
    """Read each batch's latest entry, with its source version (`made_from`) and `finished` flag."""
    entries = read_if_exists(spark, zones.state(MANIFEST_TABLE), _MANIFEST_SCHEMA)
    return top_n_per_group(
        entries, _MANIFEST_KEY, [desc("noted_at"), desc("finished")], 1
    ).drop("place")


def with_pending_reason(
    batches: DataFrame, snapshots: DataFrame, zones: Zones
) -> DataFrame:
    """Add the `reason` each listed batch is pending, or null if it is up to date.

    The reason is NO_SNAPSHOT; UNFINISHED after an interrupted run; REWRITTEN if the file differs
    from its manifest entry; or OUTDATED if the batch is newer than an externally written snapshot.
    """
    snapshot_times = snapshots.select(
        *_MANIFEST_KEY, col("last_modified").alias("snapshot_modified")
    )
    in_manifest = col("made_from").isNotNull()
    reason = (
        when(col("snapshot_modified").isNull(), "NO_SNAPSHOT")
        .when(in_manifest & ~col("finished"), "UNFINISHED")
        .when(
            in_manifest & (col("made_from") != struct("version_id", "size_bytes")),
            "REWRITTEN",
        )
        .when(
            ~in_manifest & (col("last_modified") > col("snapshot_modified")), "OUTDATED"
        )
    )
    return (
        batches.join(snapshot_times, _MANIFEST_KEY, "left")
        .join(read_manifest(batches.sparkSession, zones), _MANIFEST_KEY, "left")
        .select(*batches.columns, reason.alias("reason"))
    )


@contextmanager
def replacing_snapshots(batches: DataFrame, zones: Zones) -> Iterator[None]:
    """Append manifest entries for `batches` before and after the block writing their snapshots."""

    def append_entries(finished: bool) -> None:
        entries = batches.select(
            *_MANIFEST_KEY,
            struct("version_id", "size_bytes").alias("made_from"),
            lit(finished).alias("finished"),
            current_timestamp().alias("noted_at"),
        )
        entries.hint("rebalance").write.mode("append").parquet(
            zones.state(MANIFEST_TABLE)
        )

    append_entries(finished=False)
    yield
    append_entries(finished=True)

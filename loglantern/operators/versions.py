"""Object key formats and version resolution for the batches and snapshots in a bucket."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, lit, rank, regexp_extract, when

from loglantern.functions.times import parse_batch_id
from loglantern.operators.scaling import top_n_per_group
from loglantern.schemas import BATCH_KEY
from loglantern.session import materialize_small


@dataclass(frozen=True)
class KeyFormat:
    """Object keys of the form `<prefix><batch_id>.json`."""

    prefix: str

    def key(self, batch_id: Column) -> Column:
        """Build the object key for a batch id."""
        return concat(lit(self.prefix), batch_id, lit(".json"))

    def batch_id(self) -> Column:
        """Extract the batch id from `object_key`; null for placeholders and non-matching keys."""
        extracted_id = regexp_extract(
            "object_key", rf"\A{self.prefix}([0-9-]{{16}})\.json\z", 1
        )
        return when(parse_batch_id(extracted_id).isNotNull(), extracted_id)

    def select(self, objects: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Return all versions with a matching key, optionally for one batch, adding `batch_id`."""
        if batch_id is not None:
            objects = objects.filter(col("object_key") == self.key(lit(batch_id)))
        return objects.withColumn("batch_id", self.batch_id()).filter(
            col("batch_id").isNotNull()
        )


# Key formats for raw batches and snapshots.
RAW_BATCH = KeyFormat("raw/logs_")
SNAPSHOT = KeyFormat("processed/results_")


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per bucket and batch id. Intended for rows without bodies.

    `last_modified` only breaks ties between reruns of the same source version.
    """
    order_by = [desc("version_id"), desc("last_modified")]
    return top_n_per_group(versions, BATCH_KEY, order_by, 1).drop("place")


def drop_superseded_versions(
    objects: DataFrame, keys: Sequence[str] = tuple(BATCH_KEY)
) -> DataFrame:
    """Deduplicate objects by `keys`, keeping the highest batch id and version.

    The few superseded versions are materialized first, using only the key columns. Spark then knows
    their size and, if they are small enough to broadcast, filters the bodies without a shuffle.
    """
    version_key = [*BATCH_KEY, "version_id"]
    newest_first = Window.partitionBy(*keys).orderBy(
        desc("batch_id"), desc("version_id")
    )
    ranked = objects.select(*version_key, rank().over(newest_first).alias("place"))
    superseded = materialize_small(
        ranked.filter("place > 1").drop("place"), "superseded"
    )
    return objects.join(superseded, version_key, "anti")


def get_versions_as_of(objects: DataFrame, as_of: Column) -> DataFrame:
    """Return the highest `version_id` per bucket and key at time `as_of`, without reading bodies.

    `outcome` is ABSENT if there is none, ROLLED_BACK if a higher version exists, else CURRENT.
    """
    version_as_of = F.max(when(col("last_modified") <= as_of, col("version_id")))
    outcome = (
        when(version_as_of.isNull(), "ABSENT")
        .when(version_as_of < F.max("version_id"), "ROLLED_BACK")
        .otherwise("CURRENT")
    )
    return objects.groupBy("bucket", "object_key").agg(
        outcome.alias("outcome"), version_as_of.alias("version_id")
    )

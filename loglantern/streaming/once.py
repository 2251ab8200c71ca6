"""Exactly-once processing of topic messages, no matter how late they are redelivered.

A watermark would drop late messages, and `dropDuplicates` without one keeps every offset in
executor state indefinitely. Instead, a deduplication ledger in the state zone stores one bit per
message, partitioned by receipt date. A redelivery has the same receipt date as the original, so a
micro-batch reads only the dates it contains.

Duplicates are detected from partition and offset alone, then flagged in place. A payload is
shuffled only if its message occurs more than once in a micro-batch, to select one of the copies.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.times import utc_date
from loglantern.operators.delivery import (
    offset_bit_mask,
    offset_word_index,
    deduplicate_messages,
)
from loglantern.operators.records import decode_messages
from loglantern.schemas import MESSAGE_KEY
from loglantern.session import cached, materialize_small
from loglantern.sources.zones import Zones
from loglantern.streaming.runtime import (
    BatchHandler,
    accumulate_by_date,
    start_foreach_batch,
)

Transform = Callable[[DataFrame], DataFrame]

# Bitmap rows are 32 bytes each. This covers 256 million consecutive messages, more than a
# micro-batch contains.
MAX_BROADCAST_BITMAPS = 4_000_000

_BITMAP_KEY = ["msg_partition", "word"]


def start_deduplicated_stream(
    messages: DataFrame,
    handler: BatchHandler,
    zones: Zones,
    job_name: str,
    trigger_interval: str | None = None,
    keep: Transform | None = None,
) -> StreamingQuery:
    """Call `handler(decoded, epoch)` with the messages not seen in any earlier micro-batch.

    `decoded` is the output of `decode_messages`, including rejected messages. A handler that uses
    it more than once should cache the columns it needs, or pass a `keep` transform that nulls out
    unneeded fields of accepted messages. With `keep`, the handler receives cached data, which saves
    one scan of the topic.
    """
    ledger_path = zones.state(f"{job_name}/delivered")

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        handler(decode_messages(first_deliveries(batch_df, ledger_path, epoch)), epoch)

    def process_batch_cached(batch_df: DataFrame, epoch: int) -> None:
        def decode_and_cache(df: DataFrame) -> DataFrame:
            return cache_stack.enter_context(cached(keep(_decode_unless_duplicate(df))))

        with ExitStack() as cache_stack:
            handler(
                first_deliveries(batch_df, ledger_path, epoch, decode_and_cache), epoch
            )

    return start_foreach_batch(
        messages,
        process_batch if keep is None else process_batch_cached,
        zones,
        job_name,
        trigger_interval,
    )


def first_deliveries(
    batch_df: DataFrame, ledger_path: str, epoch: int, decode: Transform = lambda df: df
) -> DataFrame:
    """Record a micro-batch in the ledger and return one copy of each previously unseen message.

    `decode` is applied to the messages. It must pass `repeated` rows through unchanged, and is
    applied to them again after deduplication. If it caches its result, the duplicates are read from
    that cache rather than by rescanning `batch_df`.
    """
    by_message = batch_df.groupBy(
        utc_date("received_at").alias("received_date"), *MESSAGE_KEY
    )
    offset_bits = by_message.count().withColumns(
        {
            "word": offset_word_index(),
            "seen": offset_bit_mask(),
            "repeated": when(col("count") > 1, offset_bit_mask()).otherwise(0),
        }
    )
    entries, _ = accumulate_by_date(
        _merge_bitmaps(offset_bits), _merge_bitmaps, ledger_path, epoch, "received_date"
    )
    bitmaps = materialize_small(_duplicate_bitmaps(entries, epoch), "marks")
    if not bitmaps.inputFiles() or bitmaps.count() <= MAX_BROADCAST_BITMAPS:
        bitmaps = broadcast(bitmaps)
    flagged = batch_df.withColumn("word", offset_word_index()).join(
        bitmaps, _BITMAP_KEY, "left"
    )
    unseen = flagged.filter(~_is_offset_bit_set("stale"))
    unseen = decode(
        unseen.select(
            *batch_df.columns, _is_offset_bit_set("repeated").alias("repeated")
        )
    )
    duplicates = unseen.filter("repeated").select(*batch_df.columns)
    deduplicated = decode(
        deduplicate_messages(duplicates).withColumn("repeated", lit(False))
    )
    if deduplicated.is_cached:
        # Materialize both caches in order, or each side of the union would compute the first one.
        deduplicated.count()
    return unseen.filter("NOT repeated").union(deduplicated).drop("repeated")


def _decode_unless_duplicate(messages: DataFrame) -> DataFrame:
    """Apply `decode_messages`, but leave `repeated` messages unparsed, like rejected ones."""
    payload = col("payload")
    masked = messages.withColumns(
        {"sent": payload, "payload": when(~col("repeated"), payload)}
    )
    return decode_messages(masked).withColumn("payload", col("sent")).drop("sent")


def _merge_bitmaps(entries: DataFrame) -> DataFrame:
    bitmap_aggs = [bit_or(name).alias(name) for name in ("seen", "repeated")]
    return entries.groupBy("received_date", *_BITMAP_KEY).agg(*bitmap_aggs)


def _duplicate_bitmaps(entries: DataFrame, epoch: int) -> DataFrame:
    """Return bitmaps of this epoch's messages seen earlier (`stale`) or `repeated` within it."""

    def bit_or_if(col_name: str, condition: Column) -> Column:
        return bit_or(when(condition, col(col_name)).otherwise(0))

    is_current_epoch = col("epoch") == epoch
    bitmaps = entries.groupBy(*_BITMAP_KEY).agg(
        bit_or_if("seen", is_current_epoch)
        .bitwiseAND(bit_or_if("seen", ~is_current_epoch))
        .alias("stale"),
        bit_or_if("repeated", is_current_epoch).alias("repeated"),
    )
    return bitmaps.filter("stale != 0 OR repeated != 0")


def _is_offset_bit_set(bitmap_col: str) -> Column:
    return coalesce(bitmap_col, lit(0)).bitwiseAND(offset_bit_mask()) != 0

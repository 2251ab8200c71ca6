"""Log topic audits: missing and duplicate messages, ingestion lag and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_remove,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    length,
    lit,
    pmod,
    rtrim,
    shiftright,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import LongType

from loglantern.functions.metrics import all_not_null
from loglantern.functions.numbers import floor_div
from loglantern.functions.strict_json import explode_field_types
from loglantern.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    hour_start,
    micros_between,
)
from loglantern.operators.records import decode_messages
from loglantern.operators.scaling import (
    nearest_rank_percentile,
    with_lead_columns,
    with_running_total,
)
from loglantern.schemas import RECORD_SCHEMA

LATENESS_THRESHOLD = 10 * MICROS_PER_MINUTE

_WORD_BITS = 64
_WORDS_PER_BLOCK = 2**16


def offset_word_index() -> Column:
    """Return the index of the 64-bit bitmap word that contains the message's offset."""
    return shiftright("msg_offset", 6)


def offset_bit_mask() -> Column:
    """Return the bit mask for the message's offset within the word at `offset_word_index`."""
    bit_position = pmod("msg_offset", lit(_WORD_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered messages, which are exact duplicates of the first delivery."""
    return messages.distinct()


def topic_delivery_audit(messages: DataFrame) -> DataFrame:
    """Report the offset range, redeliveries and offset gaps for each topic partition.

    Offsets are packed into 64-bit bitmaps first, so only one row per 64 messages is shuffled.
    """
    bitmaps = messages.groupBy("msg_partition", offset_word_index().alias("word")).agg(
        bit_or(offset_bit_mask()).alias("bits"), count("*").alias("deliveries")
    )
    # The bit string runs from the highest offset present down to the word's base offset.
    bit_string = F.bin("bits")
    trimmed_bits = rtrim(bit_string, lit("0"))
    base_offset = col("word") * _WORD_BITS
    offset_ranges = bitmaps.withColumns(
        {
            "first_offset": base_offset + (length(bit_string) - length(trimmed_bits)),
            "last_offset": base_offset + (length(bit_string) - 1),
        }
    )
    block = floor_div(col("word"), _WORDS_PER_BLOCK)
    with_next_offset = with_lead_columns(
        offset_ranges, ["msg_partition"], block, ["word"], ["first_offset"]
    )
    inner_gaps = transform(
        split(trimmed_bits, "1+"), lambda zeros: length(zeros).cast("bigint")
    )
    gap_after = coalesce(col("next_first_offset") - col("last_offset") - 1, lit(0))
    gaps = array_remove(array_append(inner_gaps, gap_after), lit(0).cast("bigint"))
    message_count = F.sum(bit_count("bits"))
    min_offset = F.min("first_offset")
    max_offset = F.max("last_offset")
    return (
        with_next_offset.withColumn("gaps", gaps)
        .groupBy("msg_partition")
        .agg(
            min_offset.alias("first_offset"),
            max_offset.alias("last_offset"),
            message_count.alias("message_count"),
            (F.sum("deliveries") - message_count).alias("redelivered_rows"),
            F.sum(size("gaps")).alias("gap_count"),
            (max_offset - min_offset - message_count + 1).alias("missing_offsets"),
            coalesce(F.max(array_max("gaps")), lit(0)).alias("largest_gap"),
        )
    )


def ingest_lag_by_hour(
    messages: DataFrame, lateness_threshold: int = LATENESS_THRESHOLD
) -> DataFrame:
    """Summarize the lag from request to topic arrival, in microseconds, per hour of receipt.

    The median and 99th percentile are exact. Nearly every lag is distinct, so each hour's lags are
    ranked in one-second blocks to avoid sorting them all in a single task.
    """
    lag = col("lag")
    lag_counts = (
        decode_messages(deduplicate_messages(messages))
        .filter(all_not_null("timestamp"))
        .groupBy(
            hour_start("received_at").alias("hour_start"),
            micros_between("timestamp", "received_at").alias("lag"),
        )
        .count()
    )
    ranked = with_running_total(
        lag_counts, ["hour_start"], lag, col("count"), floor_div(lag, MICROS_PER_SECOND)
    )
    return ranked.groupBy("hour_start").agg(
        F.sum("count").alias("message_count"),
        F.sum(when(lag < 0, col("count")).otherwise(0)).alias("early_count"),
        F.sum(when(lag > lateness_threshold, col("count")).otherwise(0)).alias(
            "late_count"
        ),
        nearest_rank_percentile(lag, 50).alias("median_lag_us"),
        nearest_rank_percentile(lag, 99).alias("p99_lag_us"),
        F.max(lag).alias("max_lag_us"),
    )


def message_field_profile(messages: DataFrame) -> DataFrame:
    """Report the message count and first and last seen times per top-level field and JSON type.

    A pair is `expected` if the field is one of the seven in the log schema and has its declared
    type or is null.
    """
    field_name = col("field_name")
    json_type = col("json_type")
    integer_fields = [
        field.name for field in RECORD_SCHEMA if isinstance(field.dataType, LongType)
    ]
    declared_type = when(field_name.isin(integer_fields), "integer").otherwise("string")
    is_expected = field_name.isin(RECORD_SCHEMA.fieldNames()) & (
        (json_type == declared_type) | (json_type == "null")
    )
    return (
        explode_field_types(
            deduplicate_messages(messages), col("payload").cast("string")
        )
        .groupBy(field_name, json_type)
        .agg(
            count("*").alias("message_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("expected", is_expected)
    )

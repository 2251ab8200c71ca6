"""UTC date arithmetic and timestamp parsing and formatting.

Everything is computed from epoch microseconds, so results are independent of the system and
session time zones.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_like,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

from loglantern.functions.numbers import floor_div

# Durations in microseconds.
MICROS_PER_MILLISECOND = 1_000
MICROS_PER_SECOND = 1_000 * MICROS_PER_MILLISECOND
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME_PATTERN = rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?"
_ISO_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_BATCH_ID_PATTERN = rf"\A({_DATE_PATTERN})-(\d\d)-(\d\d)\z"


def periods_since_epoch(timestamp: Column | str, length: int) -> Column:
    """Return the number of whole periods of `length` microseconds from the epoch to `timestamp`."""
    return floor_div(unix_micros(timestamp), length)


def hour_start(timestamp: Column | str = "timestamp") -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))


def epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    """Convert hours since the epoch to the timestamp at the start of that hour."""
    return timestamp_micros(epoch_hour.cast("bigint") * MICROS_PER_HOUR)


def hour_of_day(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(periods_since_epoch(timestamp, MICROS_PER_HOUR), lit(24)).cast("int")


def utc_date(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return date_from_unix_date(
        periods_since_epoch(timestamp, MICROS_PER_DAY).cast("int")
    )


def is_weekend(timestamp: Column | str = "timestamp") -> Column:
    """Return whether `timestamp` falls on a Saturday or Sunday in UTC."""
    return weekday(utc_date(timestamp)) >= 5


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset; null if invalid."""
    with_offset = when(
        text.rlike(rf"{_ISO_TIME_PATTERN}\z"), concat(text, lit("Z"))
    ).when(text.rlike(rf"{_ISO_TIME_PATTERN}{_ISO_OFFSET_PATTERN}\z"), text)
    return with_offset.try_cast("timestamp")


def format_iso(timestamp: Column | str = "timestamp") -> Column:
    """Format as ISO-8601 in UTC without an offset, with six fractional digits unless all zero."""
    fraction = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    return concat(
        utc_date(timestamp).cast("string"),
        lit("T"),
        _zero_pad(hour_of_day(timestamp), 2),
        lit(":"),
        _zero_pad(periods_since_epoch(timestamp, MICROS_PER_MINUTE), 2, modulus=60),
        lit(":"),
        _zero_pad(periods_since_epoch(timestamp, MICROS_PER_SECOND), 2, modulus=60),
        when(fraction == 0, "").otherwise(concat(lit("."), _zero_pad(fraction, 6))),
    )


def hourly_batch_id(timestamp: Column | str = "timestamp") -> Column:
    """The start of the UTC hour of `time` as a batch id, `yyyy-MM-dd-HH-mm`."""
    return concat(
        utc_date(timestamp).cast("string"),
        lit("-"),
        _zero_pad(hour_of_day(timestamp), 2),
        lit("-00"),
    )


def parse_batch_id(batch_id: Column | str = "batch_id") -> Column:
    """The minute that a batch id names; null unless it is a valid `yyyy-MM-dd-HH-mm`."""
    as_iso = regexp_replace(batch_id, _BATCH_ID_PATTERN, "$1T$2:$3:00Z")
    return when(regexp_like(batch_id, lit(_BATCH_ID_PATTERN)), as_iso).try_cast(
        "timestamp"
    )


def _zero_pad(number: Column, width: int, modulus: int | None = None) -> Column:
    if modulus is not None:
        number = pmod(number, lit(modulus))
    return lpad(number.cast("string"), width, "0")

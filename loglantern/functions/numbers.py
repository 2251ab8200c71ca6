"""Exact arithmetic and the two modes used to round metrics to two decimal places.

Reports round the exact quotient half away from zero. Snapshots and their alerts round the binary
value of a double, like Python's `round`. For example, 23 errors in 160 requests is 14.38 percent
in a report and 14.37 percent in a snapshot.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullif,
    pmod,
    try_divide,
    when,
)

_UINT32_MODULUS = 2**32


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def to_decimal(value: Column) -> Column:
    """Cast an integer to decimal so that products of counts cannot overflow."""
    return value.cast("decimal(34,0)")


def exact_sum(value: Column) -> Column:
    """Sum 64-bit integers into a decimal without overflowing on extreme values.

    The high and low 32 bits are summed separately, which is much faster than a decimal sum.
    """
    high_sum = F.sum(call_function("div", value, lit(_UINT32_MODULUS)))
    low_sum = F.sum(value % _UINT32_MODULUS)
    return (to_decimal(high_sum) * _UINT32_MODULUS + low_sum).cast("decimal(38,0)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_and_round(numerator: Column, denominator: Column) -> Column:
    """Divide an integer by a count and round half away from zero to two decimal places."""
    count = to_decimal(nullif(denominator, lit(0)))
    scaled = F.abs(to_decimal(numerator)) * 200 + count
    magnitude = (scaled - scaled % (count * 2)) / (count * 200)
    return when(numerator < 0, -magnitude).otherwise(magnitude).cast("double")


def round_double(value: Column) -> Column:
    """Round a double's binary value to two decimal places, with ties to even.

    `bround` rounds the shortest decimal representation instead, which differs near ties.
    """
    return call_function("format_number", value, lit("0.00")).cast("double")


def quotient_exceeds(
    numerator: Column, denominator: Column, threshold: float
) -> Column:
    """Return whether the exact quotient, rounded half down to two decimals, exceeds `threshold`."""
    hundredths = Decimal(str(threshold)) * 100
    max_hundredths = int(hundredths.to_integral_value(rounding="ROUND_FLOOR"))
    exceeds = to_decimal(numerator) * 200 > to_decimal(denominator) * (
        2 * max_hundredths + 1
    )
    return coalesce(exceeds, lit(False))


def format_plain_decimal(value: Column) -> Column:
    """Format a double in plain notation with at least one decimal: 50.0, 33.33, 12000000.5."""
    return call_function("format_number", value, lit("0.0" + "#" * 40))

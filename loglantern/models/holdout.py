"""Time-based train/test split shared by all predictive models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from loglantern.functions.times import MICROS_PER_DAY, periods_since_epoch

TEST_DAYS = 7


@dataclass(frozen=True)
class TrainTestSplit:
    """Training rows and the held-out last week. `first_test_day` is in days since the epoch."""

    train: DataFrame
    test: DataFrame
    first_test_day: int


def hold_out_last_week(logs: DataFrame) -> TrainTestSplit:
    """Hold out the seven UTC dates ending with the latest request, dropping null timestamps."""
    last_day = (
        logs.agg(periods_since_epoch(F.max("timestamp"), MICROS_PER_DAY)).first()[0]
        or 0
    )
    first_test_day = last_day - TEST_DAYS + 1
    cutoff = timestamp_micros(lit(first_test_day * MICROS_PER_DAY))
    timestamp = col("timestamp")
    return TrainTestSplit(
        logs.filter(timestamp < cutoff),
        logs.filter(timestamp >= cutoff),
        first_test_day,
    )

"""Group statistics of readings.

Sums are exact: rounded readings are summed as whole hundredths (longs), unrounded
readings as decimal(38,18). Partial aggregation runs before the shuffle, so a group
holding a large share of the rows still sends one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.functions.numeric import COUNT, exact_decimal, ratio, round_2dp

WHOLE = T.DecimalType(18, 0)
SQUARES = T.DecimalType(38, 0)
VARIANCE_NUMERATOR = T.DecimalType(27, 0)
VARIANCE = T.DecimalType(38, 11)
MANY = 1_000_000  # readings of a group above which its variance has six decimal places


def hundredths(value_col: str = "value"):
    """A reading rounded to two places, as a whole number of hundredths (long)."""
    return (round_2dp(exact_decimal(F.col(value_col))) * 100).cast("long")


def rounded_reading_stats(readings: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: sample_count (NULLs included), n, and exact sums of rounded hundredths."""
    c = hundredths()
    return readings.groupBy(*group).agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.count(c).alias("n"),
        F.sum(c).alias("cents"),
        F.sum(c.cast(WHOLE) * c.cast(WHOLE)).cast(SQUARES).alias("cents_sq"),
    )


def mean_of_hundredths():
    """Exact mean in hundredths (decimal(38,18)); NULL without values."""
    return ratio(F.col("cents").cast(COUNT), F.col("n"))


def hundredths_to_2dp(mean_cents):
    """Round an exact mean of hundredths to whole hundredths, halves away from zero."""
    return (F.round(mean_cents, 0) / 100).cast(T.DecimalType(28, 2))


def variance_of_hundredths():
    """Exact sample variance in hundredths squared, decimal(38,11); NULL below two values.

    (n * sum(c^2) - sum(c)^2) / (n * (n - 1)) needs only the group's sums.
    """
    n = F.col("n").cast(COUNT)
    numerator = (n * F.col("cents_sq") - F.col("cents").cast(COUNT) * F.col("cents").cast(COUNT))
    denominator = n * (n - 1)
    exact = numerator.cast(VARIANCE_NUMERATOR) / denominator.cast(COUNT)
    # Larger groups need all digits for the sums; six decimal places are left for the quotient.
    wide = T.DecimalType(38, 0)
    of_many = numerator.cast(wide) / denominator.cast(wide)
    return F.when(F.col("n") < 2, None).when(F.col("n") <= MANY, exact).otherwise(of_many.cast(VARIANCE))


def exact_reading_stats(readings: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: sample_count, n and the exact decimal sum of unrounded readings."""
    x = exact_decimal(F.col("value"))
    return readings.groupBy(*group).agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.count(x).alias("n"),
        F.sum(x).alias("exact_sum"),
    )


def agg_mean_count(readings: DataFrame, group: Sequence[str] = ("city",)) -> DataFrame:
    """Mean of non-NULL values (double) and row count with NULL values included."""
    return readings.groupBy(*group).agg(
        F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("sample_count")
    )


def agg_stddev(readings: DataFrame, group: Sequence[str] = ("city",)) -> DataFrame:
    """Sample standard deviation of non-NULL values; NULL below two values."""
    return readings.groupBy(*group).agg(
        F.stddev_samp("value").alias("stddev_value"), F.count("value").alias("value_count")
    ).withColumn(
        "stddev_value", F.when(F.col("value_count") >= 2, F.col("stddev_value"))
    )

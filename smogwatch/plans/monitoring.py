"""Reports on the sensors themselves, and on how the city ranking moves between runs.

The rankings average whatever the sensors send. These reports show which sensors send
little, repeat one value, or read far from their neighbours, and which cities moved.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions.numeric import nan_to_null, round_2dp
from smogwatch.functions.timefmt import as_utc, subtract_months, utc_instant
from smogwatch.operators.filters import filter_parameter, filter_trailing_months
from smogwatch.operators.joins import join_measurement_location, join_measurement_sensor
from smogwatch.operators.sizing import small_side
from smogwatch.plans.reports import MONTHS_BACK, PARAMETER

# Leaves room for sums of four values within decimal(38,18).
SUMMABLE = "decimal(34,18)"


def sensor_coverage(
    measurements: DataFrame,
    sensors: DataFrame,
    *,
    as_of: datetime | str,
    months_back: int = MONTHS_BACK,
    parameter_name: str = PARAMETER,
) -> DataFrame:
    """Share of the expected daily readings that each sensor of one pollutant delivered.

    The window is the ``months_back`` calendar months before ``as_of``; a reading counts when its
    period ends after the window's start and not after ``as_of``. Sensors without readings have 0.
    """
    end = as_utc(as_of)
    start = subtract_months(end, months_back)
    ended = utc_instant(F.col("period_datetime_to"))
    delivered = (
        measurements.where(F.col("value").isNotNull() & (ended > F.lit(start)) & (ended <= F.lit(end)))
        .groupBy("location_id", "sensor_id")
        .agg(F.count(F.lit(1)).alias("_delivered"))
    )
    expected = F.lit((end - start).days).cast("long")
    count = F.coalesce("_delivered", F.lit(0)).cast("long")
    return (
        filter_parameter(sensors, parameter_name)
        .select("location_id", "sensor_id")
        .join(delivered, ["location_id", "sensor_id"], "left")
        .select(
            "location_id",
            "sensor_id",
            expected.alias("expected_readings"),
            count.alias("delivered_readings"),
            (count / expected).alias("coverage"),
        )
    )


def stuck_values(measurements: DataFrame, min_days: int = 3) -> DataFrame:
    """Readings in streaks of at least ``min_days`` equal values, each starting as the last one ends.

    A missing day, a NULL value or another value ends a streak. A sensor has one reading a day, so
    each window below holds little, and all of them share one shuffle on the sensor.
    """
    start, end = utc_instant(F.col("period_datetime_from")), utc_instant(F.col("period_datetime_to"))
    in_time = Window.partitionBy("sensor_id").orderBy("_start", "period_datetime_from")
    continues = (F.col("value") == F.lag("value").over(in_time)) & (F.col("_start") == F.lag("_end").over(in_time))
    streak = Window.partitionBy("sensor_id", "_streak")
    return (
        measurements.select("sensor_id", "period_datetime_from", "location_id", "value", start.alias("_start"), end.alias("_end"))
        .withColumn("_begins", F.when(continues, 0).otherwise(1))
        .withColumn("_streak", F.sum("_begins").over(in_time))
        .withColumn("streak_from", F.min_by("period_datetime_from", "_start").over(streak))
        .withColumn("streak_days", F.count(F.lit(1)).over(streak))
        .where(F.col("value").isNotNull() & (F.col("streak_days") >= min_days))
        .select("sensor_id", "period_datetime_from", "location_id", "value", "streak_from", "streak_days")
    )


def ranking_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Each city's mean and rank in two city rankings, and the change from the earlier to the later.

    Cities match by exact name, the NULL city with itself; a city in one ranking only has no change.
    """

    def side(report: DataFrame, name: str) -> DataFrame:
        return report.select(
            F.col("city").alias(f"_{name}_city"),
            F.col("avg_pm25").alias(f"{name}_avg_pm25"),
            F.col("pollution_rank").alias(f"{name}_rank"),
        )

    both = side(earlier, "earlier").join(
        side(later, "later"), F.col("_earlier_city").eqNullSafe(F.col("_later_city")), "full"
    )
    return both.select(
        F.coalesce("_earlier_city", "_later_city").alias("city"),
        "earlier_avg_pm25",
        "later_avg_pm25",
        (F.col("later_avg_pm25") - F.col("earlier_avg_pm25")).cast("decimal(28,2)").alias("avg_change"),
        "earlier_rank",
        "later_rank",
        (F.col("later_rank") - F.col("earlier_rank")).alias("rank_change"),
    )


def _middle_sum(values: Column) -> Column:
    """Twice the median of an array: the sum of its two middle values, or the middle one twice."""
    ordered, n = F.array_sort(values), F.size(values)
    return F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))


def sensor_bias(
    measurements: DataFrame,
    sensors: DataFrame,
    locations: DataFrame,
    *,
    as_of: datetime | str,
    months_back: int = MONTHS_BACK,
    parameter_name: str = PARAMETER,
) -> DataFrame:
    """How far each sensor reads from the other sensors of its city: the median of its daily differences.

    A reading's difference is its value minus the median of that day's readings of all other sensors of
    the same city and state. Those medians come from counts of equal values and the few values
    around each city's middle, so the readings of a large city never meet in one task.
    """
    m = filter_trailing_months(filter_parameter(measurements, parameter_name), as_of, months_back)
    m = join_measurement_sensor(m, sensors)
    day = F.to_date(F.to_utc_timestamp(utc_instant(F.col("period_datetime_from")), F.current_timezone()))
    m = m.select("sensor_id", "location_id", nan_to_null(F.col("value")).cast(SUMMABLE).alias("value"), day.alias("day"))
    readings = join_measurement_location(m, locations).dropna(subset=["value", "city", "state", "day"])

    place = ["city", "state", "day"]
    own = readings.groupBy(*place, "sensor_id").agg(F.array_sort(F.collect_list("value")).alias("own"))
    sizes = own.groupBy(*place).agg(F.sum(F.size("own")).alias("n"), F.max(F.size("own")).alias("most"))
    upto = Window.partitionBy(*place).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = readings.groupBy(*place, "value").agg(F.count(F.lit(1)).alias("_times"))
    # Without one sensor's readings, the middle of the others is at most ``most`` places further up.
    first, last = F.floor((F.col("n") - F.col("most") + 1) / 2), F.floor((F.col("n") + 2) / 2) + F.col("most")
    middle = (
        counted.withColumn("upto", F.sum("_times").over(upto))
        .join(sizes, place)
        .where((F.col("upto") >= first) & (F.col("upto") - F.col("_times") < last))
        .groupBy(*place, "n")
        .agg(F.array_sort(F.collect_list(F.struct("upto", "value"))).alias("middle"))
    )

    def at(position: Column) -> Column:
        return F.get(F.filter("middle", lambda v: v["upto"] >= position), F.lit(0))["value"]

    def among_others(position: Column) -> Column:
        """The value at a position of the sorted readings without the sensor's own."""
        return at(F.aggregate("own", position, lambda p, v: F.when(v <= at(p), p + 1).otherwise(p)))

    others = F.col("n") - F.size("own")
    peers = (
        own.join(small_side(middle), place)
        .where(others > 0)
        .select(
            *place,
            "sensor_id",
            (among_others(F.floor((others + 1) / 2)) + among_others(F.floor((others + 2) / 2))).alias("_peers"),
        )
    )
    differences = readings.join(peers, [*place, "sensor_id"]).select(
        "location_id", "sensor_id", (F.col("value") + F.col("value") - F.col("_peers")).cast("decimal(36,18)").alias("_twice")
    )
    found = differences.groupBy("location_id", "sensor_id").agg(F.collect_list("_twice").alias("_all"))
    return found.select(
        "location_id",
        "sensor_id",
        F.size("_all").cast("long").alias("compared_readings"),
        round_2dp(_middle_sum(F.col("_all")) * F.lit(0.25).cast("decimal(2,2)")).alias("median_difference"),
    )

"""The five PM2.5 reports, plus the city-and-state ranking.

All start from the same readings: measurements of one pollutant whose period ends
within the trailing ``months_back`` calendar months of ``as_of``, whose sensor is a
stored sensor of the same location, joined to the location for city and state.

- ``city_pollution_rank`` / ``state_pm25_avg_rank``: mean of readings each rounded to
  two places; ranked on the mean before its final rounding, NULL first.
- ``city_pm25_variability_rank``: sample deviation of rounded readings; ranked on the
  exact variance, NULL last.
- ``city_pm25_aqi_category`` / ``state_pm25_aqi_category``: mean of unrounded readings,
  rounded; AQI band and rank on the rounded mean; stamped with ``as_of``.

A group whose readings are all NULL has a NULL mean: it ranks first and is
'Hazardous', as the band table sends NULL to the top band. Groups are by exact name,
so namesake cities in different states merge unless grouped with their state.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.aqi import aqi_category, aqi_category_order
from smogwatch.functions.numeric import TWO_PLACES, ratio, round_2dp
from smogwatch.functions.timefmt import as_utc
from smogwatch.operators.aggregates import (
    exact_reading_stats,
    hundredths_to_2dp,
    mean_of_hundredths,
    rounded_reading_stats,
    variance_of_hundredths,
)
from smogwatch.operators.filters import filter_parameter, filter_trailing_months
from smogwatch.operators.joins import join_measurement_location, join_measurement_sensor
from smogwatch.operators.ranking import global_rank, ordered_report

MONTHS_BACK = 6
PARAMETER = "pm25"


def report_readings(
    measurements: DataFrame,
    sensors: DataFrame,
    locations: DataFrame,
    *,
    as_of: datetime | str,
    months_back: int = MONTHS_BACK,
    parameter_name: str = PARAMETER,
) -> DataFrame:
    """Readings that feed every report: sensor_id, location_id, value, city, state."""
    m = measurements.select("sensor_id", "location_id", "value", "parameter_name", "period_datetime_to")
    m = filter_trailing_months(filter_parameter(m, parameter_name), as_of, months_back)
    m = join_measurement_sensor(m, sensors)
    return join_measurement_location(m.select("sensor_id", "location_id", "value"), locations)


def rounded_mean_rank(readings: DataFrame, group: Sequence[str], rank_name: str = "pollution_rank") -> DataFrame:
    """Mean of two-place readings per group, ranked on the unrounded mean (NULL first)."""
    stats = rounded_reading_stats(readings, group).withColumn("_mean", mean_of_hundredths())
    ranked = global_rank(stats, ["_mean"], [F.col("_mean").desc_nulls_first()], rank_name, in_place=True)
    return ranked.select(
        *group,
        hundredths_to_2dp(F.col("_mean")).alias("avg_pm25"),
        "sample_count",
        rank_name,
    )


def variability_rank(readings: DataFrame, group: Sequence[str]) -> DataFrame:
    """Sample deviation of two-place readings per group, ranked on the exact variance (NULL last)."""
    stats = (
        rounded_reading_stats(readings, group)
        .withColumn("_mean", mean_of_hundredths())
        .withColumn("_variance", variance_of_hundredths())
    )
    ranked = global_rank(
        stats, ["_variance"], [F.col("_variance").desc_nulls_last()], "variability_rank", in_place=True
    )
    deviation = F.sqrt(F.col("_variance").cast("double")) / 100
    return ranked.select(
        *group,
        round_2dp(deviation).alias("pm25_stddev"),
        hundredths_to_2dp(F.col("_mean")).alias("avg_pm25"),
        "sample_count",
        "variability_rank",
    )


def aqi_category_rank(readings: DataFrame, group: Sequence[str], as_of: datetime | str) -> DataFrame:
    """Rounded mean of unrounded readings per group, its AQI band, rank on the rounded mean."""
    stats = exact_reading_stats(readings, group).withColumn(
        "avg_pm25", F.round(ratio(F.col("exact_sum"), F.col("n")), 2).cast(TWO_PLACES)
    )
    ranked = global_rank(
        stats, ["avg_pm25"], [F.col("avg_pm25").desc_nulls_first()], "pollution_rank", in_place=True
    )
    return ranked.select(
        *group,
        "avg_pm25",
        "sample_count",
        aqi_category(F.col("avg_pm25")).alias("aqi_category"),
        aqi_category_order(F.col("avg_pm25")).alias("aqi_category_order"),
        "pollution_rank",
        F.lit(as_utc(as_of)).cast("timestamp").alias("updated_at"),
    )


def _inputs(measurements, sensors, locations, as_of, months_back, parameter_name):
    return report_readings(
        measurements, sensors, locations, as_of=as_of, months_back=months_back, parameter_name=parameter_name
    )


def city_pollution_rank(measurements, sensors, locations, *, as_of, months_back=MONTHS_BACK, parameter_name=PARAMETER):
    """Cities ranked by mean PM2.5 of rounded readings: city, avg_pm25, sample_count, pollution_rank."""
    r = rounded_mean_rank(_inputs(measurements, sensors, locations, as_of, months_back, parameter_name), ["city"])
    return ordered_report(r, "pollution_rank", "avg_pm25", "city")


def state_pm25_avg_rank(measurements, sensors, locations, *, as_of, months_back=MONTHS_BACK, parameter_name=PARAMETER):
    """States ranked by mean PM2.5 of rounded readings."""
    r = rounded_mean_rank(_inputs(measurements, sensors, locations, as_of, months_back, parameter_name), ["state"])
    return ordered_report(r, "pollution_rank", "avg_pm25", "state")


def city_state_pollution_rank(measurements, sensors, locations, *, as_of, months_back=MONTHS_BACK, parameter_name=PARAMETER):
    """(city, state) pairs ranked as city_pollution_rank ranks cities; namesakes stay apart."""
    r = rounded_mean_rank(
        _inputs(measurements, sensors, locations, as_of, months_back, parameter_name), ["city", "state"]
    )
    return r.orderBy(
        F.col("pollution_rank"), F.col("avg_pm25").desc_nulls_first(), F.col("city").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
    )


def city_pm25_variability_rank(measurements, sensors, locations, *, as_of, months_back=MONTHS_BACK, parameter_name=PARAMETER):
    """Cities ranked by the sample deviation of rounded daily PM2.5."""
    r = variability_rank(_inputs(measurements, sensors, locations, as_of, months_back, parameter_name), ["city"])
    return ordered_report(r, "variability_rank", "pm25_stddev", "city")


def city_pm25_aqi_category(measurements, sensors, locations, *, as_of, months_back=MONTHS_BACK, parameter_name=PARAMETER):
    """Cities with rounded mean PM2.5, AQI category and rank, stamped with ``as_of``."""
    r = aqi_category_rank(_inputs(measurements, sensors, locations, as_of, months_back, parameter_name), ["city"], as_of)
    return ordered_report(r, "pollution_rank", "avg_pm25", "city")


def state_pm25_aqi_category(measurements, sensors, locations, *, as_of, months_back=MONTHS_BACK, parameter_name=PARAMETER):
    """States with rounded mean PM2.5, AQI category and rank, stamped with ``as_of``."""
    r = aqi_category_rank(_inputs(measurements, sensors, locations, as_of, months_back, parameter_name), ["state"], as_of)
    return ordered_report(r, "pollution_rank", "avg_pm25", "state")


def reports_from_readings(readings: DataFrame, as_of: datetime | str) -> dict[str, DataFrame]:
    """The five stored reports over already filtered and joined readings."""
    return {
        "city_pollution_rank": ordered_report(rounded_mean_rank(readings, ["city"]), "pollution_rank", "avg_pm25", "city"),
        "state_pm25_avg_rank": ordered_report(rounded_mean_rank(readings, ["state"]), "pollution_rank", "avg_pm25", "state"),
        "city_pm25_variability_rank": ordered_report(
            variability_rank(readings, ["city"]), "variability_rank", "pm25_stddev", "city"
        ),
        "city_pm25_aqi_category": ordered_report(
            aqi_category_rank(readings, ["city"], as_of), "pollution_rank", "avg_pm25", "city"
        ),
        "state_pm25_aqi_category": ordered_report(
            aqi_category_rank(readings, ["state"], as_of), "pollution_rank", "avg_pm25", "state"
        ),
    }


# The reports that the gold load stores, each under its own name.
REPORTS = {
    "city_pollution_rank": city_pollution_rank,
    "state_pm25_avg_rank": state_pm25_avg_rank,
    "city_pm25_variability_rank": city_pm25_variability_rank,
    "city_pm25_aqi_category": city_pm25_aqi_category,
    "state_pm25_aqi_category": state_pm25_aqi_category,
}

"""Joins of the reports and the fan-out from locations to their listed sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.sensors import parse_sensor_list
from smogwatch.operators.sizing import small_side


def join_measurement_sensor(measurements: DataFrame, sensors: DataFrame) -> DataFrame:
    """Measurements whose (location_id, sensor_id) is a stored sensor; each kept once.

    A semi join: no sensor column is added and repeated sensor rows cannot repeat readings.
    """
    pairs = small_side(sensors.select("location_id", "sensor_id"))
    return measurements.join(pairs, ["location_id", "sensor_id"], "left_semi")


def join_measurement_location(measurements: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach city and state through location_id (inner: unknown locations drop out)."""
    places = small_side(locations.select("location_id", "city", "state"))
    return measurements.join(places, "location_id", "inner")


def explode_location_sensors(locations: DataFrame) -> DataFrame:
    """One row per location and listed sensor with a numeric id, in list order (1-based)."""
    entries = parse_sensor_list(locations, "sensors")
    return locations.select(
        "location_id", F.posexplode(entries).alias("_pos", "entry")
    ).select(
        "location_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("entry.id").alias("sensor_id"),
        F.col("entry.name").alias("sensor_name"),
    )


def listed_pairs(locations: DataFrame) -> DataFrame:
    """Distinct (location_id, sensor_id) pairs named by the stored locations."""
    return explode_location_sensors(locations).select("location_id", "sensor_id").distinct()

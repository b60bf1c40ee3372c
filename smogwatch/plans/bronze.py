"""Bronze tables from landed pages.

- locations: one country's valid listing pages, flattened, sensor lists cleaned,
  city and state joined from the latest successful geocoder answer per coordinate key.
- sensors: detail records of every sensor listed on the stored locations, from each
  sensor's latest run that returned a record, tagged with the listing location.
- measurements: PM2.5 readings of listed (location, sensor) pairs on valid pages
  inside their requested range; the greatest run wins per key.

Builders return lazy DataFrames; ``smogwatch.sinks`` loads them with key checks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch import schemas as S
from smogwatch.functions.sensors import clean_sensor_list
from smogwatch.functions.timefmt import as_utc, iso_text, subtract_months
from smogwatch.operators.filters import filter_parameter
from smogwatch.operators.flatten import flatten_locations, flatten_measurements, sensor_columns
from smogwatch.operators.geocode import enrich_city_state, latest_addresses
from smogwatch.operators.joins import explode_location_sensors, listed_pairs
from smogwatch.operators.keys import latest_run_per_key
from smogwatch.operators.sizing import small_side
from smogwatch.sources.paging import (
    distinct_pages,
    is_empty_page,
    location_records,
    measurement_records,
)

DEFAULT_COUNTRY = 155
MEASURED_PARAMETER = "pm25"


def flat_locations(location_pages: DataFrame, country_id: int = DEFAULT_COUNTRY) -> DataFrame:
    """Flattened records of a country's valid listing pages (flatten_locations)."""
    return flatten_locations(location_records(location_pages, country_id))


def placed_locations(
    location_pages: DataFrame, geocode_lookups: DataFrame, country_id: int = DEFAULT_COUNTRY
) -> DataFrame:
    """The locations of one country with city and state, and their coordinates as landed."""
    enriched = enrich_city_state(flat_locations(location_pages, country_id), latest_addresses(geocode_lookups))
    return enriched.select(
        "location_id",
        "name",
        "locality",
        "city",
        "state",
        "country_code",
        "country_name",
        clean_sensor_list(F.col("sensors")).alias("sensors"),
        "timezone",
        F.col("is_mobile").cast("string").alias("is_mobile"),
        "first_updated_utc",
        "last_updated_utc",
        "latitude",
        "longitude",
    )


def build_locations(
    location_pages: DataFrame, geocode_lookups: DataFrame, country_id: int = DEFAULT_COUNTRY
) -> DataFrame:
    """The 12-column locations table of one country."""
    return placed_locations(location_pages, geocode_lookups, country_id).drop("latitude", "longitude")


def sensor_detail_pages(sensor_pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Distinct landed detail pages of listed sensors, partitioned on sensor_id."""
    wanted = small_side(listed.select("sensor_id").distinct())
    pages = sensor_pages.join(wanted, "sensor_id", "left_semi").repartition("sensor_id")
    return distinct_pages(pages, S.SENSOR_PAGE_IDENTITY)


def lookup_sensor_details(locations: DataFrame, sensor_pages: DataFrame) -> DataFrame:
    """Each listing row joined to every distinct landed page of its sensor, one row per record."""
    listing = explode_location_sensors(locations).select("location_id", "sensor_id")
    pages = sensor_detail_pages(sensor_pages, listing)
    joined = pages.join(small_side(listing), "sensor_id", "inner")
    return joined.select(
        "location_id", "sensor_id", "run_id", "fetched_at", F.explode("results").alias("record")
    ).select(
        "location_id",
        "sensor_id",
        "run_id",
        "fetched_at",
        F.col("record.id").alias("record_id"),
        F.col("record.name").alias("name"),
        F.col("record.parameter.name").alias("parameter_name"),
    )


def build_sensors(locations: DataFrame, sensor_pages: DataFrame) -> DataFrame:
    """The 23-column sensors table: latest run with a record, per listed sensor."""
    pairs = listed_pairs(locations)
    pages = sensor_detail_pages(sensor_pages, pairs).where(~is_empty_page(F.col("results")))
    latest = latest_run_per_key(pages, ["sensor_id"])
    records = latest.select(F.col("sensor_id").alias("_requested"), F.explode("results").alias("record"))
    tagged = records.join(
        small_side(pairs.withColumnRenamed("sensor_id", "_requested")), "_requested", "inner"
    )
    return tagged.select(*sensor_columns(), "location_id")


def measurement_rows(
    measurement_pages: DataFrame, locations: DataFrame, run_id: int | None = None, more: Sequence[str] = ()
) -> DataFrame:
    """PM2.5 readings of listed pairs from every run, before the latest-run choice.

    The 17 table columns plus ``run_id`` and ``more``; duplicates across runs are kept. Pages of sensors that
    are listed nowhere are dropped before the shuffle; a listed sensor keeps all its pages, as
    they decide together where a request ends.
    """
    pages = measurement_pages if run_id is None else measurement_pages.where(F.col("run_id") == run_id)
    pairs = small_side(listed_pairs(locations))
    pages = pages.join(pairs.select("sensor_id"), "sensor_id", "left_semi")
    flat = flatten_measurements(measurement_records(pages, parameter_name=MEASURED_PARAMETER), *more)
    return flat.join(pairs, ["location_id", "sensor_id"], "left_semi")


def build_measurements(
    measurement_pages: DataFrame, locations: DataFrame, run_id: int | None = None
) -> DataFrame:
    """The 17-column measurements table; with ``run_id`` only that run's pages (a slice)."""
    rows = measurement_rows(measurement_pages, locations, run_id)
    return latest_run_per_key(rows, S.MEASUREMENTS.primary_key).select(*S.MEASUREMENTS.columns)


def landing_measurements(measurement_pages: DataFrame, locations: DataFrame) -> DataFrame:
    """The measurements table as far as its pages have landed, in whatever order.

    A page above a missing one may turn out to lie behind the end of its request. Until the
    missing page lands, such a page adds only keys that no page before it has; keys that repeat on
    other pages stay for the load to reject.
    """
    key = S.MEASUREMENTS.primary_key
    rows = measurement_rows(measurement_pages, locations, more=("after_gap", "page", "position"))
    surest = Window.partitionBy(*key).orderBy("after_gap", "page", "position")
    rows = latest_run_per_key(rows, key).withColumn("_place", F.row_number().over(surest))
    return rows.where(~F.col("after_gap") | (F.col("_place") == 1)).select(*S.MEASUREMENTS.columns)


def union_batches(measurement_pages: DataFrame, locations: DataFrame) -> DataFrame:
    """Per-sensor reading batches of every run together, tagged with their location."""
    return measurement_rows(measurement_pages, locations).select(
        "location_id", "sensor_id", "run_id", "period_datetime_from", "value"
    )


def unlisted_sensor_readings(measurement_pages: DataFrame, locations: DataFrame) -> DataFrame:
    """PM2.5 readings per page pair that no stored location lists (dropped by the ingest)."""
    records = measurement_records(measurement_pages, parameter_name=MEASURED_PARAMETER)
    unlisted = records.join(small_side(listed_pairs(locations)), ["location_id", "sensor_id"], "left_anti")
    return unlisted.groupBy("location_id", "sensor_id").agg(F.count(F.lit(1)).alias("reading_count"))


def measurement_requests(
    locations: DataFrame, run_at: datetime | str, months_back: int = 6, page_size: int = 1000
) -> DataFrame:
    """Daily-reading requests of a run: one per listed pair, the range ending at ``run_at``."""
    end = as_utc(run_at)
    start = subtract_months(end, months_back)
    return listed_pairs(locations).select(
        "location_id",
        "sensor_id",
        F.lit(iso_text(start)).alias("datetime_from"),
        F.lit(iso_text(end)).alias("datetime_to"),
        F.lit(page_size).cast("int").alias("page_size"),
    )

"""Nested API records to flat, renamed columns.

A NULL parent struct gives NULL fields, which Spark's field access already does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch import schemas as S
from smogwatch.functions.numeric import nan_to_null
from smogwatch.sources.paging import distinct_pages


def location_columns(record: str = "record") -> list[Column]:
    r = F.col(record)
    return [
        r["id"].alias("location_id"),
        r["name"].alias("name"),
        r["locality"].alias("locality"),
        r["country"]["code"].alias("country_code"),
        r["country"]["name"].alias("country_name"),
        r["coordinates"]["latitude"].alias("latitude"),
        r["coordinates"]["longitude"].alias("longitude"),
        r["sensors"].alias("sensors"),
        r["timezone"].alias("timezone"),
        r["isMobile"].alias("is_mobile"),
        r["datetimeFirst"]["utc"].alias("first_updated_utc"),
        r["datetimeLast"]["utc"].alias("last_updated_utc"),
    ]


def flatten_locations(records: DataFrame, record: str = "record") -> DataFrame:
    """Location records to 12 columns; raw sensor text and coordinates kept as given."""
    return records.select(*location_columns(record))


def sensor_columns(record: str = "record") -> list[Column]:
    r = F.col(record)
    cov, latest, summary = r["coverage"], r["latest"], r["summary"]
    return [
        r["id"].alias("sensor_id"),
        r["name"].alias("name"),
        r["parameter"]["id"].alias("parameter_id"),
        r["parameter"]["name"].alias("parameter_name"),
        r["parameter"]["units"].alias("units"),
        r["parameter"]["displayName"].alias("parameter_display_name"),
        r["datetimeFirst"]["utc"].alias("first_updated_utc"),
        r["datetimeLast"]["utc"].alias("last_updated_utc"),
        cov["expectedCount"].alias("coverage_expected_count"),
        cov["observedCount"].alias("coverage_observed_count"),
        cov["percentComplete"].alias("coverage_percent_complete"),
        cov["percentCoverage"].alias("coverage_percent_coverage"),
        cov["datetimeFrom"]["utc"].alias("coverage_from_utc"),
        cov["datetimeTo"]["utc"].alias("coverage_to_utc"),
        latest["datetime"]["utc"].alias("latest_datetime_utc"),
        latest["value"].alias("latest_value"),
        latest["coordinates"]["latitude"].alias("latest_lat"),
        latest["coordinates"]["longitude"].alias("latest_lon"),
        summary["min"].alias("summary_min"),
        summary["max"].alias("summary_max"),
        summary["avg"].alias("summary_avg"),
        summary["sd"].alias("summary_sd"),
    ]


def flatten_sensor_pages(sensor_pages: DataFrame) -> DataFrame:
    """One row per result element of each distinct sensor page: 22 record columns and run_id."""
    pages = distinct_pages(sensor_pages, S.SENSOR_PAGE_IDENTITY)
    return pages.select("run_id", F.explode("results").alias("record")).select(
        *sensor_columns(), "run_id"
    )


def measurement_columns(record: str = "record") -> list[Column]:
    r = F.col(record)
    return [
        F.col("sensor_id"),
        r["period"]["datetimeFrom"]["utc"].alias("period_datetime_from"),
        nan_to_null(r["value"]).alias("value"),
        r["parameter"]["name"].alias("parameter_name"),
        r["parameter"]["id"].alias("parameter_id"),
        r["parameter"]["units"].alias("units"),
        r["period"]["datetimeTo"]["utc"].alias("period_datetime_to"),
        *[r["summary"][f].alias(f"summary_{f}") for f in S.SUMMARY_FIELDS],
        F.col("location_id"),
    ]


def flatten_measurements(records: DataFrame, *more: str) -> DataFrame:
    """Reading records (from ``measurement_records``) to the 17 table columns plus run_id and ``more``."""
    return records.select(*measurement_columns(), F.col("run_id"), *more)

"""Readers for the landed tables.

A landing folder holds one Parquet dataset per table (a file or a directory named
``<table>.parquet``). Reads always use the fixed schemas in ``smogwatch.schemas``.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from smogwatch import schemas as S

LANDED_SCHEMAS = {
    "location_pages": S.LOCATION_PAGES,
    "sensor_pages": S.SENSOR_PAGES,
    "measurement_pages": S.MEASUREMENT_PAGES,
    "monthly_pages": S.MEASUREMENT_PAGES,
    "geocode_lookups": S.GEOCODE_LOOKUPS,
}


def landed_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one landed table whole with its documented schema (scan_table)."""
    return spark.read.schema(LANDED_SCHEMAS[table]).parquet(landed_path(folder, table))


@dataclass(frozen=True)
class Landed:
    """The four tables of one landing folder that the refresh reads, as lazy DataFrames."""

    location_pages: DataFrame
    sensor_pages: DataFrame
    measurement_pages: DataFrame
    geocode_lookups: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Landed":
        return cls(**{f.name: read_landed(spark, folder, f.name) for f in fields(cls)})

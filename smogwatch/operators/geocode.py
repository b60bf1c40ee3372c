"""Reverse geocoding as a lookup join.

Geocoder calls are landed as rows; the answer for a coordinate key is the latest
successful call. Locations join that table on their five-decimal key, so each key is
looked up once, however many stations share it, and every location row is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.geo import address_city_state, round_coordinates
from smogwatch.operators.sizing import small_side
from smogwatch.schemas import GEOCODE_LOOKUPS


def address_places(lookups: DataFrame) -> DataFrame:
    """City and state of every call that returned an address."""
    city, state = address_city_state(F.col("address"))
    return lookups.where(F.col("address").isNotNull()).select(
        "latitude", "longitude", "looked_up_at", city.alias("city"), state.alias("state")
    )


def latest_addresses(lookups: DataFrame) -> DataFrame:
    """One row per coordinate pair with a successful call: its latest such answer."""
    ok = lookups.where((F.col("status") == 200) & F.col("address").isNotNull())
    latest = ok.groupBy("latitude", "longitude").agg(
        F.max_by(F.struct("looked_up_at", "address"), F.col("looked_up_at")).alias("_latest")
    )
    city, state = address_city_state(F.col("_latest.address"))
    return latest.select(
        "latitude",
        "longitude",
        F.col("_latest.looked_up_at").alias("looked_up_at"),
        city.alias("city"),
        state.alias("state"),
    )


def with_coordinate_key(locations: DataFrame) -> DataFrame:
    lat5, lon5 = round_coordinates(F.col("latitude"), F.col("longitude"))
    return locations.withColumn("_lat5", lat5).withColumn("_lon5", lon5)


def enrich_city_state(locations: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add city and state by the rounded coordinates; rows without a match get NULLs.

    ``addresses`` is unique on (latitude, longitude), so no row is repeated.
    """
    answers = small_side(
        addresses.select(
            F.col("latitude").alias("_lat5"),
            F.col("longitude").alias("_lon5"),
            F.col("city"),
            F.col("state"),
        )
    )
    keyed = with_coordinate_key(locations.drop("city", "state"))
    return keyed.join(answers, ["_lat5", "_lon5"], "left").drop("_lat5", "_lon5")


def distinct_geocode_keys(locations: DataFrame, addresses: DataFrame) -> DataFrame:
    """Rounded coordinate pairs of the locations with no successful answer yet."""
    keys = (
        with_coordinate_key(locations)
        .where(F.col("_lat5").isNotNull())
        .select(F.col("_lat5").alias("latitude"), F.col("_lon5").alias("longitude"))
        .distinct()
    )
    known = addresses.select("latitude", "longitude")
    return keys.join(known, ["latitude", "longitude"], "left_anti")


def geocode_stats(locations: DataFrame) -> DataFrame:
    """Rows, distinct lookups and cache hits of one pass that looks each key up once."""
    keyed = with_coordinate_key(locations)
    has_key = F.col("_lat5").isNotNull()
    stats = keyed.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("_lat5", "_lon5").alias("api_calls"),
        F.count_if(has_key).alias("_keyed"),
    )
    return stats.select(
        "total_rows",
        "api_calls",
        (F.col("_keyed") - F.col("api_calls")).alias("cache_hits"),
    )


def ask_geocoder(
    keys: DataFrame, geocoder: Callable[..., tuple], partitions: int = 1, calls_per_second: float = 1.0
) -> DataFrame:
    """One geocoder call for each row of ``keys``, as rows of the lookup table.

    ``geocoder`` is any picklable callable that takes the row's columns (``latitude``, ``longitude``
    and any others) by name and returns the status and an address dict or None. Calls are spread
    over ``partitions`` tasks, each paced to ``calls_per_second`` (public geocoders allow one call
    per second per client, hence one task by default). Failed calls are kept, with a NULL address.
    Each evaluation calls again: store the rows once and read them from there.
    """
    fields = [f.name for f in GEOCODE_LOOKUPS["address"].dataType.fields]

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key in batch.to_dict("records"):
                status, address = geocoder(**key)
                place = None if address is None else {f: address.get(f) for f in fields}
                rows.append((key["latitude"], key["longitude"], datetime.now(timezone.utc), int(status), place))
                time.sleep(1.0 / calls_per_second)
            yield pd.DataFrame(rows, columns=GEOCODE_LOOKUPS.fieldNames())

    return keys.repartition(partitions, "latitude", "longitude").mapInPandas(call, GEOCODE_LOOKUPS)

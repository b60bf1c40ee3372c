"""Geocoder helpers: the coordinate key and the place names of an address."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Place fields tried in order for the city; the county is the fallback as it is.
CITY_FIELDS = ("city", "town", "village", "municipality")
COORDINATE_DECIMALS = 5


def address_city_state(address: Column) -> tuple[Column, Column]:
    """City is the first place field that is neither NULL nor '', else the county as it is."""
    city = F.coalesce(*[F.nullif(address[f], F.lit("")) for f in CITY_FIELDS], address["county"])
    return city, address["state"]


def round_coordinates(latitude: Column, longitude: Column) -> tuple[Column, Column]:
    """Five-decimal geocoder key; both parts NULL when either coordinate is NULL or NaN."""
    missing = latitude.isNull() | longitude.isNull() | F.isnan(latitude) | F.isnan(longitude)
    lat5 = F.when(~missing, F.round(latitude, COORDINATE_DECIMALS))
    lon5 = F.when(~missing, F.round(longitude, COORDINATE_DECIMALS))
    return lat5, lon5

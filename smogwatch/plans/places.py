"""Give locations without a city the place of the nearest station that has one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.operators.sizing import small_side

EARTH_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points in degrees."""
    across = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    along = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2) * F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(across + along)))


def _cell(side_km: float) -> list[Column]:
    """The cube that holds a point, in space. Cubes have no seam at the poles or the date line."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(p * EARTH_KM / side_km).alias(f"_{axis}") for p, axis in zip(point, "xyz")]


def fill_missing_places(locations: DataFrame, max_km: float = 25.0) -> DataFrame:
    """``locations`` with places filled in, and ``source_location_id`` and ``distance_km``.

    ``locations`` has ``latitude`` and ``longitude``. A row with a NULL city takes city and state
    of the nearest row with a city of its own, ``max_km`` away at most; of equally near ones, of
    the smallest ``location_id``. Other rows, and those without coordinates, stay as they are, with
    NULL in the new columns. Filled places are not passed on.

    Points within ``max_km`` lie in the same cube of that side or a neighbouring one, so only those
    are compared, and only once for all rows at the same coordinates.
    """
    at = ["latitude", "longitude"]
    located = ~F.isnan("latitude") & ~F.isnan("longitude")  # NULL coordinates give NULL, which is not true
    sources = (
        locations.where(located & F.col("city").isNotNull())
        .groupBy(*at)
        .agg(F.min(F.struct("location_id", "city", "state")).alias("_source"))
        .select(*_cell(max_km), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "_source")
    )
    nearby = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    wanted = locations.where(located & F.col("city").isNull()).select(*at).distinct().select(*at, *_cell(max_km))
    for axis in ("_x", "_y", "_z"):
        wanted = wanted.withColumn("_by", F.explode(nearby)).withColumn(axis, F.col(axis) + F.col("_by")).drop("_by")
    distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    nearest = (
        wanted.join(sources, ["_x", "_y", "_z"])
        .withColumn("_km", distance)
        .where(F.col("_km") <= max_km)
        .groupBy(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
        .agg(F.min(F.struct("_km", "_source")).alias("_near"))
    )
    same = (F.col("latitude") == F.col("_lat")) & (F.col("longitude") == F.col("_lon")) & F.col("city").isNull()
    source = F.col("_near._source")
    return (
        locations.join(small_side(nearest), same, "left")
        .withColumns(
            {
                "city": F.coalesce("city", source["city"]),
                "state": F.when(F.col("_near").isNull(), F.col("state")).otherwise(source["state"]),
                "source_location_id": source["location_id"],
                "distance_km": F.col("_near._km"),
            }
        )
        .drop("_lat", "_lon", "_near")
    )

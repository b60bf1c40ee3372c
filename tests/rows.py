"""Small landed rows built by the tests; every name and reading here is made up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from smogwatch import schemas as S

T0 = datetime(2024, 7, 1, 6, 0, tzinfo=timezone.utc)


def location(i: int, sensors: str = "[]", lat=54.5, lon=18.5, name=None) -> dict:
    """A made-up quay-side station; ``lat=None`` leaves out its coordinates."""
    place = {"latitude": lat, "longitude": lon} if lat is not None else None
    seen = {"datetimeFirst": {"utc": "2021-09-14T22:00:00Z"}, "datetimeLast": {"utc": "2024-06-18T10:00:00Z"}}
    return {
        **{"id": i, "name": name or f"Quay {i * 3} mast", "sensors": sensors, "coordinates": place},
        **{"locality": "Old port", "timezone": "Europe/Warsaw", "isMobile": i % 2 == 1},
        **{"country": {"code": "PL", "name": "Poland"}, **seen},
    }


def location_pages(spark: SparkSession, pages: list[tuple[int, list | None]], country_id=155, run_id=20240701):
    rows = [
        (country_id, run_id, 1, 1000, page, 100, T0 + timedelta(seconds=page), results)
        for page, results in pages
    ]
    return spark.createDataFrame(rows, S.LOCATION_PAGES)


def reading(day: int, value, parameter="pm25", month=1) -> dict:
    start = datetime(2024, month, 1, tzinfo=timezone.utc) + timedelta(days=day)
    end = start + timedelta(days=1)
    return {
        "value": value,
        "parameter": {"id": 2, "name": parameter, "units": "µg/m³"},
        "period": {
            "datetimeFrom": {"utc": start.strftime("%Y-%m-%dT%H:%M:%SZ")},
            "datetimeTo": {"utc": end.strftime("%Y-%m-%dT%H:%M:%SZ")},
        },
        "summary": None,
    }


def measurement_pages(spark: SparkSession, pages: list[tuple], frm="2024-01-01T00:00:00Z", to="2024-07-01T00:00:00Z"):
    """``pages``: (location_id, sensor_id, run_id, page, results)."""
    rows = [
        (loc, sensor, run, frm, to, 1000, page, T0 + timedelta(days=run - 20240701, seconds=page), results)
        for loc, sensor, run, page, results in pages
    ]
    return spark.createDataFrame(rows, S.MEASUREMENT_PAGES)

"""Ingest from made-up services: interrupted and repeated runs, and the scheduled refresh."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from smogwatch import schemas as S
from smogwatch.plans import ingest as I
from smogwatch.plans.scheduled import RANKING_HISTORY, scheduled_refresh
from smogwatch.sinks import TableStore
from smogwatch.sources.fetch import Response
from tests.rows import location, location_pages, measurement_pages, reading


class Service:
    """Made-up readings, two pages for each sensor; fails for sensor 3 while it is down. Logs its calls."""

    def __init__(self, folder: Path):
        self.log, self.up = folder / "calls", folder / "up"

    def __call__(self, request, page):
        sensor = request["sensor_id"]
        if sensor == 3 and not self.up.exists():
            return Response(503)
        with self.log.open("a") as log:
            log.write(f"{sensor}:{page}\n")
        return Response(200, json.dumps({"results": [reading(page, sensor + page / 4)] if page < 3 else []}))

    def calls(self):
        return sorted(self.log.read_text().split())


def locations(spark, *sensors):
    listed = json.dumps([{"id": i, "name": "pm25"} for i in sensors])
    return spark.createDataFrame([(1, listed)], "location_id long, sensors string")


def test_a_stopped_ingest_goes_on_without_asking_again(spark, warehouse, tmp_path):
    store, service = TableStore(spark, warehouse), Service(tmp_path)
    rows = [(1, i, "2024-01-01T00:00:00Z", "2024-07-01T00:00:00Z", 20240701, 1000) for i in range(1, 5)]
    requests = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(I.REQUEST_COLUMNS, ["long", "long", "string", "string", "long", "int"])))
    with pytest.raises(Exception, match="HTTP 503"):
        for sensor in (1, 2, 3):  # one request at a time, so that the first two are stored
            I.fetch_missing_pages(requests.where(F.col("sensor_id") == sensor), service, store, partitions=1)
    assert service.calls() == [f"{sensor}:{page}" for sensor in (1, 2) for page in (1, 2, 3)]
    service.up.touch()
    listed = locations(spark, 1, 2, 3, 4)
    for _ in range(2):
        I.ingest_measurements(requests, service, listed, store, requests_at_once=1)
        assert service.calls() == [f"{sensor}:{page}" for sensor in (1, 2, 3, 4) for page in (1, 2, 3)]
    values = {(r.sensor_id, r.value) for r in store.read("measurements").collect()}
    assert values == {(sensor, sensor + page / 4) for sensor in (1, 2, 3, 4) for page in (1, 2)}


def test_a_begun_request_goes_on_at_its_next_page(spark, warehouse, tmp_path):
    store, service = TableStore(spark, warehouse), Service(tmp_path)
    pages = measurement_pages(spark, [(1, 1, 20240701, 1, [reading(1, 9.0)])])
    store.append(pages, S.MEASUREMENT_PAGE_ARCHIVE)
    I.fetch_missing_pages(pages.select(*I.REQUEST_COLUMNS), service, store)
    assert service.calls() == ["1:2", "1:3"]


def geocoder(latitude, longitude, fails=None):
    return (429, None) if fails else (200, {"village": f"At {latitude}", "state": "S"})


def test_places_are_asked_for_until_there_is_an_answer(spark, warehouse):
    store = TableStore(spark, warehouse)
    pages = location_pages(spark, [(1, [location(1), location(2), location(3, lat=55.5), location(4, lat=None)]), (2, [])])
    calls = lambda: {r.latitude: r["count"] for r in store.read(I.LOOKUPS.name).groupBy("latitude").count().collect()}
    fails = spark.createDataFrame([(55.5, 18.5, True)], "latitude double, longitude double, fails boolean")
    I.ingest_locations(pages, geocoder, store, details=fails, calls_per_second=1000.0)
    assert calls() == {54.5: 1, 55.5: 1}
    assert {r.location_id: r.city for r in store.read("locations").collect()} == {1: "At 54.5", 2: "At 54.5", 3: None, 4: None}
    for _ in range(2):
        I.ingest_locations(pages, geocoder, store, calls_per_second=1000.0)
        assert calls() == {54.5: 1, 55.5: 2}
    assert {r.location_id: r.city for r in store.read("locations").collect()}[3] == "At 55.5"


def test_later_corrections_leave_earlier_rankings_alone(spark, warehouse):
    store = TableStore(spark, warehouse)
    places = locations(spark, 1).withColumn("city", F.lit("Portowo"))
    store.overwrite(places.select(*[F.col(c) if c in places.columns else F.lit(None).alias(c) for c in S.LOCATIONS.columns]), S.LOCATIONS)
    sensor = spark.createDataFrame([(1, 1)], "sensor_id long, location_id long")
    store.overwrite(sensor.select(*[F.col(c) if c in sensor.columns else F.lit(None).alias(c) for c in S.SENSORS.columns]), S.SENSORS)
    pages = measurement_pages(
        spark, [(1, 1, 20240201, 1, [reading(5, 10.0)]), (1, 1, 20240301, 1, [reading(5, 30.0), reading(35, 50.0)])]
    )
    history = lambda: [(r.run_id, float(r.avg_pm25), r.sample_count) for r in store.read(RANKING_HISTORY.name).orderBy("run_id").collect()]
    scheduled_refresh(store, pages, 20240201)
    assert history() == [(20240201, 10.0, 1)]
    for _ in range(2):  # the latest run may be repeated
        scheduled_refresh(store, pages, 20240301)
        assert history() == [(20240201, 10.0, 1), (20240301, 40.0, 2)]
        assert store.row_count("measurements") == 2
    with pytest.raises(ValueError, match="closed"):
        scheduled_refresh(store, pages, 20240201)

"""Bronze builders on small landed rows built by the tests (all names and readings made up)."""

import json
from datetime import datetime, timedelta, timezone

from smogwatch import schemas as S
from smogwatch.operators import geocode as G
from smogwatch.plans import bronze as B
from tests import rows as T

LOOKED_UP = datetime(2024, 6, 1, tzinfo=timezone.utc)


def lookups(spark, rows):
    return spark.createDataFrame(rows, S.GEOCODE_LOOKUPS)


def answer(state, **places):
    """A geocoder's answer with only the given place fields."""
    return tuple(places.get(k) for k in ("city", "town", "village", "municipality", "county")) + (state,)


def test_geocoding_asks_once_per_place_and_keeps_stations_without_one(spark):
    quay, hill = (54.51234, 18.53001), (49.29, 19.95)
    stations = [T.location(60, lat=None), T.location(58, lat=hill[0], lon=hill[1])]
    stations += [T.location(i, lat=quay[0] + 1e-8 * i, lon=quay[1]) for i in (57, 44, 31)]
    geo = lookups(spark, [
        (*quay, LOOKED_UP, 200, answer("Pomorze", town="Portowo")),
        (*quay, LOOKED_UP + timedelta(days=9), 504, None),  # a failed call does not undo the answer
        (*hill, LOOKED_UP, 429, None),
        (*hill, LOOKED_UP + timedelta(minutes=1), 200, answer(None, village="Gorki")),
    ])
    pages = T.location_pages(spark, [(1, stations[:3]), (2, stations[3:]), (3, None)])
    places = {r.location_id: (r.city, r.state) for r in B.build_locations(pages, geo).collect()}
    port = ("Portowo", "Pomorze")
    assert places == {60: (None, None), 58: ("Gorki", None), 57: port, 44: port, 31: port}
    (stats,) = G.geocode_stats(B.flat_locations(pages)).collect()
    assert (stats.total_rows, stats.api_calls, stats.cache_hits) == (5, 2, 2)


def test_a_station_becomes_one_flat_row(spark):
    listed = '[{"name": "o3 upper", "id": 8801, "unit": "ppm"}, "spare"]'
    pages = T.location_pages(spark, [(1, [T.location(75, sensors=listed)])])
    (row,) = B.build_locations(pages, lookups(spark, [])).collect()
    assert (row.location_id, row.country_code, row.is_mobile) == (75, "PL", "true")
    assert row.sensors == '[{"id":8801,"name":"o3 upper"}]'
    assert len(row) == 12 and "coordinates" not in row.asDict()


def detail(i, label):
    """A made-up sensor record that holds nothing but its names."""
    named = dict.fromkeys(f.name for f in S.SENSOR_PAGES["results"].dataType.elementType)
    return named | {"id": i, "name": label, "parameter": {"id": 5, "name": label, "units": None, "displayName": None}}


def sensor_pages(spark, rows):
    """Each run fetches at its own time, so pages of different runs are never copies."""
    return spark.createDataFrame(
        [(sid, run, 1, T.T0 + timedelta(days=run - 20240701), results) for sid, run, results in rows],
        S.SENSOR_PAGES,
    )


def test_the_latest_run_with_a_record_describes_a_listed_sensor(spark):
    masts = {12: [6001, 6002], 15: [6003, 6004]}
    stations = [T.location(k, sensors=json.dumps([{"id": i} for i in ids])) for k, ids in masts.items()]
    locs = B.build_locations(T.location_pages(spark, [(1, stations)]), lookups(spark, []))
    pages = sensor_pages(spark, [
        (6001, 20240708, [detail(6001, "no2")]),
        (6001, 20240701, [detail(6001, "no")]),
        (6002, 20240701, [detail(6002, "so2")]),
        (6002, 20240708, None),  # a later run that found nothing does not replace the record
        (6003, 20240708, []),
        (7777, 20240701, [detail(7777, "co")]),  # no station lists it
    ])
    found = {(r.sensor_id, r.location_id, r.name) for r in B.build_sensors(locs, pages).collect()}
    assert found == {(6001, 12, "no2"), (6002, 12, "so2")}
    assert B.build_sensors(locs.limit(0), pages).count() == 0


def test_only_pm25_of_the_listing_station_is_kept(spark):
    station = T.location(31, sensors='[{"id": 4040}, {"id": 4041}]')
    locs = B.build_locations(T.location_pages(spark, [(1, [station])]), lookups(spark, []))
    pages = T.measurement_pages(spark, [
        (31, 4041, 20240701, 1, [T.reading(3, float("nan")), T.reading(4, 0.75), T.reading(4, 61.0, parameter="PM25")]),
        (31, 4040, 20240701, 1, [T.reading(9, 33.25)]),
        (31, 4999, 20240701, 1, [T.reading(9, 1.5)]),  # not on the station's list
        (30, 4040, 20240701, 1, [T.reading(11, 2.5)]),  # tagged with another station
    ])
    rows = B.build_measurements(pages, locs)
    assert {(r.sensor_id, r.location_id, r.value) for r in rows.collect()} == {(4041, 31, None), (4041, 31, 0.75), (4040, 31, 33.25)}
    assert len(rows.columns) == 17


def test_the_greatest_run_wins_per_day(spark):
    locs = B.build_locations(
        T.location_pages(spark, [(1, [T.location(86, sensors='[{"id": 5150}]')])]), lookups(spark, [])
    )
    pages = T.measurement_pages(spark, [
        (86, 5150, 20240701, 1, [T.reading(0, 1.0), T.reading(1, 2.0)]),
        (86, 5150, 20240701, 2, []),
        (86, 5150, 20240708, 1, [T.reading(1, 5.0)]),
        (86, 5150, 20240708, 2, []),
    ])
    assert sorted(r.value for r in B.build_measurements(pages, locs).collect()) == [1.0, 5.0]
    assert sorted(r.value for r in B.build_measurements(pages, locs, run_id=20240701).collect()) == [1.0, 2.0]

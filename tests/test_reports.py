"""A small report fixture with exact expectations for rounding, ties, NULLs, orphans and the cutoff."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from smogwatch import schemas as S
from smogwatch.plans import reports as R

AS_OF = datetime(2024, 7, 15, tzinfo=timezone.utc)  # cutoff 2024-01-15T00:00:00Z

# location_id: (city, state, readings); each location has one pm25 sensor 10 * location_id.
PLACES = {
    1: ("Aston", "North", [9.004, 9.014]),
    2: ("Aston", "South", [9.004]),
    3: ("Brook", "North", [9.0, None]),
    4: ("Cove", "South", [35.4, 35.4]),
    5: (None, None, [35.4]),
    6: ("Dale", "East", [None]),
    7: ("Elm", "West", [1.005]),
}


def _iso(moment):
    return moment.strftime("%Y-%m-%dT%H:%M:%SZ")


def _reading(sensor, location, end, value, parameter="pm25"):
    start = end - timedelta(days=1)
    row = {c: None for c in S.MEASUREMENTS.columns}
    row.update(
        sensor_id=sensor, location_id=location, value=value, parameter_name=parameter,
        period_datetime_from=_iso(start), period_datetime_to=_iso(end),
    )
    return tuple(row[c] for c in S.MEASUREMENTS.columns)


@pytest.fixture(scope="module")
def tables(spark):
    first_end = datetime(2024, 1, 15, tzinfo=timezone.utc)  # the first reading ends exactly on the cutoff
    late = datetime(2024, 1, 20, tzinfo=timezone.utc)
    readings = []
    for loc, (_, _, values) in PLACES.items():
        for day, value in enumerate(values):
            readings.append(_reading(10 * loc, loc, first_end + timedelta(days=day), value))
    readings += [
        _reading(10, 1, datetime(2024, 1, 14, tzinfo=timezone.utc), 500.0),  # ends before the cutoff
        _reading(10, 1, late, 500.0, parameter="pm10"),  # another pollutant
        _reading(999, 1, late, 500.0),  # unknown sensor
        _reading(20, 1, late, 500.0),  # sensor of another location
        _reading(80, 8, late, 500.0),  # location missing
    ]
    measurements = spark.createDataFrame(readings, S.MEASUREMENTS.schema)
    sensor_rows = []
    for loc in [*PLACES, 8]:
        row = {c: None for c in S.SENSORS.columns}
        row.update(sensor_id=10 * loc, location_id=loc, parameter_name="pm25")
        sensor_rows.append(tuple(row[c] for c in S.SENSORS.columns))
    sensors = spark.createDataFrame(sensor_rows, S.SENSORS.schema)
    loc_rows = []
    for loc, (city, state, _) in PLACES.items():
        row = {c: None for c in S.LOCATIONS.columns}
        row.update(location_id=loc, city=city, state=state, sensors="[]")
        loc_rows.append(tuple(row[c] for c in S.LOCATIONS.columns))
    locations = spark.createDataFrame(loc_rows, S.LOCATIONS.schema)
    return measurements, sensors, locations


def _run(report, tables, key):
    df = report(*tables, as_of=AS_OF)
    return {r[key]: r.asDict() for r in df.collect()}, df


def d(text):
    return None if text is None else Decimal(text)


def test_city_pollution_rank(tables):
    got, df = _run(R.city_pollution_rank, tables, "city")
    assert df.columns == ["city", "avg_pm25", "sample_count", "pollution_rank"]
    expected = {
        "Dale": (1, None, 1), "Cove": (2, "35.40", 2), None: (1, "35.40", 2),
        "Aston": (3, "9.00", 4), "Brook": (2, "9.00", 5), "Elm": (1, "1.01", 6),
    }
    assert {k: (v["sample_count"], v["avg_pm25"], v["pollution_rank"]) for k, v in got.items()} == {
        k: (n, d(m), r) for k, (n, m, r) in expected.items()
    }
    assert [r["city"] for r in df.collect()] == ["Dale", "Cove", None, "Aston", "Brook", "Elm"]


def test_variability_rank(tables):
    got, _ = _run(R.city_pm25_variability_rank, tables, "city")
    expected = {"Dale": (None, 3), "Cove": ("0.00", 2), None: (None, 3), "Aston": ("0.01", 1),
                "Brook": (None, 3), "Elm": (None, 3)}
    assert {k: (v["pm25_stddev"], v["variability_rank"]) for k, v in got.items()} == {
        k: (d(s), r) for k, (s, r) in expected.items()
    }


def test_city_state_pairs_keep_namesakes_apart(tables):
    got = {(r["city"], r["state"]): r["sample_count"] for r in R.city_state_pollution_rank(*tables, as_of=AS_OF).collect()}
    assert got[("Aston", "North")] == 2 and got[("Aston", "South")] == 1


def test_results_do_not_depend_on_partitioning(spark, tables):
    before = sorted(map(tuple, R.city_pollution_rank(*tables, as_of=AS_OF).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = sorted(map(tuple, R.city_pollution_rank(*tables, as_of=AS_OF).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after

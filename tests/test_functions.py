import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from smogwatch.functions import (
    address_city_state,
    clean_sensor_list,
    exact_decimal,
    parse_sensor_list,
    round_2dp,
    round_coordinates,
    subtract_months,
)


def one(spark, ddl, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_clean_keeps_objects_with_ids_in_order(spark):
    raw = '[7, {"units": "ppb", "id": 930}, {"name": "spare"}, {"name": "roof", "id": 12, "id": 12}, [{"id": 1}]]'
    (out,) = one(spark, "t string", [(raw,)], clean_sensor_list(F.col("t")))
    assert out == '[{"id":930,"name":null},{"id":12,"name":"roof"}]'


@pytest.mark.parametrize(
    ("raw", "kept"),
    [
        ('[{"id":1,"id":2},{"id":3}]', [(2, None), (3, None)]),
        (r'["{\"id\": 5}", {"id": "~a\\", "name": "\"~b\" {"}]', [("~a\\", '"~b" {')]),
        ('[{"id": "", "name": ["x", {"id": "y"}]}, {"id": false}]', [("", ["x", {"id": "y"}]), (False, None)]),
        (' [ {"id": 6, "parameter": {"id": 2}} ] ', [(6, None)]),
    ],
)
def test_clean_tells_strings_from_objects_and_takes_the_last_of_repeated_keys(spark, raw, kept):
    (out,) = one(spark, "t string", [(raw,)], clean_sensor_list(F.col("t")))
    assert json.loads(out) == [{"id": i, "name": n} for i, n in kept]


@pytest.mark.parametrize(
    "raw",
    ["[{'id': 4}]", '[{"id": 4}] and more', '[{"id": 4}]] more', '[{"id": 4}]} more', '[{"id": 4}], [{"id": 5}]', '[{"id": 4, "name": NaN}]', '[{"id": 4}', "]["],
)
def test_clean_takes_strict_json_only(spark, raw):
    assert one(spark, "t string", [(raw,)], clean_sensor_list(F.col("t"))) == ["[]"]


@pytest.mark.parametrize(
    "raw",
    [None, "not json", '{"id": 1, "name": "bare object"}', '"a string"', "42", "[]", "[null, 5, [1, 2], {}]"],
)
def test_clean_gives_empty_list_for_non_lists(spark, raw):
    (out,) = one(spark, "t string", [(raw,)], clean_sensor_list(F.col("t")))
    assert json.loads(out) == []


def test_clean_keeps_unicode_and_null_id_objects_out(spark):
    raw = '[{"id": null, "name": "x"}, {"id": 7, "name": "µg/m³ \\"q\\""}]'
    (out,) = one(spark, "t string", [(raw,)], clean_sensor_list(F.col("t")))
    assert json.loads(out) == [{"id": 7, "name": 'µg/m³ "q"'}]


def test_parse_accepts_text_and_arrays_alike(spark):
    text = spark.createDataFrame([(99, '[{"id":101,"name":"pm25"}]'), (98, "[]")], "location_id long, sensors string")
    arr = spark.createDataFrame(
        [(99, [(101, "pm25")]), (98, [])], "location_id long, sensors array<struct<id:bigint,name:string>>"
    )
    got_text = {r[0]: [tuple(e) for e in r[1]] for r in text.select("location_id", parse_sensor_list(text)).collect()}
    got_arr = {r[0]: [tuple(e) for e in r[1]] for r in arr.select("location_id", parse_sensor_list(arr)).collect()}
    assert got_text == got_arr == {99: [(101, "pm25")], 98: []}


def test_address_city_falls_back_in_order(spark):
    ddl = "a struct<city:string,town:string,village:string,municipality:string,county:string,state:string>"
    rows = [
        (("", "Town", "Vill", None, "County", "S"),),
        ((None, "", "", "", "Only County", None),),
        ((None, None, None, None, "", ""),),
        (("  ", "Town", None, None, None, "S"),),
    ]
    df = spark.createDataFrame(rows, ddl)
    city, state = address_city_state(F.col("a"))
    got = [tuple(r) for r in df.select(city, state).collect()]
    assert got == [("Town", "S"), ("Only County", None), ("", ""), ("  ", "S")]


@pytest.mark.parametrize(
    "value, expected",
    [(1.005, "1.01"), (-0.125, "-0.13"), (12.345, "12.35"), (9.004, "9.00"), (35.4, "35.40"), (0.0, "0.00")],
)
def test_round_2dp_uses_the_shortest_decimal_form(spark, value, expected):
    (out,) = one(spark, "v double", [(value,)], round_2dp(exact_decimal(F.col("v"))))
    assert out == Decimal(expected)


def test_exact_decimal_turns_nan_into_null(spark):
    assert one(spark, "v double", [(float("nan"),)], exact_decimal(F.col("v"))) == [None]


def test_round_coordinates_has_no_key_for_missing_or_nan(spark):
    rows = [(47.606212, -122.332112), (None, 1.0), (float("nan"), 1.0), (1.0, float("nan"))]
    df = spark.createDataFrame(rows, "lat double, lon double")
    lat5, lon5 = round_coordinates(F.col("lat"), F.col("lon"))
    got = [tuple(r) for r in df.select(lat5, lon5).collect()]
    assert got == [(47.60621, -122.33211), (None, None), (None, None), (None, None)]


@pytest.mark.parametrize(
    "moment, months, expected",
    [
        (datetime(2024, 8, 31, tzinfo=timezone.utc), 6, datetime(2024, 2, 29, tzinfo=timezone.utc)),
        (datetime(2025, 1, 1, tzinfo=timezone.utc), 6, datetime(2024, 7, 1, tzinfo=timezone.utc)),
        (datetime(2024, 7, 15, 13, 5, tzinfo=timezone.utc), 6, datetime(2024, 1, 15, 13, 5, tzinfo=timezone.utc)),
        (datetime(2023, 3, 31, tzinfo=timezone.utc), 1, datetime(2023, 2, 28, tzinfo=timezone.utc)),
    ],
)
def test_subtract_months_clamps_to_month_end(moment, months, expected):
    assert subtract_months(moment, months) == expected


@pytest.mark.parametrize(
    "text", ["2024-01-01", "2024-01-01T00:00:00Z", "2024-01-01T05:00:00+05:00", "2024-01-01T00:00:00",
             "2023-12-31T19:00:00-05:00"],
)
def test_utc_instant_ignores_the_session_time_zone(spark, text):
    from smogwatch.functions import utc_instant

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        (got,) = one(spark, "t string", [(text,)], F.unix_timestamp(utc_instant(F.col("t"))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(datetime(2024, 1, 1, tzinfo=timezone.utc).timestamp())

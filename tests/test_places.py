"""Places filled from the nearest station, on made-up coordinates."""

from smogwatch.plans.places import fill_missing_places

DDL = "location_id long, city string, state string, latitude double, longitude double, name string"


def test_nearest_station_with_a_city_gives_its_place(spark):
    nan = float("nan")
    rows = [
        (1, "Westhafen", "North", 10.0, 179.95, "a"),
        (2, "Osthafen", None, 10.0, -179.9, "b"),
        (3, None, "Old", 10.0, -179.97, "c"),  # across the date line: nearer to 2
        (4, None, "Old", 10.0, -179.3, "d"),  # 66 km from 2; 3 is nearer still but has no city of its own
        (5, "Polar", "Ice", 89.95, 0.0, "e"),
        (6, None, None, 89.95, 180.0, "f"),  # 11 km away over the pole
        (7, None, "Old", None, 5.0, "g"),
        (8, None, "Old", nan, 5.0, "h"),
        (10, "Same Spot", "Two", 40.0, 5.0, "i"),
        (9, "Same Spot", "One", 40.0, 5.0, "j"),
        (11, None, None, 40.0, 5.0, "k"),
        (11, None, None, 40.0, 5.0, "k"),
        (12, "Nowhere", None, None, None, "l"),
    ]
    found = fill_missing_places(spark.createDataFrame(rows, DDL)).collect()
    assert len(found) == len(rows)
    got = {r.location_id: (r.city, r.state, r.source_location_id) for r in found}
    assert got == {
        **{i: (city, state, None) for i, city, state, *_ in rows},
        3: ("Osthafen", None, 2),
        6: ("Polar", "Ice", 5),
        11: ("Same Spot", "One", 9),
    }
    km = {r.location_id: r.distance_km for r in found}
    assert km[11] == 0 and 11.0 < km[6] < 11.2 and 7 < km[3] < 8 and km[4] is None


def test_no_locations(spark):
    assert fill_missing_places(spark.createDataFrame([], DDL)).count() == 0

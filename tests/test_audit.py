"""Outcomes of landed readings on hand-written pages."""

from pyspark.sql import functions as F

from smogwatch.plans.audit import audit_load
from tests.rows import measurement_pages, reading

RUN, LATER = 20240701, 20240801


def test_every_reading_has_one_outcome_and_dropped_ones_are_kept(spark, tmp_path):
    no_start = reading(3, 9.0)
    no_start["period"]["datetimeFrom"]["utc"] = None
    first = [reading(0, 4.0), reading(1, 5.0), reading(1, 0.3, "o3"), reading(0, 6.0, month=9), no_start]
    pages = measurement_pages(
        spark,
        [
            (1, 11, RUN, 1, first),
            (1, 11, RUN, 1, first),
            (1, 11, RUN, 2, []),
            (1, 11, RUN, 3, [reading(5, 7.0)]),
            (1, 11, LATER, 1, [reading(0, 4.5)]),
            (2, 11, RUN, 4, None),
            (3, 12, RUN, 1, [reading(0, 8.0), reading(0, 8.0, None)]),
        ],
    )
    locations = spark.createDataFrame([(1, '[{"id": 11}]'), (3, None)], "location_id long, sensors string")
    path = str(tmp_path / "dropped")
    counts = {(r.run_id, r.outcome): r.reading_count for r in audit_load(pages, locations, path).collect()}
    assert counts == {
        (RUN, "page copy"): 5,
        (RUN, "after end"): 1,
        (RUN, "out of range"): 2,
        (RUN, "other parameter"): 2,
        (RUN, "unlisted sensor"): 1,
        (RUN, "replaced"): 1,
        (RUN, "loaded"): 1,
        (LATER, "loaded"): 1,
    }
    dropped = spark.read.parquet(path)
    assert dropped.count() == 12
    row = dropped.where(F.col("outcome") == "replaced").first()
    assert (row.sensor_id, row.run_id, row.page, row.position, row.value) == (11, RUN, 1, 1, 4.0)


def test_no_pages_give_no_counts(spark, tmp_path):
    locations = spark.createDataFrame([], "location_id long, sensors string")
    assert audit_load(measurement_pages(spark, []), locations, str(tmp_path / "dropped")).count() == 0

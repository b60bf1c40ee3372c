import pytest

from smogwatch.plans import jobs as J
from smogwatch.sinks import LoadMethodError
from smogwatch.sources.landed import Landed

AS_OF = "2025-01-01T00:00:00Z"


@pytest.fixture()
def landed(spark, data_root):
    return Landed.read(spark, str(data_root / "sf0.001"))


def test_full_refresh_resumes_a_stopped_run_and_repeats_a_finished_one(spark, landed, warehouse, monkeypatch):
    wh, ran = J.Warehouse(spark, warehouse), []
    staging, locations = J.gold_staging, J.load_bronze_locations
    monkeypatch.setattr(J, "load_bronze_locations", lambda *a: (ran.append("locations"), locations(*a))[1])

    def stopped(*_):
        raise OSError("made-up stop")

    monkeypatch.setattr(J, "gold_staging", stopped)
    with pytest.raises(OSError):
        J.full_refresh(landed, wh, AS_OF)
    monkeypatch.setattr(J, "gold_staging", staging)
    first = {tuple(r) for r in J.full_refresh(landed, wh, AS_OF).collect()}
    assert ran == ["locations"] and len(first) == 11
    # The same run again, after the geocoder's answers have been withdrawn: no city may stay.
    changed = Landed(landed.location_pages, landed.sensor_pages, landed.measurement_pages, landed.geocode_lookups.limit(0))
    J.full_refresh(changed, wh, AS_OF)
    assert ran == ["locations"] * 2
    assert wh.gold.read("locations").where("city is not null").count() == 0


def test_no_readings_leave_empty_tables_and_reports(spark, landed, warehouse):
    wh = J.Warehouse(spark, warehouse)
    empty = Landed(landed.location_pages, landed.sensor_pages, landed.measurement_pages.limit(0), landed.geocode_lookups)
    counts = {(r.layer, r.table_name): r.row_count for r in J.full_refresh(empty, wh, AS_OF).collect()}
    assert counts["bronze", "measurements"] == counts["gold", "city_pollution_rank"] == 0
    assert counts["gold", "locations"] > 0
    with pytest.raises(LoadMethodError):
        J.gold_staging(wh.bronze, wh.gold, "replace")


def test_a_report_that_has_become_empty_replaces_the_old_one(spark, warehouse):
    wh = J.Warehouse(spark, warehouse)
    df = spark.createDataFrame([("Portowo", 1)], "city string, n long")
    J.materialize_query(wh.gold, df, "ranking")
    J.materialize_query(wh.gold, df.limit(0), "ranking")
    assert wh.gold.read("public.ranking").count() == 0


def test_dry_run_writes_nothing(spark, landed, warehouse):
    wh = J.Warehouse(spark, warehouse)
    J.load_bronze_locations(landed, wh.bronze)
    preview = J.preview_measurements(landed, wh.bronze, dry_run=True)
    assert preview.columns[:2] == ["sensor_id", "period_datetime_from"]
    assert len(preview.head.collect()) == min(5, preview.row_count)
    assert not wh.bronze.exists("measurements")
    J.preview_measurements(landed, wh.bronze, dry_run=False)
    assert wh.bronze.row_count("measurements") == preview.row_count


def test_materialize_needs_a_table_name(spark, warehouse):
    wh = J.Warehouse(spark, warehouse)
    df = spark.createDataFrame([("a", 1)], "city string, n long")
    with pytest.raises(ValueError):
        J.materialize_query(wh.gold, df, None)
    J.materialize_query(wh.gold, df, "t")
    J.materialize_query(wh.gold, df, "t", method="insert")
    assert wh.gold.read("public.t").count() == 2

"""Plan shape: built-in expressions only, pushed filters, and one shuffle of the reading pages."""

import re

from smogwatch import queries as Q
from smogwatch.plans import bronze as B
from smogwatch.sources.landed import Landed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_functions(spark, data_root):
    text = plan_text(Q.city_pm25_variability_rank(spark, str(data_root / "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_pollutant_filter_reaches_the_scan(spark, data_root, warehouse):
    from smogwatch.plans.jobs import Warehouse, load_bronze_locations, load_bronze_measurements
    from smogwatch.plans.reports import report_readings

    landed = Landed.read(spark, str(data_root / "sf0.001"))
    wh = Warehouse(spark, warehouse)
    load_bronze_locations(landed, wh.bronze)
    load_bronze_measurements(landed, wh.bronze)
    readings = report_readings(
        wh.bronze.read("measurements"), wh.bronze.read("measurements").select("location_id", "sensor_id"),
        wh.bronze.read("locations"), as_of="2025-01-01T00:00:00Z",
    )
    text = plan_text(readings)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(parameter_name,pm25\)", text)


def test_reading_pages_shuffle_once(spark, data_root):
    landed = Landed.read(spark, str(data_root / "sf0.001"))
    locations = spark.createDataFrame([], B.build_locations(landed.location_pages, landed.geocode_lookups).schema)
    rows = B.build_measurements(landed.measurement_pages, locations)
    text = rows._jdf.queryExecution().sparkPlan().toString()
    page_side = text.split("BroadcastExchange")[0]
    assert len(re.findall(r"Exchange hashpartitioning", page_side)) <= 1


def test_period_filter_reaches_the_scan(spark, data_root, warehouse):
    from smogwatch.operators.filters import filter_trailing_months
    from smogwatch.plans.jobs import Warehouse, load_bronze_locations, load_bronze_measurements

    landed = Landed.read(spark, str(data_root / "sf0.001"))
    wh = Warehouse(spark, warehouse)
    load_bronze_locations(landed, wh.bronze)
    load_bronze_measurements(landed, wh.bronze)
    kept = filter_trailing_months(wh.bronze.read("measurements"), "2025-01-01T00:00:00Z", 6)
    assert "GreaterThanOrEqual(period_datetime_to,2024-06-30)" in plan_text(kept)

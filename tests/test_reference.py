"""Every query that has reference SQL matches it on the copy of the tables with odd rows."""

import pytest

from smogwatch import queries as Q
from smogwatch.plans.reference_sql import reference_sql
from smogwatch.testing import compare_with_reference

QUERY_OF = {
    "bronze_locations": Q.bronze_locations,
    "bronze_sensors": Q.bronze_sensors,
    "bronze_measurements": Q.bronze_measurements,
    "stage_locations": Q.stage_locations,
    "stage_sensors": Q.stage_sensors,
    "stage_measurements": Q.stage_measurements,
    "flatten_locations": Q.flatten_locations,
    "scan_location_pages": Q.scan_location_pages,
    "explode_location_sensors": Q.explode_location_sensors,
    "latest_addresses": Q.latest_addresses,
    "enrich_city_state": Q.enrich_city_state,
    "distinct_geocode_keys": Q.distinct_geocode_keys,
    "geocode_stats": Q.geocode_stats,
    "scan_measurement_pages": Q.scan_measurement_pages,
    "flatten_measurements": Q.flatten_measurements,
    "filter_parameter": Q.filter_parameter,
    "union_batches": Q.union_batches,
    "check_primary_key": Q.check_primary_key,
    "unlisted_sensor_readings": Q.unlisted_sensor_readings,
    "join_measurement_sensor": Q.join_measurement_sensor,
    "join_measurement_location": Q.join_measurement_location,
    "agg_mean_count": Q.agg_mean_count,
    "agg_stddev": Q.agg_stddev,
    "rank_desc_nulls_first": Q.rank_desc_nulls_first,
    "rank_desc_nulls_last": Q.rank_desc_nulls_last,
    "measurement_requests": Q.measurement_requests,
    "city_pollution_rank": Q.city_pollution_rank,
    "state_pm25_avg_rank": Q.state_pm25_avg_rank,
    "city_state_pollution_rank": Q.city_state_pollution_rank,
    "city_pm25_variability_rank": Q.city_pm25_variability_rank,
    "city_pm25_aqi_category": Q.city_pm25_aqi_category,
    "state_pm25_aqi_category": Q.state_pm25_aqi_category,
    "address_city_state": Q.address_city_state_query,
    "scan_table": Q.scan_table,
    "timestamp_window": Q.timestamp_window_query,
    "paging_frontier": Q.paging_frontier,
    "flatten_sensors": Q.flatten_sensors,
    "scan_sql": Q.scan_sql,
    "gold_reports": Q.gold_reports,
    "gold_staging": Q.gold_staging,
    "full_refresh": Q.full_refresh,
    "stamp_updated_at": Q.stamp_updated_at_query,
    "materialize_query": Q.materialize_query,
    "sort_report": Q.sort_report,
    "write_upsert": Q.write_upsert,
    "load_by_method": Q.load_by_method_query,
    "write_overwrite": Q.write_overwrite,
    "write_append": Q.write_append,
    "create_table_like": Q.create_table_like,
    "preview_dry_run": Q.preview_dry_run,
    "round_decimal": Q.round_decimal_query,
    "round_coordinates": Q.round_coordinates_query,
    "parse_sensor_list": Q.parse_sensor_list_query,
    "filter_trailing_months": Q.filter_trailing_months,
    "lookup_sensor_details": Q.lookup_sensor_details,
    "clean_sensor_list": Q.clean_sensor_list_query,
    "sensor_coverage_report": Q.sensor_coverage_report,
    "stuck_value_readings": Q.stuck_value_readings,
    "sensor_city_bias": Q.sensor_city_bias,
    "report_deltas": Q.report_deltas,
    "fill_missing_places": Q.fill_missing_places,
    "measurement_load_audit": Q.measurement_load_audit,
    "incremental_refresh": Q.incremental_refresh,
}


@pytest.mark.parametrize("name", sorted(QUERY_OF))
def test_query_matches_reference(spark, data_root, name):
    folder = str(data_root / "odd")
    ok, message = compare_with_reference(QUERY_OF[name](spark, folder), reference_sql()[name], folder)
    assert ok, message

"""Column expressions: built-in Spark functions only, so they stay in generated code."""
from smogwatch.functions.geo import address_city_state, round_coordinates
from smogwatch.functions.numeric import exact_decimal, nan_to_null, round_2dp
from smogwatch.functions.sensors import clean_sensor_list, parse_sensor_list, sensor_entries
from smogwatch.functions.timefmt import (
    iso_utc_text,
    months_before,
    run_time_of,
    subtract_months,
    utc_instant,
)

__all__ = [
    "address_city_state",
    "clean_sensor_list",
    "exact_decimal",
    "iso_utc_text",
    "months_before",
    "nan_to_null",
    "parse_sensor_list",
    "round_2dp",
    "round_coordinates",
    "run_time_of",
    "sensor_entries",
    "subtract_months",
    "utc_instant",
]

"""Fixed schemas of the landed pages and of the stored tables.

Landed pages are always read with these schemas, never inferred, so a field
that is absent from a file reads as NULL instead of changing the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

UTC_TEXT = T.StructType([T.StructField("utc", T.StringType())])
LAT_LON = T.StructType(
    [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


LOCATION_RECORD = _struct(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("locality", T.StringType()),
    ("country", _struct(("code", T.StringType()), ("name", T.StringType()))),
    ("coordinates", LAT_LON),
    ("sensors", T.StringType()),
    ("timezone", T.StringType()),
    ("isMobile", T.BooleanType()),
    ("datetimeFirst", UTC_TEXT),
    ("datetimeLast", UTC_TEXT),
)

SENSOR_RECORD = _struct(
    ("id", T.LongType()),
    ("name", T.StringType()),
    (
        "parameter",
        _struct(
            ("id", T.LongType()),
            ("name", T.StringType()),
            ("units", T.StringType()),
            ("displayName", T.StringType()),
        ),
    ),
    ("datetimeFirst", UTC_TEXT),
    ("datetimeLast", UTC_TEXT),
    (
        "coverage",
        _struct(
            ("expectedCount", T.LongType()),
            ("observedCount", T.LongType()),
            ("percentComplete", T.DoubleType()),
            ("percentCoverage", T.DoubleType()),
            ("datetimeFrom", UTC_TEXT),
            ("datetimeTo", UTC_TEXT),
        ),
    ),
    (
        "latest",
        _struct(("datetime", UTC_TEXT), ("value", T.DoubleType()), ("coordinates", LAT_LON)),
    ),
    (
        "summary",
        _struct(
            ("min", T.DoubleType()),
            ("max", T.DoubleType()),
            ("avg", T.DoubleType()),
            ("sd", T.DoubleType()),
        ),
    ),
)

# Daily summary statistics of one reading, in the order they are stored.
SUMMARY_FIELDS = ("min", "q02", "q25", "median", "q75", "q98", "max", "avg", "sd")

MEASUREMENT_RECORD = _struct(
    ("value", T.DoubleType()),
    (
        "parameter",
        _struct(("id", T.LongType()), ("name", T.StringType()), ("units", T.StringType())),
    ),
    ("period", _struct(("datetimeFrom", UTC_TEXT), ("datetimeTo", UTC_TEXT))),
    ("summary", _struct(*[(f, T.DoubleType()) for f in SUMMARY_FIELDS])),
)

ADDRESS = _struct(
    ("city", T.StringType()),
    ("town", T.StringType()),
    ("village", T.StringType()),
    ("municipality", T.StringType()),
    ("county", T.StringType()),
    ("state", T.StringType()),
)

LOCATION_PAGES = _struct(
    ("country_id", T.LongType()),
    ("run_id", T.LongType()),
    ("id_from", T.LongType()),
    ("id_to", T.LongType()),
    ("page", T.IntegerType()),
    ("page_size", T.IntegerType()),
    ("fetched_at", T.TimestampType()),
    ("results", T.ArrayType(LOCATION_RECORD)),
)

SENSOR_PAGES = _struct(
    ("sensor_id", T.LongType()),
    ("run_id", T.LongType()),
    ("page", T.IntegerType()),
    ("fetched_at", T.TimestampType()),
    ("results", T.ArrayType(SENSOR_RECORD)),
)

MEASUREMENT_PAGES = _struct(
    ("location_id", T.LongType()),
    ("sensor_id", T.LongType()),
    ("run_id", T.LongType()),
    ("datetime_from", T.StringType()),
    ("datetime_to", T.StringType()),
    ("page_size", T.IntegerType()),
    ("page", T.IntegerType()),
    ("fetched_at", T.TimestampType()),
    ("results", T.ArrayType(MEASUREMENT_RECORD)),
)

GEOCODE_LOOKUPS = _struct(
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("looked_up_at", T.TimestampType()),
    ("status", T.IntegerType()),
    ("address", ADDRESS),
)

# Columns whose equality makes two landed rows copies of one page.
LOCATION_PAGE_IDENTITY = ("country_id", "fetched_at", "id_from", "id_to", "page")
SENSOR_PAGE_IDENTITY = ("fetched_at", "page", "sensor_id")
MEASUREMENT_PAGE_IDENTITY = ("datetime_from", "datetime_to", "fetched_at", "page", "sensor_id")

# Columns that name one paged request.
LOCATION_REQUEST = ("country_id", "id_from", "id_to", "run_id")
MEASUREMENT_REQUEST = ("sensor_id", "datetime_from", "datetime_to", "run_id")


@dataclass(frozen=True)
class TableSpec:
    """Name, column schema and primary key of a stored table, and how its files are laid out."""

    name: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    bucket_by: str | None = None  # key column that deals rows to buckets; the first one if unset
    sorted_by: tuple[str, ...] = ()  # order of the rows within a file
    buckets: int = 1

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


LOCATIONS = TableSpec(
    "locations",
    _struct(
        ("location_id", T.LongType()),
        ("name", T.StringType()),
        ("locality", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("country_code", T.StringType()),
        ("country_name", T.StringType()),
        ("sensors", T.StringType()),
        ("timezone", T.StringType()),
        ("is_mobile", T.StringType()),
        ("first_updated_utc", T.StringType()),
        ("last_updated_utc", T.StringType()),
    ),
    ("location_id",),
)

SENSORS = TableSpec(
    "sensors",
    _struct(
        ("sensor_id", T.LongType()),
        ("name", T.StringType()),
        ("parameter_id", T.LongType()),
        ("parameter_name", T.StringType()),
        ("units", T.StringType()),
        ("parameter_display_name", T.StringType()),
        ("first_updated_utc", T.StringType()),
        ("last_updated_utc", T.StringType()),
        ("coverage_expected_count", T.LongType()),
        ("coverage_observed_count", T.LongType()),
        ("coverage_percent_complete", T.DoubleType()),
        ("coverage_percent_coverage", T.DoubleType()),
        ("coverage_from_utc", T.StringType()),
        ("coverage_to_utc", T.StringType()),
        ("latest_datetime_utc", T.StringType()),
        ("latest_value", T.DoubleType()),
        ("latest_lat", T.DoubleType()),
        ("latest_lon", T.DoubleType()),
        ("summary_min", T.DoubleType()),
        ("summary_max", T.DoubleType()),
        ("summary_avg", T.DoubleType()),
        ("summary_sd", T.DoubleType()),
        ("location_id", T.LongType()),
    ),
    ("sensor_id",),
)

MEASUREMENTS = TableSpec(
    "measurements",
    _struct(
        ("sensor_id", T.LongType()),
        ("period_datetime_from", T.StringType()),
        ("value", T.DoubleType()),
        ("parameter_name", T.StringType()),
        ("parameter_id", T.LongType()),
        ("units", T.StringType()),
        ("period_datetime_to", T.StringType()),
        *[(f"summary_{f}", T.DoubleType()) for f in SUMMARY_FIELDS],
        ("location_id", T.LongType()),
    ),
    ("sensor_id", "period_datetime_from"),
    # Narrow period ranges let reports skip old row groups.
    sorted_by=("period_datetime_to", "sensor_id"),
)

# Pages as they were fetched or streamed; those of a sensor lie together.
MEASUREMENT_PAGE_ARCHIVE = TableSpec(
    "measurement_page_archive", MEASUREMENT_PAGES, MEASUREMENT_PAGE_IDENTITY, bucket_by="sensor_id"
)

BRONZE_TABLES = (LOCATIONS, SENSORS, MEASUREMENTS)

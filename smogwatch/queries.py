"""Every job and operator as a function of ``(spark, landing_folder)``.

Each function reads the landed tables of a landing folder (``location_pages``,
``sensor_pages``, ``measurement_pages``, ``geocode_lookups``) and returns a
DataFrame. Functions that load tables write them to a fresh warehouse folder under
the session's shared checkpoint folder and return what they read back.

Run times come from the data: reports use the run time of the latest landed
measurement run, and request listings the run time of the latest location listing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch import schemas as S
from smogwatch.functions import (
    clean_sensor_list,
    exact_decimal,
    iso_utc_text,
    months_before,
    parse_sensor_list,
    round_2dp,
    round_coordinates,
    run_time_of,
)
from smogwatch.functions.timefmt import ntz_to_instant
from smogwatch.operators import aggregates as A
from smogwatch.operators import geocode as G
from smogwatch.operators.filters import filter_parameter as _filter_parameter
from smogwatch.operators.filters import filter_trailing_months as _filter_trailing_months
from smogwatch.operators.flatten import flatten_measurements as _flatten_measurements
from smogwatch.operators.flatten import flatten_sensor_pages
from smogwatch.operators.joins import explode_location_sensors as _explode
from smogwatch.operators.joins import join_measurement_location as _join_location
from smogwatch.operators.joins import join_measurement_sensor as _join_sensor
from smogwatch.operators.keys import primary_key_violations
from smogwatch.operators.ranking import rank_desc_nulls_first as _rank_nulls_first
from smogwatch.operators.ranking import rank_desc_nulls_last as _rank_nulls_last
from smogwatch.operators.ranking import sort_report as _sort_report
from smogwatch.plans import bronze as B
from smogwatch.plans import jobs as J
from smogwatch.plans import monitoring as M
from smogwatch.plans import reports as R
from smogwatch.plans.audit import audit_load
from smogwatch.plans.places import fill_missing_places as _fill_places
from smogwatch.plans.scheduled import RANKING_HISTORY, scheduled_refresh
from smogwatch.plans.scheduled import run_time as _run_time
from smogwatch.plans.user_reports import UserReport, run_user_reports
from smogwatch.session import ensure_checkpoint_dir, new_run_folder
from smogwatch.sinks.store import TableStore, load_by_method
from smogwatch.sources import paging as P
from smogwatch.sources.landed import Landed, read_landed


# -- inputs ---------------------------------------------------------------------------
def _landed(spark: SparkSession, folder: str) -> Landed:
    ensure_checkpoint_dir(spark)
    return Landed.read(spark, folder)


def latest_run_time(pages: DataFrame) -> datetime:
    """Run time (midnight UTC of the yyyymmdd run id) of the latest landed run."""
    return _run_time(pages.agg(F.max("run_id")).first()[0])


def run_ids(pages: DataFrame) -> list[int]:
    return sorted(r[0] for r in pages.select("run_id").distinct().collect())


def _report_as_of(landed: Landed) -> datetime:
    return latest_run_time(landed.measurement_pages)


def _locations(landed: Landed) -> DataFrame:
    """Bronze locations, computed once and checkpointed (small: one row per station)."""
    return B.build_locations(landed.location_pages, landed.geocode_lookups).checkpoint()


def _bronze_frames(landed: Landed):
    """Bronze tables without loading them: small dimensions checkpointed, readings lazy."""
    loc = _locations(landed)
    sen = B.build_sensors(loc, landed.sensor_pages).checkpoint()
    mea = B.build_measurements(landed.measurement_pages, loc)
    return mea, sen, loc


def _warehouse(spark: SparkSession, purpose: str) -> J.Warehouse:
    return J.Warehouse(spark, new_run_folder(spark, purpose))


def _loaded_bronze(spark: SparkSession, folder: str, purpose: str, steps=("locations", "sensors", "measurements")):
    landed = _landed(spark, folder)
    wh = _warehouse(spark, purpose)
    J.load_bronze_locations(landed, wh.bronze, method=J.SHIPPED_METHOD)
    if "sensors" in steps:
        J.load_bronze_sensors(landed, wh.bronze, method=J.SHIPPED_METHOD)
    if "measurements" in steps:
        J.load_bronze_measurements(landed, wh.bronze, method=J.SHIPPED_METHOD)
    return landed, wh


# -- scalar functions -----------------------------------------------------------------
def clean_sensor_list_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw sensor text of the landed location records, with its cleaned list."""
    pages = read_landed(spark, folder, "location_pages")
    raw = pages.select(F.explode("results").alias("r")).select(F.col("r.sensors").alias("raw_sensors")).distinct()
    return raw.select("raw_sensors", clean_sensor_list(F.col("raw_sensors")).alias("sensors"))


def parse_sensor_list_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sensor lists of the locations, parsed to arrays of {id, name}."""
    landed = _landed(spark, folder)
    loc = _locations(landed)
    return loc.select("location_id", parse_sensor_list(loc, "sensors").alias("sensors"))


def address_city_state_query(spark: SparkSession, folder: str) -> DataFrame:
    """City and state of every geocoder call that returned an address."""
    return G.address_places(read_landed(spark, folder, "geocode_lookups"))


def round_decimal_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored reading value with its exact two-place rounding."""
    mea, _, _ = _bronze_frames(_landed(spark, folder))
    values = mea.where(F.col("value").isNotNull()).select("value").distinct()
    return values.select("value", round_2dp(exact_decimal(F.col("value"))).alias("value_2dp"))


def round_coordinates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct coordinate pair of the locations with its five-decimal key."""
    flat = B.flat_locations(read_landed(spark, folder, "location_pages"))
    pairs = flat.select("latitude", "longitude").distinct()
    lat5, lon5 = round_coordinates(F.col("latitude"), F.col("longitude"))
    return pairs.select("latitude", "longitude", lat5.alias("lat5"), lon5.alias("lon5"))


def timestamp_window_query(spark: SparkSession, folder: str) -> DataFrame:
    """Six-month request range ending at each landed run's time, as ISO text."""
    runs = read_landed(spark, folder, "measurement_pages").select("run_id").distinct()
    end = run_time_of(F.col("run_id"))
    start = months_before(end, 6)
    return runs.select(
        "run_id",
        iso_utc_text(start).alias("datetime_from"),
        iso_utc_text(end).alias("datetime_to"),
        ntz_to_instant(start).alias("cutoff"),
    )


def stamp_updated_at_query(spark: SparkSession, folder: str) -> DataFrame:
    """The one updated_at stamp and the row count of each category report."""
    landed = _landed(spark, folder)
    mea, sen, loc = _bronze_frames(landed)
    as_of = _report_as_of(landed)
    parts = []
    for name in ("city_pm25_aqi_category", "state_pm25_aqi_category"):
        rep = R.REPORTS[name](mea, sen, loc, as_of=as_of)
        parts.append(
            rep.agg(
                F.lit(name).alias("report_name"),
                F.min("updated_at").alias("updated_at"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct("updated_at").alias("_stamps"),
            )
        )
    out = parts[0].unionByName(parts[1])
    several = F.raise_error(F.concat(F.lit("several run times in "), F.col("report_name"))).cast("timestamp")
    stamp = F.when(F.col("_stamps") > 1, several).otherwise(F.col("updated_at"))
    return out.withColumn("updated_at", stamp).drop("_stamps")


# -- bronze jobs ----------------------------------------------------------------------
def bronze_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Build and load the locations table of country 155; read it back."""
    _, wh = _loaded_bronze(spark, folder, "bronze-locations", steps=("locations",))
    return wh.bronze.read("locations")


def bronze_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Build and load the sensors table from the stored locations; read it back."""
    _, wh = _loaded_bronze(spark, folder, "bronze-sensors", steps=("locations", "sensors"))
    return wh.bronze.read("sensors")


def bronze_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Build and load the PM2.5 measurements table; read it back."""
    _, wh = _loaded_bronze(spark, folder, "bronze-measurements", steps=("locations", "measurements"))
    return wh.bronze.read("measurements")


def preview_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """First five measurement rows by key, from a dry run that loads nothing."""
    landed, wh = _loaded_bronze(spark, folder, "preview", steps=("locations",))
    preview = J.preview_measurements(landed, wh.bronze, dry_run=True)
    return preview.head


def gold_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze, copy it to gold; rows per gold table."""
    _, wh = _loaded_bronze(spark, folder, "gold-staging")
    return J.gold_staging(wh.bronze, wh.gold)


def _staged(spark: SparkSession, folder: str, purpose: str):
    landed, wh = _loaded_bronze(spark, folder, purpose)
    J.gold_staging(wh.bronze, wh.gold)
    return landed, wh


def stage_locations(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = _staged(spark, folder, "stage-locations")
    return wh.gold.read("locations")


def stage_sensors(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = _staged(spark, folder, "stage-sensors")
    return wh.gold.read("sensors")


def stage_measurements(spark: SparkSession, folder: str) -> DataFrame:
    _, wh = _staged(spark, folder, "stage-measurements")
    return wh.gold.read("measurements")


def gold_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Stage gold and store the five reports; rows per report."""
    landed, wh = _staged(spark, folder, "gold-reports")
    return J.gold_reports(wh.gold, _report_as_of(landed))


def scan_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five reports in query mode; nothing is stored."""
    landed = _landed(spark, folder)
    mea, sen, loc = _bronze_frames(landed)
    as_of = _report_as_of(landed)
    readings = R.report_readings(mea, sen, loc, as_of=as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = [(name, frame.count()) for name, frame in R.reports_from_readings(readings, as_of).items()]
    finally:
        readings.unpersist()
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages to the five stored reports in one run; rows per written table."""
    landed = _landed(spark, folder)
    wh = _warehouse(spark, "full-refresh")
    return J.full_refresh(landed, wh, _report_as_of(landed))


def materialize_query(spark: SparkSession, folder: str) -> DataFrame:
    """Store city_pollution_rank as public.city_pollution_rank by overwrite; read it back."""
    landed = _landed(spark, folder)
    mea, sen, loc = _bronze_frames(landed)
    report = R.city_pollution_rank(mea, sen, loc, as_of=_report_as_of(landed))
    wh = _warehouse(spark, "materialize")
    J.materialize_query(wh.gold, report, "city_pollution_rank", "public", "overwrite")
    return wh.gold.read("public.city_pollution_rank")


# -- keyed writes over run slices -----------------------------------------------------
def _slices(spark: SparkSession, folder: str, purpose: str):
    landed, wh = _loaded_bronze(spark, folder, purpose, steps=("locations",))
    runs = run_ids(landed.measurement_pages)
    loc = wh.bronze.read("locations")

    def slice_of(run_id: int) -> DataFrame:
        return B.build_measurements(landed.measurement_pages, loc, run_id)

    return wh, runs, slice_of


def write_append(spark: SparkSession, folder: str) -> DataFrame:
    """Store the first run's slice, append the latest run's slice; read back."""
    wh, runs, slice_of = _slices(spark, folder, "append")
    store = TableStore(spark, f"{wh.root}/keyed")
    store.append(slice_of(runs[0]), S.MEASUREMENTS)
    store.append(slice_of(runs[-1]), S.MEASUREMENTS)
    return store.read("measurements")


def write_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Store the first run's slice, overwrite it with the retry run's slice; read back."""
    wh, runs, slice_of = _slices(spark, folder, "overwrite")
    store = TableStore(spark, f"{wh.root}/keyed")
    store.overwrite(slice_of(runs[0]), S.MEASUREMENTS)
    store.overwrite(slice_of(runs[1] if len(runs) > 1 else runs[0]), S.MEASUREMENTS)
    return store.read("measurements")


def write_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Store the first run's slice, upsert the retry run's slice; read back."""
    wh, runs, slice_of = _slices(spark, folder, "upsert")
    store = TableStore(spark, f"{wh.root}/keyed")
    store.upsert(slice_of(runs[0]), S.MEASUREMENTS)
    store.upsert(slice_of(runs[1] if len(runs) > 1 else runs[0]), S.MEASUREMENTS)
    return store.read("measurements")


def load_by_method_query(spark: SparkSession, folder: str) -> DataFrame:
    """The upsert of write_upsert, through the method dispatcher with its default."""
    wh, runs, slice_of = _slices(spark, folder, "load-by-method")
    store = TableStore(spark, f"{wh.root}/keyed")
    load_by_method(store, slice_of(runs[0]), S.MEASUREMENTS, "overwrite")
    load_by_method(store, slice_of(runs[1] if len(runs) > 1 else runs[0]), S.MEASUREMENTS, None)
    return store.read("measurements")


def create_table_like(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty gold measurements table like the bronze one; read it back."""
    _, wh = _loaded_bronze(spark, folder, "create-like", steps=("locations", "measurements"))
    wh.gold.create_like(wh.bronze.spec("measurements"))
    return wh.gold.read("measurements")


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or NULL measurement keys among the readings of every run."""
    landed = _landed(spark, folder)
    loc = _locations(landed)
    rows = B.union_batches(landed.measurement_pages, loc)
    return primary_key_violations(rows, S.MEASUREMENTS.primary_key)


# -- scans, flattening, filters -------------------------------------------------------
def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The geocoder calls, read whole with their documented schema."""
    return read_landed(spark, folder, "geocode_lookups")


def scan_location_pages(spark: SparkSession, folder: str) -> DataFrame:
    return P.scan_location_pages(read_landed(spark, folder, "location_pages"))


def scan_measurement_pages(spark: SparkSession, folder: str) -> DataFrame:
    return P.scan_measurement_pages(read_landed(spark, folder, "measurement_pages"))


def paging_frontier(spark: SparkSession, folder: str) -> DataFrame:
    return P.paging_frontier(read_landed(spark, folder, "measurement_pages"))


def flatten_locations(spark: SparkSession, folder: str) -> DataFrame:
    return B.flat_locations(read_landed(spark, folder, "location_pages"))


def flatten_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_sensor_pages(read_landed(spark, folder, "sensor_pages"))


def flatten_measurements(spark: SparkSession, folder: str) -> DataFrame:
    pages = read_landed(spark, folder, "measurement_pages")
    return _flatten_measurements(P.measurement_records(pages))


def filter_parameter(spark: SparkSession, folder: str) -> DataFrame:
    pages = read_landed(spark, folder, "measurement_pages")
    flat = _flatten_measurements(P.measurement_records(pages, parameter_name="pm25"))
    return _filter_parameter(flat, "pm25").select("sensor_id", "run_id", "period_datetime_from", "value")


def filter_trailing_months(spark: SparkSession, folder: str) -> DataFrame:
    landed = _landed(spark, folder)
    mea, _, _ = _bronze_frames(landed)
    kept = _filter_trailing_months(mea, _report_as_of(landed), 6)
    return kept.select("sensor_id", "period_datetime_from", "period_datetime_to")


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    landed = _landed(spark, folder)
    loc = _locations(landed)
    return B.union_batches(landed.measurement_pages, loc)


def unlisted_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    landed = _landed(spark, folder)
    loc = _locations(landed)
    return B.unlisted_sensor_readings(landed.measurement_pages, loc)


def measurement_requests(spark: SparkSession, folder: str) -> DataFrame:
    landed = _landed(spark, folder)
    loc = _locations(landed)
    return B.measurement_requests(loc, latest_run_time(landed.location_pages))


def lookup_sensor_details(spark: SparkSession, folder: str) -> DataFrame:
    landed = _landed(spark, folder)
    loc = _locations(landed)
    return B.lookup_sensor_details(loc, landed.sensor_pages)


# -- joins and geocoding --------------------------------------------------------------
def explode_location_sensors(spark: SparkSession, folder: str) -> DataFrame:
    landed = _landed(spark, folder)
    return _explode(B.build_locations(landed.location_pages, landed.geocode_lookups))


def join_measurement_sensor(spark: SparkSession, folder: str) -> DataFrame:
    mea, sen, _ = _bronze_frames(_landed(spark, folder))
    return _join_sensor(mea, sen).select("sensor_id", "period_datetime_from", "location_id", "value")


def join_measurement_location(spark: SparkSession, folder: str) -> DataFrame:
    mea, sen, loc = _bronze_frames(_landed(spark, folder))
    joined = _join_location(_join_sensor(mea, sen), loc)
    return joined.select("sensor_id", "period_datetime_from", "location_id", "value", "city", "state")


def latest_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return G.latest_addresses(read_landed(spark, folder, "geocode_lookups"))


def enrich_city_state(spark: SparkSession, folder: str) -> DataFrame:
    landed = _landed(spark, folder)
    flat = B.flat_locations(landed.location_pages)
    enriched = G.enrich_city_state(flat, G.latest_addresses(landed.geocode_lookups))
    return enriched.select("location_id", "latitude", "longitude", "city", "state")


def distinct_geocode_keys(spark: SparkSession, folder: str) -> DataFrame:
    landed = _landed(spark, folder)
    flat = B.flat_locations(landed.location_pages)
    return G.distinct_geocode_keys(flat, G.latest_addresses(landed.geocode_lookups))


def geocode_stats(spark: SparkSession, folder: str) -> DataFrame:
    return G.geocode_stats(B.flat_locations(read_landed(spark, folder, "location_pages")))


# -- aggregates and ranks -------------------------------------------------------------
def _city_readings(spark: SparkSession, folder: str) -> DataFrame:
    mea, sen, loc = _bronze_frames(_landed(spark, folder))
    return _join_location(_join_sensor(mea, sen), loc)


def agg_mean_count(spark: SparkSession, folder: str) -> DataFrame:
    return A.agg_mean_count(_city_readings(spark, folder), ["city"])


def agg_stddev(spark: SparkSession, folder: str) -> DataFrame:
    return A.agg_stddev(_city_readings(spark, folder), ["city"])


def rank_desc_nulls_first(spark: SparkSession, folder: str) -> DataFrame:
    _, sen, _ = _bronze_frames(_landed(spark, folder))
    rows = sen.select("sensor_id", "latest_value")
    return _rank_nulls_first(rows, "latest_value", "value_rank")


def rank_desc_nulls_last(spark: SparkSession, folder: str) -> DataFrame:
    _, sen, _ = _bronze_frames(_landed(spark, folder))
    rows = sen.select("sensor_id", "summary_sd")
    return _rank_nulls_last(rows, "summary_sd", "sd_rank")


# -- reports --------------------------------------------------------------------------
def _report(spark: SparkSession, folder: str, report) -> DataFrame:
    landed = _landed(spark, folder)
    mea, sen, loc = _bronze_frames(landed)
    return report(mea, sen, loc, as_of=_report_as_of(landed))


def city_pollution_rank(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, R.city_pollution_rank)


def state_pm25_avg_rank(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, R.state_pm25_avg_rank)


def city_pm25_variability_rank(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, R.city_pm25_variability_rank)


def city_pm25_aqi_category(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, R.city_pm25_aqi_category)


def state_pm25_aqi_category(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, R.state_pm25_aqi_category)


def city_state_pollution_rank(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, R.city_state_pollution_rank)


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """city_pollution_rank numbered 1..n in display order."""
    return _sort_report(city_pollution_rank(spark, folder), "pollution_rank", "avg_pm25", "city")


# -- monitoring -----------------------------------------------------------------------
def sensor_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the expected daily readings that each PM2.5 sensor delivered."""
    landed = _landed(spark, folder)
    mea, sen, _ = _bronze_frames(landed)
    return M.sensor_coverage(mea, sen, as_of=_report_as_of(landed))


def stuck_value_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that repeat one value for three days or more, over all landed pages."""
    landed = _landed(spark, folder)
    pages = landed.measurement_pages.unionByName(read_landed(spark, folder, "monthly_pages"))
    return M.stuck_values(B.build_measurements(pages, _locations(landed)))


def sensor_city_bias(spark: SparkSession, folder: str) -> DataFrame:
    """How far each PM2.5 sensor reads from the other sensors of its city."""
    landed = _landed(spark, folder)
    mea, sen, loc = _bronze_frames(landed)
    return M.sensor_bias(mea, sen, loc, as_of=_report_as_of(landed))


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze tables, then one scheduled run for each month of 2025; the ranking history."""
    _, wh = _loaded_bronze(spark, folder, "incremental-refresh")
    pages = read_landed(spark, folder, "monthly_pages")
    for run_id in (20250201, 20250301, 20250401):
        scheduled_refresh(wh.bronze, pages, run_id)
    return wh.bronze.read(RANKING_HISTORY.name)


def fill_missing_places(spark: SparkSession, folder: str) -> DataFrame:
    """Store the locations table with missing cities filled from the nearest station; where each came from."""
    landed = _landed(spark, folder)
    filled = _fill_places(B.placed_locations(landed.location_pages, landed.geocode_lookups).checkpoint()).checkpoint()
    load_by_method(_warehouse(spark, "filled-places").bronze, filled.select(*S.LOCATIONS.columns), S.LOCATIONS, "overwrite")
    return filled.select("location_id", "city", "state", "source_location_id", "distance_km")


def measurement_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Landed readings of all runs by outcome: loaded, or dropped and why; the dropped ones are stored."""
    landed = _landed(spark, folder)
    pages = landed.measurement_pages.unionByName(read_landed(spark, folder, "monthly_pages"))
    locations = B.flat_locations(landed.location_pages).select("location_id", "sensors").checkpoint()
    return audit_load(pages, locations, new_run_folder(spark, "load-audit") + "/dropped_readings")


def report_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Change of the city ranking from the first landed run to the latest, each over its own pages."""
    landed = _landed(spark, folder)

    def ranking(run_id: int) -> DataFrame:
        until = F.col("run_id") <= run_id
        known = Landed(
            landed.location_pages.where(until),
            landed.sensor_pages.where(until),
            landed.measurement_pages.where(until),
            landed.geocode_lookups,
        )
        return R.city_pollution_rank(*_bronze_frames(known), as_of=_run_time(run_id))

    runs = run_ids(landed.measurement_pages)
    return M.ranking_changes(ranking(runs[0]), ranking(runs[-1]))


EXAMPLE_REPORTS = (
    UserReport(
        "state_stations",
        "SELECT state, count(*) AS stations FROM locations GROUP BY state;",
        load_method="Overwrite",
        target_table_name="state_stations",
    ),
    UserReport(
        "sensor_mix",
        "SELECT parameter_name, units, count(*) AS sensors FROM sensors GROUP BY parameter_name, units",
        load_method="insert",
        target_schema="analysis",
        target_table_name="sensor_mix",
    ),
    UserReport("high_days", "SELECT * FROM measurements WHERE value > :floor", {"floor": 35.4}),
)


def user_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run three example reports twice over the gold tables; rows per report after the second run."""
    _, wh = _staged(spark, folder, "user-reports")
    run_user_reports(wh.gold, EXAMPLE_REPORTS)
    return run_user_reports(wh.gold, EXAMPLE_REPORTS)

"""Loading jobs: bronze ingest, gold staging, stored reports and the full refresh.

Tables live in two ``TableStore`` layers under one warehouse folder: ``bronze``
and ``gold``. The shipped configuration loads everything by ``overwrite``; the
load functions default to ``upsert`` as the loader itself does.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch import schemas as S
from smogwatch.functions.timefmt import as_utc
from smogwatch.operators.filters import as_of_utc
from smogwatch.plans import bronze as B
from smogwatch.plans.reports import REPORTS, reports_from_readings
from smogwatch.sinks.store import LoadResult, TableStore, check_method, load_by_method
from smogwatch.sources.landed import Landed

SHIPPED_METHOD = "overwrite"


@dataclass
class Warehouse:
    """The bronze and gold layers of one warehouse folder."""

    spark: SparkSession
    root: str
    bronze: TableStore = field(init=False)
    gold: TableStore = field(init=False)

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.bronze = TableStore(self.spark, f"{self.root}/bronze")
        self.gold = TableStore(self.spark, f"{self.root}/gold")


def load_bronze_locations(
    landed: Landed, bronze: TableStore, country_id: int = B.DEFAULT_COUNTRY, method: str | None = "upsert"
) -> LoadResult:
    rows = B.build_locations(landed.location_pages, landed.geocode_lookups, country_id)
    return load_by_method(bronze, rows, S.LOCATIONS, method)


def load_bronze_sensors(landed: Landed, bronze: TableStore, method: str | None = "upsert") -> LoadResult:
    rows = B.build_sensors(bronze.read("locations"), landed.sensor_pages)
    return load_by_method(bronze, rows, S.SENSORS, method)


def load_bronze_measurements(
    landed: Landed, bronze: TableStore, method: str | None = "upsert", run_id: int | None = None
) -> LoadResult:
    """Load measurements; an empty result skips the load whatever the method."""
    check_method(method)
    rows = B.build_measurements(landed.measurement_pages, bronze.read("locations"), run_id)
    return load_by_method(bronze, rows, S.MEASUREMENTS, method)


@dataclass(frozen=True)
class Preview:
    """Shape, columns and first rows of the measurements ingest."""

    row_count: int
    columns: list[str]
    types: list[str]
    head: DataFrame
    loaded: LoadResult | None


def preview_measurements(
    landed: Landed, bronze: TableStore, dry_run: bool = True, method: str | None = SHIPPED_METHOD
) -> Preview:
    """Report row count, columns, types and the first five rows by key; load unless dry_run."""
    rows = B.build_measurements(landed.measurement_pages, bronze.read("locations"))
    head = rows.orderBy("sensor_id", "period_datetime_from").limit(5)
    count = rows.count()
    loaded = None if dry_run else load_bronze_measurements(landed, bronze, method)
    return Preview(count, rows.columns, [t for _, t in rows.dtypes], head, loaded)


def _counts_frame(spark: SparkSession, rows: list[tuple], columns: list[tuple[str, T.DataType]]) -> DataFrame:
    schema = T.StructType([T.StructField(n, t) for n, t in columns])
    return spark.createDataFrame(rows, schema)


def gold_staging(
    bronze: TableStore, gold: TableStore, method: str | None = SHIPPED_METHOD
) -> DataFrame:
    """Copy locations, sensors and measurements to gold, each created like its source.

    The method is matched case-insensitively; a source with no rows leaves its gold
    table as it was. Returns (table_name, row_count) of the gold tables afterwards.
    """
    chosen = check_method(method, case_insensitive=True)
    out = []
    for spec in S.BRONZE_TABLES:
        source_spec = bronze.spec(spec.name)
        target = gold.create_like(source_spec, spec.name)
        staged = bronze.read(spec.name).select(*target.columns)
        same_key = tuple(source_spec.primary_key) == tuple(target.primary_key)
        load_by_method(gold, staged, target, chosen, keys_validated=same_key)
        out.append((spec.name, gold.row_count(spec.name)))
    return _counts_frame(
        gold.spark, out, [("table_name", T.StringType()), ("row_count", T.LongType())]
    )


def report_readings_of(store: TableStore, as_of: datetime | str, months_back: int = 6, parameter_name: str = "pm25"):
    """The joined, filtered readings all five reports share, over a layer's tables."""
    from smogwatch.plans.reports import report_readings

    return report_readings(
        store.read("measurements"), store.read("sensors"), store.read("locations"),
        as_of=as_of_utc(as_of), months_back=months_back, parameter_name=parameter_name,
    )


def report_frames(store: TableStore, as_of: datetime | str, months_back: int = 6, parameter_name: str = "pm25"):
    """The five reports over a layer's tables, all with one ``as_of``."""
    moment = as_utc(as_of)
    return reports_from_readings(report_readings_of(store, moment, months_back, parameter_name), moment)


def materialize_query(
    store: TableStore,
    result: DataFrame,
    target_table_name: str | None,
    target_schema: str | None = "public",
    method: str = SHIPPED_METHOD,
) -> LoadResult:
    """Store a query result as ``target_schema.target_table_name``; insert appends.

    Overwriting with an empty result leaves an empty table, never the rows of an earlier run.
    """
    if not target_table_name:
        raise ValueError("materialize_query needs a target_table_name")
    table = f"{target_schema or 'public'}.{target_table_name}"
    spec = S.TableSpec(table, result.schema, ())
    chosen = method.lower()
    if chosen == "overwrite":
        return store.overwrite(result, spec, table, empty_replaces=True)
    if chosen == "insert":
        return store.append(result, spec, table)
    raise ValueError(f"unknown materialization method {method!r}")


def gold_reports(
    gold: TableStore, as_of: datetime | str, mode: str = "table", months_back: int = 6, parameter_name: str = "pm25"
) -> DataFrame:
    """Run the five reports; 'table' mode overwrites one gold table each, 'query' only counts.

    Returns (report_name, row_count).
    """
    if mode not in ("query", "table"):
        raise ValueError(f"unknown report mode {mode!r}")
    moment = as_utc(as_of)
    # The five reports share one read of the readings, kept for the run and then released.
    readings = report_readings_of(gold, moment, months_back, parameter_name).persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    try:
        for name, frame in reports_from_readings(readings, moment).items():
            if mode == "query":
                out.append((name, frame.count()))
            else:
                materialize_query(gold, frame, name)
                out.append((name, gold.row_count(name)))
    finally:
        readings.unpersist()
    return _counts_frame(gold.spark, out, [("report_name", T.StringType()), ("row_count", T.LongType())])


STEPS = ("bronze_locations", "bronze_sensors", "bronze_measurements", "gold_staging", "gold_reports")
STEP_LOG = S.TableSpec(
    "refresh_steps",
    T.StructType(
        [
            T.StructField("run_name", T.StringType()),
            T.StructField("as_of", T.TimestampType()),
            T.StructField("attempt", T.IntegerType()),
            T.StructField("step", T.StringType()),
            T.StructField("finished_at", T.TimestampType()),
        ]
    ),
    ("run_name", "as_of", "attempt", "step"),
)


def _open_attempt(wh: Warehouse, run_name: str, as_of: datetime) -> tuple[int, set[str]]:
    """The attempt to work on and its finished steps: the last one, or a new one if that was completed."""
    log = TableStore(wh.spark, f"{wh.root}/control")
    if not log.exists(STEP_LOG.name):
        return 1, set()
    rows = (
        log.read(STEP_LOG.name)
        .where((F.col("run_name") == run_name) & (F.col("as_of") == F.lit(as_of)))
        .select("attempt", "step")
        .collect()
    )
    last = max((r.attempt for r in rows), default=1)
    done = {r.step for r in rows if r.attempt == last}
    return (last + 1, set()) if STEPS[-1] in done else (last, done)


def _mark_finished(wh: Warehouse, run_name: str, as_of: datetime, attempt: int, step: str) -> None:
    log = TableStore(wh.spark, f"{wh.root}/control")
    row = wh.spark.createDataFrame([(run_name, as_of, attempt, step, datetime.now(timezone.utc))], STEP_LOG.schema)
    # A finished step is never run again in the same attempt, so the key is new.
    log.append(row, STEP_LOG, check_stored=False)


def full_refresh(
    landed: Landed,
    wh: Warehouse,
    as_of: datetime | str,
    run_name: str = "refresh",
    country_id: int = B.DEFAULT_COUNTRY,
    method: str = SHIPPED_METHOD,
) -> DataFrame:
    """Bronze ingest, gold staging and reports with one ``as_of``; resumable.

    Steps run in order and a failure stops the run. Finished steps are logged under
    ``run_name``, so running again after a stop resumes at the failed step. After a completed
    run all steps run again and take in what has landed or been corrected since; every step
    replaces what it writes, so over the same input they leave the same tables.
    Returns (layer, table_name, row_count) for every written table.
    """
    moment = as_utc(as_of)
    attempt, done = _open_attempt(wh, run_name, moment)
    actions = {
        "bronze_locations": lambda: load_bronze_locations(landed, wh.bronze, country_id, method),
        "bronze_sensors": lambda: load_bronze_sensors(landed, wh.bronze, method),
        "bronze_measurements": lambda: load_bronze_measurements(landed, wh.bronze, method),
        "gold_staging": lambda: gold_staging(wh.bronze, wh.gold, method),
        "gold_reports": lambda: gold_reports(wh.gold, moment),
    }
    for step in STEPS:
        if step in done:
            continue
        actions[step]()
        _mark_finished(wh, run_name, moment, attempt, step)
    rows = [("bronze", t.name, wh.bronze.row_count(t.name)) for t in S.BRONZE_TABLES]
    rows += [("gold", t.name, wh.gold.row_count(t.name)) for t in S.BRONZE_TABLES]
    rows += [("gold", name, wh.gold.row_count(name)) for name in REPORTS]
    return _counts_frame(
        wh.spark, rows, [("layer", T.StringType()), ("table_name", T.StringType()), ("row_count", T.LongType())]
    )

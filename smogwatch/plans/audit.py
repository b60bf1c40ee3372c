"""What became of every landed reading: loaded into the measurements, or dropped and why."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch import schemas as S
from smogwatch.functions.timefmt import utc_instant
from smogwatch.operators.joins import listed_pairs
from smogwatch.operators.sizing import small_side
from smogwatch.plans.bronze import MEASURED_PARAMETER
from smogwatch.session import ensure_checkpoint_dir
from smogwatch.sources.paging import is_empty_page

LOADED = "loaded"


def reading_outcomes(measurement_pages: DataFrame, locations: DataFrame) -> DataFrame:
    """Each element of ``results`` on every landed page, with its request, page and ``outcome``.

    The outcome is the first that applies: ``page copy`` (its page repeats another), ``after end``
    (its request had an empty page before), ``out of range`` (no period start, or one outside the
    request), ``other parameter``, ``unlisted sensor`` (no location lists it), ``replaced`` (a later
    run has the same sensor and period) or ``loaded``.

    Pages are dealt by their whole identity and readings by sensor and period, so a sensor with
    a large part of all readings is spread over many tasks. Dropped readings take no part in the
    choice of the latest run and are dealt at random.
    """
    copy = F.row_number().over(Window.partitionBy(*S.MEASUREMENT_PAGE_IDENTITY).orderBy("run_id")) > 1
    ends = (
        measurement_pages.where(is_empty_page(F.col("results.value")))
        .groupBy(*S.MEASUREMENT_REQUEST)
        .agg(F.min("page").alias("_end"))
    )
    fields = F.transform(
        "results",
        lambda r: F.struct(
            r["period"]["datetimeFrom"]["utc"].alias("period_datetime_from"),
            r["parameter"]["name"].alias("parameter_name"),
            r["value"].alias("value"),
        ),
    )
    page = ("location_id", *S.MEASUREMENT_REQUEST, "page", "fetched_at")
    pages = (
        measurement_pages.select(*page, fields.alias("_readings"))
        .withColumn("_copy", copy)
        .join(small_side(ends), list(S.MEASUREMENT_REQUEST), "left")
        .withColumns({"_from": utc_instant(F.col("datetime_from")), "_to": utc_instant(F.col("datetime_to"))})
    )
    readings = pages.select("*", F.posexplode("_readings").alias("_at", "_r")).select(
        *page, (F.col("_at") + 1).alias("position"), "_r.*", "_copy", "_end", "_from", "_to"
    )
    listed = small_side(listed_pairs(locations).withColumn("_listed", F.lit(True)))
    start = utc_instant(F.col("period_datetime_from"))
    inside = F.coalesce((start >= F.col("_from")) & (start < F.col("_to")), F.lit(False))
    dropped = (
        F.when(F.col("_copy"), "page copy")
        .when(F.col("page") >= F.col("_end"), "after end")
        .when(~inside, "out of range")
        .when(~F.col("parameter_name").eqNullSafe(MEASURED_PARAMETER), "other parameter")
        .when(F.col("_listed").isNull(), "unlisted sensor")
    )
    judged = readings.join(listed, ["location_id", "sensor_id"], "left").withColumn("_dropped", dropped)
    kept = F.col("_dropped").isNull()
    period = F.when(kept, F.col("period_datetime_from"))
    apart = F.when(~kept, F.xxhash64("fetched_at", "page", "position"))
    latest = F.max("run_id").over(Window.partitionBy("sensor_id", period, apart))
    outcome = F.coalesce("_dropped", F.when(F.col("run_id") < latest, "replaced").otherwise(LOADED))
    return judged.withColumn("outcome", outcome).select(
        "run_id", "outcome", *[c for c in page if c != "run_id"],
        "position", "period_datetime_from", "parameter_name", "value",
    )


def audit_load(measurement_pages: DataFrame, locations: DataFrame, path: str) -> DataFrame:
    """Number of readings by run and outcome; the dropped ones are written to ``path``.

    That table is Parquet, a folder for each outcome, and is replaced by each audit. The counts add
    up to all landed readings.
    """
    ensure_checkpoint_dir(measurement_pages.sparkSession)
    outcomes = reading_outcomes(measurement_pages, locations).persist(StorageLevel.DISK_ONLY)
    try:
        outcomes.where(F.col("outcome") != LOADED).write.mode("overwrite").partitionBy("outcome").parquet(path)
        return outcomes.groupBy("run_id", "outcome").agg(F.count("*").alias("reading_count")).checkpoint()
    finally:
        outcomes.unpersist()

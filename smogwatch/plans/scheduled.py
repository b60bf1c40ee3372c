"""The scheduled refresh: each run adds its pages to the stored readings and keeps its ranking."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch import schemas as S
from smogwatch.plans import bronze as B
from smogwatch.plans.reports import city_pollution_rank
from smogwatch.sinks.store import TableStore

# One set of rows per run. A city may be NULL, so the table has no primary key.
RANKING_HISTORY = S.TableSpec(
    "city_ranking_history",
    T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("city", T.StringType()),
            T.StructField("avg_pm25", T.DecimalType(28, 2)),
            T.StructField("sample_count", T.LongType()),
            T.StructField("pollution_rank", T.LongType()),
        ]
    ),
    (),
    bucket_by="run_id",
)


def run_time(run_id: int) -> datetime:
    """Midnight UTC of a run's date (yyyymmdd)."""
    return datetime.strptime(str(run_id), "%Y%m%d").replace(tzinfo=timezone.utc)


def scheduled_refresh(bronze: TableStore, pages: DataFrame, run_id: int) -> None:
    """Merge the pages landed since the run before into the measurements; store the city ranking.

    Later corrections change the measurements, but no ranking of an earlier run. The latest run may
    be repeated and gives the same tables; an earlier one is refused, as its readings are no longer
    those of its time.
    """
    runs = []
    if bronze.exists(RANKING_HISTORY.name):
        runs = [r[0] for r in bronze.read(RANKING_HISTORY.name).select("run_id").distinct().collect()]
    if runs and max(runs) > run_id:
        raise ValueError(f"run {run_id} is closed: run {max(runs)} has been stored since")
    new = pages.where(F.col("run_id") <= run_id)
    before = max((r for r in runs if r < run_id), default=None)
    if before is not None:
        new = new.where(F.col("run_id") > before)
    bronze.upsert(B.build_measurements(new, bronze.read("locations")), S.MEASUREMENTS)
    tables = [bronze.read(name) for name in ("measurements", "sensors", "locations")]
    ranking = city_pollution_rank(*tables, as_of=run_time(run_id)).withColumn("run_id", F.lit(run_id).cast("long"))
    this_run = bronze.spark.createDataFrame([(run_id,)], "run_id long")
    bronze.replace_groups(ranking, RANKING_HISTORY, ["run_id"], this_run)

"""Session settings and the shared folder that jobs write to.

Jobs write tables under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder jobs write to: ``spark.checkpoint.dir`` as the session names it.

    Where it is unset, a session on one machine uses a folder under its warehouse directory; on a
    cluster the setting is required.
    """
    value = spark.conf.get(CHECKPOINT_SETTING, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        # Off a single machine, the default warehouse folder may be one that executors do not share.
        if not warehouse or not spark.sparkContext.master.startswith("local["):
            raise RuntimeError(
                f"no shared folder: set {CHECKPOINT_SETTING} to a folder every executor can reach"
            )
        value = f"{warehouse.rstrip('/')}/_smogwatch_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder (see ``shared_folder``)."""
    if not spark.sparkContext.getCheckpointDir():
        shared_folder(spark)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's tables under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/smogwatch/{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"


def recommended_settings() -> dict[str, str]:
    """Settings the jobs are written for: UTC, ANSI and adaptive execution."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    }


def build_session(master: str | None = None, app_name: str = "smogwatch", **extra: str) -> SparkSession:
    """A session with ``recommended_settings`` plus ``extra`` (dots written as '__')."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_settings(), **{k.replace("__", "."): v for k, v in extra.items()}}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

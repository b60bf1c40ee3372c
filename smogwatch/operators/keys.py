"""Primary keys: violations, and the latest-run choice among repeated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class PrimaryKeyViolation(ValueError):
    """A load found NULL or repeated primary-key values, or keys already stored."""


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key value that repeats or has a NULL part, with its row count."""
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where((F.col("row_count") > 1) | any_null)


def latest_run_per_key(df: DataFrame, keys: Sequence[str], run: str = "run_id") -> DataFrame:
    """Rows from the greatest run of each key; ties inside that run are all kept."""
    latest = F.max(run).over(Window.partitionBy(*keys))
    return df.withColumn("_latest", latest).where(F.col(run) == F.col("_latest")).drop("_latest")


def assert_primary_key(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise ``PrimaryKeyViolation`` if ``df`` has NULL or repeated keys."""
    bad = primary_key_violations(df, keys).limit(5).collect()
    if bad:
        sample = ", ".join(str(tuple(r[k] for k in keys)) for r in bad)
        raise PrimaryKeyViolation(f"{what}: NULL or repeated key {tuple(keys)}: {sample}")

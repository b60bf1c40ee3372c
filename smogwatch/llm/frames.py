"""Small DataFrame helpers shared by the operators on documents."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.session import ensure_checkpoint_dir, new_run_folder

WHITESPACE = " \t\n\x0b\f\r"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop the shuffle files of each query inside as soon as its result is written.

    Otherwise they stay until the driver collects garbage, so those of many steps add up on disk.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder, which every executor reaches."""
    ensure_checkpoint_dir(df.sparkSession)
    with shuffles_dropped(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # a query takes the setting when it is made


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read from there.

    For tables with many rows: they take a fraction of a checkpoint's disk, and later steps read
    only the columns that they use.
    """
    path = new_run_folder(df.sparkSession, "documents")
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """``df`` written once, with a broadcast hint if it has at most ``max_rows`` rows.

    Meant for narrow tables (ids and numbers). Beyond the limit the join shuffles instead.
    """
    written = checkpointed(df)
    return F.broadcast(written) if written.count() <= max_rows else written


def unused(name: str, df: DataFrame) -> str:
    """``name``, with further underscores in front if ``df`` has such a column already."""
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def words_of(text: Column) -> Column:
    """The words of a text (runs of non-whitespace) as an array; NULL and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITESPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[\\x20\\x09-\\x0D]+")
    )


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))

"""Global ranks without funnelling rows into one task.

``RANK() OVER (ORDER BY ...)`` with no partition makes Spark move every row to a
single partition. Here the distinct order keys are counted, range-partitioned in
the requested order, numbered by a running count inside each range, and offset by
the totals of the ranges before it (one small row per range). The rank of a key is
1 + the number of rows ordered strictly before it, so ties share a rank and leave a
gap, and NULL placement follows the sort expressions. The range-partitioned keys are
checkpointed to the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.operators.sizing import small_side
from smogwatch.session import ensure_checkpoint_dir


def _range_partitions(df: DataFrame) -> int:
    """Ranges to split the keys into: the shuffle partitions, at most the cluster's cores."""
    value = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(value, df.sparkSession.sparkContext.defaultParallelism))


def global_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rank_column: str,
    *,
    in_place: bool = False,
) -> DataFrame:
    """Add ``rank_column`` (bigint): 1 + rows strictly before the row's key in ``order``.

    ``keys`` are the columns that ``order`` sorts on. With ``in_place=True`` rows are
    ranked directly, which suits inputs with few rows per key (one row per city after a
    group-by); otherwise distinct keys are counted first and ranks joined back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = list(keys)
    counted = df if in_place else df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    rows = F.lit(1).cast("long") if in_place else F.col("_rows")
    # The range ids must be the same for the running counts and for the range totals;
    # a checkpoint fixes them (and the keys) once, instead of relying on both branches
    # re-sampling the same range bounds.
    ranged = (
        counted.repartitionByRange(_range_partitions(df), *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    before_in_range = F.coalesce(
        F.sum(rows).over(
            Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    numbered = ranged.withColumn("_before", before_in_range).withColumn("_n", rows)
    totals = numbered.groupBy("_range").agg(F.sum("_n").alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_total").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_range", "_offset")
    ranked = numbered.join(F.broadcast(offsets), "_range").withColumn(
        rank_column, (F.col("_offset") + F.col("_before") + 1).cast("long")
    )
    # Equal keys share the first row's rank: the running count above is per row.
    first = F.min(rank_column).over(Window.partitionBy("_range", *keys))
    ranked = ranked.withColumn(rank_column, first) if in_place else ranked
    ranked = ranked.drop("_range", "_before", "_n", "_offset", "_rows")
    if in_place:
        return ranked
    key_ranks = small_side(ranked.select(*keys, rank_column))
    cond = [df[k].eqNullSafe(key_ranks[k]) for k in keys]
    return df.join(key_ranks, cond, "inner").select(df["*"], key_ranks[rank_column])


def rank_desc_nulls_first(df: DataFrame, column: str, rank_column: str, **kw) -> DataFrame:
    """Rank by ``column`` descending with NULL ranked first."""
    return global_rank(df, [column], [F.col(column).desc_nulls_first()], rank_column, **kw)


def rank_desc_nulls_last(df: DataFrame, column: str, rank_column: str, **kw) -> DataFrame:
    """Rank by ``column`` descending with NULL ranked last."""
    return global_rank(df, [column], [F.col(column).desc_nulls_last()], rank_column, **kw)


def sort_report(report: DataFrame, rank: str, metric: str, name: str) -> DataFrame:
    """Number report rows 1..n by rank, metric descending (NULL first), name (NULL last)."""
    order = [F.col(rank).asc_nulls_last(), F.col(metric).desc_nulls_first(), F.col(name).asc_nulls_last()]
    numbered = global_rank(report, [rank, metric, name], order, "position", in_place=True)
    return numbered.select(F.col("position").cast("int").alias("position"), *report.columns)


def ordered_report(report: DataFrame, rank: str, metric: str, name: str) -> DataFrame:
    """The report in its display order (rank, metric descending NULL first, name)."""
    return report.orderBy(
        F.col(rank).asc_nulls_last(), F.col(metric).desc_nulls_first(), F.col(name).asc_nulls_last()
    )

"""Broadcast only behind a measured size.

A join side is hinted for broadcast when a count shows it holds at most
``smogwatch.broadcast.maxRows`` rows (session setting, default 2,000,000); beyond
that the join stays a shuffle join, and adaptive execution may still convert it
when the shuffled side turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROWS_SETTING = "smogwatch.broadcast.maxRows"
DEFAULT_MAX_ROWS = 2_000_000


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(MAX_ROWS_SETTING, None)
    return int(value) if value else DEFAULT_MAX_ROWS


def small_side(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else ``df`` as is."""
    limit = broadcast_limit(df) if max_rows is None else max_rows
    # A plain count moves one number per task; a limit would move the rows themselves to one task.
    return F.broadcast(df) if df.count() <= limit else df

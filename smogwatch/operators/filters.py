"""Row filters of the reports: pollutant name and trailing calendar months."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.timefmt import as_utc, subtract_months, utc_instant


def filter_parameter(df: DataFrame, parameter_name: str = "pm25") -> DataFrame:
    """Exact, case-sensitive match; NULL never matches. Pushed down to Parquet scans."""
    return df.where(F.col("parameter_name") == F.lit(parameter_name))


def trailing_cutoff(as_of: datetime | str, months_back: int = 6) -> datetime:
    """``as_of`` minus ``months_back`` calendar months, same time of day, clamped to month end."""
    return subtract_months(as_of_utc(as_of), months_back)


def as_of_utc(as_of: datetime | str) -> datetime:
    return as_utc(as_of)


def filter_trailing_months(
    df: DataFrame, as_of: datetime | str, months_back: int = 6, column: str = "period_datetime_to"
) -> DataFrame:
    """Rows whose period ends at or after the cutoff; no upper bound.

    The exact test reads the text as a UTC instant, which a Parquet scan cannot use.
    In front of it sits a plain text comparison with the date one day before the
    cutoff: zero-padded ISO-8601 text of any instant at or after the cutoff sorts at or
    after that date whatever its UTC offset, so the comparison drops nothing the exact
    test keeps (text that begins with a blank or a sign sorts before "0" and is left to
    the exact test). It is pushed to the scan, where row-group statistics skip old data.
    """
    cutoff = trailing_cutoff(as_of, months_back)
    earliest_text = (cutoff - timedelta(days=1)).strftime("%Y-%m-%d")
    return df.where((F.col(column) >= F.lit(earliest_text)) | (F.col(column) < F.lit("0"))).where(
        utc_instant(F.col(column)) >= F.lit(cutoff)
    )

"""Calendar arithmetic and ISO-8601 text in UTC, independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def subtract_months(moment: datetime, months: int) -> datetime:
    """Same time of day ``months`` calendar months earlier, clamped to the month's last day."""
    total = moment.year * 12 + (moment.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(moment.day, calendar.monthrange(year, month)[1])
    return moment.replace(year=year, month=month, day=day)


def as_utc(moment: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text; naive means UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def iso_text(moment: datetime) -> str:
    return as_utc(moment).strftime("%Y-%m-%dT%H:%M:%SZ")


def utc_instant(text: Column) -> Column:
    """ISO text with a zone suffix as a timestamp; text without one is read as UTC."""
    # The common 'Z' suffix is checked first; the pattern only runs for other texts.
    offset = r"\d{2}:\d{2}(:\d{2}(\.\d*)?)?\s*[+-]\d{2}(:?\d{2})?$"
    zoned = text.endswith("Z") | F.regexp_like(text, F.lit(offset))
    return F.when(zoned, text.cast("timestamp")).otherwise(ntz_to_instant(text.cast("timestamp_ntz")))


def run_time_of(run_id: Column) -> Column:
    """Midnight UTC of a yyyymmdd run id, as a time-zone-free timestamp."""
    return F.make_timestamp_ntz(
        (run_id / 10000).cast("int"),
        ((run_id / 100).cast("int") % 100),
        (run_id % 100).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )


def months_before(moment_ntz: Column, months: int) -> Column:
    """Calendar months back on a time-zone-free timestamp, clamped to month end."""
    return moment_ntz - F.make_interval(F.lit(0), F.lit(months))


def iso_utc_text(moment_ntz: Column) -> Column:
    """A time-zone-free UTC timestamp as 'YYYY-MM-DDTHH:MM:SSZ'."""
    return F.date_format(moment_ntz, ISO_SECONDS)


def ntz_to_instant(moment_ntz: Column) -> Column:
    """Read a time-zone-free UTC wall clock as an instant."""
    return F.concat(F.date_format(moment_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z")).cast(
        "timestamp"
    )

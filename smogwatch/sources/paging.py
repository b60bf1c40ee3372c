"""Paging rules of landed listings.

A request's pages run 1, 2, ... up to an empty page (``results`` NULL or ``[]``).
Pages numbered at or after the lowest empty page do not belong to the listing, even
when they hold rows; a short page does not end it. Identical landed copies of a page
count once.

All steps after the first shuffle are partitioned on ``sensor_id`` (or on the request
for locations), so copy removal, the frontier and later per-key steps share one
exchange instead of re-shuffling the pages for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch import schemas as S
from smogwatch.functions.timefmt import utc_instant


def is_empty_page(results: Column) -> Column:
    return F.coalesce(F.size(results), F.lit(-1)) <= 0


def distinct_pages(pages: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Drop landed copies: rows equal on ``identity`` are the same page."""
    return pages.dropDuplicates(list(identity))


def valid_pages(pages: DataFrame, request: Sequence[str], empty: Column | None = None) -> DataFrame:
    """Pages numbered below their request's lowest empty page (all pages if none is empty).

    ``empty`` tells which pages landed empty, if ``results`` no longer does.
    """
    empty = is_empty_page(F.col("results")) if empty is None else empty
    first_empty = F.min(F.when(empty, F.col("page"))).over(Window.partitionBy(*request))
    return (
        pages.withColumn("_first_empty", first_empty)
        .where(F.col("_first_empty").isNull() | (F.col("page") < F.col("_first_empty")))
        .drop("_first_empty")
    )


def location_records(location_pages: DataFrame, country_id: int) -> DataFrame:
    """Valid pages of one country's listing requests, one row per record with its position."""
    # One exchange on the listing range serves both copy removal and the per-request frontier.
    pages = location_pages.where(F.col("country_id") == F.lit(country_id)).repartition(
        "country_id", "id_from", "id_to"
    )
    pages = valid_pages(distinct_pages(pages, S.LOCATION_PAGE_IDENTITY), S.LOCATION_REQUEST)
    return pages.select(
        *S.LOCATION_REQUEST,
        "page",
        F.posexplode("results").alias("_pos", "record"),
    ).withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")


def scan_location_pages(location_pages: DataFrame, country_id: int = 155) -> DataFrame:
    """Location ids on the valid pages of a country's requests, with page and position."""
    return location_records(location_pages, country_id).select(
        "country_id", "id_from", "id_to", "run_id", "page", "position",
        F.col("record.id").alias("location_id"),
    )


def measurement_records(
    measurement_pages: DataFrame, partitioned: bool = True, parameter_name: str | None = None
) -> DataFrame:
    """Daily readings on valid pages whose period starts inside the requested range.

    One row per element, with the page's request columns, ``page``, ``after_gap`` (whether a page
    below it has not landed), ``position`` and the raw ``record`` struct. Pages are hash-partitioned on ``sensor_id`` once; every
    later window keyed by a superset of ``sensor_id`` reuses that partitioning. With a
    ``parameter_name``, other pollutants' readings leave the pages before they are shuffled, and
    ``position`` counts what is left.
    """
    pages = measurement_pages.withColumn("_empty", is_empty_page(F.col("results")))
    if parameter_name is not None:
        wanted = F.filter("results", lambda r: r["parameter"]["name"] == F.lit(parameter_name))
        pages = pages.withColumn("results", wanted)
    pages = pages.repartition("sensor_id") if partitioned else pages
    pages = distinct_pages(pages, S.MEASUREMENT_PAGE_IDENTITY)
    pages = valid_pages(pages, S.MEASUREMENT_REQUEST, F.col("_empty"))
    landed_up_to = F.dense_rank().over(Window.partitionBy(*S.MEASUREMENT_REQUEST).orderBy("page"))
    pages = pages.withColumn("after_gap", landed_up_to < F.col("page"))
    # The requested range is parsed once per page, below the explode of its readings.
    pages = pages.withColumn("_range_start", utc_instant(F.col("datetime_from"))).withColumn(
        "_range_end", utc_instant(F.col("datetime_to"))
    )
    records = pages.select(
        "location_id", "sensor_id", "run_id", "datetime_from", "datetime_to", "page", "after_gap",
        "_range_start", "_range_end",
        F.posexplode("results").alias("_pos", "record"),
    ).withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")
    start = utc_instant(F.col("record.period.datetimeFrom.utc"))
    inside = (start >= F.col("_range_start")) & (start < F.col("_range_end"))
    return records.where(F.col("record.period.datetimeFrom.utc").isNotNull() & inside).drop(
        "_range_start", "_range_end"
    )


def scan_measurement_pages(measurement_pages: DataFrame) -> DataFrame:
    """Readings of valid pages inside their requested range, all parameters, value as given."""
    return measurement_records(measurement_pages).select(
        "location_id", "sensor_id", "run_id", "datetime_from", "datetime_to", "page", "position",
        F.col("record.period.datetimeFrom.utc").alias("period_datetime_from"),
        F.col("record.parameter.name").alias("parameter_name"),
        F.col("record.value").alias("value"),
    )


def paging_frontier(measurement_pages: DataFrame) -> DataFrame:
    """Per landed request: lowest empty page, whether paging finished, and the page to fetch next.

    Works on page numbers and the number of values, the one field of ``results`` that is read.
    """
    pages = (
        measurement_pages.select(*S.MEASUREMENT_REQUEST, "page", is_empty_page(F.col("results.value")).alias("empty"))
        .repartition("sensor_id")
        .dropDuplicates([*S.MEASUREMENT_REQUEST, "page", "empty"])
    )
    per_request = pages.groupBy(*S.MEASUREMENT_REQUEST).agg(
        F.min(F.when(F.col("empty"), F.col("page"))).alias("empty_page"),
        F.array_sort(F.collect_set(F.when(F.col("page") > 0, F.col("page")))).alias("_pages"),
    )
    # Page numbers are dense from 1 while the sorted distinct list has page i at index i.
    gap = F.filter(
        F.transform(F.col("_pages"), lambda p, i: F.when(p != i + 1, i + 1)),
        lambda x: x.isNotNull(),
    )
    first_missing = F.coalesce(F.get(gap, 0), F.size("_pages") + 1).cast("int")
    below = F.filter(
        F.col("_pages"),
        lambda p: F.col("empty_page").isNull() | (p < F.col("empty_page")),
    )
    complete = F.col("empty_page").isNotNull() & (first_missing >= F.col("empty_page"))
    return per_request.select(
        *S.MEASUREMENT_REQUEST,
        F.col("empty_page").cast("int").alias("empty_page"),
        complete.alias("complete"),
        F.when(~complete, first_missing).alias("next_page"),
        F.size(below).cast("int").alias("pages_used"),
    )

"""Ingest from live services: requests to stored pages and answers to bronze tables.

Every outside call counts, so what a service has answered is stored before it is used, and later
runs ask only for what is missing. Requests are worked off in groups; a run that stops loses the
group it was at, and goes on from there when it is started again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch import schemas as S
from smogwatch.operators.geocode import ask_geocoder, distinct_geocode_keys, latest_addresses
from smogwatch.plans import bronze as B
from smogwatch.sinks.store import LoadResult, TableStore, load_by_method
from smogwatch.sources.fetch import Response, fetch_pages, landed_results
from smogwatch.sources.paging import paging_frontier

PAGES = S.MEASUREMENT_PAGE_ARCHIVE
LOOKUPS = S.TableSpec("geocode_lookups", S.GEOCODE_LOOKUPS, ("latitude", "longitude", "looked_up_at"))
REQUEST_COLUMNS = ["location_id", *S.MEASUREMENT_REQUEST, "page_size"]


def unfinished_requests(requests: DataFrame, store: TableStore) -> DataFrame:
    """Requests without a stored last page, with the ``next_page`` to fetch."""
    if not store.exists(PAGES.name):
        return requests.withColumn("next_page", F.lit(1))
    frontier = paging_frontier(store.read(PAGES.name)).select(*S.MEASUREMENT_REQUEST, "complete", "next_page")
    known = requests.join(frontier, list(S.MEASUREMENT_REQUEST), "left")
    left = known.where(~F.coalesce("complete", F.lit(False))).drop("complete")
    return left.withColumn("next_page", F.coalesce("next_page", F.lit(1)))


def fetch_missing_pages(
    requests: DataFrame,
    transport: Callable[[dict, int], Response],
    store: TableStore,
    partitions: int = 8,
    requests_at_once: int = 20_000,
) -> None:
    """Fetch and store the pages of all requests up to their first empty page, but none twice.

    ``requests`` has the columns of ``REQUEST_COLUMNS`` and any others that ``transport`` needs.
    """
    left = unfinished_requests(requests, store).checkpoint()
    groups = -(-left.count() // requests_at_once)
    for group in range(groups):
        some = left.where(F.pmod(F.xxhash64(*S.MEASUREMENT_REQUEST), F.lit(groups)) == group)
        fetched = fetch_pages(some, transport, REQUEST_COLUMNS, partitions=partitions)
        store.append(landed_results(fetched, S.MEASUREMENT_RECORD), PAGES, check_stored=False)


def ingest_measurements(
    requests: DataFrame,
    transport: Callable[[dict, int], Response],
    locations: DataFrame,
    bronze: TableStore,
    method: str | None = "upsert",
    **fetching: int,
) -> LoadResult:
    """Fetch what the requests still lack, then load the measurements of their pages."""
    fetch_missing_pages(requests, transport, bronze, **fetching)
    keys = list(S.MEASUREMENT_REQUEST)
    pages = bronze.read(PAGES.name).join(requests.select(*keys).distinct(), keys, "left_semi")
    return load_by_method(bronze, B.build_measurements(pages, locations), S.MEASUREMENTS, method)


def look_up_places(
    locations: DataFrame, geocoder: Callable[..., tuple], store: TableStore, details: DataFrame | None = None, **pace: float
) -> None:
    """Ask once for every coordinate pair without a successful answer, and store all answers.

    ``details`` adds columns by latitude and longitude, which ``geocoder`` gets as well.
    """
    if not store.exists(LOOKUPS.name):
        store.create_like(LOOKUPS)
    keys = distinct_geocode_keys(locations, latest_addresses(store.read(LOOKUPS.name)))
    if details is not None:
        keys = keys.join(details, ["latitude", "longitude"], "left")
    store.append(ask_geocoder(keys, geocoder, **pace), LOOKUPS, check_stored=False)


def ingest_locations(
    location_pages: DataFrame,
    geocoder: Callable[..., tuple],
    bronze: TableStore,
    country_id: int = B.DEFAULT_COUNTRY,
    method: str | None = "upsert",
    details: DataFrame | None = None,
    **pace: float,
) -> LoadResult:
    """Look up the places that are missing, then load the locations with all stored answers.

    A failed lookup leaves city and state NULL; the next run asks again.
    """
    look_up_places(B.flat_locations(location_pages, country_id), geocoder, bronze, details, **pace)
    rows = B.build_locations(location_pages, bronze.read(LOOKUPS.name), country_id)
    return load_by_method(bronze, rows, S.LOCATIONS, method)

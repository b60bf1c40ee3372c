"""Landed API pages and geocoder calls, read with fixed schemas, and the paging rules."""

from smogwatch.sources.landed import Landed, read_landed
from smogwatch.sources.paging import (
    distinct_pages,
    paging_frontier,
    scan_location_pages,
    scan_measurement_pages,
    valid_pages,
)

__all__ = [
    "Landed",
    "distinct_pages",
    "paging_frontier",
    "read_landed",
    "scan_location_pages",
    "scan_measurement_pages",
    "valid_pages",
]

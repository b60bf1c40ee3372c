"""Keyed Parquet tables with append, overwrite and upsert."""

from smogwatch.sinks.store import (
    LoadMethodError,
    LoadResult,
    TableStore,
    check_method,
    load_by_method,
)

__all__ = ["LoadMethodError", "LoadResult", "TableStore", "check_method", "load_by_method"]

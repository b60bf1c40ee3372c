"""Compare a Spark result with a DuckDB reference statement over the same landed tables."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame

def duckdb_connection(folder: str):
    """An in-process DuckDB with every ``<table>.parquet`` of ``folder`` as a view (UTC session)."""
    import duckdb
    from pathlib import Path

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, json_columns: bool):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize())
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return value.astimezone(timezone.utc).isoformat()
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True), json_columns)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, json_columns)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, json_columns) for v in value)
    if json_columns and isinstance(value, str) and value[:1] in "[{":
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def normalized_rows(rows, columns, json_columns=False) -> Counter:
    return Counter(tuple(_norm(r[i], json_columns) for i in range(len(columns))) for r in rows)


def compare_with_reference(df: DataFrame, sql: str, folder: str, json_columns: bool = True) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (floats to 9 places)."""
    con = duckdb_connection(folder)
    rel = con.execute(sql)
    ref_cols = [d[0] for d in rel.description]
    ref_rows = rel.fetchall()
    got_cols = df.columns
    if [c.lower() for c in ref_cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: spark {got_cols} reference {ref_cols}"
    got = normalized_rows([tuple(r) for r in df.collect()], got_cols, json_columns)
    ref = normalized_rows(ref_rows, ref_cols, json_columns)
    if got == ref:
        return True, f"{sum(got.values())} rows match"
    only_got = list((got - ref).elements())[:3]
    only_ref = list((ref - got).elements())[:3]
    return False, f"rows differ: spark-only {only_got} reference-only {only_ref}"

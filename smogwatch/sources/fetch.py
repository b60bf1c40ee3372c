"""Fetch API pages from executors and land them as rows.

Requests are rows of a DataFrame. ``fetch_pages`` spreads them over a fixed number
of partitions (which caps how many callers share the API's rate limit) and, inside
``mapInPandas``, asks a caller-supplied transport for pages 1, 2, ... of each request
until an empty page, waiting out HTTP 429 answers. The transport is any picklable
callable ``transport(request: dict, page: int) -> Response``; it owns URLs, headers
and keys. Spark may run a task again after a failure, so fetched pages should be
written to a table once and read from there.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Response:
    status: int
    body: str | None = None
    retry_after: float | None = None


class FetchError(RuntimeError):
    """A request failed with a status other than 200, or stayed rate-limited."""


def results_count(body: str | None) -> int:
    """Number of elements in a page body's ``results``; a missing or NULL list is empty."""
    if not body:
        return 0
    results = json.loads(body).get("results")
    return len(results) if isinstance(results, list) else 0


def call_with_retries(
    transport: Callable[[dict, int], Response],
    request: dict,
    page: int,
    max_retries: int = 8,
    default_wait: float = 10.0,
    sleep: Callable[[float], None] = time.sleep,
) -> Response:
    """One page: retry HTTP 429 after ``Retry-After`` (default 10 s), at most ``max_retries`` times."""
    for _attempt in range(max_retries + 1):
        response = transport(request, page)
        if response.status == 200:
            return response
        if response.status != 429:
            raise FetchError(f"request {request} page {page}: HTTP {response.status}")
        sleep(default_wait if response.retry_after is None else response.retry_after)
    raise FetchError(f"request {request} page {page}: still rate-limited after {max_retries} retries")


PAGES_HELD = 64  # pages that are held before they are passed on


def fetched_frames(
    requests: Iterable[dict], fetch_page: Callable[[dict, int], Response], keys: Sequence[str], max_pages: int
) -> Iterator[pd.DataFrame]:
    """The pages of all requests, ``PAGES_HELD`` to a frame, since each frame has a cost of its own."""
    columns = [*keys, "page", "fetched_at", "status", "body"]
    rows = []
    for request in requests:
        for page in range(int(request.get("next_page", 1)), max_pages + 1):
            response = fetch_page(request, page)
            rows.append((*[request[k] for k in keys], page, datetime.now(timezone.utc), response.status, response.body))
            if len(rows) >= PAGES_HELD:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
            if results_count(response.body) == 0:
                break
        else:
            raise FetchError(f"request {request}: no empty page among the first {max_pages}")
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def fetch_pages(
    requests: DataFrame,
    transport: Callable[[dict, int], Response],
    key_columns: Sequence[str],
    *,
    partitions: int = 8,
    max_pages: int = 100_000,
    max_retries: int = 8,
    default_wait: float = 10.0,
) -> DataFrame:
    """Landed pages of every request: key columns, page, fetched_at, status, body (JSON text).

    Each request yields its pages from 1, or from its ``next_page`` if it has that column, up to
    and including the first empty one. A request that has
    no empty page among its first ``max_pages`` fails: such a listing never ends.
    """
    keys = list(key_columns)
    key_fields = [requests.schema[k] for k in keys]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [
            T.StructField("page", T.IntegerType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("body", T.StringType()),
        ]
    )

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = (request for batch in batches for request in batch.to_dict("records"))
        yield from fetched_frames(
            asked, lambda request, page: call_with_retries(transport, request, page, max_retries, default_wait), keys, max_pages
        )

    return requests.repartition(partitions, *keys).mapInPandas(fetch, out_schema)


def landed_results(fetched: DataFrame, record: T.StructType) -> DataFrame:
    """Parse fetched bodies into the landed ``results`` array of ``record`` structs."""
    envelope = T.StructType([T.StructField("results", T.ArrayType(record))])
    return fetched.withColumn("results", F.from_json("body", envelope)["results"]).drop("body", "status")

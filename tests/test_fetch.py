import json

import pytest

from smogwatch import schemas as S
from smogwatch.sources.fetch import FetchError, Response, call_with_retries, fetch_pages, fetched_frames, landed_results


class MadeUpApi:
    """A made-up transport: request 1 pages 2, 1, then empty; request 2 is rate-limited twice."""

    def __init__(self):
        self.calls = {}

    def __call__(self, request, page):
        key = (request["sensor_id"], page)
        self.calls[key] = self.calls.get(key, 0) + 1
        if request["sensor_id"] == 2 and self.calls[key] <= 2:
            return Response(429, None, retry_after=0.0)
        if request["sensor_id"] == 3:
            return Response(500, "boom")
        sizes = {1: [2, 1, 0], 2: [0]}[request["sensor_id"]]
        n = sizes[page - 1] if page <= len(sizes) else 0
        return Response(200, json.dumps({"results": [{"value": float(i)} for i in range(n)]}))


def test_fetch_pages_until_the_first_empty_page(spark):
    requests = spark.createDataFrame([(1,), (2,)], "sensor_id long")
    fetched = fetch_pages(requests, MadeUpApi(), ["sensor_id"], partitions=2)
    got = sorted((r.sensor_id, r.page, r.status) for r in fetched.collect())
    assert got == [(1, 1, 200), (1, 2, 200), (1, 3, 200), (2, 1, 200)]
    parsed = landed_results(fetched, S.MEASUREMENT_RECORD)
    sizes = {(r.sensor_id, r.page): len(r.results) for r in parsed.collect()}
    assert sizes == {(1, 1): 2, (1, 2): 1, (1, 3): 0, (2, 1): 0}


def test_retries_are_bounded_and_other_errors_raise():
    api = MadeUpApi()
    waits = []
    assert call_with_retries(api, {"sensor_id": 2}, 1, max_retries=2, sleep=waits.append).status == 200
    assert waits == [0.0, 0.0]
    with pytest.raises(FetchError):
        call_with_retries(MadeUpApi(), {"sensor_id": 2}, 1, max_retries=1, sleep=waits.append)
    with pytest.raises(FetchError):
        call_with_retries(api, {"sensor_id": 3}, 1, sleep=waits.append)


def test_short_requests_share_a_frame():
    def made_up_page(request, page):
        return Response(200, json.dumps({"results": [{"value": 1.0}] * (page == 1)}))

    frames = list(fetched_frames(({"sensor_id": i} for i in range(100)), made_up_page, ["sensor_id"], 5))
    assert [len(f) for f in frames] == [64, 64, 64, 8]
    got = [(r.sensor_id, r.page) for f in frames for r in f.itertuples()]
    assert got == [(i, page) for i in range(100) for page in (1, 2)]

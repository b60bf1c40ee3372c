
from smogwatch.sources import paging as P
from tests import rows as T


def test_listing_stops_at_the_first_empty_page(spark):
    listed = [[77, 76, 70], [64], [52, 51]]
    pages = [(n, [T.location(i) for i in ids]) for n, ids in enumerate(listed, 1)]
    stray = [(4, []), (5, [T.location(64, name="moved mast"), T.location(3)])]
    got = P.scan_location_pages(T.location_pages(spark, [*stray, *pages])).collect()
    assert sorted(r.location_id for r in got) == [51, 52, 64, 70, 76, 77]


def test_null_results_end_the_listing_and_copies_count_once(spark):
    pages = T.location_pages(spark, [(1, [T.location(1)]), (1, [T.location(1)]), (2, None), (3, [T.location(9)])])
    assert [r.location_id for r in P.scan_location_pages(pages).collect()] == [1]


def test_a_short_page_does_not_end_the_listing(spark):
    pages = T.location_pages(spark, [(1, [T.location(3)]), (2, [T.location(2), T.location(1)])])
    assert sorted(r.location_id for r in P.scan_location_pages(pages).collect()) == [1, 2, 3]


def test_other_countries_are_ignored(spark):
    pages = T.location_pages(spark, [(1, [T.location(1)])], country_id=31)
    assert P.scan_location_pages(pages, 155).count() == 0


def test_measurement_pages_and_requested_range(spark):
    pages = T.measurement_pages(
        spark,
        [
            (1, 10, 20240701, 1, [T.reading(0, 1.0)]),
            (1, 10, 20240701, 2, [T.reading(1, 2.0), T.reading(-1, 9.0, month=1)]),  # day before the range
            (1, 10, 20240701, 3, []),
            (1, 10, 20240701, 4, [T.reading(5, 7.0)]),  # after the empty page
            (1, 11, 20240701, 1, []),  # a sensor that never reports
        ],
    )
    got = P.scan_measurement_pages(pages).orderBy("page", "position").collect()
    assert [(r.page, r.value) for r in got] == [(1, 1.0), (2, 2.0)]


def test_paging_frontier(spark):
    pages = T.measurement_pages(
        spark,
        [
            (1, 10, 20240701, 1, [T.reading(0, 1.0)]),
            (1, 10, 20240701, 2, []),
            (1, 11, 20240701, 2, []),  # page 1 missing
            (1, 12, 20240701, 1, [T.reading(0, 1.0)]),  # stopped before its empty page
            (1, 12, 20240701, 3, [T.reading(1, 1.0)]),
        ],
    )
    got = {r.sensor_id: (r.empty_page, r.complete, r.next_page, r.pages_used) for r in P.paging_frontier(pages).collect()}
    assert got == {10: (2, True, None, 1), 11: (2, False, 1, 0), 12: (None, False, 2, 2)}

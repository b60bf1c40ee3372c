"""How near-duplicates are found; the texts and postings are made up for the tests."""

import pytest

from smogwatch.llm import jaccard_join as J


def test_edited_copies_are_first_compared_with_the_least_edited(spark):
    # Forty copies share ten shingles; copy i has i rarer ones of its own in front of them.
    rows = [(s, 1000 - i, 100, 1, i + s, 1000 - i) for i in range(40) for s in range(10)]
    postings = spark.createDataFrame(rows, "shingle long, class long, n int, least int, place int, `group` long")
    pairs = {tuple(r) for r in J._star_pairs(postings, 0).collect()}
    assert pairs == {(1000 - i, 1000) for i in range(1, 40)}


@pytest.mark.parametrize("edits, groups", [(3, 1), (12, 30)])
def test_copies_with_their_own_edits(spark, edits, groups):
    base = [f"word{i}" for i in range(150)]
    texts = [" ".join(f"own{d}" if d and i % (150 // edits) == 7 else w for i, w in enumerate(base)) for d in range(30)]
    found = J.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert len({r.component_id for r in found.collect()}) == groups

"""Hard negatives against a plain search over all pairs."""

import math
import random

from pyspark.sql import functions as F

from smogwatch.llm import negatives as N

SCHEMA = "vec_id long, label int, embedding array<float>, anchor string, score int"


def made_up(seed, n, width=6):
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(n):
        label = draw.randrange(4)
        # Few distinct values, so that scores tie.
        vector = [round(x + draw.gauss(0, 0.6), 1) for x in centres[label]]
        rows.append((i, label if draw.random() < 0.8 else draw.randrange(4), vector, "x", 1))
    odd = [(n, None, [1.0] * width), (n + 1, 1, None), (n + 2, 1, [None] + [1.0] * (width - 1))]
    odd += [(n + 3, 1, [math.nan] * width), (n + 4, 2, [math.inf] * width), (None, 1, [1.0] * width), (20, None, [1.0] * width)]
    return rows + [(*row, "x", 1) for row in odd]


def plain(rows, anchor, positives=5, negatives=10):
    rows = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, label, v, *_ in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for a, own, vector in rows:
        if not anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, label) for i, label, v in rows if i != a)
        for p, positive, _ in [row for row in scored if row[2] == own][:positives]:
            fit = [(n, i) for n, i, label in scored if label != own and 30 * -p <= 100 * -n <= 90 * -p]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit[:negatives], 1)}
    return out


def single_precision(rows):
    """The rows as a column of floats holds them."""
    import numpy as np

    return [(i, c, v and [x if x is None else float(np.float32(x)) for x in v], *rest) for i, c, v, *rest in rows]


def test_mined_rows_equal_a_plain_search(spark, monkeypatch):
    rows = single_precision(made_up(1, 400))
    vectors = spark.createDataFrame(rows, SCHEMA)
    expected = plain(rows, lambda i: i % 10 == 0)
    for block_bytes in (N.BLOCK_BYTES, 500):  # all anchors at once, and in blocks of about ten
        monkeypatch.setattr(N, "BLOCK_BYTES", block_bytes)
        mined = [tuple(r) for r in N.mine_hard_negatives(vectors.repartition(5), F.col("vec_id") % 10 == 0).collect()]
        assert len(mined) == len(expected) > 500 and set(mined) == expected


def test_copies_count_once_and_an_empty_table_gives_nothing(spark):
    rows = single_precision(made_up(2, 100))
    vectors = spark.createDataFrame(rows, SCHEMA)
    mined = [tuple(r) for r in N.mine_hard_negatives(vectors.union(vectors), F.col("vec_id") % 20 == 0).collect()]
    assert len(mined) == len(set(mined)) and set(mined) == plain(rows, lambda i: i % 20 == 0)
    assert N.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_a_positive_and_a_negative_of_score_zero():
    rows = [(1, 0, False, 9), (1, 0, True, 3), (1, 0, True, 4), (2, 0, True, 5)]
    assert list(N.open_windows(iter(rows), 10, 30, 90)) == [(1, 9, 1, 3, 0, 0), (1, 9, 2, 4, 0, 0)]

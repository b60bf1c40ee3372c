"""Operators against brute-force versions on generated rows."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smogwatch.functions import exact_decimal, round_2dp
from smogwatch.operators.ranking import global_rank, rank_desc_nulls_first, rank_desc_nulls_last

values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=1, max_size=40)


def brute_rank(xs, nulls_first):
    def before(a, b):  # is a ordered strictly before b (descending)?
        if a is None or b is None:
            return (a is None and b is not None) if nulls_first else (a is not None and b is None)
        return a > b

    return [1 + sum(before(y, x) for y in xs) for x in xs]


@settings(max_examples=15, deadline=None)
@given(values)
def test_rank_desc_matches_brute_force(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id long, v double")
    first = {r.id: r.rk for r in rank_desc_nulls_first(df, "v", "rk").collect()}
    last = {r.id: r.rk for r in rank_desc_nulls_last(df, "v", "rk").collect()}
    assert [first[i] for i in range(len(xs))] == brute_rank(xs, True)
    assert [last[i] for i in range(len(xs))] == brute_rank(xs, False)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=30, unique=False))
def test_in_place_rank_with_ties(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id long, v long")
    got = {r.id: r.rk for r in global_rank(df, ["v"], [F.col("v").desc()], "rk", in_place=True).collect()}
    assert [got[i] for i in range(len(xs))] == [1 + sum(y > x for y in xs) for x in xs]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.decimals(min_value=-1000, max_value=1000, places=3, allow_nan=False), min_size=1, max_size=30))
def test_round_2dp_matches_decimal_half_up(spark, ds):
    floats = [float(d) for d in ds]
    df = spark.createDataFrame([(f,) for f in floats], "v double")
    got = [r[0] for r in df.select(round_2dp(exact_decimal(F.col("v")))).collect()]
    want = [Decimal(repr(f)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for f in floats]
    assert got == want

"""Variances of groups far larger than a test can build, from their sums."""

from decimal import Decimal

from smogwatch.operators.aggregates import variance_of_hundredths


def test_a_group_of_many_readings_has_a_variance(spark):
    n = 10**11
    # Made-up sums: half of the readings are 10.00, half 20.00.
    rows = [(n, n * 1500, Decimal(n // 2 * (1000**2 + 2000**2))), (2, 300, Decimal(50_000)), (1, 5, Decimal(25))]
    df = spark.createDataFrame(rows, "n long, cents long, cents_sq decimal(38,0)")
    large, small, single = (r[0] for r in df.select(variance_of_hundredths()).collect())
    assert abs(large - 250_000) < Decimal("0.001") and small == 5000 and single is None

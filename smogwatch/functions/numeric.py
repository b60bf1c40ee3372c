"""Exact decimal arithmetic for readings.

A double is cast to ``decimal(38,18)``, which Spark does through the value's shortest
decimal text, so 1.005 is 1.005 and not the binary 1.00499999... Rounding a decimal
is half away from zero. Means are taken as ``sum / count`` of decimals, whose quotient
keeps 18 places before the final rounding to two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = T.DecimalType(38, 18)
TWO_PLACES = T.DecimalType(28, 2)
# Counts as decimals, so that ``sum / count`` keeps 18 places.
COUNT = T.DecimalType(20, 0)


def nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def exact_decimal(value: Column) -> Column:
    """The double's shortest decimal form as decimal(38,18); NaN becomes NULL."""
    return nan_to_null(value).cast(EXACT)


def round_2dp(value: Column) -> Column:
    """Round to two places, halves away from zero, as decimal(28,2).

    ``value`` is a decimal, or a double without NaN (``exact_decimal`` removes NaN).
    """
    return F.round(value.cast(EXACT), 2).cast(TWO_PLACES)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Exact decimal quotient; NULL when the denominator is 0 or NULL."""
    return F.when(denominator > 0, numerator / denominator.cast(COUNT))

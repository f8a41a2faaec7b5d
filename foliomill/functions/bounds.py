"""Clipping and finiteness checks that propagate nulls.

``greatest`` and ``least`` skip nulls and order NaN above every number, so using them directly would
replace a missing value with the bound.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, when


def clip(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clip ``value`` to ``[low, high]``; either bound is optional. Null and NaN return null."""
    clipped = value
    if low is not None:
        clipped = greatest(clipped, lit(float(low)))
    if high is not None:
        clipped = least(clipped, lit(float(high)))
    return when(value <= math.inf, clipped)


def clip_lower(value: Column, low: float) -> Column:
    return clip(value, low=low)


def clip_upper(value: Column, high: float) -> Column:
    return clip(value, high=high)


def is_finite(value: Column) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)

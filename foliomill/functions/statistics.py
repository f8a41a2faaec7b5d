"""Aggregates that return null, rather than an error or floating-point noise, on constant input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, covar_pop, stddev_pop, try_divide, var_pop, when

from foliomill.functions.bounds import clip


def varies(value: Column) -> Column:
    """Check whether a group has multiple distinct values. Unlike ``variance > 0``, this is exact."""
    return F.min(value) < F.max(value)


def pearson_correlation(x: Column, y: Column) -> Column:
    """Correlation over rows where both values are non-null; null if either is constant on them."""
    x, y = _mask_incomplete_pairs(x, y)
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(varies(x) & varies(y), clip(correlation, -1, 1))


def regression_slope(x: Column, y: Column) -> Column:
    """Least-squares slope of ``y`` on ``x``, with an intercept; null if ``x`` is constant."""
    x, y = _mask_incomplete_pairs(x, y)
    return when(varies(x), try_divide(covar_pop(x, y), var_pop(x)))


def fraction_where(condition: Column) -> Column:
    """Fraction of a group's rows that satisfy ``condition``, ignoring rows where it is null."""
    return avg(condition.cast("double"))


def _mask_incomplete_pairs(x: Column, y: Column) -> tuple[Column, Column]:
    return when(y.isNotNull(), x), when(x.isNotNull(), y)

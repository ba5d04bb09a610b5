"""Numeric expressions that tolerate floating-point error caused by summation order."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, stddev_pop, when

# Differences up to this size are treated as floating-point error.
TOLERANCE = 1e-9
TOLERANCE_PLACES = 9

# Scaling by this power of two preserves precision and lets billions of values be summed without overflow.
SUM_SCALE = 2.0**-32


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Return true if ``value`` is above ``threshold`` by more than ``TOLERANCE``."""
    return value - threshold > TOLERANCE


def is_outlier(value: Column, mean: Column, stddev: Column, sigmas: float) -> Column:
    """Return true if ``stddev`` is positive and ``value`` is over ``sigmas`` standard deviations from ``mean``."""
    return (stddev > 0) & exceeds(F.abs(value - mean), stddev * sigmas)


def round_half_up(value: Column, decimal_places: int) -> Column:
    """Round half away from zero, first removing floating-point error that could affect ties."""
    return F.round(F.round(value, TOLERANCE_PLACES), decimal_places)


def zero_below_tolerance(value: Column) -> Column:
    """Replace values below ``TOLERANCE``, including negative values, with zero."""
    return when(value < TOLERANCE, 0.0).otherwise(value)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning zero if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0.0))


def population_stddev(value: Column) -> Column:
    """Return a group's population standard deviation, which is exactly zero if all values are equal."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))

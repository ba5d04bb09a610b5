"""Column expressions for short arrays of doubles."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    from_json,
    get,
    lit,
    shiftright,
    size,
    sort_array,
    sqrt,
    transform,
    zip_with,
)

from wattloom.functions.clock import HOURS_PER_DAY


def vector(values: Iterable[float]) -> Column:
    """Build a constant array from a single JSON literal instead of one literal per element."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. In array functions Spark would re-evaluate it on each use."""
    return transform(array(value), lambda x: body(x))[0]


def array_sum(values: Column) -> Column:
    """Return the sum of an array's elements."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_median(values: Column) -> Column:
    """Return the median of an array, or null if it is empty."""

    def median_of_sorted(sorted_values: Column) -> Column:
        lower, upper = (
            get(sorted_values, shiftright(size(sorted_values) - offset, 1))
            for offset in (1, 0)
        )
        return (lower + upper) / 2

    return let(sort_array(values), median_of_sorted)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def aggregate_elementwise(
    agg_func: str, array_col: str, length: int = HOURS_PER_DAY
) -> Column:
    """Aggregate an array column element-wise across rows with the SQL function ``agg_func``."""
    return expr(
        f"array({', '.join(f'{agg_func}({array_col}[{index}])' for index in range(length))})"
    )


def aggregate_by_hour(agg_func: str, value_col: str, hour_col: str = "hour") -> Column:
    """Aggregate into an array of 24 hourly values with the SQL function ``agg_func``. Hours without rows are null."""
    agg_exprs = (
        f"{agg_func}({value_col}) FILTER (WHERE {hour_col} = {hour})"
        for hour in range(HOURS_PER_DAY)
    )
    return expr(f"array({', '.join(agg_exprs)})")


def distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two arrays of equal length."""
    return sqrt(array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))))

"""Column expressions for arrays that hold one value per day."""

import json
from collections.abc import Callable, Iterable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    from_json,
    greatest,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length as a single expression. Dicts become structs."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a column into a lambda, where it would be re-evaluated per element.
    """
    return transform(array(value), lambda x: func(x))[0]


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Return the sum of ``func`` applied to each element, as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def array_integer_sum(
    values: Column, func: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Return the exact sum of an integer-valued ``func`` applied to each element."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))


def array_mean(
    values: Column, func: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Return the mean of ``func`` applied to each element, or null for an empty array."""
    return bind_once(values, lambda arr: try_divide(array_sum(arr, func), size(arr)))


def squared(value: Column) -> Column:
    """Square a value as a double so that large counts cannot overflow."""
    return value.cast("double") * value


def array_stddev(values: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two elements."""

    def compute_stddev(arr: Column) -> Column:
        sum_squares = bind_once(
            array_mean(arr), lambda mean: array_sum(arr, lambda x: squared(x - mean))
        )
        return sqrt(try_divide(sum_squares, greatest(size(arr) - 1, lit(0))))

    return bind_once(values, compute_stddev)


def array_subtract(left: Column, right: Column) -> Column:
    """Subtract ``right`` from ``left`` element-wise."""
    return zip_with(left, right, lambda x, y: x - y)


def mean_squared_change(values: Column) -> Column:
    """Return the mean squared first difference, or null for fewer than two elements."""

    def compute_diffs(arr: Column) -> Column:
        n_diffs = greatest(size(arr) - 1, lit(0))
        return array_subtract(F.slice(arr, 2, n_diffs), F.slice(arr, 1, n_diffs))

    return array_mean(bind_once(values, compute_diffs), squared)


def sale_day_indices(units: Column) -> Column:
    """Return the zero-based indices of the days with positive sales."""
    return array_compact(transform(units, lambda sold, index: when(sold > 0, index)))


def elementwise_sum(values: Column) -> Column:
    """Aggregate function: sum equal-length arrays element-wise, with a map-side combine."""
    return vector_to_array(Summarizer.sum(array_to_vector(values)))


def elementwise_units(values: Column) -> Column:
    """Aggregate function: :func:`elementwise_sum` for non-negative values, exact for integers."""
    return vector_to_array(Summarizer.normL1(array_to_vector(values)))

"""Column expressions that supplement Spark's built-in array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    zip_with,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark does not eliminate common subexpressions in array lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def total(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum ``func`` over the elements of an array, as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def map_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each pair of consecutive elements in a non-empty array."""
    n_pairs = size(values) - 1
    return zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), func)


def prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty integer array in O(n log n) by doubling the offset on each pass."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - offset), lit(0)),
        )

    return bind_once(
        values,
        lambda arr: aggregate(sequence(lit(0), floor(log2(size(arr)))), arr, scan_step),
    )

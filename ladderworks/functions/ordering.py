"""Bucketing of values by sorted boundaries."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, isnull, lit, when


def bucket_index(value: Column, bounds: Column, n_bounds: int) -> Column:
    """Count how many of the ``n_bounds`` ascending ``bounds`` are <= ``value``, using binary search; 0 for null."""

    def bisect(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= value, index + step).otherwise(
            index
        )

    steps = [2**power for power in reversed(range(n_bounds.bit_length()))]
    return (
        when(isnull(value), 0).otherwise(aggregate(lit(steps), lit(0), bisect))
        if n_bounds
        else lit(0)
    )

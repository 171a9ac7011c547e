"""Numeric expressions with explicit null and division-by-zero handling, independent of the session's ANSI mode."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    try_divide,
    var_pop,
    when,
)

ColumnOrName = Column | str


def to_column(operand: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(operand) if isinstance(operand, str) else operand


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null. Spark orders NaN above every number, so it would exceed any threshold."""
    return when(F.abs(value) < math.inf, to_column(value))


def divide_or_inf(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning infinity with the dividend's sign for nonzero / 0, and null for 0 / 0."""
    dividend = to_column(dividend)
    divisor = to_column(divisor)
    is_infinite = (divisor == 0) & (dividend != 0)
    return when(is_infinite, dividend * math.inf).otherwise(
        try_divide(dividend, divisor)
    )


def ratio_or_zero(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning 0 if the divisor is null, zero or negative."""
    return when(to_column(divisor) > 0, try_divide(dividend, divisor)).otherwise(0.0)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return try_divide(100.0 * to_column(numerator), denominator)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def fill_null(value: ColumnOrName, default) -> Column:
    """Replace nulls with the literal ``default``."""
    return coalesce(value, lit(default))


def is_true(condition: Column) -> Column:
    """Return the condition as a non-null boolean, treating null as false."""
    return fill_null(condition, False)


def array_to_columns(array: Column, names: Iterable[str]) -> list[Column]:
    """Unpack an array, such as the percentiles from one aggregate, into named columns."""
    return [array[index].alias(name) for index, name in enumerate(names)]


def total(value: ColumnOrName) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return fill_null(F.sum(value), 0.0)


def has_variation(value: ColumnOrName) -> Column:
    """Aggregate function: check whether max > min, since rounding error can give a constant a nonzero variance."""
    return F.max(value) > F.min(value)


def count_distinct_up_to_three(value: ColumnOrName) -> Column:
    """Aggregate function: count distinct values, capped at three, without shuffling by value.

    Uses the Bhatia-Davis inequality (2000): the variance equals (max - mean) * (mean - min) if and only if no value
    lies strictly between min and max, and is smaller otherwise.
    """
    low = F.min(value)
    high = F.max(value)
    mean = avg(value)
    tolerance = 1e-12 * (high - low) * greatest(F.abs(low), F.abs(high))
    has_interior_value = (high - mean) * (mean - low) - var_pop(value) > tolerance
    return when(high == low, 1).when(has_interior_value, 3).otherwise(2)

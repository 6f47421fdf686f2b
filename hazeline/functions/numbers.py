"""Rounding, percentages and order statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.columns import ColumnOrName, as_column

# Floating-point equality tolerance, so that results don't depend on summation order.
TOLERANCE = 1e-9


def rounded(value: ColumnOrName, decimals: int) -> Column:
    """Round half away from zero, treating values within `TOLERANCE` of the midpoint as ties."""
    value = as_column(value)
    return F.round(value + F.signum(value) * TOLERANCE, decimals)


def rounded_sql(value: str, decimals: int | str) -> str:
    """Build arithmetic-only SQL equivalent to `rounded`. It is several times faster when applied to every row."""
    scale = f"pow(10, {decimals})"
    rounded_expr = f"signum({value}) * floor((abs({value}) + {TOLERANCE}) * {scale} + 0.5D) / {scale} + 0"
    return f"if(abs({value}) * {scale} < 1e15, {rounded_expr}, {value})"


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def null_count(column: str) -> Column:
    """Count the null values in each group."""
    return F.expr(f"count_if({column} IS NULL)")


def sorted_values(value: ColumnOrName) -> Column:
    """Collect each group's non-null values into an ascending array. Use only for groups of bounded size."""
    return F.sort_array(F.collect_list(value))


def quantile(array_col: str, probability: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array column, or null if the array is empty."""
    return F.expr(quantile_sql(array_col, probability))


def quantile_sql(array_col: str, probability: float) -> str:
    position = f"({probability}D * (size({array_col}) - 1))"
    lower = f"get({array_col}, int(floor({position})))"
    upper = f"get({array_col}, int(ceil({position})))"
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"

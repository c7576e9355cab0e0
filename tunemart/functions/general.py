"""Scalar and aggregate helpers whose null handling differs from Spark's built-ins."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    try_divide,
    when,
)


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in a mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using SQL three-valued logic."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, using SQL three-valued logic."""
    return reduce(operator.and_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, columns)


def null_to_false(condition: Column | str) -> Column:
    """Coalesce a nullable condition to false."""
    return coalesce(condition, lit(False))


def clip(value: Column, lower: Column | int, upper: Column | int) -> Column:
    """Clamp a value to a range. Unlike ``least(greatest())``, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null when the denominator is zero."""
    return try_divide(numerator, denominator)


def share_of_total(column: str, *partition_columns: str) -> Column:
    """Return each row's share of its window partition's total. Use only on small reports."""
    return safe_divide(
        column, F.sum(column).over(Window.partitionBy(*partition_columns))
    )


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Generate one output row per mapping of column names to expressions or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))


def ndv(column: str) -> Column:
    """Aggregate: count distinct values, including null as a value."""
    return count_distinct(column) + (count(column) < count("*")).cast("long")


def sum_or_zero(column: Column | str) -> Column:
    """Aggregate: sum a column, returning zero instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Aggregate: sum a column over rows that match a condition, returning zero if none match."""
    return sum_or_zero(when(condition, col(column)))


def count_nulls(columns: Iterable[str]) -> Column:
    """Aggregate: count the total number of nulls across the given columns."""
    return sum_columns(count("*") - count(column) for column in columns)

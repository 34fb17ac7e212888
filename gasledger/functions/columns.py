"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    expr,
    inline,
    isnull,
    struct,
    xxhash64,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, allowing ``selectExpr``-style strings in ``agg``."""
    return [expr(expression) for expression in expressions]


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Spark's hashes skip nulls, so null flags are included."""
    return xxhash64(*columns, *(isnull(name) for name in columns))


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in key}
    conditions = [equal_null(name, alias) for name, alias in right_aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(and_, conditions), how
    )
    return joined.drop(*right_aliases.values())


def with_costly_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once, regardless of downstream filters.

    Predicate pushdown inlines a projected expression into the filter, which would re-parse a whole
    document for every predicate. Spark never pushes a filter below the generator that produces
    its column, so the columns are emitted by a single-row generator.
    """
    fields = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(fields)))

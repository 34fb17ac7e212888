"""Numeric helpers. Missing values are always represented as null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from gasledger.functions.columns import ColumnOrName, column

# Volumes are reported to at most one cubic metre, which is the sixth decimal place of an mcm.
CUBIC_METRE_PLACES = 6

_STABLE_DECIMAL_PLACES = 9


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), column(value))


def display_round(total: ColumnOrName, decimal_places: int) -> Column:
    """Round a floating-point sum deterministically.

    The low-order bits depend on summation order, and sums of published decimals often fall on a
    rounding tie, so the floating-point error is rounded off first.
    """
    return F.round(F.round(total, _STABLE_DECIMAL_PLACES), decimal_places)


def round_volume_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Round the given mcm columns to the nearest cubic metre."""
    return df.withColumns({name: F.round(name, CUBIC_METRE_PLACES) for name in columns})

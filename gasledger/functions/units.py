"""Conversion of published values to million cubic metres (mcm)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    regexp_replace,
    trim,
    try_element_at,
)

from gasledger.functions.columns import ColumnOrName, column
from gasledger.functions.numbers import finite_or_null

# Energy in one million cubic metres of UK pipeline gas.
GWH_PER_MCM = 11.16
KWH_PER_GWH = 1e6
MJ_PER_KWH = 3.6

# Supported unit names, in normalised form.
KWH_UNITS = ("kwh", "kwhd")
GWH_UNITS = ("gwh", "gwhd", "gwhday")
VOLUME_UNITS = ("mcm", "mcmd", "mscm", "mscmd")


def normalize_unit(unit: ColumnOrName) -> Column:
    """Lowercase the unit and strip spaces and punctuation. Null becomes an empty string."""
    return coalesce(regexp_replace(lower(unit), "[^a-z0-9]", ""), lit(""))


def kwh_to_mcm(kwh: ColumnOrName, gwh_per_mcm: float = GWH_PER_MCM) -> Column:
    return column(kwh) / (gwh_per_mcm * KWH_PER_GWH)


def gwh_to_mcm(gwh: ColumnOrName, gwh_per_mcm: float = GWH_PER_MCM) -> Column:
    return column(gwh) / gwh_per_mcm


def value_to_mcm(
    value: ColumnOrName = "value_raw",
    unit: ColumnOrName = "unit_raw",
    gwh_per_mcm: float = GWH_PER_MCM,
) -> Column:
    """Convert the value to mcm, or return null if its unit is not a known energy or volume unit."""
    units_per_mcm = {
        **dict.fromkeys(KWH_UNITS, gwh_per_mcm * KWH_PER_GWH),
        **dict.fromkeys(GWH_UNITS, gwh_per_mcm),
        **dict.fromkeys(VOLUME_UNITS, 1.0),
    }
    entries = ", ".join(
        f"'{name}', {divisor!r}D" for name, divisor in units_per_mcm.items()
    )
    # Most units match the first key, so coalesce short-circuits and skips the regex.
    lookup_keys = lower(trim(unit)), normalize_unit(unit)
    divisor = coalesce(
        *(try_element_at(expr(f"map({entries})"), key) for key in lookup_keys)
    )
    return finite_or_null(value) / divisor


def is_volume_unit(unit: ColumnOrName) -> Column:
    return normalize_unit(unit).isin(*VOLUME_UNITS)

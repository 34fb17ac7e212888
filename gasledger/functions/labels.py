"""Formatting of human-readable names and labels."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    format_number,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

from gasledger.functions.columns import ColumnOrName, column

SLUG_LENGTH = 80


def title_case(text: ColumnOrName) -> Column:
    """Capitalise every sequence of letters. ``initcap`` would only do so after a space."""

    def capitalise(token: Column) -> Column:
        capitalised = concat(upper(left(token, lit(1))), lower(substr(token, lit(2))))
        return when(token.rlike(r"\A\p{L}"), capitalised).otherwise(token)

    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalise), "")


def alias_to_label(alias: ColumnOrName, prefix: str = "", suffix: str = "") -> Column:
    """Convert an alias to a label: ``OUT_HumblyGrove`` with prefix ``OUT_`` gives ``Humbly Grove``."""
    if prefix:
        alias = regexp_replace(alias, rf"\A{re.escape(prefix)}", "")
    if suffix:
        alias = regexp_replace(alias, rf"{re.escape(suffix)}\z", "")
    return title_case(trim(regexp_replace(alias, "_|([a-z0-9])(?=[A-Z])", "$1 ")))


def slugify(description: ColumnOrName, max_length: int = SLUG_LENGTH) -> Column:
    """Convert a description to a snake_case alias, truncated to ``max_length``."""
    return substring(
        regexp_replace(lower(description), "[^a-z0-9]+", "_"), 1, max_length
    )


def format_signed_volume(mcm: ColumnOrName) -> Column:
    """Format a volume with an explicit sign and at most one decimal, e.g. ``+1,204.5 mcm``."""
    sign = when(column(mcm) >= 0, "+").otherwise("-")
    digits = regexp_replace(format_number(F.round(F.abs(mcm), 1), 1), r"\.0\z", "")
    return concat(sign, digits, lit(" mcm"))

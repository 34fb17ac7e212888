"""Parse feed text into typed values. Malformed input returns null.

Spark's casts accept more than the feed formats allow (``3d``, ``NaN``, a bare year), so the format
is checked with a regex first and the cast only validates the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, regexp_replace, trim

from gasledger.functions.columns import ColumnOrName
from gasledger.functions.numbers import finite_or_null

_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_OFFSET = r"Z|[+-]\d\d(?::?\d\d)?"


def _matching(text: ColumnOrName, pattern: str, suffix: str = "") -> Column:
    """Return the trimmed text if it matches, else an empty string. ``suffix`` is matched and dropped."""
    return regexp_extract(text, rf"\A *({pattern}){suffix} *\z", 1)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a number with an optional sign, decimal point and exponent."""
    return finite_or_null(_matching(text, _NUMBER).try_cast("double"))


def parse_integer(text: ColumnOrName) -> Column:
    return _matching(text, r"[+-]?\d+").try_cast("int")


def parse_iso_date(text: ColumnOrName, allow_midnight: bool = False) -> Column:
    """Parse ``yyyy-MM-dd``. ``allow_midnight`` accepts the `` 00:00:00`` that spreadsheets append."""
    return _matching(
        text, _ISO_DATE, "(?: 00:00:00)?" if allow_midnight else ""
    ).try_cast("date")


def parse_local_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    return _matching(text, rf"{_ISO_DATE}[T ]\d\d:\d\d:\d\d(?:\.\d+)?").try_cast(
        "timestamp_ntz"
    )


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp that ends in ``Z`` or a UTC offset."""
    instant = _matching(
        text, rf"{_ISO_DATE}[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:{_OFFSET})"
    )
    with_seconds = regexp_replace(instant, r"\A(.{16})(?=[Z+-])", "$1:00")
    return with_seconds.try_cast("timestamp")


def parse_day_first(text: ColumnOrName) -> Column:
    """Parse ``d/M/yyyy``, optionally followed by ``H:mm`` or ``H:mm:ss``, as ``timestamp_ntz``."""
    pattern = rf" *(\d\d?)/(\d\d?)/({_YEAR})( \d\d?:\d\d(?::\d\d)?)? *"
    # Malformed text matches the second alternative, leaves the groups empty and casts to null.
    year_first = regexp_replace(text, rf"(?s)\A(?:{pattern}|.*)\z", "$3-$2-$1$4")
    return year_first.try_cast("timestamp_ntz")


def is_filled(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-space character. Never returns null."""
    return coalesce(trim(text) != "", lit(False))

"""Date functions for gas days and local calendar days.

All functions use epoch seconds and named time zones, so results do not depend on the session time
zone. Hours are wall-clock hours: a day with a DST transition lasts 23 or 25 hours.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_seconds,
)

from gasledger.functions.columns import ColumnOrName

# A gas day runs from 06:00 to 06:00 London time.
ZONE = "Europe/London"
START_HOUR = 6

HOUR = 3600
HALF_HOUR = HOUR // 2
DAY = 24 * HOUR

GasDays = Collection[date | None]


def _epoch_seconds_to_date(epoch_seconds: Column) -> Column:
    return date_from_unix_date(floor(epoch_seconds / DAY).cast("int"))


def utc_date(instant: ColumnOrName) -> Column:
    return _epoch_seconds_to_date(unix_seconds(instant))


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(instant), "month")


def gas_day(
    instant: ColumnOrName, zone: str = ZONE, start_hour: int = START_HOUR
) -> Column:
    """Return the timestamp's local date, or the previous date if it is before ``start_hour``."""
    return _epoch_seconds_to_date(
        unix_seconds(from_utc_timestamp(instant, zone)) - start_hour * HOUR
    )


def day_start(
    day: ColumnOrName, zone: str = ZONE, start_hour: int = START_HOUR
) -> Column:
    """Return the day's start timestamp. Use ``start_hour=0`` for the local calendar day."""
    local_seconds = unix_date(day).cast("bigint") * DAY + start_hour * HOUR
    return to_utc_timestamp(timestamp_seconds(local_seconds), zone)


def day_end(
    day: ColumnOrName, zone: str = ZONE, start_hour: int = START_HOUR
) -> Column:
    """Return the day's exclusive end timestamp."""
    return day_start(day, zone, start_hour + 24)


def day_hours(
    day: ColumnOrName, zone: str = ZONE, start_hour: int = START_HOUR
) -> Column:
    start = day_start(day, zone, start_hour)
    end = day_end(day, zone, start_hour)
    return ((unix_seconds(end) - unix_seconds(start)) / HOUR).cast("int")


def is_in_days(date_col: str, days: GasDays) -> Column:
    """Check whether a date column is in ``days``. A ``None`` entry matches null dates."""
    date_literals = ", ".join(f"DATE'{day}'" for day in sorted(filter(None, days)))
    predicates = [f"`{date_col}` IN ({date_literals})"] if date_literals else []
    if None in days:
        predicates.append(f"`{date_col}` IS NULL")
    return expr(" OR ".join(predicates) or "false")

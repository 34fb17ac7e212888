"""Transformations for half-hourly power generation, which is upserted without revision history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, unix_seconds

from gasledger.functions.columns import exprs
from gasledger.functions.days import HALF_HOUR, day_hours, day_start, gas_day
from gasledger.functions.numbers import finite_or_null
from gasledger.operators.merges import classify_changes, keep_first, keep_last
from gasledger.operators.sequences import scan_all, sum_before

READING_KEY = ("settlement_date", "settlement_period", "fuel_type")

# Combined-cycle and open-cycle gas turbines.
GAS_FUELS = ("CCGT", "OCGT")


def filter_gas_fired(
    readings: DataFrame, fuels: Sequence[str] = GAS_FUELS
) -> DataFrame:
    return readings.where(col("fuel_type").isin(*fuels))


def with_gas_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("gas_day", gas_day("start_time"))


def get_current_readings(readings: DataFrame) -> DataFrame:
    """Return the last delivered generation and start time per settlement period and fuel."""
    projected = readings.select(
        *READING_KEY, "reading_id", "generation_mw", "start_time"
    )
    return keep_last(projected, READING_KEY, ["reading_id"])


def get_first_deliveries(readings: DataFrame, delivery_col: str) -> DataFrame:
    """Return each key's earliest delivery by ``delivery_col`` and the key's row ``count`` in it."""
    return keep_first(
        readings.groupBy(*READING_KEY, delivery_col).count(),
        READING_KEY,
        [delivery_col],
    )


def _get_valid_readings(current: DataFrame) -> DataFrame:
    is_valid = finite_or_null("generation_mw").isNotNull() & isnotnull("start_time")
    return with_gas_day(current.where(is_valid))


def aggregate_gas_fired_by_day(current: DataFrame) -> DataFrame:
    """Aggregate gas-fired generation per gas day, with reading and distinct half-hour counts."""
    return (
        _get_valid_readings(filter_gas_fired(current))
        .groupBy("gas_day")
        .agg(
            *exprs(
                "count(*) AS readings",
                "count(DISTINCT start_time) AS half_hours",
                "sum(generation_mw) / 2 AS gas_fired_mwh",
                "sum(generation_mw) / 2000 AS electricity_gwh",
            )
        )
    )


def compute_fuel_mix(current: DataFrame) -> DataFrame:
    """Compute energy, peak and share per fuel and gas day. Share is null for net consumers."""
    positive_energy = "IF(energy_mwh > 0, energy_mwh, NULL)"
    return (
        _get_valid_readings(current)
        .groupBy("gas_day", "fuel_type")
        .agg(
            *exprs(
                "count(*) AS readings",
                "sum(generation_mw) / 2 AS energy_mwh",
                "max(generation_mw) AS peak_mw",
                "min_by(start_time, struct(-generation_mw, start_time)) AS peak_time",
            )
        )
        .selectExpr(
            "*",
            f"{positive_energy} / sum({positive_energy}) OVER (PARTITION BY gas_day) AS share",
        )
    )


def summarise_upserts(readings: DataFrame) -> DataFrame:
    """Return the inserted and updated row counts and the resulting table size per delivery."""
    inserts = (
        get_first_deliveries(readings, "fetched_at")
        .groupBy("fetched_at")
        .agg(*exprs("sum(count) AS written", "count(*) AS new_keys"))
    )
    row_counts = readings.groupBy("fetched_at").count()
    deliveries = row_counts.join(inserts, "fetched_at", "left").fillna(0)
    cumulative = scan_all(
        deliveries, ["fetched_at"], {"held": sum_before("new_keys")}, row_counts
    )
    return cumulative.selectExpr(
        "fetched_at",
        "written",
        "count - written AS updated",
        "held + new_keys AS stored_rows",
    )


def audit_settlement_periods(current: DataFrame) -> DataFrame:
    """Report missing periods, out-of-range periods and wrong start times per day and fuel."""
    expected_periods = day_hours("settlement_date", start_hour=0) * 2
    midnight = unix_seconds(day_start("settlement_date", start_hour=0))
    in_range = "settlement_period BETWEEN 1 AND expected_periods"
    expected_start = (
        f"timestamp_seconds(midnight + (settlement_period - 1L) * {HALF_HOUR})"
    )
    return (
        current.where("settlement_date IS NOT NULL")
        .withColumns({"expected_periods": expected_periods, "midnight": midnight})
        .groupBy("settlement_date", "fuel_type", "expected_periods")
        .agg(
            *exprs(
                f"bit_or(IF({in_range}, shiftleft(1L, settlement_period), 0L)) AS seen",
                f"count_if(NOT {in_range}) AS out_of_range",
                f"count_if({in_range} AND start_time IS DISTINCT FROM {expected_start}) AS wrong_start",
            )
        )
        .selectExpr(
            "settlement_date",
            "fuel_type",
            "expected_periods",
            "filter(sequence(1, expected_periods), p -> bit_get(seen, p) = 0) AS missing_periods",
            "out_of_range",
            "wrong_start",
        )
    )


def find_stale_overwrites(readings: DataFrame) -> DataFrame:
    """Find readings whose last delivery overwrote a more recently published value."""
    return (
        readings.groupBy(*READING_KEY)
        .agg(
            *exprs(
                "max(struct(reading_id, publish_time, generation_mw)) AS held",
                "max(struct(publish_time, reading_id, generation_mw)) AS newest",
            )
        )
        .where("held.publish_time IS DISTINCT FROM newest.publish_time")
        .selectExpr(
            *READING_KEY,
            "held.publish_time AS stored_publish_time",
            "held.generation_mw AS stored_mw",
            "newest.publish_time AS newest_publish_time",
            "newest.generation_mw AS newest_mw",
        )
    )


def preview_upsert(
    new_readings: DataFrame, readings: DataFrame, arrival: Sequence[str]
) -> DataFrame:
    """Classify the change per key that upserting ``new_readings`` into ``readings`` would make.

    An update is ``stale`` if it would overwrite a later publication with an earlier one.
    """
    compare_cols = ("generation_mw", "start_time", "publish_time")
    incoming = new_readings.select(*READING_KEY, *arrival, *compare_cols)
    stored = readings.select(*READING_KEY, "reading_id", *compare_cols)
    return classify_changes(
        keep_last(incoming, READING_KEY, arrival, deliveries=count("*")),
        keep_last(stored, READING_KEY, ["reading_id"]),
        READING_KEY,
        compare_cols,
    ).selectExpr(
        *READING_KEY,
        "deliveries",
        "change_kind",
        "held.generation_mw AS stored_mw",
        "generation_mw AS incoming_mw",
        "coalesce(publish_time < held.publish_time, held.publish_time IS NOT NULL) AS stale",
    )

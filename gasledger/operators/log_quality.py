"""Data quality checks on the stored log: units, date gaps and publication cadence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, regexp_extract, when

from gasledger.functions.columns import exprs
from gasledger.functions.numbers import finite_or_null
from gasledger.functions.units import normalize_unit, value_to_mcm
from gasledger.operators.catalogue import active_items
from gasledger.operators.revisions import FIGURE_KEY, REVISION_KEY, filter_dated_rows

LOOKBACKS = (1, 3, 7, 14, 30)

_MINUTES_PER_DAY = 1440


def build_repair_report(log: DataFrame) -> DataFrame:
    """Report null counts per unit before and after recomputing ``value_mcm``.

    The grand total row has a null ``unit_key``.
    """
    unit_stats = log.groupBy("unit_raw").agg(
        *exprs("count(*) AS row_count", "count_if(value_mcm IS NULL) AS null_before"),
        count(finite_or_null("value_raw")).alias("readable"),
    )
    converted = when(value_to_mcm(lit(1.0)).isNotNull(), col("readable")).otherwise(0)
    unit_stats = unit_stats.withColumn("null_after", col("row_count") - converted)
    counts = exprs(
        "coalesce(sum(row_count), 0) AS row_count",
        "count(unit_raw) AS spellings",
        "coalesce(sum(null_before), 0) AS null_before",
        "coalesce(sum(null_after), 0) AS null_after",
        "coalesce(sum(null_before - null_after), 0) AS repaired",
    )
    per_unit = unit_stats.groupBy(normalize_unit("unit_raw").alias("unit_key")).agg(
        *counts
    )
    return per_unit.unionByName(unit_stats.agg(*counts), allowMissingColumns=True)


def detect_unit_drift(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find items with stored rows whose unit differs from the current catalogue unit."""
    unit_stats = log.groupBy("pubob_id", "unit_raw").agg(
        *exprs(
            "count(*) AS n",
            "min(ingested_at) AS earliest",
            "max(ingested_at) AS latest",
        )
    )
    units = catalogue.select(
        "pubob_id", normalize_unit("native_unit").alias("catalogue_unit")
    )
    return (
        unit_stats.selectExpr("*", "sum(n) OVER (PARTITION BY pubob_id) AS item_rows")
        .join(units, "pubob_id")
        .groupBy(
            "pubob_id",
            normalize_unit("unit_raw").alias("stored_unit"),
            "catalogue_unit",
        )
        .agg(
            *exprs(
                "sum(n) AS row_count",
                "max(item_rows) AS item_rows",
                "min(earliest) AS first_ingested_at",
                "max(latest) AS last_ingested_at",
            )
        )
        .where("stored_unit != catalogue_unit")
    )


def _log_date_range(log: DataFrame) -> Column:
    """Return the log's first and last gas day as a struct-valued scalar subquery."""
    return log.selectExpr(
        "struct(min(gas_day) AS first_day, max(gas_day) AS last_day)"
    ).scalar()


def find_date_gaps(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find ranges of missing days for each active daily item within the log's date range."""
    items = active_items(catalogue).where("frequency = 'Daily'").select("pubob_id")
    stored_days = log.groupBy("pubob_id").agg(
        expr("sort_array(collect_set(gas_day)) AS days")
    )
    # Each item's array has at most one entry per calendar day. Pad it with sentinel dates just
    # outside the range so that leading and trailing gaps need no special handling.
    padded_days = """concat(array(date_sub(period.first_day, 1)),
                      coalesce(days, array()),
                      array(date_add(period.last_day, 1))) AS posts"""
    gaps = """transform(posts, (day, i) -> struct(
                     date_add(day, 1) AS date_from,
                     date_sub(get(posts, i + 1), 1) AS date_to,
                     datediff(get(posts, i + 1), day) - 1 AS missing_days))"""
    return (
        items.join(stored_days, "pubob_id", "left")
        .withColumn("period", _log_date_range(log))
        .selectExpr("pubob_id", padded_days)
        .selectExpr("pubob_id", f"inline(filter({gaps}, run -> run.missing_days > 0))")
    )


def _minutes_between_publications() -> Column:
    frequency = col("frequency")
    cycle_minutes = regexp_extract(
        frequency, r"\ACyclic every 0*([1-9]\d*) minutes\z", 1
    )
    return (
        when(frequency == "Daily", _MINUTES_PER_DAY)
        .when(frequency.startswith("Monthly"), 30 * _MINUTES_PER_DAY)
        .otherwise(cycle_minutes.try_cast("double"))
    )


def check_cadence(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compare each active item's stored revisions per day with its catalogue frequency."""
    counts = (
        filter_dated_rows(log)
        .select(*REVISION_KEY)
        .distinct()
        .groupBy("pubob_id")
        .count()
    )
    return (
        active_items(catalogue)
        .join(counts, "pubob_id", "left")
        .withColumn("period", _log_date_range(log))
        .select(
            "pubob_id",
            "frequency",
            *exprs(
                "coalesce(count, 0) AS revisions",
                """coalesce(count / (datediff(period.last_day, period.first_day) + 1), 0D)
                   AS observed_per_day""",
            ),
            (_MINUTES_PER_DAY / _minutes_between_publications()).alias(
                "expected_per_day"
            ),
        )
        .selectExpr(
            "*",
            """CASE WHEN revisions = 0 THEN 'silent'
                    WHEN expected_per_day IS NULL THEN 'unscheduled'
                    WHEN observed_per_day > expected_per_day * 2 THEN 'too_many'
                    WHEN observed_per_day < expected_per_day / 2 THEN 'too_few'
                    ELSE 'ok' END AS verdict""",
        )
    )


def count_lookback_misses(
    log: DataFrame, catalogue: DataFrame, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Count late revisions that a refresh would miss, per category and lookback window."""
    ages = (
        filter_dated_rows(log)
        .where("applicable_at IS NOT NULL")
        .select(*REVISION_KEY)
        .distinct()
        .selectExpr(
            *FIGURE_KEY, "datediff(CAST(applicable_at AS DATE), gas_day) AS age"
        )
    )
    figures = ages.groupBy(*FIGURE_KEY).agg(
        *exprs(
            "count(*) AS revisions",
            "1L AS figures",
            *(f"count_if(age > {days}) AS missed_{days}" for days in lookbacks),
            *(
                f"CAST(max(age) > {days} AS BIGINT) AS stale_{days}"
                for days in lookbacks
            ),
        )
    )
    sums = exprs(
        *(
            f"sum({name}) AS {name}"
            for name in figures.columns
            if name not in FIGURE_KEY
        )
    )
    category_totals = (
        figures.groupBy("pubob_id")
        .agg(*sums)
        .join(catalogue.select("pubob_id", "category"), "pubob_id", "left")
        .groupBy("category")
        .agg(*sums)
    )
    stack_args = ", ".join(
        f"{d}, revisions, figures, missed_{d}, stale_{d}" for d in lookbacks
    )
    return category_totals.selectExpr(
        "category",
        f"""stack({len(lookbacks)}, {stack_args})
            AS (lookback_days, revisions, figures, missed_revisions, stale_figures)""",
    )

"""Views of the revision log.

A *figure* is one item's value for one gas day. It is republished whenever it is revised, and the
log retains every publication. A figure's *current* row is its latest revision, even if the value
is null. Rows with a null gas day do not belong to any figure.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from gasledger.functions.days import day_end, day_start, utc_date
from gasledger.functions.numbers import finite_or_null
from gasledger.functions.units import GWH_PER_MCM, value_to_mcm
from gasledger.operators.merges import keep_first, keep_last
from gasledger.operators.sequences import flag_last
from gasledger.operators.skew import summarise_for_keys
from gasledger.workspace import eager_checkpoint

FIGURE_KEY = ("gas_day", "pubob_id")
PUBLICATION_COLUMNS = ("applicable_at", "generated_time")
REVISION_KEY = (*FIGURE_KEY, *PUBLICATION_COLUMNS)
VALUE_COLUMNS = ("value_raw", "unit_raw")


def revision_order(log: DataFrame) -> tuple[str, ...]:
    """Return the sort columns for a figure's revisions. ``row_id``, if present, breaks ties."""
    return (
        (*PUBLICATION_COLUMNS, "row_id")
        if "row_id" in log.columns
        else PUBLICATION_COLUMNS
    )


def filter_dated_rows(log: DataFrame) -> DataFrame:
    return log.where("gas_day IS NOT NULL")


def summarise_items(
    log: DataFrame,
    item_lists: Sequence[DataFrame],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate dated rows for the items in ``item_lists``, or for all items if it is empty."""
    if not item_lists:
        return aggregate(filter_dated_rows(log))
    items = reduce(
        DataFrame.union, (item_list.select("pubob_id") for item_list in item_lists)
    )
    return summarise_for_keys(filter_dated_rows(log), items, "pubob_id", aggregate)


def get_current_figures(
    log: DataFrame, *item_lists: DataFrame, gwh_per_mcm: float = GWH_PER_MCM
) -> DataFrame:
    """Return each figure's current row, with ``value_mcm`` converted from that row's unit.

    Pass ``item_lists`` to filter out other items before the shuffle.
    """
    order = revision_order(log)
    keep_latest = partial(keep_last, key=FIGURE_KEY, order=order)
    figures = summarise_items(
        log.select(*FIGURE_KEY, *order, *VALUE_COLUMNS), item_lists, keep_latest
    )
    return with_mcm(figures, gwh_per_mcm)


def get_current_volumes(log: DataFrame, *item_lists: DataFrame) -> DataFrame:
    """Return the items' current volumes in mcm, checkpointed so reuse does not rescan the log."""
    return eager_checkpoint(
        get_current_figures(log, *item_lists).select(*FIGURE_KEY, "value_mcm")
    )


def distinct_revisions(log: DataFrame) -> DataFrame:
    """Return the first ingested row for each revision key."""
    return keep_first(log, REVISION_KEY, ["row_id"])


def deduplicate_revisions(log: DataFrame) -> DataFrame:
    """Keep the first row per revision, counting its ``copies`` and flagging conflicting values."""
    value = struct(finite_or_null("value_raw"))
    return keep_first(
        log,
        REVISION_KEY,
        ["row_id"],
        copies=count("*"),
        conflicting=F.min(value) != F.max(value),
    )


def mark_latest(log: DataFrame) -> DataFrame:
    """Return all rows, with ``is_latest`` set to true on each figure's current row."""
    flagged = flag_last(
        log.drop("is_latest"), FIGURE_KEY, revision_order(log), "is_latest"
    )
    return flagged.withColumn("is_latest", expr("is_latest AND gas_day IS NOT NULL"))


def with_mcm(log: DataFrame, gwh_per_mcm: float = GWH_PER_MCM) -> DataFrame:
    """Derive ``value_mcm`` from each row's raw value and unit."""
    return log.withColumn("value_mcm", value_to_mcm(gwh_per_mcm=gwh_per_mcm))


def with_day_bounds(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "gas_day_start_utc": day_start("gas_day"),
            "gas_day_end_utc": day_end("gas_day"),
        }
    )


def figures_as_of(
    log: DataFrame, instant: datetime, with_later_figures: bool = False
) -> DataFrame:
    """Return each figure's point-in-time value as of ``instant`` alongside its current value.

    Figures first ingested after ``instant`` are excluded unless ``with_later_figures`` is set.
    """
    revision = struct(*PUBLICATION_COLUMNS, "row_id", *VALUE_COLUMNS)
    figures = (
        filter_dated_rows(log)
        .groupBy(*FIGURE_KEY)
        .agg(
            F.max(when(col("ingested_at") <= lit(instant), revision)).alias("past"),
            F.max(revision).alias("present"),
        )
    )
    return (
        figures if with_later_figures else figures.where("past IS NOT NULL")
    ).select(
        *FIGURE_KEY,
        expr("past.row_id AS then_row_id"),
        value_to_mcm("past.value_raw", "past.unit_raw").alias("then_mcm"),
        expr("present.row_id AS now_row_id"),
        value_to_mcm("present.value_raw", "present.unit_raw").alias("now_mcm"),
        expr("past.row_id != present.row_id AS superseded"),
    )


def get_figures_by_age(
    log: DataFrame, ages: Sequence[int], *item_lists: DataFrame
) -> DataFrame:
    """Return each figure as of ``age_days`` after its gas day; a null age marks the current row.

    Rows are bucketed by age at ingestion, and a single aggregation finds the latest revision per
    bucket. The figure at a given age is the latest revision across the buckets up to that age.
    """
    ages = sorted(set(ages))
    revision = struct(*revision_order(log), *VALUE_COLUMNS)
    lag_days = datediff(utc_date("ingested_at"), "gas_day")
    ages_exceeded = sum(((lag_days > age).cast("int") for age in ages), lit(0))
    bucket = coalesce(ages_exceeded, lit(len(ages)))
    bucket_cols = [f"span_{i}" for i in range(len(ages) + 1)]

    def get_latest_per_bucket(df: DataFrame) -> DataFrame:
        latest = (
            F.max(when(col("span") == i, revision)) for i in range(len(bucket_cols))
        )
        return (
            df.withColumn("span", bucket)
            .groupBy(*FIGURE_KEY)
            .agg(*latest)
            .toDF(*FIGURE_KEY, *bucket_cols)
        )

    snapshots = (
        struct(lit(age).cast("int").alias("age_days"), snapshot.alias("known"))
        for age, snapshot in zip(
            [*ages, None], accumulate(map(col, bucket_cols), greatest)
        )
    )
    by_age = summarise_items(log, item_lists, get_latest_per_bucket).select(
        *FIGURE_KEY, inline(array(*snapshots))
    )
    return with_mcm(
        by_age.where("known IS NOT NULL").select(*FIGURE_KEY, "age_days", "known.*")
    )

"""Track changes to figures across revisions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from gasledger.functions.columns import exprs
from gasledger.functions.numbers import CUBIC_METRE_PLACES, finite_or_null
from gasledger.functions.units import value_to_mcm
from gasledger.operators.revisions import (
    FIGURE_KEY,
    PUBLICATION_COLUMNS,
    REVISION_KEY,
    VALUE_COLUMNS,
    filter_dated_rows,
    distinct_revisions,
    revision_order,
    with_mcm,
)
from gasledger.operators.sequences import (
    Scan,
    next_row,
    max_before,
    previous_row,
    count_before,
    scan_groups,
)

ALERT_SHARE = 0.05


def _scan_revisions(
    log: DataFrame, scans: Mapping[str, Scan], *columns: str
) -> DataFrame:
    """Apply ``scans`` to each figure's distinct revisions, oldest first, retaining ``columns``."""
    rows = filter_dated_rows(log).select(*REVISION_KEY, "row_id", *columns)
    return scan_groups(
        rows, FIGURE_KEY, PUBLICATION_COLUMNS, scans, prepare=distinct_revisions
    )


def revision_history(log: DataFrame) -> DataFrame:
    """Return each distinct revision with its number, value change and time it was superseded."""
    scans = {
        "earlier": count_before(),
        "before": previous_row("value_mcm"),
        "after": next_row("applicable_at"),
    }
    return _scan_revisions(with_mcm(log), scans, "value_mcm").selectExpr(
        *FIGURE_KEY,
        "CAST(earlier + 1 AS INT) AS revision_no",
        "row_id",
        "applicable_at",
        "value_mcm",
        "round(value_mcm - before.value_mcm, 6) AS change_mcm",
        "after.applicable_at AS superseded_at",
        "after IS NULL AS is_last",
    )


def compute_revision_size_by_item(log: DataFrame) -> DataFrame:
    """Summarise the differences between first published and current figures for each item."""
    row = struct(*revision_order(log), *VALUE_COLUMNS)
    endpoints = (
        filter_dated_rows(log)
        .groupBy(*FIGURE_KEY)
        .agg(F.min(row).alias("oldest"), F.max(row).alias("newest"))
    )
    first, last = (
        value_to_mcm(f"{name}.value_raw", f"{name}.unit_raw")
        for name in endpoints.columns[2:]
    )
    changes = endpoints.select(
        *FIGURE_KEY, F.round(last - first, CUBIC_METRE_PLACES).alias("change")
    )
    return (
        changes.groupBy("pubob_id")
        .agg(
            *exprs(
                "count(change) AS figures",
                "count_if(change != 0) AS changed_figures",
                "round(sum(change), 6) AS net_change_mcm",
                "avg(abs(change)) AS mean_abs_change_mcm",
                "max(abs(change)) AS max_abs_change_mcm",
                """min_by(gas_day, struct(-abs(change), gas_day))
                   FILTER (WHERE change IS NOT NULL) AS worst_day""",
            )
        )
        .where("figures > 0")
    )


def count_quality_flag_transitions(log: DataFrame) -> DataFrame:
    """Count quality flag transitions between revisions, and how many also change the value."""
    columns = (*VALUE_COLUMNS, "quality_indicator")
    log = log.withColumn("value_raw", finite_or_null("value_raw"))
    transitions = _scan_revisions(log, {"after": next_row(*columns)}, *columns)
    unchanged = "value_raw <=> after.value_raw AND unit_raw <=> after.unit_raw"
    return (
        transitions.groupBy(
            *exprs(
                "quality_indicator AS from_flag",
                "after IS NULL AS is_last",
                "after.quality_indicator AS to_flag",
            )
        )
        .agg(
            *exprs(
                "count(*) AS revisions",
                f"count_if(after IS NOT NULL AND NOT ({unchanged})) AS value_changes",
            )
        )
        .selectExpr(
            "*", "revisions / sum(revisions) OVER (PARTITION BY from_flag) AS share"
        )
    )


def revision_alerts(
    batch: DataFrame, stored: DataFrame, threshold: float = ALERT_SHARE
) -> DataFrame:
    """Return incoming revisions whose relative change from the current value exceeds ``threshold``.

    ``stored`` holds each figure's current row before ``batch``, which is applied in ``row_id``
    order. Both must contain the revision key, ``row_id`` and ``value_mcm``.
    """
    rows = (
        stored.withColumn("arrived", lit(False))
        .unionByName(batch.withColumn("arrived", lit(True)))
        .withColumn("new", struct(*PUBLICATION_COLUMNS, "row_id", "value_mcm"))
        .select(*FIGURE_KEY, "arrived", "row_id", "new")
    )
    scans = {"old": max_before("new")}
    return (
        scan_groups(
            rows,
            FIGURE_KEY,
            ["arrived", "row_id"],
            scans,
            sizes=batch.select(*FIGURE_KEY),
        )
        .where("arrived AND new > old")
        .where(
            expr("abs(new.value_mcm - old.value_mcm)")
            > F.abs("old.value_mcm") * threshold
        )
        .selectExpr(
            "row_id",
            *FIGURE_KEY,
            "old.row_id AS previous_row_id",
            "old.value_mcm AS previous_mcm",
            "new.value_mcm AS new_mcm",
        )
    )

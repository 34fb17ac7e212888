"""Read-only data quality checks for a store.

================== ==================== ===================================================
Check              Grain                Fails when
================== ==================== ===================================================
repeated_key       revision key         the key is duplicated
unknown_item       log row              the item is not in the catalogue
wrong_mcm          log row              the volume does not match the store's conversion
stale_component    day and component    the stored volume does not match the log
stale_balance      day                  the stored balance, status or completeness is stale
totals_disagree    stored side total    it is not the sum of that side's stored components
================== ==================== ===================================================
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, to_json

from gasledger.folders import Folder
from gasledger.functions.columns import ColumnOrName, join_null_safe
from gasledger.functions.numbers import finite_or_null
from gasledger.functions.units import value_to_mcm
from gasledger.jobs.persist import balance_of, breakdown_of
from gasledger.operators.models import DEFAULT_MODEL, select_models
from gasledger.operators.revisions import (
    PUBLICATION_COLUMNS,
    REVISION_KEY,
    VALUE_COLUMNS,
)
from gasledger.operators.skew import lookup
from gasledger.settings import Settings
from gasledger.sources import exports
from gasledger.store import Store, specs
from gasledger.workspace import eager_checkpoint

TOLERANCE_MCM = 1e-6

_REVISION_COLUMNS = ("pubob_id", *PUBLICATION_COLUMNS)
_JSON_OPTIONS = {**exports.TIME_FORMATS, "ignoreNullFields": "false"}


@dataclass(frozen=True)
class AuditResult:
    """Audit findings, read back from the output folder.

    ``summary`` has the ``checked`` and ``failed`` counts per ``check_name`` and ``gas_day``.
    ``faults`` has one row per failure, with its ``key`` and observed values (``found``) as JSON.
    """

    summary: DataFrame
    faults: DataFrame


def _values_differ(left: ColumnOrName, right: ColumnOrName) -> Column:
    left = finite_or_null(left)
    right = finite_or_null(right)
    return coalesce(
        F.abs(left - right) > TOLERANCE_MCM, left.isNull() != right.isNull()
    )


def _build_findings(
    df: DataFrame,
    check_name: str,
    key: Sequence[str],
    detail_cols: Sequence[str],
    failed: Column,
) -> DataFrame:
    return df.select(
        lit(check_name).alias("check_name"),
        "gas_day",
        to_json(struct("gas_day", *key), _JSON_OPTIONS).alias("key"),
        to_json(struct(*detail_cols), _JSON_OPTIONS).alias("found"),
        failed.alias("failed"),
    )


def _find_log_faults(
    log: DataFrame, catalogue: DataFrame, settings: Settings
) -> DataFrame:
    key_counts = log.groupBy(*REVISION_KEY).agg(count("*").alias("copies"))
    unmatched = lookup(log, catalogue.select("pubob_id"), "pubob_id", "left_anti")
    converted = log.withColumn(
        "expected_mcm", value_to_mcm(gwh_per_mcm=settings.gwh_per_mcm)
    )
    mcm_cols = ("value_mcm", "expected_mcm")
    checks = (
        _build_findings(
            key_counts, "repeated_key", _REVISION_COLUMNS, ["copies"], col("copies") > 1
        ),
        _build_findings(
            unmatched,
            "unknown_item",
            _REVISION_COLUMNS,
            ["row_id", *VALUE_COLUMNS],
            lit(True),
        ),
        _build_findings(
            converted,
            "wrong_mcm",
            _REVISION_COLUMNS,
            ["row_id", *mcm_cols],
            _values_differ(*mcm_cols),
        ),
    )
    return reduce(DataFrame.union, checks).where("failed")


def _join_stored_and_expected(
    stored: DataFrame, expected: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join on day and ``key``, nesting the values in ``stored`` and ``expected`` structs."""
    key = ["gas_day", *key]
    values = struct(*(name for name in expected.columns if name not in key))
    sides = (
        df.select(struct(*key).alias("key"), values.alias(name))
        for name, df in (("stored", stored), ("expected", expected))
    )
    return DataFrame.join(*sides, "key", "full").select("key.*", "stored", "expected")


def _check_balance(
    breakdown: DataFrame,
    balance: DataFrame,
    expected_breakdown: DataFrame,
    settings: Settings,
) -> DataFrame:
    value_cols = ("stored", "expected")
    component_key = ("component", "side")
    volumes = _join_stored_and_expected(breakdown, expected_breakdown, component_key)
    is_component_stale = _values_differ("stored.volume_mcm", "expected.volume_mcm")

    balances = _join_stored_and_expected(
        balance, balance_of(expected_breakdown, settings), ()
    )
    is_balance_stale = _values_differ(
        "stored.balance_mcm", "expected.balance_mcm"
    ) | expr(
        "NOT (stored.status <=> expected.status AND stored.complete <=> expected.complete)"
    )

    unpivot_sql = "stack(2, 'supply', total_supply_mcm, 'demand', total_demand_mcm) AS (side, stored)"
    side_sums = breakdown.groupBy("gas_day", "side").agg(
        F.sum(finite_or_null("volume_mcm")).alias("expected")
    )
    totals = join_null_safe(
        balance.selectExpr("gas_day", unpivot_sql),
        side_sums,
        ["gas_day", "side"],
        "left",
    )

    checks = (
        _build_findings(
            volumes, "stale_component", component_key, value_cols, is_component_stale
        ),
        _build_findings(balances, "stale_balance", (), value_cols, is_balance_stale),
        _build_findings(
            totals.fillna(0, "expected"),
            "totals_disagree",
            ["side"],
            value_cols,
            _values_differ(*value_cols),
        ),
    )
    worst_result = F.max(struct("failed", "found")).alias("worst")
    deduplicated = (
        reduce(DataFrame.union, checks)
        .groupBy("check_name", "gas_day", "key")
        .agg(worst_result)
    )
    return deduplicated.select(
        "check_name", "gas_day", "key", "worst.found", "worst.failed"
    )


def _build_summary(
    log: DataFrame, balance_checks: DataFrame, faults: DataFrame
) -> DataFrame:
    """Count results per check and day. Log keys are rows minus duplicates, which saves a shuffle."""
    row_counts = log.groupBy("gas_day").count()
    check_names = (
        "explode(array('repeated_key', 'unknown_item', 'wrong_mcm')) AS check_name"
    )
    duplicate_count = "IF(check_name = 'repeated_key', bigint(get_json_object(found, '$.copies')) - 1, 0)"
    partial_counts = (
        row_counts.selectExpr(
            check_names, "gas_day", "count AS checked", "0L AS failed"
        )
        .union(balance_checks.selectExpr("check_name", "gas_day", "1L", "0L"))
        .union(faults.selectExpr("check_name", "gas_day", f"-{duplicate_count}", "1L"))
    )
    sums = (F.sum(name).alias(name) for name in ("checked", "failed"))
    return partial_counts.groupBy("check_name", "gas_day").agg(*sums)


def audit_store(
    store: Store, models: DataFrame, output: str, model: str = DEFAULT_MODEL
) -> AuditResult:
    """Audit the store using its saved settings and write ``faults`` and ``summary`` to ``output``.

    The audit never modifies the store, so it can run concurrently with a writer. It reads a
    consistent snapshot of each table, and fails if a write removes a file it has not read yet.
    """
    folder = Folder(store.spark, output)
    if folder.lies_within(store.folder):
        raise ValueError("the findings must go outside the store")
    settings = store.settings() or Settings()
    tables = (
        specs.GAS_LOG,
        specs.CATALOGUE,
        specs.COMPONENT_BREAKDOWN,
        specs.DAILY_BALANCE,
    )
    log, catalogue, breakdown, balance = (store.table(spec).stored() for spec in tables)

    def publish_and_reload(name: str, df: DataFrame) -> DataFrame:
        path = exports.publish(
            df, folder / name, lambda output_df, path: output_df.write.parquet(path)
        )
        return store.spark.read.schema(df.schema).parquet(path)

    expected_breakdown = eager_checkpoint(
        breakdown_of(log, select_models(models, model), settings)
    )
    balance_checks = eager_checkpoint(
        _check_balance(breakdown, balance, expected_breakdown, settings)
    )
    faults = _find_log_faults(log, catalogue, settings).union(
        balance_checks.where("failed")
    )
    faults = publish_and_reload("faults", faults.drop("failed"))
    return AuditResult(
        publish_and_reload("summary", _build_summary(log, balance_checks, faults)),
        faults,
    )

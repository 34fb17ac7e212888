"""Single-pass profiling of the log. Tasks shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    when,
    xxhash64,
)

from gasledger.functions.columns import exprs, fingerprint
from gasledger.functions.days import HOUR, START_HOUR, utc_month
from gasledger.operators.revisions import FIGURE_KEY, REVISION_KEY, filter_dated_rows
from gasledger.operators.skew import lookup

# 2**14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# With this many counters, the error in an item's count is below 0.1% of all rows.
TRACKED_ITEMS = 2000
HEAVY_HITTER_SHARE = 0.0175


def profile_log(log: DataFrame) -> DataFrame:
    """Count rows and estimate distinct items, figures and keys, per ingestion month and overall."""
    hashes = {
        "item_count": xxhash64("pubob_id"),
        "figure_count": when(isnotnull("gas_day"), xxhash64(*FIGURE_KEY)),
        "key_count": fingerprint(REVISION_KEY),
    }
    monthly = log.groupBy(utc_month("ingested_at").alias("month_start")).agg(
        expr("count(*) AS row_count"),
        *(
            hll_sketch_agg(value, REGISTER_BITS).alias(name)
            for name, value in hashes.items()
        ),
    )
    overall = monthly.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        *(f"hll_union_agg({name}) AS {name}" for name in hashes),
    )
    return monthly.unionByName(overall, allowMissingColumns=True).withColumns(
        {name: hll_sketch_estimate(name) for name in hashes}
    )


def compute_publication_lag(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute per-category quantiles of the hours from the start of a gas day to publication."""
    start_sql = f"CAST(gas_day AS TIMESTAMP_NTZ) + INTERVAL {START_HOUR} HOURS"
    hours_sql = f"timestampdiff(MICROSECOND, {start_sql}, applicable_at) / {HOUR}e6"
    lags = (
        filter_dated_rows(log)
        .where("applicable_at IS NOT NULL")
        .selectExpr(*REVISION_KEY, f"{hours_sql} AS hours")
    )
    quantiles_sql = (
        f"percentile_approx(hours, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        lookup(lags, catalogue.select("pubob_id", "category"), "pubob_id", "left")
        .groupBy("category")
        .agg(
            *exprs(
                "count(*) AS row_count",
                f"{quantiles_sql}[0] AS p50_hours",
                f"{quantiles_sql}[1] AS p90_hours",
                f"{quantiles_sql}[2] AS p99_hours",
                "max(hours) AS max_hours",
            )
        )
    )


def find_heavy_hitters(
    log: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return items estimated to account for at least ``min_share`` of a month's ingested rows."""
    top_k = math.ceil(1 / min_share)
    return (
        log.groupBy(utc_month("ingested_at").alias("month_start"))
        .agg(
            *exprs(
                "count(*) AS month_rows",
                f"approx_top_k(pubob_id, {top_k}, {max(TRACKED_ITEMS, 10 * top_k)}) AS top",
            )
        )
        .selectExpr(
            "month_start", "inline(top) AS (pubob_id, estimated_rows)", "month_rows"
        )
        .where(col("estimated_rows") >= col("month_rows") * min_share)
    )

"""Discover sites that contribute to an official total but are not linked to it.

A total's *gap* is its daily residual after subtracting its known members. A missing site is part of
that residual, so the two are correlated with slope 1, or -1 if the total subtracts the site. The
search uses greedy forward selection: pick the site that explains most of the gap's variance,
subtract it, and repeat until no site passes the significance test.

A member's missing value is imputed with its baseline, and its variance is added to the uncertainty
(``doubt``) of that day's gap. Uncertain days are down-weighted, so missing member values never
cause a day or a total to be dropped.

Every gap is compared with every site, in tiles of bounded size that each take a few matrix
products. Results are therefore independent of unrelated sites.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from gasledger.functions.columns import exprs
from gasledger.operators.links import filter_links
from gasledger.operators.merges import keep_first
from gasledger.operators.skew import fan_out
from gasledger.shipping import ship_library
from gasledger.workspace import eager_checkpoint, run_concurrently, written

TOTAL_DESCRIPTION_PATTERN = r"(?i)\b(total|aggregate)\b"

# A gap below this daily volume is just rounding error in the published figures.
NOISE_MCM = 0.0005
MIN_DAYS = 20
# How many standard errors a correlation must be from zero; high enough to rule out chance.
MIN_SIGNIFICANCE = 6.0
# A gap counts as explained once at most this fraction of it remains.
EXPLAINED_SHARE = 0.05
# A value is an outlier (e.g. wrong unit) beyond this multiple of the 90th percentile deviation.
OUTLIER_FACTOR = 5
REWEIGHTING_ITERATIONS = 4

TILE_GAPS = 512
TILE_SITES = 2048

# Unrelated series share seasonal and weekend effects, so a day is only compared with days of the
# same type (weekday or weekend) in the same month.
_DAY_GROUP_EXPR = (
    "unix_date(trunc(gas_day, 'month')) * 2 + int(weekday(gas_day) > 4) AS alike"
)
_MATCH_SCHEMA = """total_id STRING, member_id STRING, sign INT, days BIGINT, mean_mcm DOUBLE,
            variance_left DOUBLE"""


def _get_total_ids(catalogue: DataFrame, members: DataFrame) -> DataFrame:
    described_totals = catalogue.where(
        col("description").rlike(TOTAL_DESCRIPTION_PATTERN)
    ).select("pubob_id")
    return described_totals.union(members.select("pubob_id")).distinct()


def _with_baseline(series: DataFrame) -> DataFrame:
    """Add an inlier flag (``tame``) and the weighted mean of each day group's inliers (``usual``).

    A value is down-weighted as its uncertainty exceeds the typical deviation of the series, so
    uncertain days neither mask outliers nor shift the baseline.
    """
    series_window = "OVER (PARTITION BY pubob_id)"
    day_group_window = "OVER (PARTITION BY pubob_id, alike)"
    median_deviation = f"percentile(off, 0.5) {series_window} + {NOISE_MCM}"
    weight = "IF(tame, trust, NULL)"
    return (
        series.selectExpr("*", _DAY_GROUP_EXPR)
        .repartition("pubob_id")
        .selectExpr("*", f"abs(mcm - percentile(mcm, 0.5) {day_group_window}) AS off")
        .selectExpr("*", f"1 / (1 + doubt / pow({median_deviation}, 2)) AS trust")
        .selectExpr("*", "off * sqrt(trust) AS strayed")
        .selectExpr("*", f"nullif(percentile(strayed, 0.9) {series_window}, 0) AS most")
        .selectExpr("*", f"coalesce(strayed <= {OUTLIER_FACTOR} * most, true) AS tame")
        .selectExpr(
            "*",
            f"sum({weight} * mcm) {day_group_window} / sum({weight}) {day_group_window} AS usual",
        )
        .drop("off", "trust", "strayed", "most")
    )


def _subtract_members(
    gaps: DataFrame, signed_members: DataFrame, flows: DataFrame
) -> DataFrame:
    """Subtract the ``(total_id, pubob_id, sign)`` members from the gaps.

    Every member is first imputed with its baseline, and each reported value then corrects its own
    day. This avoids generating rows for missing values.
    """
    baselines = flows.select("pubob_id", "alike", "usual", "variance").distinct()
    imputed = (
        fan_out(baselines, signed_members)
        .groupBy(expr("total_id AS pubob_id"), "alike")
        .agg(*exprs("sum(sign * usual) AS assumed", "sum(variance) AS added_doubt"))
    )
    corrections = (
        fan_out(flows, signed_members)
        .groupBy(expr("total_id AS pubob_id"), "gas_day")
        .agg(
            *exprs(
                "sum(sign * (mcm - usual)) AS surprise", "sum(variance) AS lifted_doubt"
            )
        )
    )
    return (
        gaps.join(imputed, ["pubob_id", "alike"], "left")
        .join(corrections, ["pubob_id", "gas_day"], "left")
        .fillna(0.0)
        .selectExpr(
            "pubob_id",
            "gas_day",
            "round(mcm - assumed - surprise, 9) AS mcm",
            "greatest(round(doubt + added_doubt - lifted_doubt, 9), 0) AS doubt",
        )
    )


def _pack_series(series: DataFrame, *extra_aggs: str) -> DataFrame:
    """Aggregate to one row per series, collecting each inlier day's deviation and uncertainty."""
    day_struct = "struct(unix_date(gas_day) AS day, mcm - usual AS moved, doubt)"
    return series.groupBy("pubob_id").agg(
        *exprs(
            f"collect_list(IF(tame, {day_struct}, NULL)) AS days",
            "size(collect_set(alike)) AS groups",
            "avg(usual) AS level",
            *extra_aggs,
        )
    )


def _with_residual_size(gaps: DataFrame) -> DataFrame:
    """Pack the gaps and add ``size``, the mean absolute gap beyond its uncertainty margin.

    Daily values are winsorized at the 90th percentile, since every total has some bad days.
    """
    excess_expr = "greatest(abs(mcm) - 2 * sqrt(doubt), 0)"
    packed = _pack_series(
        gaps,
        f"collect_list({excess_expr}) sizes",
        f"percentile({excess_expr}, 0.9) most",
    )
    size_expr = (
        "aggregate(sizes, 0D, (total, one) -> total + least(one, most)) / size(sizes)"
    )
    return packed.withColumn("size", expr(size_expr)).drop("sizes", "most")


def _build_daily_matrices(series: pa.Table, calendar: np.ndarray) -> np.ndarray:
    """Build three series-by-day matrices: presence mask, baseline deviation and uncertainty."""
    day_lists = series["days"].combine_chunks()
    day, deviation, uncertainty = (
        field.to_numpy() for field in day_lists.flatten().flatten()
    )
    matrices = np.zeros((3, len(series), len(calendar)))
    rows = day_lists.value_parent_indices().to_numpy()
    columns = np.searchsorted(calendar, day)
    matrices[:, rows, columns] = np.ones(len(day)), deviation, uncertainty
    return matrices


def _compute_day_weights(
    gap_mask: np.ndarray, gap: np.ndarray, uncertainty: np.ndarray
) -> np.ndarray:
    """Compute each gap's daily weights, which fall as uncertainty approaches the gap's variance.

    The variance is iteratively reweighted; otherwise days on which a large member has no value
    would dominate it and mask a small missing site. A few bad values could do the same, so each
    day's contribution is capped at the greater of the 90th percentile and the mean contribution.
    """
    squares, weight = gap**2, gap_mask
    for _ in range(REWEIGHTING_ITERATIONS):
        variance = np.average(squares, axis=1, weights=weight, keepdims=True)
        weight = gap_mask / (variance / 4 + uncertainty + NOISE_MCM**2)
    contributions = np.where(gap_mask > 0, weight * squares, np.nan)
    cap = np.maximum(
        np.nanquantile(contributions, 0.9, axis=1), np.nanmean(contributions, axis=1)
    )[:, None]
    return np.divide(cap, squares, out=weight, where=contributions > cap)


def _find_best_sites_in_tile(tile: pa.Table) -> pa.Table:
    """For each gap, find the statistically significant site that minimizes residual variance.

    A site is tested on the days it overlaps with the gap but ranked on all the gap's days, so a
    series outranks a short-lived duplicate of itself. A site that does not halve the variance may
    only be correlated with a missing one, so it must also have a positive sign and move the gap's
    mean closer to zero.
    """
    tile = tile.sort_by("pubob_id")
    gaps = tile.filter(tile["taken"].is_valid())
    sites = tile.filter(tile["taken"].is_null())
    if not len(gaps) or not len(sites):
        return pa.table({})
    calendar = np.unique(tile["days"].combine_chunks().flatten().field("day"))
    (gap_mask, gap, uncertainty), (site_mask, site, _) = _build_daily_matrices(
        gaps, calendar
    ), _build_daily_matrices(sites, calendar)
    weight = _compute_day_weights(gap_mask, gap, uncertainty)

    overlap_days = gap_mask @ site_mask.T
    rss_before = (weight * gap**2) @ site_mask.T
    cross_products = (weight * gap) @ site.T
    rss_after = rss_before - 2 * np.abs(cross_products) + weight @ (site**2).T
    unexplained = (
        np.divide(
            rss_after, rss_before, out=np.ones_like(rss_after), where=rss_before > 0
        )
        .round(9)
        .clip(0)
    )
    sign = np.where(cross_products < 0, -1, 1).astype(np.int32)
    dof = overlap_days - gaps["groups"].to_numpy()[:, None]
    gap_mean = gaps["level"].to_numpy()[:, None]
    eligible = (overlap_days >= MIN_DAYS) & (
        dof.clip(0) * (1 - unexplained) > MIN_SIGNIFICANCE**2 * unexplained
    )
    reduces_gap = (sign > 0) & (
        np.abs(gap_mean - sites["level"].to_numpy()) < np.abs(gap_mean)
    )
    eligible &= reduces_gap | (unexplained <= 0.5)
    total_rss = (weight * gap**2).sum(axis=1, keepdims=True)
    explained = np.divide(
        rss_before - rss_after,
        total_rss,
        out=np.zeros_like(rss_after),
        where=total_rss > 0,
    )
    unexplained = (1 - explained).round(9).clip(0)

    site_indices = {
        site_id: index for index, site_id in enumerate(sites["pubob_id"].to_pylist())
    }
    for row, selected_ids in enumerate(gaps["taken"].to_pylist()):
        eligible[
            row,
            [
                site_indices[site_id]
                for site_id in selected_ids
                if site_id in site_indices
            ],
        ] = False
    rows = np.flatnonzero(eligible.any(axis=1))
    best = np.where(eligible, unexplained, np.inf)[rows].argmin(axis=1)
    return pa.table(
        {
            "total_id": gaps["pubob_id"].take(rows),
            "member_id": sites["pubob_id"].take(best),
            "sign": sign[rows, best],
            "days": overlap_days[rows, best].astype(np.int64),
            "mean_mcm": sites["level"].take(best),
            "variance_left": unexplained[rows, best],
        }
    )


def _assign_tiles(
    series: DataFrame, hash_axis: str, replicate_axis: str, blocks: dict[str, int]
) -> DataFrame:
    return series.selectExpr(
        "*",
        f"pmod(hash(pubob_id), {blocks[hash_axis]}) AS {hash_axis}",
        f"explode(sequence(0, {blocks[replicate_axis] - 1})) AS {replicate_axis}",
    )


def _find_best_sites(gaps: DataFrame, sites: DataFrame, site_count: int) -> DataFrame:
    blocks = {"row": gaps.count() // TILE_GAPS + 1, "col": site_count // TILE_SITES + 1}
    tiles = _assign_tiles(gaps, "row", "col", blocks).unionByName(
        _assign_tiles(sites, "col", "row", blocks), allowMissingColumns=True
    )
    candidates = tiles.groupBy("row", "col").applyInArrow(
        _find_best_sites_in_tile, _MATCH_SCHEMA
    )
    return keep_first(candidates, ["total_id"], ["variance_left", "member_id"])


def _search_members(
    gaps: DataFrame, packed_gaps: DataFrame, sites: DataFrame, flows: DataFrame
) -> DataFrame:
    """Run forward selection per gap, returning each site with its ``step`` and remaining gap."""
    site_count, step_results = sites.count(), []
    packed_gaps = packed_gaps.withColumn("taken", array().cast("ARRAY<STRING>"))
    for step in count(1):
        active_gaps = packed_gaps.where(
            f"size > {NOISE_MCM} AND size(days) >= {MIN_DAYS}"
        )
        best_sites = eager_checkpoint(
            _find_best_sites(active_gaps, sites, site_count)
        ).withColumn("step", lit(step))
        if best_sites.isEmpty():
            empty_result = best_sites.selectExpr("*", "double(NULL) AS remaining_mcm")
            return reduce(DataFrame.unionByName, step_results, empty_result)

        new_members = best_sites.selectExpr("total_id", "member_id AS pubob_id", "sign")
        selected = active_gaps.join(
            best_sites.selectExpr("total_id AS pubob_id", "member_id"), "pubob_id"
        )
        selected = selected.selectExpr(
            "pubob_id", "array_append(taken, member_id) AS taken"
        )
        gaps = written(
            _with_baseline(
                _subtract_members(
                    gaps.join(selected, "pubob_id", "left_semi"), new_members, flows
                )
            )
        )
        packed_gaps = written(_with_residual_size(gaps).join(selected, "pubob_id"))
        remaining = packed_gaps.selectExpr(
            "pubob_id AS total_id", "size AS remaining_mcm"
        )
        step_results.append(best_sites.join(remaining, "total_id"))


def discover_members(
    current: DataFrame, catalogue: DataFrame, links: DataFrame
) -> DataFrame:
    """Return one row per total and discovered site, or one with a null site if none was found.

    A total is an item with members, or one described as a total or an aggregate. A site is any
    other series that is not known to be a stock, price or capacity. ``sign`` is -1 for a site that
    the total subtracts, or that is incorrectly linked to it. ``gap_mcm`` is the typical size of the
    daily gap before the search, and ``remaining_mcm`` is its size after this row's ``step``.

    The total's ``outcome`` is ``no_figures``, ``no_gap``, ``too_few_days``, ``no_site_stands_out``,
    ``partly_explained`` or ``explained``. A site is detected only if it explains enough of the
    gap's variance (about 20% with six months of data), so a gap made up of many equally sized sites
    needs more days. Matches are confirmed only when the gap is fully explained: a site driven by
    the same weather can be a proxy for any of the total's ``mute_members``, which have no volume on
    any day.
    """
    ship_library(current.sparkSession)
    figures = current.selectExpr(
        "pubob_id", "gas_day", "value_mcm AS mcm", "0D AS doubt"
    ).dropna()
    variance_expr = (
        "var_pop(IF(tame, mcm, NULL)) OVER (PARTITION BY pubob_id, alike) AS variance"
    )
    figures = written(_with_baseline(figures).selectExpr("*", variance_expr))
    flows = figures.where("tame")
    members = filter_links(links, "member").where("pubob_id != linked_id")
    totals = _get_total_ids(catalogue, members)
    known_members = members.selectExpr(
        "pubob_id AS total_id", "linked_id AS pubob_id", "1 AS sign"
    )
    non_site_ids = totals.union(
        catalogue.where("value_type != 'flow'").select("pubob_id")
    )
    gaps, sites = run_concurrently(
        lambda: written(
            _with_baseline(
                _subtract_members(
                    figures.join(totals, "pubob_id"), known_members, flows
                )
            )
        ),
        lambda: written(
            _pack_series(flows.join(non_site_ids, "pubob_id", "left_anti"))
        ),
    )
    packed_gaps = written(_with_residual_size(gaps))
    gap_sizes = packed_gaps.selectExpr(
        "pubob_id", "size AS gap_mcm", "size(days) AS gap_days"
    )
    members_without_data = known_members.join(
        figures.select("pubob_id").distinct(), "pubob_id", "left_anti"
    )
    min_remaining = "min(remaining_mcm) OVER (PARTITION BY total_id)"
    return (
        totals.join(gap_sizes, "pubob_id", "left")
        .withColumnRenamed("pubob_id", "total_id")
        .join(members_without_data.groupBy("total_id").count(), "total_id", "left")
        .join(_search_members(gaps, packed_gaps, sites, flows), "total_id", "left")
        .join(
            catalogue.selectExpr("pubob_id AS member_id", "key_name"),
            "member_id",
            "left",
        )
        .selectExpr(
            "total_id",
            f"""CASE WHEN gap_mcm IS NULL THEN 'no_figures'
                     WHEN gap_mcm <= {NOISE_MCM} THEN 'no_gap'
                     WHEN gap_days < {MIN_DAYS} THEN 'too_few_days'
                     WHEN member_id IS NULL THEN 'no_site_stands_out'
                     WHEN {min_remaining} > {EXPLAINED_SHARE} * gap_mcm THEN 'partly_explained'
                     ELSE 'explained' END AS outcome""",
            "coalesce(count, 0) AS mute_members",
            "step",
            "member_id",
            "key_name",
            "sign",
            "days",
            "round(mean_mcm, 6) AS mean_mcm",
            "round(1 - variance_left, 6) AS variance_explained",
            "round(gap_mcm, 6) AS gap_mcm",
            "round(remaining_mcm, 6) AS remaining_mcm",
        )
    )

"""Detect duplicate items that report the same gas flow under different ids or units.

Two items match in a week if they have equal, non-zero values on all seven days; that week of
values is a *signature*. Blocking avoids comparing items pairwise:

* Items with the same shared signatures are deduplicated into one *profile*, so exact duplicates
  add no comparisons.
* Duplicates that each lack a few days have different profiles, but usually share their most
  frequent signatures. Those are the *core*, and profiles with the same core form a *family*.
  If two cores match, every item in one family matches every item in the other.
* Only profiles or families that share a signature become candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, expr

from gasledger.functions.columns import exprs, with_costly_columns
from gasledger.operators.graphs import connected_components
from gasledger.operators.skew import fan_out, join_summary
from gasledger.workspace import eager_checkpoint

MATCH_DECIMALS = 5
MIN_WEEKS = 2
CORE_SPARE_WEEKS = 5

# Joins on a hot key are salted into tiles of about this many rows, each handled by one task.
_TILE_ROWS = 200
_MAX_TILES = 1024


def _build_weekly_signatures(current: DataFrame) -> DataFrame:
    flows = current.selectExpr(
        "pubob_id",
        "trunc(gas_day, 'week') AS week",
        "weekday(gas_day) AS day",
        f"nullif(round(value_mcm, {MATCH_DECIMALS}), 0D) AS mcm",
    )
    day_exprs = ", ".join(f"max(mcm) FILTER (WHERE day = {day})" for day in range(7))
    weeks = flows.groupBy("pubob_id", "week").agg(
        *exprs(f"array({day_exprs}) AS flows", "count(mcm) AS flowing_days")
    )
    return weeks.where("flowing_days = 7").drop("flowing_days")


def _build_item_profiles(current: DataFrame, min_weeks: int) -> DataFrame:
    """Assign a ``profile`` to each item with at least ``min_weeks`` shared signatures.

    ``copies`` is the number of items in the profile. To rule out hash collisions, a signature is
    identified by its week and smallest item id, and a profile by its smallest item id. An item has
    at most one signature per calendar week; signatures are sorted by ascending frequency.
    """
    signatures = _build_weekly_signatures(current)
    shared_signatures = (
        signatures.groupBy("week", "flows")
        .agg(*exprs("count(*) AS holders", "min(pubob_id) AS least_holder"))
        .where("holders > 1")
    )
    items = (
        join_summary(signatures, shared_signatures, ["week", "flows"])
        .groupBy("pubob_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(holders, week, least_holder))) AS signatures"
            )
        )
        .where(F.size("signatures") >= min_weeks)
    )
    profiles = items.groupBy("signatures").agg(
        *exprs("min(pubob_id) AS profile", "count(*) AS copies")
    )
    return eager_checkpoint(join_summary(items, profiles, ["signatures"]))


def _build_prefix_probes(profiles: DataFrame, min_weeks: int) -> DataFrame:
    """Explode each profile into one row per prefix ``signature``, with the profile as ``holder``.

    This is prefix filtering: two sorted lists with ``k`` entries in common share one before their
    last ``k - 1``, so each profile's most frequent signatures can be left out of the join.
    """
    prefix = f"slice(signatures, 1, size(signatures) - {min_weeks - 1})"
    preceding = "slice(signatures, greatest(place - 2, 1), least(place, 3))"
    return profiles.selectExpr(
        "*", f"posexplode({prefix}) AS (place, signature)"
    ).selectExpr(
        "*",
        f"struct(profile AS id, copies, signatures, {preceding} AS just_before) AS holder",
    )


def _tile_count_expr(size: str) -> str:
    return f"CAST(least(ceil({size} / {_TILE_ROWS}), {_MAX_TILES}) AS INT)"


def _join_tiles(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Repartition for a fan-out join, since Spark would otherwise size tasks by input alone."""
    num_partitions = left.sparkSession.sparkContext.defaultParallelism
    return left.repartition(num_partitions, *key).join(right, key)


def _find_candidate_pairs(probes: DataFrame) -> DataFrame:
    """Self-join the probes into pairs ``a`` and ``b`` of distinct ids, one per shared signature."""
    tiles = _tile_count_expr("signature.holders")
    left = probes.selectExpr(
        "holder AS a", "signature", f"pmod(hash(holder.id), {tiles}) AS tile"
    )
    right = probes.selectExpr(
        "holder AS b", "signature", f"explode(sequence(0, {tiles} - 1)) AS tile"
    )
    return _join_tiles(left, right, ["signature", "tile"]).where("a.id < b.id")


def _verify_candidate_pairs(candidates: DataFrame, min_weeks: int) -> DataFrame:
    """Return the distinct candidate pairs with at least ``min_weeks`` signatures in ``common``.

    A pair is kept only at its first common signature. Checking the few preceding signatures for
    overlap prunes nearly all its duplicates without comparing the full lists.
    """
    pruned = candidates.where("NOT arrays_overlap(a.just_before, b.just_before)")
    common = array_intersect("a.signatures", "b.signatures")
    return with_costly_columns(pruned, common=common).where(
        f"signature = array_min(common) AND size(common) >= {min_weeks}"
    )


def find_matching_pairs(current: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Return every pair of items that match in at least ``min_weeks`` weeks.

    Profiles are expanded to item pairs only in the last step, where each pair is an output row.
    With many duplicates, prefer ``find_matching_groups``, which returns one row per item.
    """
    items = _build_item_profiles(current, min_weeks)
    profiles = items.where("pubob_id = profile")
    matches = (
        _verify_candidate_pairs(
            _find_candidate_pairs(_build_prefix_probes(profiles, min_weeks)), min_weeks
        )
        .select("a.id", "a.copies", "b.id", "b.copies", "common")
        .union(profiles.select("profile", "copies", "profile", "copies", "signatures"))
        .toDF("source", "source_copies", "target", "target_copies", "common")
        .selectExpr(
            "source",
            "target",
            "CAST(size(common) AS BIGINT) AS matching_weeks",
            "array_min(common.week) AS first_week",
            "array_max(common.week) AS last_week",
            f"explode(sequence(0, {_tile_count_expr('source_copies')} - 1)) AS source_tile",
            f"{_tile_count_expr('target_copies')} AS target_tiles",
        )
    )

    def get_members(side: str) -> DataFrame:
        return items.selectExpr(
            f"profile AS {side}",
            f"pmod(hash(pubob_id), {_tile_count_expr('copies')}) AS {side}_tile",
            f"pubob_id AS {side}_id",
        )

    sources = matches.join(get_members("source"), ["source", "source_tile"]).selectExpr(
        "*", "explode(sequence(0, target_tiles - 1)) AS target_tile"
    )
    return (
        _join_tiles(sources, get_members("target"), ["target", "target_tile"])
        .where("source != target OR source_id < target_id")
        .selectExpr(
            "least(source_id, target_id) AS id_a",
            "greatest(source_id, target_id) AS id_b",
            "matching_weeks",
            "first_week",
            "last_week",
        )
    )


def _with_family(profiles: DataFrame, min_weeks: int) -> DataFrame:
    """Add a ``family`` struct to each profile, usable as a ``holder`` of the core signatures."""
    core_size = min_weeks + CORE_SPARE_WEEKS
    with_core = profiles.selectExpr(
        "*", f"slice(reverse(signatures), 1, {core_size}) AS core"
    )
    families = with_core.groupBy("core").agg(
        expr(
            "struct(min(profile) AS id, sum(copies) AS copies, core AS signatures) AS family"
        )
    )
    return eager_checkpoint(join_summary(with_core, families, ["core"]).drop("core"))


def _get_match_endpoints(profiles: DataFrame, min_weeks: int) -> DataFrame:
    """Return all cross-family matches, each as an ``ends`` array of two endpoints.

    An endpoint holds a family id and the number of matching items on the other side. If the cores
    alone do not establish a match, the families are compared profile by profile, and the endpoint
    also identifies the ``profile`` it applies to.
    """
    probes = _build_prefix_probes(profiles, min_weeks)
    pairs = _find_candidate_pairs(
        probes.selectExpr("family AS holder", "signature").distinct()
    )
    cores_match = expr(
        f"size(array_intersect(a.signatures, b.signatures)) >= {min_weeks}"
    )
    family_matches = pairs.where(cores_match).selectExpr(
        """array(struct(a.id AS family_id, string(NULL) AS profile, b.copies AS partners),
                 struct(b.id AS family_id, string(NULL) AS profile, a.copies AS partners))"""
    )

    candidates = pairs.where(~cores_match).selectExpr(
        "a.id AS of_a", "b.id AS of_b", "signature"
    )
    for side in "ab":
        side_probes = probes.selectExpr(
            f"family.id AS of_{side}", "signature", f"holder AS {side}"
        )
        candidates = candidates.join(side_probes, [f"of_{side}", "signature"])
    profile_matches = _verify_candidate_pairs(candidates, min_weeks).selectExpr(
        """array(struct(of_a AS family_id, a.id AS profile, b.copies AS partners),
                 struct(of_b AS family_id, b.id AS profile, a.copies AS partners))"""
    )
    return eager_checkpoint(
        family_matches.distinct().union(profile_matches).toDF("ends")
    )


def find_matching_groups(current: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Group items by transitive matches, which also links a retired series to its successor."""
    items = _build_item_profiles(current, min_weeks)
    profiles = _with_family(items.where("pubob_id = profile"), min_weeks)
    matches = _get_match_endpoints(profiles, min_weeks)

    edges = matches.selectExpr(
        "ends[0].family_id AS source", "ends[1].family_id AS target"
    )
    endpoints = matches.selectExpr("inline(ends)")
    family_stats = (
        endpoints.groupBy("family_id")
        .agg(expr("sum(partners) FILTER (WHERE profile IS NULL) AS shared_partners"))
        .join(
            connected_components(edges).toDF("family_id", "root"), "family_id", "left"
        )
    )
    profile_stats = endpoints.groupBy("profile").agg(
        expr("sum(partners) AS own_partners")
    )
    members = profiles.selectExpr(
        "profile", "family.id AS family_id", "family.copies - 1 AS kin"
    )
    groups = (
        join_summary(members, family_stats, ["family_id"], "left")
        .join(profile_stats, "profile", "left")
        .selectExpr(
            "profile",
            "coalesce(root, family_id) AS group_id",
            "kin + coalesce(shared_partners, 0) + coalesce(own_partners, 0) AS direct_matches",
        )
        .where("direct_matches > 0")
    )
    matched = eager_checkpoint(
        join_summary(items.select("pubob_id", "profile"), groups, ["profile"])
    )
    sizes = matched.groupBy("group_id").agg(expr("count(*) AS group_size"))
    return join_summary(matched, sizes, ["group_id"]).select(
        "pubob_id", "group_id", "group_size", "direct_matches"
    )


def find_duplicates_in_models(
    current: DataFrame, groups: DataFrame, models: DataFrame
) -> DataFrame:
    """Find official model members that have duplicates, and count the copies each model uses.

    ``counts_twice`` is true if a member and another copy in its model both have non-zero flow on
    the same day, which never happens for a retired series and its successor.
    """
    official = models.where("tier = 0").select("model_name", "pubob_id").distinct()
    members = official.join(groups, "pubob_id")
    group_key = ["model_name", "group_id"]
    member_key = ["model_name", "pubob_id"]
    sizes = members.groupBy(*group_key).agg(expr("count(*) AS copies_used"))
    members = eager_checkpoint(join_summary(members, sizes, group_key))

    nonzero_days = current.where("value_mcm != 0").select("pubob_id", "gas_day")
    days = fan_out(
        nonzero_days, members.where("copies_used > 1").select(*group_key, "pubob_id")
    )
    overlaps = days.groupBy(*group_key, "gas_day").count().where("count > 1")
    double_counts = (
        join_summary(days, overlaps, [*group_key, "gas_day"])
        .groupBy(*member_key)
        .count()
    )
    return members.join(double_counts, member_key, "left").selectExpr(
        *member_key,
        "group_id",
        "group_size",
        "copies_used",
        "count IS NOT NULL AS counts_twice",
    )

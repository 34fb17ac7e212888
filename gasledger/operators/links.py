"""Filter and reshape the known links between items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def filter_links(links: DataFrame, *kinds: str) -> DataFrame:
    """Return the distinct ``(pubob_id, link_kind, linked_id)`` links of the given kinds."""
    filtered = links.where(col("link_kind").isin(*kinds))
    return filtered.select("pubob_id", "link_kind", "linked_id").distinct()


def get_linked_items(links: DataFrame, *kinds: str) -> DataFrame:
    """Return the items at both endpoints of links of the given kinds, including duplicates."""
    filtered = links.where(col("link_kind").isin(*kinds))
    return filtered.selectExpr("explode(array(pubob_id, linked_id)) AS pubob_id")


def explode_link_endpoints(links: DataFrame, kind: str) -> DataFrame:
    """Explode each link (``from_id``, ``to_id``) into two rows, one per endpoint ``pubob_id``.

    A single join on ``pubob_id`` then fetches the figures for both endpoints, which are
    distinguished by ``is_linked``.
    """
    return filter_links(links, kind).selectExpr(
        "pubob_id AS from_id",
        "linked_id AS to_id",
        "stack(2, pubob_id, false, linked_id, true) AS (pubob_id, is_linked)",
    )


def get_link_roles(links: DataFrame, *kinds: str) -> DataFrame:
    """Return the items linked to each ``from_id`` with their ``role``, plus itself as ``self``."""
    filtered = links.where(col("link_kind").isin(*kinds))
    return filtered.selectExpr(
        "pubob_id AS from_id",
        "stack(2, pubob_id, 'self', linked_id, link_kind) AS (pubob_id, role)",
    ).distinct()

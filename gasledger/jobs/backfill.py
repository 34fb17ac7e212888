"""Backfill gaps in the log from the gas feed."""

from __future__ import annotations

import logging

from pyspark.sql.functions import collect_set, count, struct

from gasledger.jobs.refresh import (
    cache_parsed_responses,
    land_responses,
    quarantine_failures,
)
from gasledger.operators.log_quality import find_date_gaps
from gasledger.operators.merges import collect_distinct_days, keep_first
from gasledger.operators.revisions import with_mcm
from gasledger.settings import Settings
from gasledger.sources import gas_feed
from gasledger.sources.fetching import Source, gas_requests_for
from gasledger.sources.responses import ARRIVAL_ORDER
from gasledger.store import Store, WriteSummary, specs
from gasledger.workspace import eager_checkpoint

logger = logging.getLogger(__name__)

_GAP_COLUMNS = ["pubob_id", "date_from", "date_to"]
_RESPONSE_COLUMNS = (
    "response_id",
    "pubob_id",
    "fetched_at",
    "http_status",
    "error_text",
    "body",
)
_IN_GAP_CONDITION = (
    "exists(spans, span -> gas_day BETWEEN span.covers_from AND span.covers_to)"
)


def backfill(
    store: Store, source: Source, settings: Settings | None = None
) -> WriteSummary:
    """Fetch the missing date ranges of each active daily item and append the records to the log.

    Records are kept only for days that were both requested and covered by their response, so days
    already in the log never change. Failed responses are quarantined, and unanswered requests stay
    in the landing table with no attempt recorded. Neither blocks the other requests.
    """
    settings = store.settle(settings)
    log = store.table(specs.GAS_LOG)
    catalogue = store.table(specs.CATALOGUE).read()
    gaps = eager_checkpoint(find_date_gaps(log.stored(), catalogue))
    land_responses(store, source, gas_requests_for(gaps))
    landed = store.table(specs.LANDED_RESPONSES).stored(
        collect_distinct_days(gaps, "date_to")
    )
    landed = landed.join(gaps, _GAP_COLUMNS, "left_semi")
    response_counts = landed.groupBy(*_GAP_COLUMNS).agg(
        count("response_id").alias("answers")
    )
    if unanswered_count := response_counts.where("answers = 0").count():
        logger.warning(
            "%s requests of the backfill were not answered", unanswered_count
        )

    # One response can serve several requests, so deduplicate to parse it only once.
    responses = keep_first(
        landed.where("response_id IS NOT NULL").select(
            *_RESPONSE_COLUMNS, "covers_from", "covers_to"
        ),
        ["response_id", "pubob_id"],
        ["covers_from"],
        spans=collect_set(struct("covers_from", "covers_to")),
    )
    with cache_parsed_responses(
        gas_feed.parse_responses(responses, catalogue)
    ) as parsed:
        quarantine_failures(store, parsed, specs.FAILED_GAS_RESPONSES)
        gap_revisions = gas_feed.revisions(parsed, "spans").where(_IN_GAP_CONDITION)
        return log.write(with_mcm(gap_revisions, settings.gwh_per_mcm), ARRIVAL_ORDER)

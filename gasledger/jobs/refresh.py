"""The refresh job: fetch both feeds, land the raw responses, and load the new records."""

from __future__ import annotations

import logging
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from gasledger.functions.columns import exprs
from gasledger.functions.days import GasDays
from gasledger.operators.catalogue import active_items
from gasledger.operators.generation import (
    READING_KEY,
    get_first_deliveries,
    filter_gas_fired,
)
from gasledger.operators.merges import get_new_rows
from gasledger.operators.revisions import with_mcm
from gasledger.settings import Settings
from gasledger.sources import gas_feed, generation_feed
from gasledger.sources.fetching import Source, prepare_requests
from gasledger.sources.responses import ARRIVAL_ORDER, LOADED, has_failed, record_count
from gasledger.store import Store, TableSpec, WriteSummary, specs
from gasledger.workspace import cached, eager_checkpoint, run_concurrently, written

logger = logging.getLogger(__name__)

COUNT_COLUMNS = ("written", "already_known", "failed_responses")


def land_responses(store: Store, source: Source, requests: DataFrame) -> WriteSummary:
    """Send the requests once and store the raw responses, including failures."""
    responses = written(source.answer(prepare_requests(requests)))
    return store.table(specs.LANDED_RESPONSES).write(responses)


def read_landed_responses(
    store: Store, feed: str, end_days: GasDays | None = None
) -> DataFrame:
    """Read a feed's landed responses, optionally only for requests ending on ``end_days``."""
    responses = store.table(specs.LANDED_RESPONSES).stored(end_days)
    return responses.where((col("feed") == feed) & isnotnull("response_id"))


def cache_parsed_responses(parsed_df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache parsed responses to avoid reparsing. Only failed responses retain their body."""
    return cached(parsed_df.withColumn("body", when(has_failed(), col("body"))))


def quarantine_failures(
    store: Store, parsed_df: DataFrame, spec: TableSpec
) -> WriteSummary:
    """Write failed responses, with their reason and body, to a quarantine table for review."""
    summary = store.table(spec).write(
        parsed_df.where(has_failed()), now=col("fetched_at")
    )
    if summary.written:
        logger.warning("%s responses were set aside in %s", summary.written, spec.name)
    return summary


def _store_generation(store: Store, parsed_df: DataFrame) -> WriteSummary:
    quarantine_failures(store, parsed_df, specs.FAILED_GENERATION_RESPONSES)
    readings = filter_gas_fired(generation_feed.readings(parsed_df, "fetched_at"))
    return store.table(specs.GENERATION).write(
        readings, ARRIVAL_ORDER, col("fetched_at")
    )


def _store_gas(store: Store, parsed_df: DataFrame, settings: Settings) -> WriteSummary:
    quarantine_failures(store, parsed_df, specs.FAILED_GAS_RESPONSES)
    revisions = with_mcm(gas_feed.revisions(parsed_df), settings.gwh_per_mcm)
    return store.table(specs.GAS_LOG).write(revisions, ARRIVAL_ORDER)


def refresh_generation(store: Store, responses: DataFrame) -> WriteSummary:
    """Upsert gas-fired readings from landed responses, keeping the latest arrival per key."""
    with cache_parsed_responses(
        generation_feed.parse_responses(responses)
    ) as parsed_df:
        return _store_generation(store, parsed_df)


def refresh_gas_log(
    store: Store,
    responses: DataFrame,
    catalogue: DataFrame,
    settings: Settings | None = None,
) -> WriteSummary:
    """Append new revisions from the landed responses of active items."""
    settings = store.settle(settings)
    with cache_parsed_responses(
        gas_feed.parse_responses(responses, catalogue)
    ) as parsed_df:
        return _store_gas(store, parsed_df, settings)


def _refresh_and_count_generation(store: Store, responses: DataFrame) -> DataFrame:
    existing_df = store.table(specs.GENERATION).stored()
    with cache_parsed_responses(
        generation_feed.parse_responses(responses)
    ) as parsed_df:
        # A key counts as new only in its first response, as if responses were written sequentially.
        first_deliveries = get_first_deliveries(
            filter_gas_fired(generation_feed.readings(parsed_df)), "response_id"
        )
        new_counts = get_new_rows(
            first_deliveries, existing_df, READING_KEY
        ).selectExpr("count", "false AS failed")
        counts = eager_checkpoint(
            new_counts.union(parsed_df.select(lit(0), has_failed())).selectExpr(
                "'generation' AS scope",
                "coalesce(sum(count), 0) AS written",
                "count_if(failed) AS failed_responses",
            )
        )
        summary = _store_generation(store, parsed_df)
    return counts.withColumn(
        "already_known", summary.written + summary.updated - col("written")
    )


def _refresh_and_count_gas(
    store: Store, responses: DataFrame, settings: Settings
) -> DataFrame:
    catalogue = store.table(specs.CATALOGUE).read()
    with cache_parsed_responses(
        gas_feed.parse_responses(responses, catalogue)
    ) as parsed_df:
        written_counts = (
            _store_gas(store, parsed_df, settings).rows.groupBy("pubob_id").count()
        )
        received_counts = parsed_df.groupBy("pubob_id").agg(
            F.sum(record_count()).alias("records"),
            count_if(has_failed()).alias("failed_responses"),
        )
        return eager_checkpoint(
            active_items(catalogue)
            .join(received_counts, "pubob_id", "left")
            .join(written_counts, "pubob_id", "left")
            .fillna(0, ["records", "failed_responses", "count"])
            .selectExpr(
                "'item' AS scope",
                "pubob_id",
                "key_name",
                "frequency",
                f"""CASE WHEN records > 0 THEN '{LOADED}'
                         WHEN failed_responses > 0 THEN 'failed'
                         ELSE 'no_data' END AS outcome""",
                "count AS written",
                "records - count AS already_known",
                "failed_responses",
            )
        )


def refresh(
    store: Store,
    gas_responses: DataFrame,
    generation_responses: DataFrame,
    settings: Settings | None = None,
) -> DataFrame:
    """Load both feeds and report what this run wrote.

    The report has one row per active item, their sum (``gas_total``), and one for ``generation``.
    """
    settings = store.settle(settings)
    store.create_tables()
    generation_counts, item_counts = run_concurrently(
        lambda: _refresh_and_count_generation(store, generation_responses),
        lambda: _refresh_and_count_gas(store, gas_responses, settings),
    )
    sum_exprs = (f"coalesce(sum({name}), 0) AS {name}" for name in COUNT_COLUMNS)
    totals = item_counts.agg(*exprs("'gas_total' AS scope", *sum_exprs)).unionByName(
        generation_counts
    )
    return item_counts.unionByName(totals, allowMissingColumns=True)

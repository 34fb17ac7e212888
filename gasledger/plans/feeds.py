"""Queries that fetch from the feeds, validate the responses and ingest their records."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, expr, lit

from gasledger.inputs import Inputs
from gasledger.jobs import imports, refresh
from gasledger.jobs.backfill import backfill
from gasledger.operators import generation, log_quality
from gasledger.operators.merges import LINEAGE_COLUMNS, collect_distinct_days
from gasledger.operators.revisions import REVISION_KEY, VALUE_COLUMNS, mark_latest
from gasledger.plans import create_store
from gasledger.sources import fetching, gas_feed, generation_feed
from gasledger.sources.responses import (
    ARRIVAL_ORDER,
    explode_records,
    summarize_responses,
)
from gasledger.store import TableSpec, specs
from gasledger.workspace import eager_checkpoint, estimated_bytes, run_concurrently

RUN_DAY = date(2026, 4, 14)
LIVE_FEEDS_SETTING = "spark.gasledger.liveFeeds"


def refresh_request_plan(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    lookback_days: int = fetching.LOOKBACK_DAYS,
) -> DataFrame:
    """Build the requests for a refresh: one for generation and one per active item."""
    plan = fetching.request_plan(
        Inputs(spark, data_dir).catalogue, run_day, lookback_days
    )
    return plan.drop("date_from", "date_to")


def backfill_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges needed to backfill gaps in active daily items."""
    inputs = Inputs(spark, data_dir)
    return log_quality.find_date_gaps(inputs.log, inputs.catalogue)


def backfill_gas_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the gas log from stored responses and return the inserted revisions."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    run_concurrently(
        lambda: store.table(specs.GAS_LOG).replace_all(inputs.log),
        lambda: store.table(specs.CATALOGUE).replace_all(inputs.catalogue),
    )
    inserted = backfill(store, fetching.HistorySource(inputs.backfill_responses)).rows
    return mark_latest(inserted).select(
        *REVISION_KEY,
        *VALUE_COLUMNS,
        "value_mcm",
        "quality_indicator",
        "is_latest",
        *LINEAGE_COLUMNS,
        "response_id",
    )


def lookback_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the revisions that each lookback window would miss."""
    inputs = Inputs(spark, data_dir)
    return log_quality.count_lookback_misses(inputs.log, inputs.catalogue)


def live_feed_fetch(
    spark: SparkSession,
    data_dir: str,
    run_day: date | None = None,
    lookback_days: int = fetching.LOOKBACK_DAYS,
    live: fetching.HttpSource = fetching.HttpSource(),
) -> DataFrame:
    """Send one refresh's requests to both feeds and return the raw landed responses.

    Requests go to ``live``, which configures the endpoints and task count, only if
    ``spark.gasledger.liveFeeds`` is true. Otherwise they are replayed from the responses in
    ``data_dir``. The ``source`` column records which mode was used.
    """
    inputs = Inputs(spark, data_dir)
    if spark.conf.get(LIVE_FEEDS_SETTING, "false").lower() == "true":
        source_name = "http"
        default_day = date.today()
        source = live
    else:
        source_name, default_day = "replay", RUN_DAY
        source = fetching.ReplaySource(
            inputs.gas_responses, inputs.generation_responses
        )
    requests = fetching.request_plan(
        inputs.catalogue, run_day or default_day, lookback_days
    )
    landed = refresh.land_responses(create_store(spark), source, requests).rows
    return landed.select(
        lit(source_name).alias("source"), *specs.LANDED_RESPONSES.columns
    )


def feed_fanout_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each active item's request for each past run day and report the outcome."""
    inputs = Inputs(spark, data_dir)
    responses = inputs.gas_responses
    requests = fetching.gas_requests(
        inputs.catalogue, collect_distinct_days(responses, "date_to")
    )
    source = fetching.ReplaySource(responses, verbatim=True)
    landed = refresh.land_responses(create_store(spark), source, requests)
    return summarize_responses(gas_feed.parse_responses(landed.rows)).select(
        expr("date_to AS run_day"),
        "pubob_id",
        "attempts",
        "response_id",
        expr("IF(attempts = 0, 'unanswered', outcome) AS outcome"),
        "records",
    )


def _validate_responses(
    parsed: DataFrame, quarantine_spec: TableSpec, *id_cols: str
) -> DataFrame:
    with refresh.cache_parsed_responses(summarize_responses(parsed)) as outcomes:
        refresh.quarantine_failures(
            create_store(parsed.sparkSession), outcomes, quarantine_spec
        )
        return eager_checkpoint(outcomes.select(*id_cols, "outcome", "records"))


def gas_response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify gas responses as valid, empty or failed (with a reason) and quarantine failures."""
    parsed = gas_feed.parse_responses(Inputs(spark, data_dir).gas_responses)
    return _validate_responses(
        parsed, specs.FAILED_GAS_RESPONSES, "response_id", "pubob_id"
    )


def generation_response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify generation responses as valid, empty or failed and quarantine failures."""
    parsed = generation_feed.parse_responses(
        Inputs(spark, data_dir).generation_responses
    )
    return _validate_responses(parsed, specs.FAILED_GENERATION_RESPONSES, "response_id")


def gas_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid gas responses into typed revisions."""
    parsed = gas_feed.parse_responses(Inputs(spark, data_dir).gas_responses)
    return explode_records(parsed, "pubob_id").select(
        *ARRIVAL_ORDER, *REVISION_KEY, "value_raw", "quality_indicator"
    )


def generation_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid generation responses into typed readings."""
    responses = Inputs(spark, data_dir).generation_responses
    return generation_feed.readings(generation_feed.parse_responses(responses))


def refresh_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify landed gas records as new, duplicate or changed, without writing them."""
    inputs = Inputs(spark, data_dir)
    parsed = gas_feed.parse_responses(inputs.gas_responses, inputs.catalogue)
    return gas_feed.dry_run(explode_records(parsed, "pubob_id"), inputs.log)


def generation_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts, updates and stale overwrites from the landed gas-fired readings."""
    incoming = generation.filter_gas_fired(generation_feed_scan(spark, data_dir))
    history = generation.filter_gas_fired(Inputs(spark, data_dir).readings)
    return generation.preview_upsert(incoming, history, ARRIVAL_ORDER)


def refresh_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed responses into the history and return the stored gas-fired readings."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    imports.import_readings(store, inputs.readings)
    refresh.refresh_generation(store, inputs.generation_responses)
    return store.table(specs.GENERATION).read()


def upsert_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether upserting the landed responses rewrote each settlement date's files."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    table = store.table(specs.GENERATION)
    imports.import_readings(store, inputs.readings)
    before = table.files()
    refresh.refresh_generation(store, inputs.generation_responses)
    after = table.files()
    unchanged, rewritten = (
        table.rows_of(files) for files in (after & before, after - before)
    )
    return (
        unchanged.withColumn("is_new", lit(False))
        .union(rewritten.withColumn("is_new", lit(True)))
        .groupBy("settlement_date")
        .agg(count("*").alias("readings"), bool_or("is_new").alias("rewritten"))
    )


def refresh_gas_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed responses to the history and return the stored gas log."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    imports.import_log(store, inputs.log)
    refresh.refresh_gas_log(store, inputs.gas_responses, inputs.catalogue)
    log = store.table(specs.GAS_LOG).read()
    return log.select(*REVISION_KEY, *log.drop(*REVISION_KEY).columns)


def refresh_bucketed_log(
    spark: SparkSession, data_dir: str, bucket_bytes: int = 2**28
) -> DataFrame:
    """Append the landed responses to a bucketed log and return the inserted revisions.

    Bucketing avoids reshuffling the stored keys.
    """
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    parallelism = spark.sparkContext.defaultParallelism
    bucket_count = max(estimated_bytes(inputs.log) // bucket_bytes, parallelism)
    store.table(replace(specs.GAS_LOG, buckets=bucket_count)).create()
    imports.import_log(store, inputs.log)
    inserted = refresh.refresh_gas_log(
        store, inputs.gas_responses, inputs.catalogue
    ).rows
    return inserted.select(
        *REVISION_KEY,
        "response_id",
        *VALUE_COLUMNS,
        "value_mcm",
        "quality_indicator",
        "ingested_at",
    )


def refresh_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both feeds and summarise the rows added to the history, per item and in total."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    imports.import_history(store, inputs.catalogue, inputs.log, inputs.readings)
    return refresh.refresh(store, inputs.gas_responses, inputs.generation_responses)

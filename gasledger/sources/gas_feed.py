"""Parse the gas feed: one CSV response per item, with all revisions for the requested days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, expr, size, struct, transform, when

from gasledger.functions.columns import join_null_safe, with_costly_columns
from gasledger.functions.days import is_in_days
from gasledger.functions.numbers import finite_or_null
from gasledger.functions.parsing import parse_day_first, parse_number
from gasledger.operators.catalogue import active_items
from gasledger.operators.merges import (
    compute_batch_stats,
    keep_first,
    with_lineage_timestamps,
)
from gasledger.operators.revisions import REVISION_KEY
from gasledger.operators.skew import lookup, repartition_documents
from gasledger.sources.csv_bodies import (
    has_large_bodies,
    in_pieces,
    is_large_body,
    missing_headers,
    with_csv_records,
    drop_csv_records,
)
from gasledger.sources.responses import (
    ARRIVAL_ORDER,
    FETCH_FAILED,
    LOADED,
    NO_DATA,
    as_single_chunk,
    propagate_chunk_failures,
    explode_records,
    is_http_success,
)
from gasledger.workspace import written

# The feed's CSV header names. The body does not include the item or its unit.
REQUIRED_HEADERS = {
    "gas_day": "Applicable For",
    "applicable_at": "Applicable At",
    "generated_time": "Generated Time",
    "value_raw": "Value",
}
HEADERS = {**REQUIRED_HEADERS, "quality_indicator": "Quality Indicator"}

_HAS_BAD_DATE = """
    array_contains(zip_with(texts, typed, (text, record) ->
        record.gas_day IS NULL AND trim(text.gas_day) != ''
        OR record.applicable_at IS NULL AND trim(text.applicable_at) != ''), true)"""


def _parse_record(text: Column) -> Column:
    return struct(
        parse_day_first(text["gas_day"]).cast("date").alias("gas_day"),
        parse_day_first(text["applicable_at"]).alias("applicable_at"),
        parse_day_first(text["generated_time"]).alias("generated_time"),
        parse_number(text["value_raw"]).alias("value_raw"),
        when(text["quality_indicator"] != "", text["quality_indicator"]).alias(
            "quality_indicator"
        ),
    )


def _parse(responses: DataFrame) -> DataFrame:
    raw = with_csv_records(responses, when(is_http_success(), col("body")), HEADERS)
    outcome = (
        when(~is_http_success(), FETCH_FAILED)
        .when(expr("coalesce(array_size(texts), 0) = 0"), NO_DATA)
        .when(size(missing_headers(REQUIRED_HEADERS.values())) > 0, "bad_header")
        .when(expr(_HAS_BAD_DATE), "bad_date")
        .otherwise(LOADED)
    )
    validated = (
        raw.withColumnRenamed("records", "texts")
        .withColumn("typed", transform("texts", _parse_record))
        .withColumn("verdict", outcome)
    )
    return with_costly_columns(
        validated,
        outcome=col("verdict"),
        records=expr(f"IF(verdict = '{LOADED}', typed, NULL)"),
    ).select(*responses.columns, "outcome", "records")


def parse_responses(
    responses: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Add each response's ``outcome`` and typed ``records``.

    A single unparseable gas day or revision time fails the whole response, since it would store a
    value under the wrong key. An unparseable value or generated time becomes null.

    If a catalogue is given, only responses for active items are kept. Each item's unit is copied
    to ``unit_raw`` so that later catalogue changes do not affect historical data.
    """
    selected = repartition_documents(responses)
    if catalogue is not None:
        units = active_items(catalogue).selectExpr(
            "pubob_id", "native_unit AS unit_raw"
        )
        selected = lookup(selected, units, "pubob_id", salt_by=["response_id"])
    if not has_large_bodies(responses):
        return as_single_chunk(_parse(selected))
    parsed_small = as_single_chunk(_parse(selected.where(~is_large_body())))
    large = selected.where(is_large_body())
    return parsed_small.unionByName(
        propagate_chunk_failures(_parse(in_pieces(large)), large)
    )


def drop_records_before(responses: DataFrame, first_day: Column) -> DataFrame:
    """Remove records with a gas day before ``first_day``, if it is not null, from each ``body``.

    Records without a parseable day are kept, so a response that failed because of one still fails.
    """
    return drop_csv_records(
        responses,
        is_http_success() & first_day.isNotNull(),
        HEADERS["gas_day"],
        lambda text: parse_day_first(text).cast("date") < first_day,
    )


def revisions(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode parsed responses for active items into records timestamped with their fetch time."""
    records = explode_records(
        parsed, "pubob_id", "unit_raw", "fetched_at", *extra_columns
    )
    return with_lineage_timestamps(records, col("fetched_at")).drop("fetched_at")


def dry_run(records: DataFrame, log: DataFrame) -> DataFrame:
    """Classify each record as new (stored), duplicate (skipped) or conflict (dropped) on append.

    For each revision key, the first log row takes precedence, or else the first incoming record.
    """
    records = written(records.select(*REVISION_KEY, "value_raw", *ARRIVAL_ORDER))
    batch_stats = compute_batch_stats(records, REVISION_KEY, "gas_day")
    pruned_log = log.where(is_in_days("gas_day", batch_stats.days) & batch_stats.covers)
    stored = pruned_log.select(*REVISION_KEY, "value_raw", "row_id")
    candidates = stored.unionByName(records, allowMissingColumns=True)
    first_per_key = keep_first(
        candidates, REVISION_KEY, [*ARRIVAL_ORDER, "row_id"]
    ).selectExpr(
        *REVISION_KEY,
        "struct(response_id, record_no) AS holder",
        "value_raw AS held_value",
        "row_id AS stored_row_id",
    )
    classification = (
        when(expr("holder = struct(response_id, record_no)"), "new")
        .when(equal_null("value_raw", finite_or_null("held_value")), "duplicate")
        .otherwise("conflict")
    )
    return join_null_safe(records, first_per_key, REVISION_KEY).select(
        *ARRIVAL_ORDER,
        "pubob_id",
        "gas_day",
        "value_raw",
        classification.alias("verdict"),
        "held_value",
        "stored_row_id",
    )

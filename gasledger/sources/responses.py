"""Shared helpers for the parsed responses of both feeds.

A parsed response has an ``outcome`` and, only if that is ``loaded``, an array of ``records``.
A large loaded response may span several rows, each with a chunk of its records: ``records_before``
is the chunk's offset, and ``record_total`` is the record count of the whole response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from gasledger.workspace import written

LOADED = "loaded"
NO_DATA = "no_data"
FETCH_FAILED = "fetch_failed"

ARRIVAL_ORDER = ("response_id", "record_no")


def is_http_success() -> Column:
    return expr("coalesce(http_status < 400, false)")


def has_failed() -> Column:
    """Return whether a parsed response failed. An empty response is not a failure."""
    return ~col("outcome").isin(LOADED, NO_DATA)


def record_count() -> Column:
    return expr("CAST(coalesce(array_size(records), 0) AS BIGINT)")


def as_single_chunk(parsed: DataFrame) -> DataFrame:
    """Add the chunk offset and record total to rows that each hold a complete response."""
    return parsed.withColumns(
        {"records_before": lit(0), "record_total": record_count()}
    )


def propagate_chunk_failures(chunks: DataFrame, responses: DataFrame) -> DataFrame:
    """Fail the whole response if any of its chunks failed. Only failed responses keep a body."""
    chunks = written(chunks.drop("body"))
    failure_outcome = F.max(when(col("outcome") != LOADED, col("outcome")))
    response_summaries = written(
        chunks.groupBy("response_id").agg(
            failure_outcome.alias("fault"), F.sum(record_count()).alias("record_total")
        )
    )
    loaded = chunks.join(response_summaries.where("fault IS NULL"), "response_id").drop(
        "fault"
    )
    failed = response_summaries.where("fault IS NOT NULL").selectExpr(
        "response_id", "fault AS outcome", "0 AS records_before", "0L AS record_total"
    )
    return loaded.unionByName(
        responses.join(failed, "response_id"), allowMissingColumns=True
    )


def summarize_responses(parsed: DataFrame) -> DataFrame:
    """Return one row per response, with ``records`` replaced by the total record count."""
    return parsed.where("records_before = 0").withColumn("records", col("record_total"))


def explode_records(parsed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per loaded record, numbered from 1 within its response."""
    return parsed.selectExpr("*", "posexplode(records) AS (at, record)").selectExpr(
        "response_id",
        "records_before + at + 1 AS record_no",
        *passthrough_columns,
        "record.*",
    )

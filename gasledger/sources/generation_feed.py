"""Parse the generation feed: JSON arrays of half-hourly readings, top-level or under ``data``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    expr,
    forall,
    format_string,
    from_json,
    get,
    get_json_object,
    isnull,
    lit,
    sha2,
    struct,
    transform,
    when,
)

from gasledger.functions.columns import with_costly_columns
from gasledger.functions.parsing import (
    parse_instant,
    parse_integer,
    parse_iso_date,
    parse_number,
)
from gasledger.operators.generation import with_gas_day
from gasledger.operators.skew import repartition_documents
from gasledger.sources import csv_bodies
from gasledger.sources.responses import (
    FETCH_FAILED,
    LOADED,
    NO_DATA,
    as_single_chunk,
    propagate_chunk_failures,
    explode_records,
    is_http_success,
)

# Raw record schema. Numbers may be quoted or unquoted, so every field is first read as a string.
RECORD_SCHEMA = """STRUCT<settlementDate: STRING, settlementPeriod: STRING, fuelType: STRING,
                   generation: STRING, startTime: STRING, publishTime: STRING>"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_AS_OBJECT = r"""IF(body RLIKE '\\A\\s*\\[', concat('{"data":', body, '}'), body)"""

_HAS_BAD_RECORD = """
    array_contains(zip_with(texts, typed, (text, record) ->
        record.settlement_period IS NULL
        OR record.start_time IS NULL AND text.startTime IS NOT NULL), true)"""


def _is_complete_json() -> Column:
    """Check whether the body is exactly one complete JSON object or array.

    Spark stops parsing after the first JSON value and ignores trailing content. To detect this,
    the body is wrapped in an array followed by a sentinel: its own hash, which it cannot contain.
    The sentinel is the second element only if the body is a single complete value.
    """
    sentinel = sha2("body", 256)
    wrapped = from_json(
        format_string('[%s,"%s"]', "body", sentinel),
        "ARRAY<STRING>",
        _STRICT_JSON_OPTIONS,
    )
    return col("body").rlike(r"\A\s*[\[{]") & (get(wrapped, 1) == sentinel)


def _parse_data_array(element_type: str) -> Column:
    return from_json("document", f"data ARRAY<{element_type}>", _STRICT_JSON_OPTIONS)[
        "data"
    ]


def _parse_record(text: Column) -> Column:
    return struct(
        parse_iso_date(text["settlementDate"]).alias("settlement_date"),
        parse_integer(text["settlementPeriod"]).alias("settlement_period"),
        text["fuelType"].alias("fuel_type"),
        parse_number(text["generation"]).alias("generation_mw"),
        parse_instant(text["startTime"]).alias("start_time"),
        parse_instant(text["publishTime"]).alias("publish_time"),
    )


def _with_raw_records(responses: DataFrame) -> DataFrame:
    """Add ``texts`` (the raw records) and ``if_empty`` (the outcome when there are none)."""
    empty_outcome = (
        when(~is_http_success(), FETCH_FAILED)
        .when(isnull("document"), "bad_json")
        .when(array_size("texts") > 0, None)
        .when(array_size(_parse_data_array("STRING")) > 0, "bad_record")
        .otherwise(NO_DATA)
    )
    return (
        responses.withColumn(
            "document", when(is_http_success() & _is_complete_json(), expr(_AS_OBJECT))
        )
        .withColumn("texts", _parse_data_array(RECORD_SCHEMA))
        .withColumn("if_empty", empty_outcome)
        .drop("document")
    )


def _split_into_chunks(df: DataFrame) -> DataFrame:
    """Chunk and repartition the raw records to parallelize the expensive type conversion."""
    chunk_size = csv_bodies.PIECE_RECORDS
    chunks_expr = f"""inline(transform(
        sequence(0, greatest(array_size(texts) - 1, 0), {chunk_size}),
        at -> struct(at AS records_before, slice(texts, at + 1, {chunk_size}) AS texts)))"""
    return df.selectExpr(*df.drop("body", "texts").columns, chunks_expr).repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )


def _parse_and_validate(df: DataFrame) -> DataFrame:
    outcome = coalesce(
        "if_empty", when(expr(_HAS_BAD_RECORD), "bad_record"), lit(LOADED)
    )
    validated = df.withColumn("typed", transform("texts", _parse_record)).withColumn(
        "verdict", outcome
    )
    return with_costly_columns(
        validated,
        outcome=col("verdict"),
        records=expr(f"IF(verdict = '{LOADED}', typed, NULL)"),
    ).drop("texts", "if_empty", "typed", "verdict")


def without_days_before(responses: DataFrame, first_day: Column) -> DataFrame:
    """Remove records with a settlement date before ``first_day`` from each ``body``.

    A filtered body becomes a top-level array. Records without a parseable date are kept. A body is
    unchanged if ``first_day`` is null, no records are removed, or any element is not an object.
    """

    def should_keep(record: Column) -> Column:
        settlement_date = parse_iso_date(get_json_object(record, "$.settlementDate"))
        return ~(settlement_date < first_day).eqNullSafe(True)

    can_filter = first_day.isNotNull() & is_http_success() & _is_complete_json()
    filtered = (
        responses.withColumn("document", when(can_filter, expr(_AS_OBJECT)))
        .withColumn("_listed", _parse_data_array("STRING"))
        .withColumn("_kept", F.filter("_listed", should_keep))
    )
    has_only_objects = forall("_listed", lambda record: record.startswith("{"))
    has_dropped_records = array_size("_kept") < array_size("_listed")
    filtered_body = when(
        has_only_objects & has_dropped_records,
        format_string("[%s]", array_join("_kept", ",")),
    )
    return filtered.withColumn("body", coalesce(filtered_body, "body")).select(
        *responses.columns
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and typed ``records``.

    A single missing or invalid settlement period, or an unparseable start time, fails the whole
    response.
    """
    repartitioned = repartition_documents(responses)
    if not csv_bodies.has_large_bodies(responses):
        return as_single_chunk(_parse_and_validate(_with_raw_records(repartitioned)))
    large = repartitioned.where(csv_bodies.is_large_body())
    parsed_small = as_single_chunk(
        _parse_and_validate(
            _with_raw_records(repartitioned.where(~csv_bodies.is_large_body()))
        )
    )
    return parsed_small.unionByName(
        propagate_chunk_failures(
            _parse_and_validate(_split_into_chunks(_with_raw_records(large))), large
        )
    )


def readings(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode parsed responses into readings with a gas day, keeping all fuels and duplicates."""
    return with_gas_day(explode_records(parsed, *extra_columns))

"""Parse CSV documents stored one per row, each with its own header and column order.

Spark's CSV reader applies one schema to all files by position. This module instead resolves fields
from each document's own header, within its row and without Python UDFs. Only documents too large
for one task are shuffled, after being split into chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from gasledger.functions.columns import ColumnOrName, with_costly_columns
from gasledger.workspace import estimated_bytes

LONG_BODY_BYTES = 4 * 2**20
PIECE_RECORDS = 10_000

_FIELD_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'


def _lines(body: ColumnOrName) -> Column:
    lines = split(replace(body, lit("\r\n"), lit("\n")), "\n")
    return F.filter(lines, lambda line: trim(line) != "")


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, '(?s)^"(.*)"', "$1"), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _fields(line: Column) -> Column:
    """Split a CSV line into fields. Most lines have no quotes and need only a plain split."""
    quoted = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(quoted, _unquote)).otherwise(
        split(line, ",")
    )


def _with_header(documents: DataFrame, body: ColumnOrName) -> DataFrame:
    return documents.withColumn("_lines", _lines(body)).withColumn(
        "header", transform(_fields(get("_lines", 0)), lambda name: trim(name))
    )


def is_large_body() -> Column:
    return coalesce(octet_length("body"), lit(0)) > LONG_BODY_BYTES


def has_large_bodies(documents: DataFrame) -> bool:
    """Return whether any ``body`` is large enough to split. Small inputs are not scanned."""
    if estimated_bytes(documents) <= LONG_BODY_BYTES:
        return False
    return not documents.where(is_large_body()).isEmpty()


def in_pieces(documents: DataFrame) -> DataFrame:
    """Split each ``body`` into chunks that repeat its header, and repartition them across cores.

    ``records_before`` is the number of records in the document that precede each chunk.
    """

    def build_chunk(offset: Column) -> Column:
        lines = concat(
            F.slice("_lines", 1, 1), F.slice("_lines", offset + 2, PIECE_RECORDS)
        )
        return struct(
            offset.alias("records_before"), array_join(lines, "\r\n").alias("body")
        )

    offsets = expr(f"sequence(0, greatest(array_size(_lines) - 2, 0), {PIECE_RECORDS})")
    return (
        documents.withColumn("_lines", _lines("body"))
        .select(
            *documents.drop("body").columns, inline(transform(offsets, build_chunk))
        )
        .repartition(documents.sparkSession.sparkContext.defaultParallelism)
    )


def with_csv_records(
    documents: DataFrame, body: ColumnOrName, fields: Mapping[str, str]
) -> DataFrame:
    """Add ``header`` (trimmed column names) and ``records`` (one struct of strings per data line).

    ``fields`` maps each struct field to its header name. Blank lines are skipped, and fields
    missing from the header or the line are null. Both new columns are null if the body is null.
    """
    with_header = _with_header(documents, body)
    field_indices = transform(
        lit([*fields.values()]),
        lambda name: (array_position("header", name) - 1).cast("int"),
    )

    def build_record(values: Column) -> Column:
        columns = (
            get(values, col("_places")[i]).alias(name) for i, name in enumerate(fields)
        )
        return struct(*columns)

    data_lines = F.slice("_lines", 2, array_size("_lines"))
    records = transform(transform(data_lines, _fields), build_record)
    indexed = with_costly_columns(with_header, _places=field_indices)
    return indexed.select(*documents.columns, "header", records.alias("records"))


def drop_csv_records(
    documents: DataFrame,
    where: Column,
    header_name: str,
    should_drop: Callable[[Column], Column],
) -> DataFrame:
    """Remove lines from each ``body`` when their ``header_name`` field satisfies ``should_drop``.

    Only documents matching ``where`` are filtered. A line is kept if the predicate is null, and a
    body with no lines removed is returned unchanged.
    """

    def should_keep(line: Column, index: Column) -> Column:
        return (index == 0) | ~should_drop(
            get(_fields(line), col("_place"))
        ).eqNullSafe(True)

    with_header = _with_header(documents, when(where, col("body")))
    field_index = (array_position("header", header_name) - 1).cast("int")
    filtered = with_costly_columns(with_header, _place=field_index).withColumn(
        "_kept", F.filter("_lines", should_keep)
    )
    filtered_body = when(
        array_size("_kept") < array_size("_lines"), array_join("_kept", "\r\n")
    )
    return filtered.withColumn("body", coalesce(filtered_body, "body")).select(
        *documents.columns
    )


def missing_headers(names: Iterable[str]) -> Column:
    """Return the names missing from ``header``, preserving input order."""
    return array_except(lit(list(names)), expr("coalesce(header, array())"))

"""Read archived CSV copies of the log, whose schema varies between files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    first,
    isnull,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from gasledger.functions.columns import with_costly_columns
from gasledger.functions.parsing import (
    parse_instant,
    parse_iso_date,
    parse_local_time,
    parse_number,
)
from gasledger.operators.revisions import REVISION_KEY
from gasledger.operators.sequences import count_before, scan_all
from gasledger.operators.skew import repartition_documents
from gasledger.sources.csv_bodies import (
    PIECE_RECORDS,
    has_large_bodies,
    in_pieces,
    is_large_body,
    missing_headers,
    with_csv_records,
)
from gasledger.workspace import written

ARRIVAL_ORDER = ("file_id", "line_no")


def _empty_to_null(name: str) -> Column:
    return nullif(name, lit(""))


_PARSERS = {
    "gas_day": partial(parse_iso_date, allow_midnight=True),
    "pubob_id": _empty_to_null,
    "applicable_at": parse_local_time,
    "generated_time": parse_local_time,
    "value_raw": parse_number,
    "unit_raw": _empty_to_null,
    "quality_indicator": _empty_to_null,
    "ingested_at": parse_instant,
    "updated_at": parse_instant,
}


def read_files(
    spark: SparkSession, directory: str, piece_lines: int = PIECE_RECORDS
) -> DataFrame:
    """Read a directory of CSV files in chunks, each a ``body`` starting with its file's header.

    Large files are read by multiple tasks. File IDs are assigned in path order.
    ``records_before`` is a chunk's zero-based offset in its file, assuming earlier chunks are full.
    """
    lines = spark.read.text(directory, lineSep="\n", pathGlobFilter="*.csv").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS at",
        "value AS line",
    )
    chunk_key = expr(f"struct(split, at DIV {piece_lines}) AS piece")
    sorted_lines = sort_array(collect_list(struct("at", "line")))["line"]
    first_line = expr(
        r"min_by(line, at) FILTER (WHERE line NOT RLIKE '^ *\r?$') AS opening"
    )
    chunks = written(
        lines.groupBy("file_name", chunk_key).agg(
            sorted_lines.alias("lines"), first_line
        )
    )

    file_window = Window.partitionBy("file_name").orderBy("piece")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    header = first("opening", ignorenulls=True)
    needs_header = isnull("opening") | header.over(preceding_window).isNotNull()
    chunk_metadata = chunks.select(
        "file_name",
        "piece",
        (count("*").over(preceding_window) * piece_lines).alias("records_before"),
        when(needs_header, header.over(full_window)).alias("header"),
    )
    file_names = chunks.select("file_name").distinct()
    chunk_metadata = chunk_metadata.join(
        scan_all(file_names, ["file_name"], {"file_id": count_before()}), "file_name"
    )
    return chunks.join(chunk_metadata, ["file_name", "piece"]).selectExpr(
        "file_id",
        "file_name",
        "records_before",
        r"concat_ws('\n', header, lines, '') AS body",
    )


def _split_large_files(files: DataFrame) -> DataFrame:
    whole_files = repartition_documents(files).withColumn("records_before", lit(0))
    if not has_large_bodies(files):
        return whole_files
    return whole_files.where(~is_large_body()).unionByName(
        in_pieces(files.where(is_large_body()))
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file, or chunk of a large file, into ``records`` and list missing key columns.

    Accepts either whole files or the chunks returned by ``read_files``.
    """
    chunks = files if "records_before" in files.columns else _split_large_files(files)
    parsed = with_csv_records(chunks, "body", {name: name for name in _PARSERS})
    validated = with_costly_columns(
        parsed, missing_columns=missing_headers(REVISION_KEY)
    )
    return validated.select(
        "file_id", "file_name", "missing_columns", "records_before", "records"
    )


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the files whose rows cannot be uniquely identified because a key column is missing."""
    rejected = parsed.where("size(missing_columns) > 0 AND records_before = 0")
    return rejected.select("file_id", "file_name", "missing_columns")


def revisions(parsed: DataFrame) -> DataFrame:
    """Return typed rows from the files that have all key columns. Unparseable fields are null."""
    lines = parsed.where("size(missing_columns) = 0").selectExpr(
        "file_id", "records_before", "posexplode_outer(records) AS (at, record)"
    )
    lines = lines.withColumn("line_no", expr("records_before + at"))
    return lines.where("line_no IS NOT NULL").select(
        *ARRIVAL_ORDER,
        *(parse(f"record.{name}").alias(name) for name, parse in _PARSERS.items()),
    )

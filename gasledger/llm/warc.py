"""Write pages to WARC files and read them back, reassembling segmented records."""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    octet_length,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gasledger.folders import Folder
from gasledger.llm import warc_format
from gasledger.llm.byte_streams import read_file_chunks, iter_file_streams
from gasledger.llm.warc_format import CorruptArchiveError
from gasledger.operators.skew import lookup
from gasledger.shipping import ship_library
from gasledger.workspace import written

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_TARGET_URI = "about:blank"
_SUFFIXES = (".warc", ".gz")
_BATCH_BYTES = 2**22
_BATCH_ROWS = 4096
_MAX_RECORD_BYTES = 2**24 - 1

# Maps output column names to WARC header fields.
_FIELDS = {
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
}
_SEGMENT_FIELDS = {
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["record_id", "file", *_FIELDS, "problem"], pa.string()),
        "data": pa.binary(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    [*_RECORD_SCHEMA, *((name, pa.string()) for name in _SEGMENT_FIELDS)]
)
_GZIP_MEMBER_SCHEMA = pa.schema({"data": pa.binary()})


@dataclass(frozen=True)
class Framing:
    """WARC writer options. A file holds at most ``file_records`` times ``segment_bytes``."""

    segment_bytes: int = 2**14
    chunk_bytes: int = 2**12
    file_records: int = 2**13
    min_revisit_bytes: int = 100
    gzip_level: int = 1


def _rows(batches: Iterable[pa.RecordBatch], at_once: int) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), at_once):
            yield from batch.slice(offset, at_once).to_pylist()


def _iter_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["data"] or b"")
        if buffered_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _build_page_records(
    page: dict, warc_date: str, framing: Framing
) -> Iterable[bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": warc_format.record_id(f"{page['page_id']}/{page['digest']}"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(
            page["url"] or _DEFAULT_TARGET_URI, safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if page["original"] in (None, page["page_id"]):
        headers["Content-Type"] = "application/http;msgtype=response"
        block = warc_format.build_http_response(page["payload"], framing.chunk_bytes)
        return warc_format.segments(headers, block, framing.segment_bytes)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": warc_format.record_id(f"{page['original']}/{page['digest']}"),
    }
    return [warc_format.record(headers | revisit_headers)]


def _gzip_without_last_byte(record: bytes, level: int) -> bytes:
    """Compress the record as a gzip member and drop the last byte.

    Spark's text writer commits files safely on any file system, but appends a separator to every
    row. A member's last byte is the most significant byte of its uncompressed length, which is
    zero below 16 MiB, so a NUL separator restores it.
    """
    if len(record) > _MAX_RECORD_BYTES:
        raise ValueError("a segment and its header must stay below 16 MiB")
    return zlib.compress(record, level, wbits=31)[:-1]


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime, framing: Framing = Framing()
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new ``path`` as WARC files, gzipped per record.

    Each page becomes a response record with its HTML as chunked UTF-8. Large pages are split into
    continuation records. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the smallest ``page_id`` is written as the response and the others as revisit records.

    Null HTML is treated as empty, a missing URL defaults to ``about:blank``, and whitespace and
    non-ASCII characters in URLs are percent-encoded. A page without an ID is never the target of
    a revisit. Rows with the same ID and HTML share a record ID. Other columns are ignored, and an
    empty DataFrame produces no records.
    """
    spark = pages.sparkSession
    ship_library(spark)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(nvl(html, '')) AS payload",
    ).withColumn("digest", sha2("payload", 256))
    originals = written(
        pages.where(octet_length("payload") >= framing.min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )

    def serialise_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gzip_members = (
            {"data": _gzip_without_last_byte(record, framing.gzip_level)}
            for page in _rows(batches, at_once=256)
            for record in _build_page_records(page, warc_date, framing)
        )
        return _iter_batches(gzip_members, _GZIP_MEMBER_SCHEMA)

    (
        lookup(pages, originals, "digest", "left", salt_by=["page_id"])
        .mapInArrow(serialise_pages, from_arrow_schema(_GZIP_MEMBER_SCHEMA))
        .select(col("data").cast("string"))
        .write.option("maxRecordsPerFile", framing.file_records)
        .text(path, compression="none", lineSep="\0")
    )
    _rename_archive_files(Folder(spark, path))


def _rename_archive_files(folder: Folder) -> None:
    """Rename Spark's ``*.txt`` output files to ``*.warc.gz``.

    Renames run on the executors and are idempotent, so tasks can be retried. Falls back to the
    driver if PyArrow cannot open the file system.
    """
    uri = folder.uri
    names = pa.table({"old": pa.array(folder.names(), pa.string())})
    names = names.append_column(
        "new", pc.replace_substring(names["old"], ".txt", ".warc.gz")
    )

    def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for old, new in zip(*batch.to_pydict().values()):
                if (
                    filesystem.get_file_info(f"{root}/{new}").type
                    == fs.FileType.NotFound
                ):
                    filesystem.move(f"{root}/{old}", f"{root}/{new}")
            yield batch

    try:
        fs.FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        for old, new in zip(*names.to_pydict().values()):
            (folder / old).move_to(folder / new)
    else:
        names_df = folder.spark.createDataFrame(names)
        names_df.mapInArrow(rename_files, names_df.schema).count()


def _scan(file_chunks: Iterator[pa.RecordBatch], segmented: bool) -> Iterator[dict]:
    """Yield segments if ``segmented``, else all other records and an error row per corrupt file.

    Segments without an origin ID are yielded with the unsegmented records, because they would
    otherwise all be grouped under the same key.
    """
    column_mapping = _FIELDS | _SEGMENT_FIELDS if segmented else _FIELDS
    for path, file in iter_file_streams(file_chunks):
        try:
            for headers, block in warc_format.read_records(file):
                origin_id = headers.get("warc-segment-origin-id") or headers.get(
                    "warc-record-id"
                )
                is_segment = "warc-segment-number" in headers
                if bool(is_segment and origin_id) == segmented:
                    row = {
                        name: headers.get(field)
                        for name, field in column_mapping.items()
                    }
                    row["problem"] = (
                        "unnamed_segment" if is_segment and not origin_id else None
                    )
                    yield row | {"record_id": origin_id, "file": path, "data": block}
        except CorruptArchiveError:
            if not segmented:
                yield {"file": path, "problem": "damaged_file", "data": None}


def _with_payload(record: dict) -> dict:
    """Replace a complete record's block with its payload, validating any declared digest."""
    if record.get("problem") or record["record_type"] == "revisit":
        return record | {"data": None}
    payload = raw_body = record["data"]
    if (record["content_type"] or "").lower().startswith("application/http"):
        try:
            payload, raw_body = warc_format.parse_http_body(payload)
        except CorruptArchiveError:
            return record | {"problem": "bad_framing", "data": None}
    # Some crawlers compute the digest before decoding the chunked transfer encoding.
    expected = record["stated_digest"]
    if all(
        warc_format.has_digest_mismatch(content, expected)
        for content in (payload, raw_body)
    ):
        return record | {"problem": "wrong_digest", "data": None}
    return record | {"data": payload}


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate segment blocks in order per origin ID. Each group holds one record's bytes."""
    segment_number = col("number").try_cast("long")
    # Casting to string preserves the bytes and, unlike binary, allows a single array_join.
    part = struct(
        segment_number.alias("number"), col("data").cast("string").alias("data")
    )
    grouped = segments.groupBy("record_id").agg(
        F.min(struct(segment_number, "file", *_FIELDS)).alias("head"),
        sort_array(collect_set(part)).alias("parts"),
        F.max(col("total_length").try_cast("long")).alias("total_length"),
    )
    reassembled = grouped.withColumn(
        "data", array_join("parts.data", "").cast("binary")
    )
    problem_expr = """CASE
        WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting_segments'
        WHEN total_length IS NULL OR parts.number != sequence(1L, size(parts))
            THEN 'missing_segment'
        WHEN total_length != octet_length(data) THEN 'wrong_total_length'
    END AS problem"""
    header_cols = (f"head.{name}" for name in ("file", *_FIELDS))
    return reassembled.selectExpr("record_id", *header_cols, problem_expr, "data")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path``, returning one row per logical record.

    The columns are ``record_id``, ``file``, ``record_type``, ``page_id``, ``url``,
    ``captured_at``, ``content_type``, ``stated_digest``, ``refers_to_record``, ``problem`` and
    ``payload``. Segments may be spread across files, out of order or duplicated. Only segments are
    shuffled, at the cost of scanning the files twice. Files named ``*.warc`` or ``*.gz`` are
    streamed and have no size limit; other files are loaded into memory and limited to 2 GB.

    The payload is null for revisits and for records with a ``problem``: ``missing_segment``,
    ``unnamed_segment``, ``conflicting_segments``, ``wrong_total_length``, ``bad_framing`` or
    ``wrong_digest``. A truncated or corrupt file yields the records before the error and one
    ``damaged_file`` row.
    """
    ship_library(spark)
    chunks = read_file_chunks(spark, path, _SUFFIXES)

    def read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_batches(
            map(_with_payload, _scan(batches, segmented=False)), _RECORD_SCHEMA
        )

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_batches(_scan(batches, segmented=True), _SEGMENT_SCHEMA)

    def extract_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_batches(
            map(_with_payload, _rows(batches, at_once=16)), _RECORD_SCHEMA
        )

    schema = from_arrow_schema(_RECORD_SCHEMA)
    reassembled = _reassemble_segments(
        chunks.mapInArrow(read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    )
    records = chunks.mapInArrow(read_unsegmented, schema).union(
        reassembled.mapInArrow(extract_payloads, schema)
    )
    casts = {
        "page_id": col("page_id").try_cast("long"),
        "captured_at": col("captured_at").try_cast("timestamp"),
    }
    return records.withColumns(casts).withColumnRenamed("data", "payload")


def build_page_index(records: DataFrame) -> DataFrame:
    """Index responses and revisits, computing payload size and digest from the bytes read.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (hexadecimal SHA-256),
    ``record_type``, ``refers_to`` (a revisit's original page) and ``problem``. A revisit of a
    missing or invalid record is flagged as ``dangling_revisit``. Records are deduplicated.
    """
    payload_stats = records.where("record_type IN ('response', 'revisit')").selectExpr(
        "record_id",
        "refers_to_record",
        "page_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "problem",
    )
    payload_stats = written(payload_stats.distinct())
    responses = payload_stats.where("record_type = 'response'")
    originals = responses.where("problem IS NULL").selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = payload_stats.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type")
    resolved = lookup(
        revisits, originals, "refers_to_record", "left", ["record_id"]
    ).selectExpr(
        *columns,
        "refers_to",
        "IF(payload_digest IS NULL, 'dangling_revisit', NULL) AS problem",
    )
    return resolved.union(responses.selectExpr(*columns, "NULL", "problem"))

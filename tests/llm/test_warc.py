"""WARC read and write tests using synthetic pages and URLs and deliberately corrupted archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib

import pytest

from gasledger.llm import queries, warc, warc_format
from tests.building import utc_timestamp, values
from tests.comparing import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CAPTURED_AT = utc_timestamp("2026-05-01 12:00")
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def response(name, block, segment_bytes=30, **extra_headers):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "WARC-Date": "2026-05-01T12:00:00Z",
        "WARC-Target-URI": "https://pages.invalid/",
        "Content-Type": "application/http; msgtype=response",
    }
    return list(warc_format.segments(headers | extra_headers, block, segment_bytes))


def count_records(content):
    return len(list(warc_format.read_records(io.BufferedReader(io.BytesIO(content)))))


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_archived_pages_with_duplicates_match_reference_sql(
    spark, make, sample_dir, tmp_path, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    texts = [None, "", "é" * 49 + "x", "é" * 50, generate_text("bb", 9000, 1)] * 3
    duplicates = make.rows(
        PAGE_SCHEMA, [(-i, None, html) for i, html in enumerate(texts, 1)]
    )
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet").union(duplicates)
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    result = queries.archived_pages(spark, str(tmp_path))
    assert_matches_sql(result, queries.ARCHIVED_PAGES_SQL, str(tmp_path))


def test_payloads_round_trip_when_segmented_across_records_and_files(
    spark, make, tmp_path
):
    fake_boundary = "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    texts = [*EDGE_CASE_TEXTS, fake_boundary, generate_text("bb", 20_000, 2)]
    rows = [
        (i, f"https://pages.invalid/é {i}\r\nX: y", html)
        for i, html in enumerate(texts)
    ]
    framing = warc.Framing(segment_bytes=101, chunk_bytes=7, file_records=500)
    pages = with_clashing_columns(make.rows(PAGE_SCHEMA, rows))
    path = tmp_path / "out"
    warc.write_archives(pages, str(path), CAPTURED_AT, framing)

    records = warc.read_archives(spark, str(path))
    assert values(records, "page_id", "url", "payload", "captured_at", "problem") == [
        (
            i,
            f"https://pages.invalid/%C3%A9%20{i}%0D%0AX:%20y",
            payload,
            CAPTURED_AT,
            None,
        )
        for i, payload in enumerate((html or "").encode() for html in texts)
    ]
    largest = max(
        path.glob("*.warc.gz"), key=lambda file: file.stat().st_size
    ).read_bytes()
    first_member = zlib.decompressobj(wbits=31).decompress(largest)
    assert count_records(first_member) == 1
    assert count_records(gzip.decompress(largest)) == 500


def test_page_index_handles_null_and_duplicate_ids(spark, make, tmp_path):
    html = "x" * 100
    rows = [(None, None, html), (7, None, html), (7, None, html), (None, None, "y")]
    warc.write_archives(
        make.rows(PAGE_SCHEMA, rows), str(tmp_path / "out"), CAPTURED_AT
    )
    index = warc.build_page_index(warc.read_archives(spark, str(tmp_path / "out")))
    assert values(index, "page_id", "payload_bytes", "record_type", "refers_to") == [
        (None, 1, "response", None),
        (None, 100, "revisit", 7),
        (7, 100, "response", None),
    ]


def test_revisits_of_one_page_do_not_cause_task_skew(spark, tmp_path, busiest_share):
    pages = spark.range(3001).selectExpr(
        "id AS page_id", "'' AS url", "repeat('x', 100) AS html"
    )
    warc.write_archives(pages, str(tmp_path / "out"), CAPTURED_AT)
    index = warc.build_page_index(warc.read_archives(spark, str(tmp_path / "out")))
    assert index.where("refers_to = 0").count() == 3000
    assert busiest_share(index) < 1 / 5


def test_empty_input_produces_empty_archive(spark, make, tmp_path):
    warc.write_archives(make.rows(PAGE_SCHEMA, []), str(tmp_path / "out"), CAPTURED_AT)
    assert warc.build_page_index(
        warc.read_archives(spark, str(tmp_path / "out"))
    ).isEmpty()


def test_classifies_corruption_without_affecting_valid_records(spark, tmp_path):
    block = (
        CHUNKED_HEADERS
        + b"3;note=x\r\nabc\r\nA \r\n0123456789\r\n0\r\nExpires: never\r\n\r\n"
    )
    valid, gap, truncated = (response(name, block) for name in ("sound", "gap", "cut"))
    revisit = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": "revisit",
        "WARC-Refers-To": "gap",
    }
    bad_digest = {
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(b'other').hexdigest()}"
    }
    records = [
        *valid[:0:-1],
        *gap[::2],
        gap[-1],
        *truncated[:-1],
        *response("short", block[:35] + block[40:], 29)[:-1],
        response("short", block)[-1],
        *response("twice", block),
        *response("twice", block.replace(b"abc", b"xyz")),
        *response("chunks", CHUNKED_HEADERS + b"5\r\nabc\r\n0\r\n\r\n", 999),
        *response("digest", block, 999, **bad_digest),
        *response("plain", b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc", 999),
        warc_format.record(revisit),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"".join(valid[:2])) + b"\x1f\x8b\x08"
    )

    result = warc.read_archives(spark, str(tmp_path))
    assert values(result, "record_id", "problem", "payload") == [
        (None, "damaged_file", None),
        ("chunks", "bad_framing", None),
        ("cut", "missing_segment", None),
        ("digest", "wrong_digest", None),
        ("gap", "missing_segment", None),
        ("plain", None, b"3\r\nabc"),
        ("revisit", None, None),
        ("short", "wrong_total_length", None),
        ("sound", None, b"abc0123456789"),
        ("twice", "conflicting_segments", None),
    ]
    assert ("dangling_revisit",) in values(warc.build_page_index(result), "problem")


def test_segments_without_origin_id_are_not_reassembled(spark, tmp_path):
    headers = [
        {"WARC-Segment-Number": i, "WARC-Segment-Total-Length": 2} for i in (1, 2)
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(warc_format.record(header, b"x") for header in headers)
    )
    result = warc.read_archives(spark, str(tmp_path))
    assert values(result, "problem", "payload") == [("unnamed_segment", None)] * 2


@pytest.mark.parametrize("length", ["", "-1", "4", "9" * 15, "9" * 5000], ids=len)
def test_invalid_content_length_raises_without_preallocating(length):
    content = f"WARC/1.1\r\nContent-Length: {length}\r\n\r\nabc".encode()
    with pytest.raises(warc_format.CorruptArchiveError):
        count_records(gzip.compress(content))


def test_verifies_digest_formats_used_by_other_crawlers(spark, tmp_path):
    def sha1_base32(content):
        return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"

    body = b"3\r\nabc\r\n0\r\n\r\n"
    digests = {
        "as sent": sha1_base32(body),
        "decoded": sha1_base32(b"abc"),
        "hex": f"SHA-512:{hashlib.sha512(b'abc').hexdigest().upper()}",
        "unknown": "crc:0",
        "wrong": sha1_base32(b"abd"),
        "wrong hex": f"md5:{hashlib.md5(b'abd').hexdigest()}",
    }
    records = [
        segment
        for name, digest in digests.items()
        for segment in response(
            name, CHUNKED_HEADERS + body, **{"WARC-Payload-Digest": digest}
        )
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    assert values(warc.read_archives(spark, str(tmp_path)), "record_id", "problem") == [
        (name, "wrong_digest" if name.startswith("wrong") else None) for name in digests
    ]

from __future__ import annotations

import gzip
import random

import pytest

from gasledger.llm.byte_streams import read_file_chunks, iter_file_streams

RANDOM_BYTES = random.Random(0).randbytes(2**22)
CONTENTS = [
    b"x",
    b"\r\n",
    b"\r",
    b"\r\r\n\n\r\n\r\nend\r",
    b"\xff\x00\r\n",
    gzip.compress(RANDOM_BYTES),
]


@pytest.mark.parametrize("suffix", [".gz", ".warc", ".other", ""])
def test_file_streams_preserve_raw_bytes(spark, tmp_path, configure, suffix):
    configure("spark.sql.files.maxPartitionBytes", "256k")
    expected = {f"file-{i}{suffix}": content for i, content in enumerate(CONTENTS)}
    for name, content in expected.items():
        (tmp_path / name).write_bytes(content)
    batches = (
        read_file_chunks(spark, str(tmp_path), (".gz", ".warc")).toArrow().to_batches(3)
    )
    assert {
        path.rpartition("/")[2]: file.read()
        for path, file in iter_file_streams(batches)
    } == expected


@pytest.mark.parametrize("suffix", [".gz", ".warc"])
def test_large_file_is_read_as_small_chunks_in_one_partition(
    spark, tmp_path, configure, suffix
):
    configure("spark.sql.files.maxPartitionBytes", "256k")
    (tmp_path / f"large{suffix}").write_bytes(RANDOM_BYTES)
    chunks_df = read_file_chunks(
        spark, str(tmp_path / f"large{suffix}"), (".gz", ".warc")
    )
    partition_ids, sizes = zip(
        *chunks_df.selectExpr("spark_partition_id()", "length(piece)").collect()
    )
    assert len(set(partition_ids)) == 1
    assert max(sizes) < len(RANDOM_BYTES) / 8

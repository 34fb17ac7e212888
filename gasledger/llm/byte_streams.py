"""Stream files of any size as bytes inside Spark tasks, from any file system that Spark can read.

Spark's binary file reader loads a whole file into one value. Its text reader streams, and with
Hadoop's pass-through codec it neither decompresses nor splits a file. Appending the separator back
to each "line" then reproduces the file's bytes in order.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

# CRLF ends every header line, and occurs about every 64 KiB in compressed data.
_SEPARATOR = "\r\n"
_FILE_METADATA_COLUMNS = ("_metadata.file_path", "_metadata.file_size")


def _get_passthrough_options(suffix: str) -> dict[str, str]:
    """Return pass-through codec options for ``suffix``. Hadoop's shaded client uses its own key."""
    return {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": suffix,
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": suffix,
    }


def read_file_chunks(
    spark: SparkSession, path: str, streamed_suffixes: Sequence[str]
) -> DataFrame:
    """Read ``(file_path, file_size, piece)`` rows to pass, unshuffled, to ``iter_file_streams``.

    Files whose names end in one of ``streamed_suffixes`` are read in multiple chunks, and all other
    files as a single chunk. A file's chunks are consecutive within one task.
    """
    whole_files_df = spark.read.format("binaryFile").load(path)
    chunk_dfs = []
    for suffix in streamed_suffixes:
        reader = spark.read.options(**_get_passthrough_options(suffix))
        lines = reader.text(path, lineSep=_SEPARATOR, pathGlobFilter=f"*{suffix}")
        chunk_dfs.append(
            lines.select(
                *_FILE_METADATA_COLUMNS, concat("value", lit(_SEPARATOR)).cast("binary")
            )
        )
        whole_files_df = whole_files_df.where(
            ~col("_metadata.file_name").endswith(suffix)
        )
    return reduce(
        DataFrame.union,
        chunk_dfs,
        whole_files_df.select(*_FILE_METADATA_COLUMNS, col("content").alias("piece")),
    )


class _ChunkStream(io.RawIOBase):
    """A stream of chunks, capped at ``size`` bytes because the last may have an extra separator."""

    def __init__(self, chunks: Iterator[bytes], size: int) -> None:
        self._pieces = chunks
        self._left = size
        self._held = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._held or memoryview(next(self._pieces, b""))[: self._left]
        num_bytes = min(len(buffer), len(chunk))
        buffer[:num_bytes] = chunk[:num_bytes]
        self._held, self._left = chunk[num_bytes:], self._left - num_bytes
        return num_bytes


def iter_file_streams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, io.BufferedReader]]:
    """Yield the path and byte stream of each file in a task's ``read_file_chunks`` rows.

    A stream is valid only until the next one is yielded.
    """
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["file_path"].tolist(), batch["file_size"].tolist(), batch["piece"]
        )
    )
    for (path, size), file_rows in groupby(rows, itemgetter(0, 1)):
        yield path, io.BufferedReader(
            _ChunkStream((chunk.as_py() for *_, chunk in file_rows), size)
        )

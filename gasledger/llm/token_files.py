"""Token ids stored as Parquet list columns, laid out for selective reads.

A dataset is a directory with two tables. ``documents`` has one row per document, sorted by
``doc_id`` within and across files. ``parts`` has one row per file with that file's offset in the
global token stream. ``parts`` is written last, so any readable dataset is complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)

from gasledger.llm.tokenizing import SharedTokenizer, ids_crc32
from gasledger.llm.workers import list_array
from gasledger.shipping import ship_library

_DOCUMENT_SCHEMA = "doc_id BIGINT, part INT, start_in_part BIGINT, n_tokens BIGINT, token_ids ARRAY<INT>"
_PART_SCHEMA = (
    "part INT, first_doc_id BIGINT, last_doc_id BIGINT, n_tokens BIGINT, start BIGINT"
)
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class Layout:
    """Parquet encoding, row group and page settings.

    ``dictionary`` suits natural text, where a few ids are very frequent; ``delta`` suits ids that
    are close in value. Row groups are the unit of read parallelism. Pages, which the page index
    locates by ``doc_id``, are the smallest unit that must be decoded to read one document.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 2**20
    page_rows: int = 128
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return writer options. Parquet v2 delta-encodes integers when no dictionary is used."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: Layout = Layout(),
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write a dataset to a new ``path``.

    Null or empty text produces only ``end_id``. All rows are written, including duplicates; rows
    with the same ``doc_id`` are ordered by text hash, and null ids sort last. Other columns are
    ignored. Empty input produces an empty dataset. Texts are shuffled once to range-partition them
    by id; tokens are never shuffled.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path, end_id)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            encoded = tokenizer.encode(batch["text"])
            for row_offset in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(row_offset, _ROWS_PER_BATCH)
                token_ids = list(islice(encoded, len(rows)))
                lengths = np.array([len(ids) for ids in token_ids], np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "part": rows["part"],
                        "start_in_part": token_offset + np.cumsum(lengths) - lengths,
                        "n_tokens": lengths,
                        "token_ids": list_array(np.concatenate(token_ids), lengths),
                    }
                )
                token_offset += int(lengths.sum())

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    (
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
        .mapInArrow(tokenize_partition, _DOCUMENT_SCHEMA)
        .write.options(**layout.writer_options())
        .parquet(f"{path}/documents")
    )
    (
        spark.read.schema(_DOCUMENT_SCHEMA)
        .parquet(f"{path}/documents")
        .groupBy("part")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .withColumn(
            "start", F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
        )
        .write.parquet(f"{path}/parts")
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` skip row groups and pages, and queries that omit ``token_ids`` read no
    token data. The ``parts`` table has only one row per file and is broadcast.
    """
    parts_df = (
        spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts").select("part", "start")
    )
    documents_df = spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{path}/documents")
    return documents_df.join(broadcast(parts_df), "part").selectExpr(
        "doc_id", "start + start_in_part AS start", "n_tokens", "token_ids"
    )


def compute_token_checksums(tokens_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start``, and the count and CRC-32 of the token ids actually read."""
    ship_library(tokens_df.sparkSession)

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids = batch["token_ids"]
            checksums = [ids_crc32(ids.values.to_numpy()) for ids in token_ids]
            yield (
                batch.select(["doc_id", "start"])
                .append_column("n_tokens", token_ids.value_lengths().cast(pa.int64()))
                .append_column("ids_crc32", pa.array(checksums, pa.int64()))
            )

    return tokens_df.select("doc_id", "start", "token_ids").mapInArrow(
        compute_checksums,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT",
    )

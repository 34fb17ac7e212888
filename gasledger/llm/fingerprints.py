"""Document fingerprints from which the paragraphs that differ between versions can be recovered.

A fingerprint is a Base64-encoded invertible Bloom lookup table (IBLT) of a text's paragraph digests.
It has a fixed size, and decoding depends on the size of the difference, not of the texts: if two
versions of a book differ in three paragraphs, those three are recovered. If the difference is too
large, peeling fails. This is always detected, and both versions are sketched again with more cells.

A paragraph is a non-blank line with surrounding ASCII whitespace stripped. Paragraph order is
ignored, but duplicates count: each occurrence of a paragraph has its own digest.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from gasledger.llm import bloom_tables
from gasledger.llm.bloom_tables import CELL_DTYPE, NUM_HASHES, Entries
from gasledger.llm.workers import list_array, iter_utf8_values
from gasledger.operators.skew import lookup, prefilter_by_keys
from gasledger.shipping import ship_library
from gasledger.workspace import written

DEFAULT_CELLS = 16

# Retrying within a task is cheap, whereas rescanning both corpora is expensive.
_IN_TASK_GROWTH_FACTOR = 2
_RESCAN_GROWTH_FACTOR = 8
_MAX_CELLS_PER_BATCH = 2**20

_DIFFERENCE_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "likeness": pa.float64(),
        "removed": pa.list_(pa.int64()),
        "added": pa.list_(pa.int64()),
        "cells": pa.int64(),
    }
)
_PARAGRAPH_SCHEMA = pa.schema(
    {"digest": pa.int64(), "position": pa.int64(), "paragraph": pa.binary()}
)


def hash_paragraphs(text: bytes) -> dict[int, bytes]:
    """Return paragraphs keyed by XXH64 digest, seeded with the number of prior occurrences."""
    occurrences, paragraphs = Counter(), {}
    for paragraph in filter(None, map(bytes.strip, text.splitlines())):
        paragraphs[xxhash.xxh64_intdigest(paragraph, occurrences[paragraph])] = (
            paragraph
        )
        occurrences[paragraph] += 1
    return paragraphs


def _build_entries(texts: pa.Array) -> Entries:
    digests = [
        np.fromiter(hash_paragraphs(text), np.uint64)
        for text in iter_utf8_values(texts)
    ]
    row_indices = np.repeat(
        np.arange(len(texts)), [len(row_digests) for row_digests in digests]
    )
    return Entries(
        row_indices, np.concatenate(digests), np.ones(len(row_indices), np.int32)
    )


def _encode_fingerprints(tables: np.ndarray) -> pa.Array:
    return pa.array([b64encode(table.tobytes()) for table in tables], pa.string())


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    return np.stack(
        [
            np.frombuffer(b64decode(encoded), CELL_DTYPE)
            for encoded in fingerprints.to_pylist()
        ]
    )


def _build_differences(
    old: np.ndarray,
    new: np.ndarray,
    entries: Entries,
    cells: np.ndarray,
    is_resolved: np.ndarray,
) -> pa.StructArray:
    entries = entries.where(
        np.lexsort((entries.digests.view(np.int64), entries.owners))
    )
    sides = [entries.where(entries.signs == sign) for sign in (1, -1)]
    num_removed, num_added = (
        np.bincount(side.owners, minlength=len(old)) for side in sides
    )
    num_shared = bloom_tables.sizes(old) - num_removed
    num_union = bloom_tables.sizes(old) + num_added
    jaccard = np.divide(
        num_shared, num_union, out=np.ones(len(old)), where=num_union > 0
    )
    digest_lists = map(
        list_array,
        (side.digests.view(np.int64) for side in sides),
        (num_removed, num_added),
    )
    return pa.StructArray.from_arrays(
        [_encode_fingerprints(new), jaccard, *digest_lists, cells],
        fields=list(_DIFFERENCE_TYPE),
        mask=pa.array(~is_resolved),
    )


def _reconcile(
    old: Entries, new: Entries, num_pairs: int, cells: int
) -> pa.StructArray:
    """Subtract and peel each pair of tables, retrying unresolved pairs with larger tables."""
    initial_tables = [
        bloom_tables.build_tables(side, num_pairs, cells) for side in (old, new)
    ]
    tables, unresolved, cells_used, recovered = (
        initial_tables,
        np.arange(num_pairs),
        np.zeros(num_pairs, np.int64),
        [],
    )
    while len(unresolved):
        entries, is_resolved = bloom_tables.peel(bloom_tables.subtract(*tables))
        recovered.append(entries._replace(owners=unresolved[entries.owners]))
        cells_used[unresolved] = cells
        unresolved, cells = unresolved[~is_resolved], cells * _IN_TASK_GROWTH_FACTOR
        tables = [
            bloom_tables.build_tables(
                side.of_tables(unresolved), len(unresolved), cells
            )
            for side in (old, new)
        ]
    return _build_differences(
        *initial_tables, Entries.joined(recovered), cells_used, cells_used > 0
    )


def _validate_cell_count(cells: int) -> None:
    if cells < NUM_HASHES or cells % NUM_HASHES:
        raise ValueError(
            f"the number of cells must be a positive multiple of {NUM_HASHES}"
        )


def fingerprint_documents(docs: DataFrame, cells: int = DEFAULT_CELLS) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` per row. Each cell is 16 bytes, regardless of text length.

    Null or blank text gets the empty fingerprint. Duplicate rows and null IDs are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    _validate_cell_count(cells)
    ship_library(docs.sparkSession)
    chunk_size = max(_MAX_CELLS_PER_BATCH // cells, 1)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), chunk_size):
                chunk = batch.slice(offset, chunk_size)
                tables = bloom_tables.build_tables(
                    _build_entries(chunk["text"]), len(chunk), cells
                )
                yield chunk.set_column(1, "fingerprint", _encode_fingerprints(tables))

    texts = docs.select("doc_id", col("text").cast("string"))
    return texts.mapInArrow(
        fingerprint_batches, texts.withColumnRenamed("text", "fingerprint").schema
    )


def compare_versions(
    df: DataFrame, base_col: str, *other_cols: str, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Fingerprint each row's text columns and compare each of ``other_cols`` with ``base_col``.

    ``base_col`` is replaced by its fingerprint, and each of ``other_cols`` by a struct containing its
    ``fingerprint``; the sorted digests of the ``removed`` and ``added`` paragraphs; ``likeness``,
    the paragraph-level Jaccard similarity; and the number of ``cells`` needed to decode the diff.

    Null text is treated as empty, and two texts without paragraphs have ``likeness`` 1. Texts are
    never truncated. Returns one row per input row, so empty input returns none. All other columns
    pass through unchanged, and no shuffle is required.
    """
    _validate_cell_count(cells)
    ship_library(df.sparkSession)
    column_names = df.columns
    base_idx, *other_indices = map(column_names.index, (base_col, *other_cols))

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = batch.columns
            base_entries = _build_entries(batch[base_idx])
            columns[base_idx] = _encode_fingerprints(
                bloom_tables.build_tables(base_entries, len(batch), cells)
            )
            for idx in other_indices:
                columns[idx] = _reconcile(
                    base_entries, _build_entries(batch[idx]), len(batch), cells
                )
            yield pa.record_batch(columns, batch.schema.names)

    positional_df = df.toDF(*(f"c{idx}" for idx in range(len(column_names))))
    positional_df = positional_df.withColumns(
        {f"c{idx}": col(f"c{idx}").cast("string") for idx in (base_idx, *other_indices)}
    )
    null_difference = lit(None).cast(from_arrow_type(_DIFFERENCE_TYPE))
    output_template = positional_df.withColumns(
        {f"c{idx}": null_difference for idx in other_indices}
    )
    return positional_df.mapInArrow(compare_batches, output_template.schema).toDF(
        *column_names
    )


def compare_fingerprints(pairs: DataFrame) -> DataFrame:
    """Return ``(doc_id, difference)`` using only equal-sized ``old`` and ``new`` fingerprints.

    ``difference`` is the struct from ``compare_versions``, or null if too large to decode at this
    size. A null fingerprint is treated as empty text; rows where both are null are dropped.
    """
    ship_library(pairs.sparkSession)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = len(b64decode(batch["old"][0].as_py() or batch["new"][0].as_py()))
            cells //= CELL_DTYPE.itemsize
            empty_fingerprint = _encode_fingerprints(np.zeros((1, cells), CELL_DTYPE))[
                0
            ]
            old, new = (
                _decode_fingerprints(batch[side].fill_null(empty_fingerprint))
                for side in ("old", "new")
            )
            entries, is_resolved = bloom_tables.peel(bloom_tables.subtract(old, new))
            differences = _build_differences(
                old, new, entries, np.full(len(batch), cells), is_resolved
            )
            yield batch.select(["doc_id"]).append_column("difference", differences)

    schema = pairs.select("doc_id").schema.add(
        "difference", from_arrow_type(_DIFFERENCE_TYPE)
    )
    valid_pairs = pairs.select("doc_id", "old", "new").dropna(
        how="all", subset=["old", "new"]
    )
    return valid_pairs.mapInArrow(compare_batches, schema)


def find_changed_documents(
    old: DataFrame, new: DataFrame, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Find the documents whose paragraphs differ between two versions of a corpus.

    Returns ``doc_id``, ``likeness``, ``removed``, ``added`` and ``cells``. The join carries
    fingerprints instead of texts, and only unresolved documents are retried with more cells.

    A document missing from one side is treated as empty, as is null text. Rows with a null ID are
    dropped. Duplicate IDs are deduplicated by keeping the minimum fingerprint. Other columns are
    ignored, and two empty inputs return no rows.
    """

    def fingerprint_by_id(docs: DataFrame, output_col: str) -> DataFrame:
        fingerprints = fingerprint_documents(docs.where("doc_id IS NOT NULL"), cells)
        return fingerprints.groupBy("doc_id").agg(
            F.min("fingerprint").alias(output_col)
        )

    resolved_dfs, sides = [], (old, new)
    while True:
        pairs = fingerprint_by_id(sides[0], "old").join(
            fingerprint_by_id(sides[1], "new"), "doc_id", "full"
        )
        differences = written(
            compare_fingerprints(pairs.where("old IS DISTINCT FROM new"))
        )
        resolved_dfs.append(
            differences.where("difference.likeness < 1").select(
                "doc_id", "difference.*"
            )
        )
        unresolved_ids = differences.where("difference IS NULL").select("doc_id")
        if unresolved_ids.isEmpty():
            return reduce(DataFrame.union, resolved_dfs).drop("fingerprint")
        prefiltered = (
            prefilter_by_keys(docs.select("doc_id", "text"), unresolved_ids, "doc_id")
            for docs in (old, new)
        )
        sides = [
            docs.join(unresolved_ids, "doc_id", "left_semi") for docs in prefiltered
        ]
        cells *= _RESCAN_GROWTH_FACTOR


def _extract_paragraphs_by_digest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, matches = [], []
        for row_idx, (text, digests) in enumerate(
            zip(iter_utf8_values(batch["text"]), batch["digests"])
        ):
            unsigned_to_signed = {digest % 2**64: digest for digest in digests.as_py()}
            for position, (digest, paragraph) in enumerate(
                hash_paragraphs(text).items()
            ):
                if digest in unsigned_to_signed:
                    row_indices.append(row_idx)
                    matches.append((unsigned_to_signed[digest], position, paragraph))
        if matches:
            paragraphs = pa.record_batch([*zip(*matches)], schema=_PARAGRAPH_SCHEMA)
            yield paragraphs.add_column(0, "doc_id", batch["doc_id"].take(row_indices))


def get_changed_paragraphs(
    old: DataFrame, new: DataFrame, changes: DataFrame
) -> DataFrame:
    """Look up the text of each digest that ``find_changed_documents`` found for the same corpora.

    Returns ``doc_id``, ``change`` (``removed`` or ``added``), ``digest``, the zero-based paragraph
    ``position`` within its version, and the untruncated ``paragraph``. If only a paragraph's
    occurrence count differs, its last occurrences are reported as changed.

    Each digest produces one row, using the lowest position if it appears in several rows of an ID.
    Null texts, null IDs and empty inputs produce no rows. Other columns are ignored. Documents are
    not shuffled as long as ``changes`` can be broadcast.
    """
    ship_library(changes.sparkSession)

    def extract_paragraphs(docs: DataFrame, change_type: str) -> DataFrame:
        changed_digests = changes.selectExpr(
            "doc_id", f"{change_type} AS digests"
        ).where("size(digests) > 0")
        texts = prefilter_by_keys(
            docs.select("doc_id", col("text").cast("string")), changed_digests, "doc_id"
        )
        schema = StructType(
            [texts.schema["doc_id"], *from_arrow_schema(_PARAGRAPH_SCHEMA)]
        )
        paragraphs = lookup(texts, changed_digests, "doc_id").mapInArrow(
            _extract_paragraphs_by_digest, schema
        )
        return paragraphs.withColumn("change", lit(change_type))

    first_occurrence = F.min(
        struct("position", col("paragraph").cast("string").alias("paragraph"))
    )
    combined_df = extract_paragraphs(old, "removed").union(
        extract_paragraphs(new, "added")
    )
    deduplicated_df = combined_df.groupBy("doc_id", "change", "digest").agg(
        first_occurrence.alias("first")
    )
    return deduplicated_df.select("doc_id", "change", "digest", "first.*")

"""Bitmap prefiltering that lets rows with unique keys skip the deduplication shuffle.

Most keys in a large history occur once. Candidate duplicates are found by shuffling truncated key
hashes and recorded in a bounded-size bitmap, which filters the rows as they are scanned. False
positives only cause rows to be shuffled unnecessarily, so results remain exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    floor,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from gasledger.workspace import estimated_bytes, written

LEAST_SIFTED_BYTES = 32 * 2**20

_HASH_BITS = 40
_BLOCK_WORDS = 16
_INPUT_BYTES_PER_BLOCK = 16 * 2**10
_MAX_BLOCKS = 2**18


def _is_parquet_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a deterministic Parquet scan, and so cheap and safe to re-read."""
    plan = source = df._jdf.queryExecution().optimizedPlan()
    while source.nodeName() in ("Project", "Filter"):
        source = source.child()
    is_relation = source.nodeName() == "LogicalRelation"
    return (
        is_relation
        and source.relation().toString() == "parquet"
        and plan.deterministic()
    )


@dataclass(frozen=True)
class KeyBitmap:
    """A bitmap of key hashes, up to 32 MB, stored as a table with one row per block of bits."""

    key: Sequence[str]
    blocks: int

    @staticmethod
    def of(df: DataFrame, key: Sequence[str]) -> KeyBitmap | None:
        """Return a bitmap sized for ``df``, or ``None`` if it should be shuffled unfiltered."""
        size_bytes = estimated_bytes(df)
        # Strings that compare equal under a collation can have different hashes.
        is_collated = any(
            "collate" in dtype for name, dtype in df.dtypes if name in key
        )
        if size_bytes < LEAST_SIFTED_BYTES or is_collated or not _is_parquet_scan(df):
            return None
        return KeyBitmap(
            key, min(size_bytes // _INPUT_BYTES_PER_BLOCK + 1, _MAX_BLOCKS)
        )

    def key_hash(self) -> Column:
        return shiftrightunsigned(xxhash64(*self.key), 64 - _HASH_BITS)

    def _place(self, hash_col: Column) -> tuple[Column, Column, Column]:
        """Return the block index, word index within the block and bit mask for a hash."""
        word_index = shiftright(hash_col, 6)
        block = floor(word_index / _BLOCK_WORDS) % self.blocks
        mask = call_function(
            "shiftleft", lit(1).cast("long"), (hash_col % 64).cast("int")
        )
        return block, (word_index % _BLOCK_WORDS).cast("int"), mask

    def mark(self, df: DataFrame, hash_col: Column, *extra_aggs: Column) -> DataFrame:
        """Build the bitmap from non-null ``key_hash`` values, with ``extra_aggs`` per block."""
        bits = df.withColumns(
            dict(zip(("_block", "_word", "_mask"), self._place(hash_col)))
        )
        words = ", ".join(
            f"bit_or(IF(_word = {i}, _mask, 0L))" for i in range(_BLOCK_WORDS)
        )
        return written(
            bits.groupBy("_block").agg(expr(f"array({words}) AS _words"), *extra_aggs)
        )

    def sift(self, df: DataFrame, bitmap_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that match the bitmap, including false positives, and the rest."""
        block, word, mask = self._place(self.key_hash())
        bitmap = broadcast(bitmap_df.select("_block", "_words"))
        joined = df.join(bitmap, block == col("_block"), "left")
        is_match = coalesce(get("_words", word).bitwiseAND(mask), lit(0)) != 0
        matched = joined.where(is_match)
        unmatched = joined.where(~is_match)
        return matched.drop(*bitmap.columns), unmatched.drop(*bitmap.columns)


def is_proven_unique(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether a large table has unique keys, so it can skip the bitmap and a second scan.

    Compares full hashes, since the bitmap's truncated ones collide at around a million keys. Inputs
    unsuited to a bitmap are merged in one scan anyway, so they return ``False`` without a check.
    """
    if KeyBitmap.of(df, key) is None:
        return False
    return df.groupBy(xxhash64(*key)).count().where("count > 1").isEmpty()


def merge_duplicates(
    df: DataFrame,
    key: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
    **defaults: object,
) -> DataFrame:
    """Deduplicate with ``merge``, bypassing it for rows with unique keys when worthwhile.

    ``merge`` must leave those rows unchanged, except for adding the constant columns ``defaults``.
    """
    if (bitmap := KeyBitmap.of(df, key)) is None:
        return merge(df)
    counts = df.groupBy(bitmap.key_hash().alias("hash")).count()
    bitmap_df = bitmap.mark(
        counts, expr("IF(count > 1, hash, NULL)"), expr("sum(count) AS count")
    )
    (mostly_unique,) = bitmap_df.selectExpr(
        "sum(IF(_block IS NULL, count, -count)) > 0"
    ).first()
    if not mostly_unique:
        return merge(df)
    candidates, unique = bitmap.sift(df, bitmap_df)
    merged = merge(candidates)
    unique = unique.withColumns({name: lit(value) for name, value in defaults.items()})
    return unique.select(*(f"`{name}`" for name in merged.columns)).union(merged)

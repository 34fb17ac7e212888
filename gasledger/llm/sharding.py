"""Size-balanced sharding by histogram sort, using only built-in Spark functions.

Each row gets a 63-bit sort key: a text hash followed by an id hash, which gives a pseudorandom
order where identical texts are adjacent. Each pass computes exact byte counts between probe keys,
restricted to the key ranges that still contain an unresolved splitter, and the next pass refines
those ranges. There is no sampling, and the rows are shuffled once, after all splitters are known.

See Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993).
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from gasledger.llm.frames import (
    unique_column_name,
    long_array_subquery,
    with_range_index,
)
from gasledger.workspace import written

ROW_OVERHEAD_BYTES = 16
PROBES_PER_PASS = 2**13

_KEY_BITS = 63
_ID_BITS = 24


class Splitter(NamedTuple):
    """A range boundary key with the exact byte and row counts below it."""

    key: int
    bytes_below: int
    rows_below: int


@dataclass(frozen=True)
class _Bin:
    """A histogram bin for keys starting with ``prefix``, covering the range ``[low, high)``."""

    prefix: int
    low: Splitter
    high: Splitter

    def nearest_edge(self, target: float) -> Splitter:
        return min(self.low, self.high, key=lambda edge: abs(edge.bytes_below - target))

    def stays_whole(self, whole_group_bytes: int) -> bool:
        """Return whether the bin is a single key or one text group within ``whole_group_bytes``."""
        min_key, max_key = self.low.key, self.high.key - 1
        is_small = self.high.bytes_below - self.low.bytes_below <= whole_group_bytes
        return min_key == max_key or (
            min_key >> _ID_BITS == max_key >> _ID_BITS and is_small
        )


def row_bytes() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus the fixed row overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def _sort_key(seed: int) -> Column:
    text_hash = shiftrightunsigned(
        xxhash64(lit(seed), "text"), 64 - _KEY_BITS + _ID_BITS
    )
    id_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _ID_BITS)
    return shiftleft(text_hash, _ID_BITS).bitwiseOR(id_hash)


def _compute_histogram(
    keys_df: DataFrame, parents: set[_Bin], shift: int, bits: int
) -> list[_Bin]:
    """Split each parent bin on the next ``bits`` key bits and count bytes and rows per child."""
    offsets = {parent.prefix: parent.low for parent in parents}
    prefixes = explode(long_array_subquery(keys_df.sparkSession, [*offsets])).alias(
        "prefix"
    )
    parents_df = keys_df.sparkSession.range(1, numPartitions=1).select(prefixes)
    counts_df = (
        keys_df.join(
            broadcast(parents_df), shiftright("key", shift) == col("prefix"), "semi"
        )
        .groupBy(shiftright("key", shift - bits))
        .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    )
    bins = []
    for prefix, min_key, max_key, num_bytes, num_rows in sorted(counts_df.collect()):
        low = offsets[prefix >> bits]._replace(key=min_key)
        high = Splitter(
            max_key + 1, low.bytes_below + num_bytes, low.rows_below + num_rows
        )
        bins.append(_Bin(prefix, low, high))
        offsets[prefix >> bits] = high
    return bins


def find_splitters(
    keys_df: DataFrame,
    targets: Sequence[float],
    tolerance: float,
    whole_group_bytes: int,
) -> list[Splitter]:
    """Find a splitter of the ``(key, size)`` rows for each ascending byte offset in ``targets``.

    Each splitter is within ``tolerance`` bytes of its target, or as close as indivisible rows and
    groups allow. A pass collects at most ``PROBES_PER_PASS`` counts or four per target, whichever
    is larger.
    """
    origin = Splitter(0, 0, 0)
    unresolved = dict.fromkeys(targets, _Bin(0, origin, origin))
    resolved, shift = {}, _KEY_BITS
    while unresolved:
        parents = set(unresolved.values())
        bits = min(max((PROBES_PER_PASS // len(parents)).bit_length() - 1, 2), shift)
        # One pass must end at the text/id hash boundary, so each group of identical texts is a bin.
        bits = min(bits, shift - _ID_BITS) if shift > _ID_BITS else bits
        bins = _compute_histogram(keys_df, parents, shift, bits)
        shift -= bits
        bin_offsets = [child.low.bytes_below for child in bins]
        for target in list(unresolved):
            target_bin = unresolved[target] = bins[
                bisect_right(bin_offsets, target) - 1
            ]
            edge = target_bin.nearest_edge(target)
            within_tolerance = abs(edge.bytes_below - target) <= tolerance
            if within_tolerance or target_bin.stays_whole(whole_group_bytes):
                resolved[target] = edge
                del unresolved[target]
    return list(accumulate((resolved[target] for target in targets), max))


def shard_by_bytes(
    docs: DataFrame,
    num_shards: int,
    whole_group_bytes: int,
    tolerance: float = 0.001,
    task_bytes: int = 2**29,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (zero-based, contiguous within a shard).

    Identical texts share a shard if their total size is at most ``whole_group_bytes``. Larger
    groups may be split across shards, so 0 gives the best balance. Each boundary deviates from its
    ideal offset by at most ``tolerance`` times the shard size, or by half the row or indivisible
    group at that offset. Shards larger than ``task_bytes`` are subdivided by the same search and
    numbered by multiple tasks.

    Null text counts as zero bytes, and long texts are never split. Rows with the same ``doc_id``
    and ``text``, including nulls, share a key and stay together in distinct slots. Small inputs
    may leave some shards empty, and empty input returns no rows. Other columns are preserved, but
    the three added columns overwrite any with the same name.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keys_df = written(
        docs.select(_sort_key(seed).alias("key"), row_bytes().alias("size"))
    )
    (total_bytes,) = keys_df.selectExpr("coalesce(sum(size), 0)").first()
    ranges_per_shard = max(-(-total_bytes // (num_shards * task_bytes)), 1)
    num_ranges = num_shards * ranges_per_shard if total_bytes else 1
    targets = [total_bytes * i / num_ranges for i in range(1, num_ranges)]
    splitters = find_splitters(
        keys_df, targets, tolerance * total_bytes / num_ranges, whole_group_bytes
    )
    starts = [Splitter(0, 0, 0), *splitters]
    slot_offsets = [
        start.rows_below - starts[i - i % ranges_per_shard].rows_below
        for i, start in enumerate(starts)
    ]

    key_col = unique_column_name(docs, "_key")
    range_col = unique_column_name(docs, "_range")
    keyed_df = docs.withColumn(key_col, _sort_key(seed))
    indexed_df = with_range_index(
        keyed_df, key_col, [start.key for start in starts], range_col
    )
    row_index = (
        row_number().over(
            Window.partitionBy(range_col).orderBy(key_col, "doc_id", "text")
        )
        - 1
    )
    new_columns = {
        "size": row_bytes(),
        "shard": floor(col(range_col) / ranges_per_shard).cast("int"),
        "slot": long_array_subquery(docs.sparkSession, slot_offsets)[col(range_col)]
        + row_index,
    }
    return (
        indexed_df.repartitionById(num_ranges, range_col)
        .withColumns(new_columns)
        .drop(key_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one directory per shard to a new ``path``, with files and rows in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )

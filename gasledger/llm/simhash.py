"""SimHash near-duplicate detection using a grid search over per-segment bit counts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segments'
popcounts. Flipping one bit changes one coordinate by one, so the Manhattan distance between two
points is a lower bound on the Hamming distance between their fingerprints.

Points are range-joined on grids. There are 64 cell boundaries (``walls``), one between each pair of
adjacent values of each coordinate, and the Manhattan distance is the number of boundaries between
two points. The boundaries are partitioned across ``max_distance + 1`` grids, so by the pigeonhole
principle two points within that distance share a cell in at least one grid. The same holds within
a cell for its unused boundaries, so oversized cells are subdivided recursively: by shuffling until
each fits in a task, then by sorting within the task until few points remain per cell. Pairs in the
same cell are filtered by Manhattan distance and then verified by Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from gasledger.llm.frames import select_documents_by_key, document_key, long_array
from gasledger.llm.grids import Cells, Grids, Pairs
from gasledger.llm.workers import iter_utf8_values
from gasledger.operators.graphs import connected_components
from gasledger.operators.skew import lookup
from gasledger.shipping import ship_library
from gasledger.workspace import written

_BITS = 64
_HASH_SEED = 42
_SHINGLES_AT_ONCE = 2**15
_MAX_GRIDS = 256


@dataclass(frozen=True)
class SimHash:
    """Matching and partitioning settings for near-duplicate detection.

    ``segment_bits`` and ``cell_points`` (the size above which a cell is split across tasks) affect
    only performance. Narrower segments give more coordinates and therefore a tighter bound.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segment_bits: int = 2
    cell_points: int = 2**16

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16) or not 0 <= self.max_distance < _BITS:
            raise ValueError(
                "segments have 2, 4, 8 or 16 bits, and distances are from 0 to 63"
            )

    @property
    def grids(self) -> Grids:
        return Grids(self.max_distance, self.segment_bits)


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the 8-byte little-endian SimHash. On bytes, ``lower`` and ``split`` are ASCII-only."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    votes, num_shingles = np.zeros(_BITS, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), "<u8")):
        votes += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * votes > num_shingles).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``(key, fingerprint)`` per row: the bitwise majority of its shingles' XXH64 hashes."""
    ship_library(docs.sparkSession)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = (
                _fingerprint(text, shingle_words)
                for text in iter_utf8_values(batch["text"])
            )
            values = np.frombuffer(b"".join(hashes), "<i8")
            yield batch.select(["key"]).append_column("fingerprint", pa.array(values))

    texts_df = docs.select(
        document_key("text").alias("key"), col("text").cast("string")
    )
    return texts_df.mapInArrow(
        hash_texts, texts_df.selectExpr("key", "0L AS fingerprint").schema
    )


def _encode_segment_counts(segment_bits: int) -> Column:
    """Encode each segment's popcount in unary at that segment's bit offset.

    Each bit indicates which side of one cell boundary the point is on, so the Manhattan distance
    between two points is the popcount of their XOR.
    """
    counts = {
        start: f"bit_count(shiftright(fingerprint, {start}) & {2**segment_bits - 1})"
        for start in range(0, _BITS, segment_bits)
    }
    unary = (
        f"shiftleft(shiftleft(1L, {count}) - 1, {start})"
        for start, count in counts.items()
    )
    return expr(" | ".join(unary))


def _collect_tile_members(
    assigned_df: DataFrame, grid_mask: Column, *tile_keys: Column
) -> DataFrame:
    members = collect_list(struct("fingerprint", "point")).alias("members")
    grouped_df = assigned_df.groupBy("grid", "cell", *tile_keys).agg(members)
    return grouped_df.select(grid_mask.alias("walls"), "members").where(
        "size(members) > 1"
    )


def _build_tiles(points_df: DataFrame, settings: SimHash) -> Iterator[DataFrame]:
    """Yield bounded-size tiles such that any two points within ``max_distance`` share a tile.

    Cells that are still oversized on the finest grids are split into blocks, and each pair of
    blocks forms a tile.
    """
    fanout, grids = settings.max_distance + 1, [0]
    pending_df = points_df.withColumn("grid", lit(0))
    while True:
        grids = [subgrid for grid in grids for subgrid in settings.grids.finer(grid)]
        grid_mask = long_array(np.array(grids, np.uint64).view(np.int64))[col("grid")]
        assigned_df = pending_df.withColumn(
            "grid",
            explode(expr(f"sequence(grid * {fanout}, (grid + 1) * {fanout} - 1)")),
        ).withColumn("cell", xxhash64("grid", col("point").bitwiseAND(grid_mask)))
        num_blocks = ceil(F.count("*") / settings.cell_points).alias("blocks")
        oversized_df = written(
            assigned_df.groupBy("cell").agg(num_blocks).where("blocks > 1")
        )
        if oversized_df.isEmpty():
            yield _collect_tile_members(assigned_df, grid_mask)
            return
        assigned_df = written(lookup(assigned_df, oversized_df, "cell", "left"))
        yield _collect_tile_members(assigned_df.where("blocks IS NULL"), grid_mask)
        pending_df = assigned_df.where("blocks IS NOT NULL")
        if fanout == 1 or len(grids) * fanout > _MAX_GRIDS:
            break
        pending_df = pending_df.drop("cell", "blocks")
    paired_df = pending_df.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), blocks) AS own",
        "explode(sequence(0, blocks - 1)) other",
    )
    yield _collect_tile_members(
        paired_df, grid_mask, least("own", "other"), greatest("own", "other")
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets in a union-find forest with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left_roots = roots[left[disjoint]]
        right_roots = roots[right[disjoint]]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _find_near_pairs(tiles: pa.RecordBatch, settings: SimHash) -> Iterator[Pairs]:
    """Yield same-tile pairs within ``max_distance``, as indices into the flattened members."""
    hashes, points = (
        field.to_numpy() for field in tiles["members"].flatten().flatten()
    )
    cells = Cells(np.arange(len(hashes)), tiles["members"].value_lengths().to_numpy())
    points = points.view(np.uint64)
    grid_masks = tiles["walls"].to_numpy().view(np.uint64)
    for grid in np.unique(grid_masks).tolist():
        for left, right in settings.grids.candidates(
            points, cells.only(grid_masks == grid), grid
        ):
            is_candidate = (
                _hamming_distance(points[left], points[right]) <= settings.max_distance
            )
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = (
                _hamming_distance(hashes[left], hashes[right]) <= settings.max_distance
            )
            if is_match.any():
                yield left[is_match], right[is_match]


def _build_spanning_edges(tiles: pa.RecordBatch, settings: SimHash) -> pa.RecordBatch:
    """Reduce each tile's matching pairs to a spanning forest, with fewer edges than members."""
    hashes = tiles["members"].flatten().field("fingerprint").to_numpy()
    roots = np.arange(len(hashes))
    pair_buffer = []
    num_pairs = 0
    # Each union scans all members, so buffer until there are at least as many pairs as members.
    for pairs in _find_near_pairs(tiles, settings):
        pair_buffer.append(pairs)
        num_pairs += len(pairs[0])
        if num_pairs >= len(hashes):
            roots = _union_roots(roots, *np.hstack(pair_buffer))
            pair_buffer = []
            num_pairs = 0
    if pair_buffer:
        roots = _union_roots(roots, *np.hstack(pair_buffer))
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"source": hashes[non_roots], "target": hashes[roots[non_roots]]}
    )


def find_fingerprint_components(
    df: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return ``(fingerprint, root)`` for all but the smallest fingerprint in each component."""
    ship_library(df.sparkSession)
    distinct_df = df.select("fingerprint").distinct()
    points_df = written(
        distinct_df.withColumn("point", _encode_segment_counts(settings.segment_bits))
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_build_spanning_edges(batch, settings) for batch in batches)

    # Sorting members makes each tree's smallest fingerprint its root, which saves later passes.
    tiles_df = reduce(DataFrame.union, _build_tiles(points_df, settings))
    tiles_df = tiles_df.withColumn("members", sort_array("members"))
    edges_df = tiles_df.mapInArrow(build_edges, "source BIGINT, target BIGINT")
    return connected_components(edges_df).toDF("fingerprint", "root")


def _assign_component_roots(fingerprints_df: DataFrame, settings: SimHash) -> DataFrame:
    """Return each distinct ``fingerprint`` with its first document (``leader``) and ``root``."""
    first_doc = F.min(struct(isnull("key.doc_id").alias("unnamed"), "key")).alias(
        "leader"
    )
    distinct_df = written(fingerprints_df.groupBy("fingerprint").agg(first_doc))
    roots_df = distinct_df.join(
        find_fingerprint_components(distinct_df, settings), "fingerprint", "left"
    )
    return roots_df.withColumn("root", coalesce("root", "fingerprint"))


def _get_group_representatives(roots_df: DataFrame) -> DataFrame:
    """Return each ``root`` with the ``key`` of the first document in its group."""
    return roots_df.groupBy("root").agg(F.min("leader")["key"].alias("key"))


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, where edges join
    fingerprints that differ by at most ``max_distance`` bits. The search finds every such edge,
    and fingerprints are deduplicated before comparison.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle
    size forms a single shingle. Null or blank text has fingerprint 0, which matches like any other.
    Duplicate rows are preserved, a null ``doc_id`` sorts last, and other columns are ignored.
    Long texts are hashed in full, and empty input returns no rows.
    """
    fingerprints_df = written(fingerprints(docs, settings.shingle_words))
    roots_df = written(_assign_component_roots(fingerprints_df, settings))
    labels_df = _get_group_representatives(roots_df).selectExpr(
        "root", "key.doc_id AS component_id"
    )
    components_df = written(
        lookup(roots_df.drop("leader"), labels_df, "root").drop("root")
    )
    return lookup(
        fingerprints_df.select("key.doc_id", "fingerprint"),
        components_df,
        "fingerprint",
    ).select("doc_id", *components_df.columns)


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep one full row per ``find_near_duplicate_groups`` group, choosing the smallest id."""
    representatives_df = _get_group_representatives(
        _assign_component_roots(fingerprints(docs, settings.shingle_words), settings)
    )
    return select_documents_by_key(docs, representatives_df.select("key"), "text")

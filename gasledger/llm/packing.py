"""Bin-pack documents into fixed-length sequences using an island-model genetic algorithm.

Pieces that fill a sequence skip the search. The rest are ranked by length and assigned round-robin
to pools of bounded size, so every pool has the corpus's length distribution and packs about as
tightly as the whole corpus would. Each pool is searched by several islands. An island is one Spark
group, and between epochs a shuffle migrates its best packing to the next island in the ring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    desc,
    explode,
    first,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gasledger.llm.genetic import Island
from gasledger.llm.ordering import with_exclusive_prefix_sum
from gasledger.llm.tokenizing import SharedTokenizer, ids_crc32
from gasledger.llm.workers import list_array
from gasledger.shipping import ship_library
from gasledger.workspace import written

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")
_PIECE_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
)
_POPULATION_SCHEMA = pa.schema(
    {
        "pool": pa.int64(),
        "island": pa.int32(),
        "migrant": pa.bool_(),
        "lengths": pa.list_(pa.int32()),
        "packings": pa.list_(pa.list_(pa.int32())),
    }
)
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class PackingSearchConfig:
    """Search settings for each pool of ``pool_pieces`` pieces. ``generations`` is per epoch.

    Copies of a piece go to different pools, so up to ``min_pools`` copies never share a sequence.
    """

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 8
    seed: int = 0
    min_pools: int = 1


def split_into_pieces(
    docs: DataFrame, tokenizer: SharedTokenizer, capacity: int, keep_ids: bool = False
) -> DataFrame:
    """Split each document into pieces of ``capacity`` tokens; only the last may be shorter."""

    def split_documents(
        doc_ids: pa.Array, documents: list[np.ndarray]
    ) -> pa.RecordBatch:
        piece_positions = [
            (doc_idx, start)
            for doc_idx, ids in enumerate(documents)
            for start in range(0, len(ids), capacity)
        ]
        pieces = [
            documents[doc_idx][start : start + capacity]
            for doc_idx, start in piece_positions
        ]
        doc_indices, starts = np.array(piece_positions, np.int64).T
        columns = {
            "doc_id": doc_ids.take(doc_indices),
            "piece": (starts // capacity).astype(np.int32),
            "start": starts,
            "length": [len(ids) for ids in pieces],
            "ids_crc32": [ids_crc32(ids) for ids in pieces],
        }
        if keep_ids:
            columns["token_ids"] = list_array(np.concatenate(pieces), columns["length"])
        return pa.record_batch(columns)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = tokenizer.encode(batch["text"])
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                yield split_documents(
                    batch["doc_id"][offset:], list(islice(encoded, _ROWS_PER_BATCH))
                )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_and_split,
        _PIECE_SCHEMA + (", token_ids ARRAY<INT>" if keep_ids else ""),
    )


def _run_epoch(
    populations: DataFrame, epoch: int, capacity: int, search: PackingSearchConfig
) -> DataFrame:
    """Evolve each island, emitting its survivors and an elite migrant for the next island."""

    def evolve_island(group: pa.Table) -> pa.Table:
        group = group.sort_by("migrant")
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values.to_numpy()
        # Seed deterministically per pool, island and epoch so task retries give the same packings.
        rng = np.random.default_rng([search.seed, pool_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        population = [
            packing.values.to_numpy()
            for packing in group["packings"].combine_chunks().flatten()
        ]
        survivors = island.evolve(
            population or island.founders(search.population),
            search.population,
            search.generations,
        )
        columns = {
            "pool": [pool_id, pool_id],
            "island": [island_id, (island_id + 1) % search.islands],
            "migrant": [False, True],
            "lengths": [lengths, None],
            "packings": [survivors, survivors[:1]],
        }
        return pa.table(columns, _POPULATION_SCHEMA)

    # The rows are small but expensive to process, so prevent Spark from coalescing the partitions.
    num_partitions = int(
        populations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    islands = populations.repartition(num_partitions, "pool", "island").groupBy(
        "pool", "island"
    )
    return islands.applyInArrow(evolve_island, from_arrow_schema(_POPULATION_SCHEMA))


def _search_pools(
    pooled: DataFrame, capacity: int, search: PackingSearchConfig
) -> DataFrame:
    """Return ``(pool, seat, bin)`` for the best packing found across each pool's islands."""
    sorted_pieces = sort_array(
        collect_list(struct("seat", col("length").cast("int").alias("n")))
    )
    populations = (
        pooled.groupBy("pool")
        .agg(sorted_pieces["n"].alias("lengths"))
        .select(
            "pool",
            explode(sequence(lit(0), lit(search.islands - 1))).alias("island"),
            lit(False).alias("migrant"),
            "lengths",
            array().cast("ARRAY<ARRAY<INT>>").alias("packings"),
        )
    )
    for epoch in range(search.epochs):
        populations = _run_epoch(populations, epoch, capacity, search)
    elites = populations.where("migrant").selectExpr("pool", "packings[0] AS packing")
    best_packing = F.min(struct(array_max("packing"), "packing"))["packing"]
    best_per_pool = elites.groupBy("pool").agg(best_packing.alias("packing"))
    return best_per_pool.select("pool", posexplode("packing").alias("seat", "bin"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    search: PackingSearchConfig = PackingSearchConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``split_into_pieces``."""
    ship_library(pieces.sparkSession)
    pieces = written(pieces.select(*_PIECE_COLUMNS))
    ranked = with_exclusive_prefix_sum(
        pieces, ["length", "doc_id", "piece", "ids_crc32"], lit(1), "rank"
    )
    short_pieces = ranked.where(col("length") < capacity)
    num_pools = max(-(-short_pieces.count() // search.pool_pieces), search.min_pools)
    pooled = short_pieces.selectExpr(
        "*", f"rank % {num_pools} AS pool", f"int(rank DIV {num_pools}) AS seat"
    )

    # Ranks are unique, so the first piece's rank serves as the sequence id.
    bin_window = Window.partitionBy("pool", "bin").orderBy(desc("rank"))
    packed = pooled.join(
        _search_pools(pooled, capacity, search), ["pool", "seat"]
    ).select(
        *_PIECE_COLUMNS,
        first("rank").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - col("length")).alias("offset"),
    )
    full_pieces = ranked.where(col("length") == capacity)
    return packed.union(full_pieces.select(*_PIECE_COLUMNS, "rank", lit(0)))


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    capacity: int,
    search: PackingSearchConfig = PackingSearchConfig(),
) -> DataFrame:
    """Pack all document tokens into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split. Returns one row per piece: ``doc_id``,
    zero-based ``piece``, ``start`` in its document, ``length``, ``ids_crc32``, ``sequence_id``, and
    ``offset`` in that sequence. Pieces are contiguous from offset 0. The result does not depend on
    how the input is partitioned.

    Null or empty text yields only the end token. Every row is packed, so duplicate rows produce
    duplicate pieces, and ``doc_id`` may be null. Other columns are ignored, and an empty table
    gives no rows. Texts and tokens are never shuffled, only lengths.
    """
    return pack_pieces(split_into_pieces(docs, tokenizer, capacity), capacity, search)


def packed_sequences(
    docs: DataFrame, placements: DataFrame, tokenizer: SharedTokenizer, capacity: int
) -> DataFrame:
    """Build unpadded training sequences from the ``placements`` returned by ``pack_documents``.

    Returns ``sequence_id``, its ``token_ids``, and the ``doc_ids`` and ``offsets`` of its pieces,
    which can be used to mask cross-document attention.
    """
    piece_key = struct(*_PIECE_COLUMNS).alias("identity")
    tokens = split_into_pieces(docs, tokenizer, capacity, keep_ids=True).select(
        piece_key, "token_ids"
    )
    with_tokens = placements.select(piece_key, "sequence_id", "offset", "doc_id").join(
        tokens.dropDuplicates(["identity"]), "identity"
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        with_tokens.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.token_ids) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )

"""Shared vector search utilities: input validation, bounded-size tiling and top-k merging."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, row_number

from gasledger.llm.workers import list_array
from gasledger.operators.skew import lookup
from gasledger.shipping import ship_library
from gasledger.workspace import written


class Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray
    places: np.ndarray | None = None


class Hits(NamedTuple):
    """Scored query-candidate pairs, stored as three parallel arrays."""

    query_ids: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray

    def where(self, indexer: np.ndarray) -> Hits:
        return Hits(*(values[indexer] for values in self))

    def best(self, k: int) -> Hits:
        """Return each query's top ``k`` distinct ids in rank order, breaking ties by smaller id."""
        sorted_hits = self.where(
            np.lexsort((-self.scores, self.vec_ids, self.query_ids))
        )
        is_first = np.ones(len(sorted_hits.scores), bool)
        is_first[1:] = (np.diff(sorted_hits.query_ids) != 0) | (
            np.diff(sorted_hits.vec_ids) != 0
        )
        distinct = sorted_hits.where(is_first)
        ranked = distinct.where(np.lexsort((-distinct.scores, distinct.query_ids)))
        query_ids = ranked.query_ids
        return ranked.where(
            np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
        )

    def as_lists(self) -> pa.Table:
        """Group hits into one row per query. The hits must already be sorted by query id."""
        query_ids, counts = np.unique(self.query_ids, return_counts=True)
        return pa.table(
            {
                "query_id": query_ids,
                "vec_ids": list_array(self.vec_ids, counts),
                "scores": list_array(self.scores, counts),
            }
        )


def hit_list_schema(score_type: str) -> str:
    """Return the Spark schema for the output of ``Hits.as_lists``."""
    return f"query_id BIGINT, vec_ids ARRAY<BIGINT>, scores ARRAY<{score_type}>"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``(vec_id, embedding)`` where neither is null and every component is finite."""
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    vectors_df = df.select(col("vec_id").cast("long"), "embedding")
    return vectors_df.where(f"vec_id IS NOT NULL AND {all_finite}")


def as_vectors(rows: pa.Table | pa.RecordBatch, dimensions: int) -> Vectors:
    """Convert Arrow rows to double-precision ``Vectors``, zero-padding shorter embeddings."""
    embeddings = rows["embedding"]
    embeddings = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    matrix = np.zeros((len(embeddings), dimensions))
    has_value = np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[has_value] = embeddings.flatten().to_numpy()
    positions = rows["place"].to_numpy() if "place" in rows.column_names else None
    return Vectors(rows["vec_id"].to_numpy(), matrix, positions)


def search_tiles(
    blocks_df: DataFrame,
    probes_df: DataFrame,
    search: Callable[[Vectors, Vectors], Hits],
    dimensions: int,
    score_type: str,
    tile_queries: int,
) -> DataFrame:
    """Call ``search(queries, candidates)`` for each block and the queries that probe it.

    Both inputs have ``block``, ``vec_id``, ``embedding`` and optionally ``place``. Each block is
    replicated so that a replica serves about ``tile_queries`` queries, which keeps task size
    independent of either input's size. Candidates are passed in ascending id order.
    """
    ship_library(blocks_df.sparkSession)
    num_replicas = ceil(count("*") / tile_queries).alias("copies")
    replica_counts_df = written(probes_df.groupBy("block").agg(num_replicas))
    columns = [
        name
        for name in ("block", "vec_id", "embedding", "place")
        if name in blocks_df.columns
    ]
    queries_df = lookup(
        probes_df, replica_counts_df, "block", salt_by=["vec_id"]
    ).selectExpr(
        *columns, "true AS asks", "pmod(xxhash64(vec_id, block), copies) AS copy"
    )
    candidates_df = blocks_df.join(replica_counts_df, "block").selectExpr(
        *columns, "false AS asks", "explode(sequence(0, copies - 1)) AS copy"
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("asks", "descending"), ("vec_id", "ascending")])
        num_queries = int(tile["asks"].to_numpy().sum())
        if num_queries in (0, len(tile)):
            return pa.table({})
        inputs = (
            as_vectors(rows, dimensions)
            for rows in (tile[:num_queries], tile[num_queries:])
        )
        return search(*inputs).as_lists()

    num_partitions = int(
        blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles = (
        queries_df.union(candidates_df)
        .repartition(num_partitions, "block", "copy")
        .groupBy("block", "copy")
    )
    return tiles.applyInArrow(search_tile, hit_list_schema(score_type))


def merge_hits(hits_df: DataFrame, k: int) -> DataFrame:
    """Merge each query's hit lists into its top ``k`` ``(query_id, rank, vec_id, score)`` rows.

    The lists are reduced batch by batch, so a query may have any number of them.
    """
    score_type = hits_df.schema["scores"].dataType.elementType.simpleString()

    def select_batch_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_ids = batch["query_id"].take(batch["vec_ids"].value_parent_indices())
            columns = (query_ids, batch["vec_ids"].flatten(), batch["scores"].flatten())
            top_hits = Hits(*(values.to_numpy() for values in columns)).best(k)
            yield pa.record_batch(list(top_hits), ["query_id", "vec_id", "score"])

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        hits_df.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            select_batch_top_k, f"query_id BIGINT, vec_id BIGINT, score {score_type}"
        )
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )

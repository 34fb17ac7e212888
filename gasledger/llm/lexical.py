"""Ranked keyword search using integer BM25 over a document-partitioned inverted index.

Each scan task builds size-bounded shards with their own posting lists, so no text is shuffled and a
term that occurs in every document does not become a hot key. Corpus statistics are aggregated over
all shards. Each (shard, query block) pair forms a tile, ``postings.top_documents`` computes the
exact top-k results within it, and the per-shard results are merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gasledger.llm.postings import Postings, top_documents
from gasledger.llm.workers import list_array, iter_utf8_values
from gasledger.operators.skew import fits_broadcast, lookup, summarise_for_keys
from gasledger.shipping import ship_library
from gasledger.workspace import written

# A term is a run of ASCII alphanumeric or non-ASCII characters. Only A to Z are lowercased.
_TERM_BYTES = bytes(
    code if code > 0x7F or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

# Rows with a term are posting lists. Each shard also has one metadata row, with a null term, that
# lists its documents in order.
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "docs": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_HIT_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)

_ROW_OVERHEAD_BYTES = 256
_BYTES_PER_BATCH = 2**21
_SHARDS_PER_TASK = 2**32


@dataclass(frozen=True)
class BM25Config:
    """Integer BM25 parameters: ``k1`` in tenths and ``b`` in hundredths.

    Given ``N`` documents with at least one term and ``L`` tokens in total, a term with document
    frequency ``df`` has IDF weight ``w = floor(1000 ln((2N + 2) / (2df + 1)))``. A document of
    ``n`` tokens has length norm ``m = 100 - b + b n N // L``, and a term with frequency ``tf``
    adds ``w * (10**9 tf // (1000 tf + k1 m))`` to its score.
    """

    k1: int = 20
    b: int = 50

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 must not be negative, and b must be from 0 to 100")


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens, including duplicates, and the index of each token's source text."""
    normalized = pa.array(
        (text.translate(_TERM_BYTES) for text in iter_utf8_values(texts)), pa.binary()
    )
    tokens = pc.ascii_split_whitespace(normalized.view(pa.string()))
    is_term = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_term),
        tokens.value_parent_indices().filter(is_term).to_numpy(),
    )


def extract_query_terms(queries: DataFrame) -> DataFrame:
    """Tokenize each query's ``text`` and return the distinct ``(item_id, term)`` pairs."""
    ship_library(queries.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, row_indices = _tokenize(batch["text"])
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(row_indices), "term": terms}
            )

    texts = queries.selectExpr("bigint(item_id) AS item_id", "string(text) AS text")
    return texts.mapInArrow(tokenize_batches, "item_id BIGINT, term STRING").distinct()


def _split_batches_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield batch slices of roughly ``target_bytes``, each with its estimated size in bytes."""
    for batch in filter(len, batches):
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        chunks = np.unique_all(np.cumsum(row_sizes) // target_bytes)
        for start, num_rows in zip(chunks.indices, chunks.counts):
            yield batch.slice(start, num_rows), int(
                row_sizes[start : start + num_rows].sum()
            )


def _count_terms(
    docs: pa.RecordBatch, offset: int, vocabulary: pa.Array | None
) -> list[pa.Table]:
    """Return document lengths and term frequencies, numbering documents from ``offset``."""
    terms, row_indices = _tokenize(docs["text"])
    doc_lengths = pa.table(
        {"doc_id": docs["doc_id"], "n": np.bincount(row_indices, minlength=len(docs))}
    )
    occurrences = pa.table({"term": terms, "doc": row_indices + offset})
    if vocabulary is not None:
        occurrences = occurrences.filter(pc.is_in(terms, vocabulary))
    grouped = occurrences.group_by(["term", "doc"], use_threads=False)
    return [doc_lengths, grouped.aggregate([([], "count_all")])]


def _build_shard(
    shard_id: int, chunk_stats: list[list[pa.Table]]
) -> list[pa.RecordBatch]:
    """Build an index shard, numbering documents in id order so that ties go to the smaller id."""
    doc_lengths, term_freqs = map(pa.concat_tables, zip(*chunk_stats))
    id_order = pc.sort_indices(doc_lengths["doc_id"]).to_numpy()
    terms = term_freqs["term"].combine_chunks().dictionary_encode()
    term_ids = terms.indices.to_numpy()
    docs = np.argsort(id_order)[term_freqs["doc"].to_numpy()]
    posting_order = np.lexsort((docs, term_ids))
    list_sizes = np.bincount(term_ids)
    posting_lists = {
        "shard": np.full(len(list_sizes), shard_id),
        "term": terms.dictionary,
        "docs": list_array(docs[posting_order], list_sizes),
        "counts": list_array(
            term_freqs["count_all"].to_numpy()[posting_order], list_sizes
        ),
        "doc_ids": pa.nulls(len(list_sizes)),
    }
    doc_ids, token_counts = doc_lengths.take(id_order).to_pydict().values()
    metadata = [{"shard": shard_id, "counts": token_counts, "doc_ids": doc_ids}]
    return [
        pa.RecordBatch.from_pylist(metadata, _INDEX_SCHEMA),
        pa.record_batch(posting_lists).cast(_INDEX_SCHEMA),
    ]


def build_index(
    docs: DataFrame,
    path: str | None = None,
    terms: DataFrame | None = None,
    shard_bytes: int = 2**25,
) -> DataFrame:
    """Build an inverted index of each full ``text``, write it to ``path`` and read it back.

    ``path`` defaults to the shared folder. If ``terms`` is given and is small enough to broadcast,
    posting lists are built only for those terms, so it must cover every term that will be queried.
    Each shard covers about ``shard_bytes`` of text.
    """
    ship_library(docs.sparkSession)
    distinct_terms = None if terms is None else terms.select("term").distinct()
    can_broadcast = distinct_terms is not None and fits_broadcast(distinct_terms)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        distinct_terms.toArrow()["term"].combine_chunks() if can_broadcast else None
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = count(TaskContext.get().partitionId() * _SHARDS_PER_TASK)
        chunk_stats, num_rows, num_bytes = [], 0, 0
        for chunk, size in _split_batches_by_size(
            batches, min(_BYTES_PER_BATCH, shard_bytes)
        ):
            chunk_stats.append(_count_terms(chunk, num_rows, vocabulary.value))
            num_rows = num_rows + len(chunk)
            num_bytes = num_bytes + size
            if num_bytes >= shard_bytes:
                yield from _build_shard(next(shard_ids), chunk_stats)
                chunk_stats, num_rows, num_bytes = [], 0, 0
        if chunk_stats:
            yield from _build_shard(next(shard_ids), chunk_stats)

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return written(
        texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA)), path
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(path)


@dataclass(frozen=True)
class _TileSearch:
    k: int
    scoring: BM25Config
    long_share: float
    documents: int
    terms: int

    def _scored(
        self, posting_lists: pa.RecordBatch, doc_lengths: np.ndarray
    ) -> Iterator[Postings]:
        k1, b = self.scoring.k1, self.scoring.b
        # Use Python integers because the product overflows int64 on a very large corpus.
        scaled_lengths = doc_lengths.astype(object) * b * self.documents // self.terms
        length_norms = 100 - b + scaled_lengths.astype(np.int64)
        docs, freqs = (
            posting_lists[name].flatten().to_numpy() for name in ("docs", "counts")
        )
        list_sizes = posting_lists["docs"].value_lengths().to_numpy()
        freqs = freqs.astype(np.int64)
        scores = 10**9 * freqs // (1000 * freqs + k1 * length_norms[docs])
        scores *= np.repeat(posting_lists["weight"].to_numpy(), list_sizes)
        offsets = np.cumsum(list_sizes)[:-1]
        return map(Postings, np.split(docs, offsets), np.split(scores, offsets))

    def __call__(self, tile: pa.Table) -> pa.Table:
        if len(tile) == 1:
            return _HIT_SCHEMA.empty_table()
        metadata = tile.filter(tile["term"].is_null())
        (posting_lists,) = (
            tile.filter(tile["term"].is_valid()).combine_chunks().to_batches()
        )
        doc_ids = metadata["doc_ids"][0].values
        doc_lengths = metadata["counts"][0].values.to_numpy()

        postings_by_query = defaultdict(list)
        for postings, query_ids in zip(
            self._scored(posting_lists, doc_lengths),
            posting_lists["item_ids"].to_pylist(),
        ):
            for query_id in query_ids:
                postings_by_query[query_id].append(postings)
        long_threshold = int(self.long_share * len(doc_ids)) + 1
        top_hits = {
            query_id: top_documents(lists, self.k, long_threshold).best
            for query_id, lists in postings_by_query.items()
        }
        scores, docs = np.array([*chain(*top_hits.values())], np.int64).reshape(-1, 2).T
        query_ids = [query_id for query_id, hits in top_hits.items() for _ in hits]
        return pa.table([query_ids, doc_ids.take(docs), scores], schema=_HIT_SCHEMA)


def search_index(
    index: DataFrame,
    query_terms: DataFrame,
    k: int,
    scoring: BM25Config = BM25Config(),
    long_list_ratio: float = 0.25,
    tile_queries: int = 1024,
) -> DataFrame:
    """Return the top ``k`` documents per query from an existing index, as in ``ranked_search``.

    ``query_terms`` is the output of ``extract_query_terms``, and the index must cover those terms.
    A posting list counts as long if it contains more than ``long_list_ratio`` of its shard's
    documents. Neither ``long_list_ratio`` nor ``tile_queries`` affects the result.
    """
    ship_library(index.sparkSession)
    metadata = index.where("term IS NULL")
    posting_lists = index.where("term IS NOT NULL")
    doc_lengths = metadata.selectExpr("explode(counts) AS n")
    num_docs, num_tokens = doc_lengths.selectExpr(
        "count_if(n > 0)", "nvl(sum(n), 0)"
    ).first()
    num_blocks = max(
        -(-query_terms.select("item_id").distinct().count() // tile_queries), 1
    )

    def compute_idf(postings: DataFrame) -> DataFrame:
        idf_expr = f"floor(1000 * ln({2 * num_docs + 2}D / (2 * sum(size(docs)) + 1))) AS weight"
        return postings.groupBy("term").agg(expr(idf_expr))

    queries_by_term = query_terms.groupBy(
        "term", pmod(xxhash64("item_id"), lit(num_blocks)).alias("block")
    )
    queries_by_term = queries_by_term.agg(
        collect_list(struct("item_id"))["item_id"].alias("item_ids")
    )
    idf = summarise_for_keys(
        posting_lists, query_terms.select("term"), "term", compute_idf
    )
    tiles = lookup(
        posting_lists,
        written(queries_by_term.join(idf, "term")),
        "term",
        salt_by=["shard"],
    )
    tiles = tiles.unionByName(
        metadata.selectExpr("*", f"explode(sequence(0L, {num_blocks - 1})) AS block"),
        allowMissingColumns=True,
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _TileSearch(k, scoring, long_list_ratio, num_docs, num_tokens)(tile)

    # Tiles are small but compute-heavy, so Spark must not coalesce their partitions.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = tiles.repartition(num_partitions, "shard", "block").groupBy(
        "shard", "block"
    )
    rank_window = Window.partitionBy("item_id").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return (
        tiles.applyInArrow(search_tile, from_arrow_schema(_HIT_SCHEMA))
        .select(
            "item_id", row_number().over(rank_window).alias("rank"), "doc_id", "score"
        )
        .where(col("rank") <= k)
    )


def ranked_search(
    docs: DataFrame, queries: DataFrame, k: int, scoring: BM25Config = BM25Config()
) -> DataFrame:
    """Return the top ``k`` documents for the distinct terms of each ``(item_id, text)`` query.

    The output has ``item_id``, a 1-based ``rank``, ``doc_id`` and the exact ``score``, which is
    always positive. Ties are broken by ascending ``doc_id``, with nulls last.

    Null and empty texts have no terms: such documents are excluded from corpus statistics, and such
    queries return no hits. Long texts are not truncated. ``docs`` is not deduplicated, whereas
    query rows with the same ``item_id``, including null, are merged into one query. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_terms = written(extract_query_terms(queries))
    return search_index(build_index(docs, terms=query_terms), query_terms, k, scoring)

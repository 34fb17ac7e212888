"""Run each corpus operator with its production settings on a full table in a data directory.

Queries that produce files write them to a unique path in the shared checkpoint directory, then read
them back and return the result.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad

from gasledger.llm import (
    conversations,
    fingerprints,
    lexical,
    licences,
    neighbours,
    recipe,
    sharding,
    simhash,
    token_files,
    top_k,
    warc,
)
from gasledger.llm.frames import read_table
from gasledger.llm.tokenizing import resolve_tokenizer_path
from gasledger.workspace import unique_folder

# DuckDB SQL reference implementations of three of the queries.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS whole
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, offered.vec_id,
           list_dot_product(asking.whole, offered.whole)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS offered ON asking.vec_id != offered.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), compared AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to, NULL::VARCHAR AS problem
FROM compared
"""
RANKED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT false AS asks, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), counted AS (
    SELECT asks, id, term, count(*) AS tf
    FROM (SELECT asks, id, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM texts)
    GROUP BY ALL
), held AS (
    SELECT id AS doc_id, term, tf,
           count(*) OVER (PARTITION BY term) AS df,
           sum(tf) OVER (PARTITION BY id) AS own_terms,
           (SELECT count(DISTINCT id) FROM counted WHERE NOT asks) AS documents,
           (SELECT sum(tf) FROM counted WHERE NOT asks) AS all_terms
    FROM counted
    WHERE NOT asks
), scored AS (
    SELECT asked.id AS item_id, doc_id,
           sum(floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * held.tf
                  // (1000 * held.tf + 20 * (50 + 50 * own_terms * documents // all_terms)))
           )::BIGINT AS score
    FROM counted AS asked JOIN held USING (term)
    WHERE asks
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 50
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and margin, and whether it was held out."""
    predictions = recipe.with_languages(read_table(spark, data_dir, "documents"))
    held_out = recipe.held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known licences that match a whole document or one of its paragraphs or lines."""
    docs = read_table(spark, data_dir, "documents")
    return licences.scan_licences(docs, licences.default_licences(spark))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return recipe.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return recipe.plan_mix(read_table(spark, data_dir, "documents")).usage()


def approximate_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find approximate neighbours for each vector whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % query_every == 0)
    return neighbours.find_nearest_neighbours(queries, vectors, k).rows


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, with a checksum of its text after sharding.

    Shards are balanced by bytes, with no stability guarantee when a shard is added, so
    ``grown_shard`` is null.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return sharding.shard_by_bytes(
        docs, num_shards, recipe.MAX_UNSPLIT_GROUP_BYTES
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def top_inner_products(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact quantised top ``k`` for vectors whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k.exact_top_k(
        vectors.where(col("vec_id") % query_every == 0), vectors, k
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and read back each document's position, length and checksum."""
    path = unique_folder(spark, "tokens").path
    tokenizer_path = resolve_tokenizer_path(recipe.TOKENIZER, tokenizer_dir)
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), path, tokenizer_path, end_id
    )
    return token_files.compute_token_checksums(token_files.read_tokens(spark, path))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write WARC files and read back each page's payload size, digest and record type."""
    path = unique_folder(spark, "archives").path
    warc.write_archives(read_table(spark, data_dir, "pages"), path, datetime.now(UTC))
    return warc.build_page_index(warc.read_archives(spark, path))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document of its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, recipe.NEAR_DUPLICATES)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, for comparison with later versions."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's errors and the minimum-cost edits that repair them."""
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return conversations.repair_conversations(turns).report()


def ranked_documents(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Retrieve the top documents per benchmark item, as a first step in detecting contamination."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return lexical.ranked_search(docs, items, k)

"""All documents and queries in these tests are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gasledger.llm import lexical, queries
from gasledger.llm.postings import Postings, top_documents
from tests.building import values
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def brute_force_bm25(docs, items, k, k1=20, b=50):
    doc_terms = [(doc_id, terms(text)) for doc_id, text in docs if terms(text)]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)
    terms_by_item = defaultdict(set)
    results = []
    for item_id, text in items:
        terms_by_item[item_id] |= terms(text).keys()

    def score(term_freqs, query_terms):
        norm = 100 - b + b * term_freqs.total() * len(doc_terms) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * norm))
            for term in query_terms & term_freqs.keys()
        )

    for item_id, query_terms in terms_by_item.items():
        ranked = sorted(
            (-score(term_freqs, query_terms), doc_id is None, doc_id)
            for doc_id, term_freqs in doc_terms
        )[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked, 1)
            if neg_score
        ]
    return Counter(results)


def edge_case_tables():
    rng = random.Random(5)
    texts = [
        f"Common {generate_text('aa', rng.randint(1, 30), seed)}" for seed in range(200)
    ]
    texts += [*[texts[0]] * 100, *EDGE_CASE_TEXTS, generate_text("aa", 200_000, 1)]
    docs = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        (None, texts[0]),
        (None, None),
    ]
    items = [
        *enumerate([*texts[:25], *EDGE_CASE_TEXTS, "unheard"]),
        (None, "common"),
        (3, "TWO words"),
    ]
    return [*docs, docs[1]], items


@given(
    st.lists(
        st.dictionaries(st.integers(0, 25), st.integers(0, 4), min_size=1), max_size=7
    ),
    st.integers(1, 8),
    st.integers(0, 26),
)
def test_top_k_is_exact_for_any_long_list_threshold(term_scores, k, long_threshold):
    postings = [
        Postings(*np.array(sorted(doc_scores.items())).T) for doc_scores in term_scores
    ]
    totals = sum(map(Counter, term_scores), Counter())
    expected = [
        (score, doc)
        for doc, score in sorted(totals.items(), key=lambda e: (-e[1], e[0]))
    ]
    assert top_documents(postings, k, long_threshold).best == expected[:k]


def test_skipping_avoids_scanning_long_posting_lists():
    rng = np.random.default_rng(1)
    long_lists = [
        Postings(np.arange(100_000), rng.integers(1, 10, 100_000)) for _ in range(5)
    ]
    rare_term_docs = [
        np.sort(rng.choice(100_000, 200, replace=False)) for _ in range(5)
    ]
    short_lists = [
        Postings(docs, rng.integers(100, 900, 200)) for docs in rare_term_docs
    ]
    hybrid = top_documents(long_lists + short_lists, 10, long_from=1000)
    assert (
        hybrid.best == top_documents(long_lists + short_lists, 10, long_from=10**6).best
    )
    assert (
        hybrid.visited
        < 100
        < top_documents(long_lists + short_lists, 10, long_from=0).visited
    )


def test_sample_ranking_matches_reference_sql(spark, sample_dir):
    ranked_df = queries.ranked_documents(spark, sample_dir)
    assert_matches_sql(ranked_df, queries.RANKED_DOCUMENTS_SQL, sample_dir)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_edge_case_ranking_matches_brute_force(make, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    docs, items = edge_case_tables()
    tables = make.rows(DOCUMENT_SCHEMA, docs), make.rows(ITEM_SCHEMA, items)
    ranked_df = lexical.ranked_search(*map(with_clashing_columns, tables), 120)
    assert Counter(values(ranked_df)) == brute_force_bm25(docs, items, 120)


def test_batched_search_of_saved_sharded_index_matches_brute_force(
    spark, make, tmp_path
):
    docs, items = edge_case_tables()
    lexical.build_index(
        make.rows(DOCUMENT_SCHEMA, docs), str(tmp_path / "index"), shard_bytes=4000
    )
    index = lexical.read_index(spark, str(tmp_path / "index"))
    assert index.selectExpr("max(size(docs))").first()[0] < 30
    query_terms = lexical.extract_query_terms(make.rows(ITEM_SCHEMA, items))
    ranked_df = lexical.search_index(
        index, query_terms, 5, lexical.BM25Config(12, 75), tile_queries=8
    )
    assert Counter(values(ranked_df)) == brute_force_bm25(docs, items, 5, 12, 75)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "?")],) * 2]
)
def test_result_is_empty_when_documents_or_queries_have_no_terms(make, docs, items):
    assert lexical.ranked_search(
        make.rows(DOCUMENT_SCHEMA, docs), make.rows(ITEM_SCHEMA, items), 5
    ).isEmpty()

from __future__ import annotations

import pytest

import corpus_pipeline
from gasledger.llm import queries
from tests.building import values
from tests.failures import losing_shuffles

JOBS = [
    queries.document_languages,
    queries.document_licences,
    queries.packed_documents,
    queries.source_mix,
    queries.approximate_neighbours,
    queries.document_shards,
    queries.top_inner_products,
    queries.stored_tokens,
    queries.archived_pages,
    queries.near_duplicates,
    queries.document_fingerprints,
    queries.conversation_repairs,
    queries.ranked_documents,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_root, job):
    data_dir = str(data_root / "sf0.001")
    with losing_shuffles(spark):
        recovered_rows = values(job(spark, data_dir))
    assert recovered_rows == values(job(spark, data_dir)) != []

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from gasledger.llm import queries, simhash
from gasledger.llm.simhash import SimHash
from tests.building import values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(labels, fingerprints, max_distance=3):
    """Return the minimum label in each fingerprint's component, by all-pairs Hamming distance."""
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    min_labels = np.array(labels)
    while (
        (propagated := np.where(adjacency, min_labels, min_labels.max()).min(axis=1))
        != min_labels
    ).any():
        min_labels = propagated
    return min_labels.tolist()


def signed(value):
    return value - 2**64 if value >= 2**63 else value


def test_sample_corpus_components_match_brute_force(
    spark, sample_dir, sample_documents
):
    ids = [doc[0] for doc in sample_documents]
    expected = [reference_simhash(doc[1]) for doc in sample_documents]
    assert values(queries.near_duplicates(spark, sample_dir)) == list(
        zip(
            ids,
            (f"{value:016x}" for value in expected),
            brute_force_components(ids, expected),
        )
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimHash(),
        SimHash(cell_points=16),
        SimHash(segment_bits=8, cell_points=200, max_distance=6),
        SimHash(max_distance=0, cell_points=1),
    ],
)
def test_chains_and_dense_clusters_match_brute_force(make, settings):
    rng = random.Random(7)

    def flip_bits(value, count, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    centre = rng.getrandbits(64)
    fingerprints = {
        flip_bits(centre, rng.randrange(9), range(44, 64)) for _ in range(200)
    } | {0, 2**64 - 1}
    for _ in range(100):
        value = rng.getrandbits(64)
        fingerprints |= {
            value := flip_bits(value, rng.choice([1, 2, 3, 3, 4, 7])) for _ in range(6)
        }
    fingerprints = sorted(map(signed, fingerprints))

    fingerprints_df = make.rows("fingerprint BIGINT", zip(fingerprints * 2))
    expected = zip(
        fingerprints,
        brute_force_components(fingerprints, fingerprints, settings.max_distance),
    )
    actual = values(simhash.find_fingerprint_components(fingerprints_df, settings))
    assert actual == [(value, root) for value, root in expected if value != root]


def test_cells_split_across_tasks_match_brute_force(make):
    rng = random.Random(11)
    centre = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randrange(2, 7)) for _ in range(3000))
    fingerprints = sorted(
        {signed(centre ^ sum(1 << bit for bit in bits)) for bits in bit_flips}
    )
    expected = zip(fingerprints, brute_force_components(fingerprints, fingerprints))
    actual = values(
        simhash.find_fingerprint_components(
            make.rows("fingerprint BIGINT", zip(fingerprints))
        )
    )
    assert actual == [(value, root) for value, root in expected if value != root]
    assert len(fingerprints) / 4 < len(actual) < len(fingerprints) - 100


def test_groups_and_deduplicates_edge_case_rows(make):
    long_text = generate_text("aa", 80_000, 1)
    texts = [*EDGE_CASE_TEXTS, "two\twords", long_text, f"{long_text} and more"]
    rows = [*enumerate(texts), (4, "one"), (None, "ONE"), (None, "has no id at all")]
    docs = with_clashing_columns(make.rows(DOCUMENT_SCHEMA, rows))
    groups = [0, 0, 0, 3, 4, 5, 6, 7, 8, 5, 10, 10, 4, 4, None]
    expected = [
        (doc_id, signed(reference_simhash(text)), group)
        for (doc_id, text), group in zip(rows, groups)
    ]
    assert sorted(values(simhash.find_near_duplicate_groups(docs)), key=str) == sorted(
        expected, key=str
    )

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in values(deduplicated_df, "doc_id")] == [
        None,
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        10,
    ]


def test_empty_input_produces_no_groups(make):
    assert simhash.find_near_duplicate_groups(make.rows(DOCUMENT_SCHEMA, [])).isEmpty()


def test_heavily_duplicated_text_does_not_skew_tasks(spark, busiest_share):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "string(IF(id % 3 = 0, 0, id)) AS text"
    )
    groups_df = simhash.find_near_duplicate_groups(docs)
    assert groups_df.where("component_id = 0").count() == 3000
    assert busiest_share(groups_df) < 1 / 5

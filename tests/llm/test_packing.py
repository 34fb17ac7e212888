from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from gasledger.llm import packing, queries
from gasledger.llm.genetic import Island, compute_bin_lower_bound
from gasledger.llm.tokenizing import SharedTokenizer
from tests.building import values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
)

CHUNK_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"


def expected_chunks(rows, encode, capacity):
    for doc_id, text, *_ in rows:
        token_ids = [*encode(text), 0]
        for i, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, i, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def sequence_lengths(placements, capacity):
    """Return the length of each sequence, asserting there are no gaps, overlaps or overflows."""
    lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(
        placements, key=lambda row: row[-2:]
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def exact_fit_triples(count, seed):
    """Generate triples that exactly fill bins of 1000, an optimum best-fit decreasing misses."""
    rng = np.random.default_rng(seed)
    first = rng.integers(380, 490, count)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


@pytest.mark.parametrize("seed", range(20))
def test_small_inputs_pack_optimally_and_lower_bound_holds(seed):
    def count_next_fit_bins(ordered_lengths):
        bins, remaining = 0, 0
        for length in ordered_lengths:
            bins, remaining = (
                (bins, remaining - length)
                if length <= remaining
                else (bins + 1, 20 - length)
            )
        return bins

    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 16, 7)
    island = Island(lengths, 20, rng)
    best = island.evolve(island.founders(4), 4, 30)[0]
    optimum = min(map(count_next_fit_bins, permutations(lengths.tolist())))
    assert compute_bin_lower_bound(lengths, 20) <= optimum == best.max() + 1


def test_crossover_produces_valid_packing_with_intact_donor_bins():
    lengths = exact_fit_triples(40, 1)
    island = Island(lengths, 1000, np.random.default_rng(1))
    optimal_donor = np.arange(120) % 40
    (receiver,) = island.founders(1)
    child = island.crossover(receiver, optimal_donor)
    bin_loads = np.bincount(child, lengths)
    assert 0 < bin_loads.min() and bin_loads.max() == 1000
    assert any(len(set(child[optimal_donor == bin_id])) == 1 for bin_id in range(40))


def test_genetic_search_beats_best_fit_decreasing_regardless_of_partitioning(make):
    lengths = exact_fit_triples(100, 2)
    chunks_df = make.rows(
        CHUNK_SCHEMA, [(i, 0, 0, int(length), 0) for i, length in enumerate(lengths)]
    )
    config = packing.PackingSearchConfig(pool_pieces=150, generations=60)
    placements = values(packing.pack_pieces(chunks_df, 1000, config))
    (greedy,) = Island(lengths, 1000, np.random.default_rng(0)).founders(1)
    assert len(sequence_lengths(placements, 1000)) < greedy.max() + 1
    assert placements == values(
        packing.pack_pieces(chunks_df.repartition(7), 1000, config)
    )


def test_edge_case_documents_are_packed_and_assembled_losslessly(
    spark, make, tokenizer_path, encode
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
        generate_text("aa", 20_000, 3),
        *["tie"] * 40,
    ]
    rows = [
        (None, "no id"),
        *enumerate(texts),
        (99, generate_text("bb", 30, 4)),
        (99, generate_text("bb", 30, 4)),
    ]
    docs = with_clashing_columns(make.rows(DOCUMENT_SCHEMA, rows))
    tokenizer = SharedTokenizer(spark, tokenizer_path, 0)
    placements_df = packing.pack_documents(
        docs, tokenizer, 32, packing.PackingSearchConfig(pool_pieces=16)
    )
    placements = values(placements_df)
    assert sorted(map(str, (row[:5] for row in placements))) == sorted(
        map(str, expected_chunks(rows, encode, 32))
    )

    sequences_df = packing.packed_sequences(docs, placements_df, tokenizer, 32)
    sequence_tokens = dict(values(sequences_df, "sequence_id", "token_ids"))
    assert list(map(len, sequence_tokens.values())) == sequence_lengths(placements, 32)
    doc_tokens = {doc_id: [*encode(text), 0] for doc_id, text in rows}
    for doc_id, _, start, length, _, sequence_id, offset in placements:
        assert (
            sequence_tokens[sequence_id][offset : offset + length]
            == doc_tokens[doc_id][start : start + length]
        )


def test_empty_input_produces_no_sequences(spark, make, tokenizer_path):
    tokenizer = SharedTokenizer(spark, tokenizer_path, 0)
    assert packing.pack_documents(
        make.rows(DOCUMENT_SCHEMA, []), tokenizer, 32
    ).isEmpty()


def test_sample_corpus_packing_is_near_optimal(
    spark, sample_dir, sample_documents, encode
):
    placements = values(queries.packed_documents(spark, sample_dir))
    assert [row[:5] for row in placements] == list(
        expected_chunks(sample_documents, encode, 2048)
    )
    lengths = sequence_lengths(placements, 2048)
    assert len(lengths) <= -(-sum(lengths) // 2048) + 1

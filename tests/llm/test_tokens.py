from __future__ import annotations

import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gasledger.llm import queries, token_files, tokenizing
from gasledger.llm.token_files import Layout
from tests.building import values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def shared(spark, tokenizer_path):
    return tokenizing.SharedTokenizer(spark, tokenizer_path, end_id=7)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text(st.characters(max_codepoint=255)) | st.sampled_from(" .!'")
    )
)
def test_per_word_encoding_matches_full_text_encoding(shared, encode, parts):
    text = "".join(parts)
    assert next(shared.encode(pa.array([text]))).tolist() == [*encode(text), 7]


def test_word_cache_eviction_does_not_change_token_ids(shared, encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 20)
    texts = [*EDGE_CASE_TEXTS, generate_text("bb", 2000, 1)]
    actual = [ids.tolist() for ids in shared.encode(pa.array(texts))]
    assert actual == [[*encode(text), 7] for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = tokenizing.resolve_tokenizer_path("byte_bpe_50k.json")
    text = "Two  words\n\n here"
    (ids,) = tokenizing.SharedTokenizer(spark, path, 0).encode(pa.array([text]))
    assert ids.tolist() == [*Tokenizer.from_file(path).encode(text).ids, 0]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_writes_all_token_ids_in_order_with_requested_layout(
    spark, make, tmp_path, configure, tokenizer_path, encode, encoding, stored_as
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("cc", 50_000, 0),
        *(generate_text("aa", 200, n) for n in range(300)),
    ]
    rows = [(-5, "twice"), (-5, "twice"), *enumerate(texts), (None, "last")]
    docs = with_clashing_columns(make.rows(DOCUMENT_SCHEMA, rows[::-1]))
    layout = Layout(encoding, row_group_bytes=8192, page_rows=4)
    token_files.write_tokens(docs, str(tmp_path), tokenizer_path, 2, layout)

    expected_ids = [[*encode(text), 2] for _, text in rows]
    offsets = accumulate(map(len, expected_ids), initial=0)
    tokens = token_files.read_tokens(spark, str(tmp_path))
    assert values(tokens, "start", "doc_id", "n_tokens", "token_ids") == [
        (offset, row[0], len(ids), ids)
        for offset, row, ids in zip(offsets, rows, expected_ids)
    ]

    files = [
        pq.ParquetFile(path) for path in sorted(tmp_path.glob("documents/*.parquet"))
    ]
    assert [
        ids for file in files for ids in file.read()["token_ids"].to_pylist()
    ] == expected_ids
    row_groups = [
        file.metadata.row_group(i) for file in files for i in range(file.num_row_groups)
    ]
    assert len(row_groups) > len(files) > 1
    assert all(group.column(0).has_column_index for group in row_groups)
    assert all(group.column(4).has_offset_index for group in row_groups)
    assert stored_as in row_groups[len(row_groups) // 2].column(4).encodings


def test_read_supports_column_pruning_and_filter_pushdown(
    spark, make, tmp_path, tokenizer_path, plan_of
):
    token_files.write_tokens(
        make.rows(DOCUMENT_SCHEMA, []), str(tmp_path), tokenizer_path, 2
    )
    tokens = token_files.read_tokens(spark, str(tmp_path))
    assert token_files.compute_token_checksums(tokens).isEmpty()
    plan = plan_of(tokens.where("doc_id = 3").select("start", "n_tokens"))
    assert "EqualTo(doc_id,3)" in plan
    assert "token_ids" not in plan


def test_sample_corpus_round_trips(spark, sample_dir, sample_documents, encode):
    expected_ids = [[*encode(doc[1]), 2] for doc in sample_documents]
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert values(queries.stored_tokens(spark, sample_dir)) == [
        (doc[0], offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc, offset, ids in zip(sample_documents, offsets, expected_ids)
    ]

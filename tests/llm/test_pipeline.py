from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gasledger.llm import language, queries, recipe
from gasledger.workspace import written
from tests.building import values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    with_clashing_columns,
)


def test_each_stage_processes_full_output_of_previous_stage(spark, make):
    languages = list(SYLLABLES)
    clean_rows = [
        (n, generate_text(languages[n % 3], 80, n), languages[n % 3], f"s{n % 4}")
        for n in range(60)
    ]
    long_text = generate_text("aa", 30_000, 99)
    duplicate_rows = [
        (60, long_text, None, None),
        (61, f"{long_text} More.", "aa", "s0"),
        (62, *clean_rows[0][1:]),
    ]
    wordless_rows = [
        (70 + n, text, "aa", "s1") for n, text in enumerate(EDGE_CASE_TEXTS[:4])
    ]
    rows = [
        *clean_rows,
        clean_rows[1],
        *duplicate_rows,
        *wordless_rows,
        (None, generate_text("bb", 50, 98)),
    ]
    docs = with_clashing_columns(make.rows(DOCUMENT_SCHEMA, rows))

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(written(stage(spark, results[-1], "unused")))
    *document_dfs, packed_df = results[1:]
    for df in document_dfs:
        assert df.dtypes == docs.dtypes
        assert set(values(df)) <= set(values(docs))

    identified_ids, deduplicated_ids, mixed_ids = (
        [doc_id for (doc_id,) in values(df, "doc_id")] for df in document_dfs
    )
    assert identified_ids == [None, 0, 1, *range(1, 63)]
    assert deduplicated_ids == [None, *range(61)]
    assert set(mixed_ids) <= set(deduplicated_ids)
    assert max(Counter(mixed_ids).values()) == 2
    assert [
        doc_id for (doc_id,) in values(packed_df.where("piece = 0"), "doc_id")
    ] == mixed_ids


def test_sample_corpus_output_has_no_near_duplicates(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    packed_df = corpus_pipeline.run(spark, data_dir)
    component_by_doc = dict(
        values(queries.near_duplicates(spark, data_dir), "doc_id", "component_id")
    )
    packed_ids = {doc_id for (doc_id,) in values(packed_df, "doc_id")}
    assert (
        len({component_by_doc[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > len(component_by_doc) / 2
    )


def test_build_writes_all_tokens_in_mix_order(spark, data_root, tmp_path, encode):
    counts = corpus_pipeline.build_training_set(
        spark, str(data_root / "sf0.001"), str(tmp_path)
    )

    def read_table(name):
        return pq.read_table(tmp_path / f"{name}.parquet").to_pylist()

    assert [count._asdict() for count in counts] == read_table("stage_counts")
    assert [count.rows_out for count in counts] == [
        len(read_table(count.stage)) for count in counts
    ]
    assert counts[0].rows_in - counts[0].rows_out == len(read_table("rejected"))

    sequences = read_table("sequences")
    actual = Counter()
    expected = Counter()
    for row in sequences:
        spans = pairwise([*row["offsets"], None])
        chunks = [
            (doc_id, *row["token_ids"][start:end])
            for doc_id, (start, end) in zip(row["doc_ids"], spans)
        ]
        assert len(set(chunks)) == len(chunks) and len(row["token_ids"]) <= 2048
        actual.update(chunks)
    for row in read_table("source_mixing"):
        token_ids = [*encode(row["text"]), 0]
        expected.update(
            (row["doc_id"], *token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        )
    assert actual == expected

    mix = recipe.plan_mix(spark.read.parquet(str(tmp_path / "near_dedup.parquet")))
    sequence_starts = [(row["mix_start"], row["doc_ids"][0]) for row in sequences]
    assert sequence_starts == sorted(sequence_starts)
    assert set(sequence_starts) <= set(values(mix.schedule, "mix_start", "key.doc_id"))


def test_unlabelled_corpus_requires_prefitted_dictionaries(spark, make, tmp_path):
    labelled_rows = [
        (n, generate_text(lang, 80, n), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    unlabelled_df = make.rows(DOCUMENT_SCHEMA, [row[:2] for row in labelled_rows])
    unlabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(ValueError, match="only 0 of 30"):
        corpus_pipeline.build_training_set(spark, str(tmp_path), str(tmp_path / "out"))
    dictionaries = language.fit_dictionaries(make.rows(DOCUMENT_SCHEMA, labelled_rows))
    assert (
        corpus_pipeline.keep_identified(
            spark, unlabelled_df, "unused", dictionaries
        ).count()
        == 30
    )


def test_every_stage_handles_all_null_columns(spark, make):
    docs = make.rows(DOCUMENT_SCHEMA, [(None,) * 5] * 2)
    counts = [
        stage(spark, docs, "unused").count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, 1, 0, 2]


def test_empty_input_produces_empty_output(spark, make, tmp_path):
    make.rows(DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

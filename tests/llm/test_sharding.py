from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest

from gasledger.llm import queries, sharding
from tests.building import values
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_clashing_columns


def assert_balanced(rows, num_shards, tolerance=0.001):
    """Assert that ``(shard, slot, size)`` rows form balanced shards with contiguous slots."""
    slots, sizes = defaultdict(list), Counter()
    for shard, slot, size in sorted(rows):
        slots[shard].append(slot)
        sizes[shard] += size
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    assert set(slots) <= set(range(num_shards))
    target_size = sizes.total() / num_shards
    max_deviation = max(tolerance * target_size, max(row[2] for row in rows) / 2)
    for i, cumulative_size in enumerate(
        accumulate(sizes[i] for i in range(num_shards)), 1
    ):
        assert abs(cumulative_size - i * target_size) <= max_deviation


def test_sample_corpus_is_balanced_with_one_shuffle_and_no_python_udfs(
    spark, sample_dir, sample_documents, plan_of
):
    actual = values(queries.document_shards(spark, sample_dir))
    assert [row[:4] for row in actual] == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        for doc_id, text, *_ in sample_documents
    ]
    assert len({(row[2], row[4]) for row in actual}) == len({row[2] for row in actual})
    sharded_df = sharding.shard_by_bytes(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), 40, 0
    )
    assert_balanced(values(sharded_df, "shard", "slot", "size"), 40)
    plan = plan_of(sharded_df)
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize("probes", [64, 8192])
def test_large_duplicate_group_is_split_across_shards(spark, monkeypatch, probes):
    monkeypatch.setattr(sharding, "PROBES_PER_PASS", probes)
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, repeat('x', 40), repeat(string(id), id % 17)) AS text",
    )
    sharded_df = sharding.shard_by_bytes(docs, 7, 1000, task_bytes=100_000)
    assert_balanced(values(sharded_df, "shard", "slot", "size"), 7)
    assert sharded_df.selectExpr("spark_partition_id()").distinct().count() == 21


@pytest.mark.parametrize("whole_group_bytes", [0, 2000, 10**9])
def test_zero_tolerance_sharding_matches_global_sort(spark, whole_group_bytes):
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "repeat('x', int(ln(id + 1) * 9)) AS text"
    )
    actual = values(
        sharding.shard_by_bytes(docs, 11, whole_group_bytes, tolerance=0).selectExpr(
            "xxhash64(0, text)", "xxhash64(0, doc_id)", "size", "shard", "slot"
        )
    )
    actual.sort(key=lambda row: (row[0] % 2**64, row[1] % 2**64))
    offsets = [*accumulate((row[2] for row in actual), initial=0)]
    group_sizes = Counter()
    for text_hash, _, size, *_ in actual:
        group_sizes[text_hash] += size
    split_candidates = [0, len(actual)] + [
        i
        for i, (previous, current) in enumerate(pairwise(actual), 1)
        if previous[0] != current[0] or group_sizes[previous[0]] > whole_group_bytes
    ]
    boundaries = [
        min(split_candidates, key=lambda i: abs(offsets[i] - shard * offsets[-1] / 11))
        for shard in range(12)
    ]
    assert [row[3:] for row in actual] == [
        (shard, slot)
        for shard, (start, end) in enumerate(pairwise(boundaries))
        for slot in range(end - start)
    ]


def test_range_boundaries_are_not_inlined_in_query_plan(spark, plan_of):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "string(id) AS text")
    few_tasks_df, many_tasks_df = (
        sharding.shard_by_bytes(docs, 40, 0, task_bytes=size) for size in (10**6, 150)
    )
    assert len(plan_of(many_tasks_df)) < 3 * len(plan_of(few_tasks_df))


def test_small_duplicate_groups_are_not_split_across_shards(make):
    rows = [(doc_id, f"text {doc_id // 3}") for doc_id in range(300)] + [
        (300, "x" * 100)
    ]
    sharded_df = sharding.shard_by_bytes(
        make.rows(DOCUMENT_SCHEMA, rows), 9, whole_group_bytes=100
    )
    assert len(set(values(sharded_df, "text", "shard"))) == 101


def test_edge_case_rows_are_written_in_slot_order(make, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "é" * 500_000]),
        (None, None),
        (3, "again"),
        (3, "again"),
    ]
    sharded_df = sharding.shard_by_bytes(
        with_clashing_columns(make.rows(DOCUMENT_SCHEMA, rows)), 40, 0
    )
    assert_balanced(values(sharded_df, "shard", "slot", "size"), 40)
    assert set(values(sharded_df, "_key", "_range")) == {("mine", "mine")}

    sharding.write_shards(sharded_df, str(tmp_path / "out"))
    tables = [
        pq.ParquetFile(path).read() for path in tmp_path.glob("out/shard=*/*.parquet")
    ]
    assert all(table["slot"].to_pylist() == list(range(len(table))) for table in tables)
    written_rows = [
        (row["doc_id"], row["text"]) for table in tables for row in table.to_pylist()
    ]
    assert Counter(written_rows) == Counter(rows)


def test_handles_empty_input_and_single_shard(make):
    assert sharding.shard_by_bytes(make.rows(DOCUMENT_SCHEMA, []), 40, 0).isEmpty()
    single_shard_df = sharding.shard_by_bytes(
        make.rows(DOCUMENT_SCHEMA, [(1, "é"), (2, None)]), 1, 0
    )
    assert values(single_shard_df, "size", "shard") == [(16, 0), (18, 0)]

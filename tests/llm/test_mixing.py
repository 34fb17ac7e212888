from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from gasledger.llm import mixing, queries, recipe
from tests.building import values
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_clashing_columns

WEIGHT_SCHEMA = "source STRING, weight DOUBLE"


def documents(make, **sizes_by_source):
    rows = [
        ("w " * size, None, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return make.rows(
        DOCUMENT_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )


def expected_targets(totals):
    weights = dict(
        zip(sorted(totals, key=lambda name: (name is None, name)), cycle((3, 1, 2)))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = 1.5 * sum(totals.values()) - sum(capped.values())
        shares = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * totals[name]
            for name in uncapped
            if shares[name] > 2 * totals[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(usage_df, rows):
    by_source = defaultdict(list)
    for row in values(usage_df):
        by_source[row[-1]].append(row)
    expected_sizes = {(row[0], len((row[1] or "").encode().split())) for row in rows}
    assert {row[:2] for group in by_source.values() for row in group} == expected_sizes
    totals = {
        source: sum(row[1] for row in group) for source, group in by_source.items()
    }
    for source, target in expected_targets(totals).items():
        _, doc_sizes, source_totals, targets, sampled_words, _ = zip(*by_source[source])
        assert set(source_totals) == {totals[source]}
        assert targets == pytest.approx([target] * len(targets))
        assert abs(sum(sampled_words) - target) <= max(doc_sizes)
        passes = {words / size for words, size in zip(sampled_words, doc_sizes) if size}
        assert passes <= {0, 1} or passes <= {1, 2}


def test_sample_corpus_meets_source_targets(spark, sample_dir, sample_documents):
    assert_meets_targets(queries.source_mix(spark, sample_dir), sample_documents)


def test_edge_case_rows_meet_targets_without_broadcast_join(make, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    sources = cycle([None, "", "Z", "a", "é", "\U0001f642", "￮"])
    texts = [*EDGE_CASE_TEXTS, "w " * 100_000, *["same size"] * 40]
    rows = [(i or None, text, None, next(sources)) for i, text in enumerate(texts)]
    rows += [(99, None, None, "silent"), rows[5], rows[5]]
    docs = with_clashing_columns(make.rows(DOCUMENT_SCHEMA, rows))
    assert_meets_targets(recipe.plan_mix(docs).usage(), rows)


def test_schedule_follows_weighted_fair_queuing_up_to_budget(make):
    docs = documents(
        make, big=[10] * 60, mid=[10] * 25, tiny=[10] * 5, unwanted=[10] * 10
    )
    weights = make.rows(
        WEIGHT_SCHEMA, [("big", 1.0), ("mid", 2.0), ("tiny", 5.0), ("absent", 9.0)]
    )
    mix = mixing.mix_sources(
        mixing.compute_document_sizes(docs), weights, budget_share=0.7, max_passes=2
    )
    # With a 700-word budget, tiny's share (437.5) is capped at 100; big and mid split the rest 1:2.
    targets = {"big": 200, "mid": 400, "tiny": 100, "unwanted": 0}
    assert dict(values(mix.sources, "source", "target")) == pytest.approx(targets)

    schedule = values(mix.schedule, "mix_start", "source", "size", "finish_time")
    scheduled_words = Counter()
    for _, source, size, finish_time in schedule:
        scheduled_words[source] += size
        assert finish_time == pytest.approx(scheduled_words[source] / targets[source])
    starts, _, sizes, finish_times = zip(*schedule)
    assert list(finish_times) == sorted(finish_times)
    assert list(starts) == list(accumulate(sizes[:-1], initial=0))
    assert scheduled_words == {"big": 200, "mid": 400, "tiny": 100}

    rows = values(mix.documents(docs.union(docs), "mix_start"), "mix_start", "source")
    assert rows == [row[:2] for row in schedule]


def test_sampling_depends_on_seed_but_not_partitioning(make):
    docs = documents(make, a=range(1, 60))
    weights = make.rows(WEIGHT_SCHEMA, [("a", 1.0)])

    def collect_usage(df, seed):
        return values(
            mixing.mix_sources(
                mixing.compute_document_sizes(df), weights, 0.5, 1, seed
            ).usage()
        )

    assert (
        collect_usage(docs, 1)
        == collect_usage(docs.repartition(5), 1)
        != collect_usage(docs, 2)
    )


def test_corpus_without_words_has_zero_usage(make):
    assert values(recipe.plan_mix(documents(make, a=[0])).usage()) == [
        (0, 0, 0, 0.0, 0, "a")
    ]


def test_empty_corpus_has_no_usage_rows(make):
    assert recipe.plan_mix(documents(make)).usage().isEmpty()


def test_sampled_rows_match_sequential_fair_queuing(make, configure, plan_of):
    docs = documents(make, a=range(40), b=[7] * 30, c=[50, 0, 3])
    docs = docs.replace("c", None, "source")
    mix = recipe.plan_mix(docs)
    targets = dict(values(mix.sources, "source", "target"))
    schedule = []
    passes_df = mix.sizes.where("size > 0").selectExpr("*", "explode(array(0, 1)) AS n")
    queued = values(
        passes_df.selectExpr("source", "n", "xxhash64(0, n, key)", "key.doc_id", "size")
    )
    scheduled_words = Counter()
    for position, (source, _, _, doc_id, size) in enumerate(queued):
        if scheduled_words[source] < targets[source]:
            scheduled_words[source] += size
            schedule.append(
                (scheduled_words[source] / targets[source], position, doc_id, size)
            )
    *_, ids, sizes = zip(*sorted(schedule))
    budget = 1.5 * sum(size for (size,) in values(mix.sizes, "size"))
    expected = sorted(
        (doc_id,)
        for doc_id, running_total in zip(ids, accumulate(sizes))
        if running_total <= budget
    )

    assert values(mix.documents(docs), "doc_id") == expected
    assert "hashpartitioning" not in plan_of(mix.documents(docs))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert values(mix.documents(docs), "doc_id") == expected

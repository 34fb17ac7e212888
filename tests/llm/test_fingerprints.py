"""Document fingerprint tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from gasledger.llm import bloom_tables, fingerprints, queries
from gasledger.llm.bloom_tables import Entries
from tests.building import values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    paragraph_similarity,
    paragraphs,
    with_clashing_columns,
)


def numbered_paragraphs(numbers):
    return "\n".join(f"Paragraph {n}." for n in numbers)


def paragraphs_for_digests(digests, text):
    """Resolve signed digests to a multiset of the matching paragraphs in ``text``."""
    paragraph_by_digest = fingerprints.hash_paragraphs((text or "").encode())
    return Counter(paragraph_by_digest[digest % 2**64].decode() for digest in digests)


def assert_diff_correct(diff, old, new):
    assert paragraphs_for_digests(diff["removed"], old) == paragraphs(old) - paragraphs(
        new
    )
    assert paragraphs_for_digests(diff["added"], new) == paragraphs(new) - paragraphs(
        old
    )
    assert diff["likeness"] == paragraph_similarity(old, new)


def version_pairs():
    rng = random.Random(7)
    texts = [
        numbered_paragraphs(rng.choices(range(60), k=rng.randrange(50)))
        for _ in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS, None, "a\r\n\n  a \rb", "b\na", "é" * 2_000_000]
    return [*zip(texts, texts[1:]), *zip(texts, texts)]


def test_peel_returns_exact_diff_or_reports_decode_failure():
    digests = np.random.default_rng(1).integers(2**64, size=(300, 520), dtype=np.uint64)

    def build_sketches(digest_matrix):
        table_ids = np.repeat(np.arange(300), digest_matrix.shape[1])
        return bloom_tables.build_tables(
            Entries(table_ids, digest_matrix.ravel(), np.ones_like(table_ids)), 300, 32
        )

    diff_tables = bloom_tables.subtract(
        build_sketches(digests[:, :510]), build_sketches(digests[:, 10:])
    )
    entries, is_decoded = bloom_tables.peel(diff_tables)
    assert 0 < is_decoded.sum() < 300
    assert set(zip(*entries)) == {
        (table_id, digest, sign)
        for table_id in np.flatnonzero(is_decoded)
        for sign, side_digests in (
            (1, digests[table_id, :10]),
            (-1, digests[table_id, 510:]),
        )
        for digest in side_digests
    }


@pytest.mark.parametrize("cells", [4, 16])
def test_paragraph_diff_matches_direct_comparison(make, cells):
    pairs = version_pairs()
    versions_df = make.rows(
        "no INT, old STRING, new STRING", [(i, *pair) for i, pair in enumerate(pairs)]
    )
    compared_df = fingerprints.compare_versions(
        with_clashing_columns(versions_df), "old", "new", cells=cells
    )
    assert set(values(compared_df, "fingerprint", "`a.b`")) == {("mine", "mine")}
    results = compared_df.select("no", "old", "new").orderBy("no").collect()
    for (old, new), (_, fingerprint, diff) in zip(pairs, results, strict=True):
        assert_diff_correct(diff, old, new)
        assert (fingerprint == diff.fingerprint) == (paragraphs(old) == paragraphs(new))


def test_cell_count_scales_with_diff_size_not_document_length(make):
    book = numbered_paragraphs(range(50_000))
    rows = [
        (
            book,
            numbered_paragraphs(range(1, 50_002)),
            numbered_paragraphs(range(1000, 50_000)),
        )
    ]
    versions_df = make.rows("book STRING, amended STRING, abridged STRING", rows)
    result = fingerprints.compare_versions(
        versions_df, "book", "amended", "abridged"
    ).first()
    assert len(result.book) < 400
    assert (
        result.amended.cells,
        len(result.amended.removed),
        len(result.amended.added),
    ) == (16, 1, 2)
    assert (result.abridged.cells, len(result.abridged.removed)) == (2048, 1000)


def test_fingerprints_decode_small_diffs_without_source_text(make):
    old_df = make.rows(
        DOCUMENT_SCHEMA,
        [
            (1, numbered_paragraphs(range(900))),
            (2, numbered_paragraphs(range(900))),
            (3, "Gone."),
        ],
    )
    new_df = make.rows(
        DOCUMENT_SCHEMA,
        [(1, numbered_paragraphs(range(901))), (2, numbered_paragraphs(range(500)))],
    )
    old_df, new_df = (
        fingerprints.fingerprint_documents(docs_df).toDF("doc_id", name)
        for docs_df, name in ((old_df, "old"), (new_df, "new"))
    )
    compared_df = fingerprints.compare_fingerprints(
        old_df.join(new_df, "doc_id", "full")
    )
    assert values(compared_df, "doc_id", "difference.likeness") == [
        (1, 900 / 901),
        (2, None),
        (3, 0),
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_find_changed_documents_retries_with_larger_sketches(
    make, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    old, new = (dict(enumerate(side)) for side in zip(*version_pairs()))
    old[-1], new[-2] = "Withdrawn.", numbered_paragraphs(range(300))
    dfs = (
        make.rows(DOCUMENT_SCHEMA, [*corpus.items(), (0, corpus[0]), (None, "x")])
        for corpus in (old, new)
    )
    changed = fingerprints.find_changed_documents(
        *map(with_clashing_columns, dfs)
    ).collect()
    assert sorted(row.doc_id for row in changed) == [
        doc_id
        for doc_id in sorted(old | new)
        if paragraphs(old.get(doc_id)) != paragraphs(new.get(doc_id))
    ]
    assert {row.cells for row in changed} == {16, 128, 1024}
    for row in changed:
        assert_diff_correct(row, old.get(row.doc_id), new.get(row.doc_id))


def surplus_paragraphs(text, other_text):
    lines = filter(
        None, (line.strip(" \t\x0b\x0c") for line in re.split("[\r\n]", text or ""))
    )
    unmatched = paragraphs(other_text)
    for position, line in enumerate(lines):
        unmatched[line] -= 1
        if unmatched[line] < 0:
            yield position, line


def test_get_changed_paragraphs_resolves_digests_to_text(make, configure):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[::-1]),
        ("Chorus.\nVerse.\n\n Chorus.\r\nChorus.", "Verse.\nChorus.\nCoda."),
        (
            numbered_paragraphs(range(20_000)),
            numbered_paragraphs(range(1, 20_000)) + "\n" + "long " * 200_000,
        ),
    ]
    corpora = ([*enumerate(side), (9, side[9]), (None, "x")] for side in zip(*pairs))
    old_df, new_df = (
        with_clashing_columns(make.rows(DOCUMENT_SCHEMA, corpus)) for corpus in corpora
    )
    changes_df = fingerprints.find_changed_documents(old_df, new_df, cells=64)
    expected = sorted(
        (doc_id, change, *occurrence)
        for doc_id, pair in enumerate(pairs)
        for change, versions in (("removed", pair), ("added", pair[::-1]))
        for occurrence in surplus_paragraphs(*versions)
    )
    for broadcast_limit in ("10MB", "-1"):
        configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
        paragraphs_df = fingerprints.get_changed_paragraphs(old_df, new_df, changes_df)
        assert (
            values(paragraphs_df, "doc_id", "change", "position", "paragraph")
            == expected
        )


def test_sample_fingerprints_match_iff_paragraphs_match(
    spark, sample_dir, sample_documents
):
    rows = values(queries.document_fingerprints(spark, sample_dir))
    contents = [frozenset(paragraphs(text).items()) for _, text, *_ in sample_documents]
    pairs = set(zip((fingerprint for _, fingerprint in rows), contents, strict=True))
    assert (
        len(pairs)
        == len(set(contents))
        == len({fingerprint for fingerprint, _ in pairs})
        < len(rows)
    )


def test_handles_empty_input_and_rejects_invalid_cell_count(make):
    empty_df = make.rows(DOCUMENT_SCHEMA, [])
    assert fingerprints.fingerprint_documents(empty_df).isEmpty()
    assert fingerprints.compare_versions(empty_df, "text", "lang").isEmpty()
    changes_df = fingerprints.find_changed_documents(empty_df, empty_df)
    assert changes_df.isEmpty()
    assert fingerprints.get_changed_paragraphs(empty_df, empty_df, changes_df).isEmpty()
    with pytest.raises(ValueError, match="multiple"):
        fingerprints.fingerprint_documents(empty_df, cells=10)

"""The copyright holders named in these tests are fictitious."""

from __future__ import annotations

import hashlib
import re
import textwrap
from importlib.metadata import files
from pathlib import Path

import pytest

from gasledger.llm import licences, queries
from gasledger.llm.known_licences import RIGHTS_RESERVED, LICENCE_TEXTS
from tests.building import values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
)


def scan_texts(make, texts, known_df=None):
    known_df = licences.default_licences(make.spark) if known_df is None else known_df
    matches_df = licences.scan_licences(
        make.rows(DOCUMENT_SCHEMA, enumerate(texts)), known_df
    )
    return [row[1:] for row in values(matches_df, "doc_id", "licence_ids", "matched")]


def test_known_licences_match_despite_formatting_and_spelling_variants(make):
    def reformat(text):
        respelled = text.replace("License", "Licence").replace(
            "sublicense", "sub-license"
        )
        paragraphs = (
            respelled.replace("HOLDER", "OWNER").replace("1. ", "(a) ").split("\n\n")
        )
        wrapped = (
            textwrap.fill(part, 60, break_on_hyphens=False) for part in paragraphs
        )
        lines = ["Copyright (c) 2019 Example Ltd", "All rights reserved.", "", *wrapped]
        return textwrap.indent("\n".join(lines), " * ").upper().replace("\n", "\r\n")

    expected = [([licence], "text") for licence in LICENCE_TEXTS]
    assert (
        scan_texts(
            make, [*LICENCE_TEXTS.values(), *map(reformat, LICENCE_TEXTS.values())]
        )
        == expected * 2
    )


def test_matches_notices_and_passages_but_not_altered_wording(make):
    filler = generate_text("aa", 100_000, 1)
    cases = {
        f"The MIT License (MIT)\n\n© 2020 Someone\n\n{LICENCE_TEXTS['MIT']}": (
            ["MIT"],
            "text",
        ),
        f"{filler}\n\n{LICENCE_TEXTS['MIT']}\n\nThe end": (["MIT"], "passage"),
        f"{filler}\nLicensed under CC BY-NC 4.0.\n// SPDX-License-Identifier: ISC": (
            ["CC-BY-NC-4.0", "ISC"],
            "passage",
        ),
        "News\nCopyright 2021 Example. All rights reserved.": (
            [RIGHTS_RESERVED],
            "passage",
        ),
        "Not released under the MIT License.": ([], "none"),
        LICENCE_TEXTS["BSD-2-Clause"].replace("are\npermitted", "are not permitted"): (
            [],
            "none",
        ),
        "🙂 - " * 100_000: ([], "none"),
        **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
    }
    assert scan_texts(make, cases) == list(cases.values())


def read_licence_file(package):
    return next(
        path for path in files(package) if path.name.startswith("LICENSE")
    ).read_text()


def reference_canonical_form(text):
    """Return the canonical form of a plain licence file, normalizing it line by line."""
    words = []
    for line in text.lower().replace("&", " and ").split("\n"):
        if not re.match(r"[\W_]*(copyright *(\(c\)|\d{4}|[<[]))", line):
            line = re.sub(r"^[\W_]*(\d\d?|[a-h]|i+|iv)[.)] ", "", line)
            words += re.findall(r"[^\W_]+", line)
    canonical = " ".join(words)
    for variant, standard in licences.EQUIVALENT_SPELLINGS.items():
        canonical = re.sub(rf"\b{variant}\b", standard, canonical)
    return canonical


def test_long_system_licences_match_standalone_and_embedded(make):
    licence_dir = Path("/usr/share/common-licenses")
    if not licence_dir.is_dir():
        pytest.skip("this system has no common licence files")
    spdx_ids = {name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-2.0")}
    spdx_ids |= {
        name: f"{name}.0-only" for name in ("GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    spdx_ids["LGPL-2.1"] = "LGPL-2.1-only"
    texts = [(licence_dir / name).read_text() for name in spdx_ids]
    embedded = [
        f"Third-party notices\n{textwrap.indent(text, '# ')}import os" for text in texts
    ]
    matches = scan_texts(make, texts + embedded)
    assert matches[: len(texts)] == [
        ([licence], "text") for licence in spdx_ids.values()
    ]
    assert all(
        licence in ids
        for licence, (ids, _) in zip(spdx_ids.values(), matches[len(texts) :])
    )

    digests_df = licences.compute_licence_digests(
        make.rows("licence_id INT, text STRING", enumerate(texts))
    )
    assert values(digests_df) == [
        (i, hashlib.sha256(reference_canonical_form(text).encode()).hexdigest())
        for i, text in enumerate(texts)
    ]


def test_bsd_with_named_holder_or_trailing_code_is_not_classified_as_proprietary(make):
    bsd2_text = read_licence_file("xxhash")
    bsd3_text = read_licence_file("zstandard")
    named_holder_text = re.sub(
        r"(?i)the\s+copyright\s+holders?", "Example, Ltd.", bsd3_text
    )
    rights_notice = "Copyright 2020 Example. All rights reserved.\n"
    cases = {
        bsd2_text: (["BSD-2-Clause"], "text"),
        named_holder_text: (["BSD-3-Clause"], "text"),
        f"/*\n{textwrap.indent(named_holder_text, ' * ')} */ int main();": (
            ["BSD-3-Clause"],
            "passage",
        ),
        read_licence_file("py4j"): (["BSD-3-Clause"], "passage"),
        f"{bsd2_text}{bsd3_text}": (["BSD-2-Clause", "BSD-3-Clause"], "passage"),
        f"{rights_notice}Released under the MIT License.\nint n;": (["MIT"], "passage"),
        f"{rights_notice}Use of this code is governed by a BSD-style license.": (
            [],
            "none",
        ),
        f"{rights_notice}int main();": ([RIGHTS_RESERVED], "passage"),
    }
    assert scan_texts(make, cases) == list(cases.values())


def test_digest_is_sha256_of_canonical_text(make):
    rows = [(None, "(C) 2001 X\n1. The Programme,\n\n  R&D!")] * 2 + [(1, None)]
    docs = with_clashing_columns(make.rows(DOCUMENT_SCHEMA, rows))
    known_df = make.rows(
        "licence_id STRING, text STRING", [("blank", " "), (None, "x"), ("y", None)]
    )
    assert values(licences.scan_licences(docs, known_df)) == [
        (None, hashlib.sha256(b"the program r and d").hexdigest(), [], "none"),
        (1, hashlib.sha256(b"").hexdigest(), [], "none"),
    ]
    assert scan_texts(make, [], known_df) == []


@pytest.mark.parametrize("broadcast_digests", [0, 10])
def test_reads_custom_licences_from_files(
    make, tmp_path, monkeypatch, broadcast_digests
):
    monkeypatch.setattr(licences, "MAX_BROADCAST_DIGESTS", broadcast_digests)
    for name in ("House-1.0.txt", "Twin.txt"):
        (tmp_path / name).write_text("Use it\nas you like.")
    known_df = licences.read_licences(make.spark, str(tmp_path))
    assert scan_texts(make, ["USE IT, as you like"], known_df) == [
        (["House-1.0", "Twin"], "text")
    ]


def test_detects_sample_notices_without_python_udfs(
    spark, sample_dir, sample_documents, plan_of
):
    matches_df = queries.document_licences(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", plan_of(matches_df))
    notices = {
        "All rights reserved.": RIGHTS_RESERVED,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    }

    def tokenize(line):
        return tuple(re.findall(r"[^\W_]+", line.lower().replace("&", " and ")))

    licence_by_tokens = {
        tokenize(notice): licence for notice, licence in notices.items()
    }
    assert values(matches_df, "doc_id", "licence_ids") == [
        (
            doc_id,
            sorted(
                {
                    licence_by_tokens[tokens]
                    for tokens in map(tokenize, text.split("\n"))
                    if tokens in licence_by_tokens
                }
            ),
        )
        for doc_id, text, *_ in sample_documents
    ]

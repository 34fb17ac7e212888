"""Licence detection by canonical digest, using only built-in Spark functions.

Texts are normalized to a canonical form that ignores case, punctuation, layout, list markers,
copyright lines, the holder's name and spelling variants, similar to the SPDX matching guidelines.
A text or passage matches only if its SHA-256 digest equals that of a known licence text, so a
modified or negated sentence is never mistaken for the original.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrays_overlap,
    bool_or,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    from_json,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    trim,
    when,
)

from gasledger.functions.columns import with_costly_columns
from gasledger.llm.frames import document_key
from gasledger.llm.known_licences import (
    BOUNDARY_PHRASES,
    RIGHTS_RESERVED,
    iter_long_licence_digests,
    iter_licence_texts,
)
from gasledger.operators.skew import lookup
from gasledger.workspace import written

MAX_BROADCAST_DIGESTS = 100_000

# Maps spelling variants that are equivalent in a licence to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "no derivatives": "noderivatives",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "share alike": "sharealike",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Maps patterns for clauses that name the copyright holder to generic replacements.
_HOLDER_REPLACEMENTS = {
    " (?:neither the names? .{1,200}? may|the names? of .{1,200}? may not) be used to endorse ": (
        " no holder may be used to endorse "
    ),
    " is provided by .{1,200}? as is and ": " is provided by the holder as is and ",
    " as is and .{1,80}? disclaims all ": " as is and the holder disclaims all ",
    " in no event shall .{1,200}? be liable ": " in no event shall the holder be liable ",
}
# Phrases that indicate a grant of rights, even if the licence itself is unknown.
_GRANT_PATTERN = (
    "licen[sc]ed under|permission (?:is hereby granted|to use)|redistribution and use"
    "|is free software|(?:public|style) licen[sc]e|spdx license identifier"
)
_RIGHTS_RESERVED_PATTERN = "all rights reserved"

_LINE_START_PATTERN = r"(?md)^[^\p{L}\p{N}\n]*?"
# Require a year, symbol or placeholder to distinguish a copyright notice from a wrapped line that
# happens to start with "copyright".
_COPYRIGHT_PATTERN = (
    r"(?:copyright:? *(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *\d{4})"
    r".*?(?=licen[sc]ed under|released under|all rights reserved|$)"
)
_LIST_MARKER_PATTERN = r"(?:\d{1,2}|[a-h]|i{1,3}|iv)[.)](?=[ \t])"
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\n]{2,}|[^\p{L}\p{N}\n ]"


def _normalize_lines(text: Column) -> Column:
    """Return lines of lowercase, single-spaced words, without copyright lines or list markers."""
    text = replace(lower(coalesce(text, lit(""))), lit("&"), lit(" and "))
    text = regexp_replace(
        text,
        f"{_LINE_START_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_LIST_MARKER_PATTERN})",
        "",
    )
    text = regexp_replace(text, _SEPARATOR_PATTERN, " ")
    for padded_newline in (" \n", "\n "):
        text = replace(text, lit(padded_newline), lit("\n"))
    return btrim(text, lit(" \n"))


def _extract_delimited_passages(start: str, end: str) -> Column:
    """Extract each span from ``start`` to the next ``end``, ignoring line and paragraph breaks."""
    segments = (
        f"filter(split(whole, '{start}'), (rest, at) -> at > 0 AND rest LIKE '%{end}%')"
    )
    passage = f"'{start}' || substring_index(rest, '{end}', 1) || '{end}'"
    return expr(
        f"IF(whole LIKE '%{start}%', transform({segments}, rest -> {passage}), array())"
    )


def _normalize_texts(texts: DataFrame, key: str) -> DataFrame:
    """Normalize each text into ``plain`` (multiline), ``paragraphs`` and ``whole`` (one line)."""
    normalized = with_costly_columns(texts, plain=_normalize_lines(col("text"))).select(
        key, "plain"
    )
    normalized = with_costly_columns(normalized, paragraphs=split("plain", "\n\n+"))
    # Strip "all rights reserved": in a full licence text it is part of the copyright line.
    full_text = replace(
        array_join("paragraphs", "\n"), lit(f"{_RIGHTS_RESERVED_PATTERN}\n")
    )
    return with_costly_columns(
        normalized, whole=replace(full_text, lit("\n"), lit(" "))
    )


def _extract_passages(texts: DataFrame) -> DataFrame:
    """Return ``(key, entire, words)`` for each full text, delimited passage, paragraph and line.

    ``despite`` is true on every row of a text that reserves all rights but also grants some.
    """
    normalized = with_costly_columns(
        _normalize_texts(texts, "key"),
        framed=concat(
            *(_extract_delimited_passages(*phrases) for phrases in BOUNDARY_PHRASES)
        ),
        despite=col("plain").contains(_RIGHTS_RESERVED_PATTERN)
        & col("whole").rlike(_GRANT_PATTERN),
    )
    paragraphs = when(size("paragraphs") > 1, col("paragraphs")).otherwise(array())
    passages = concat(array("whole"), "framed", paragraphs, split("plain", "\n"))
    return normalized.select("key", "despite", posexplode(passages)).selectExpr(
        "key",
        "despite",
        "pos = 0 AS entire",
        r"' ' || replace(col, '\n', ' ') || ' ' AS words",
    )


def _hash_passages(passages: DataFrame) -> DataFrame:
    """Replace ``words`` with the ``digest`` of its canonical form.

    Few passages need spelling or holder replacements, so a pre-check skips them for the rest.
    """
    rewritten = col("words")
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        rewritten = replace(rewritten, lit(f" {variant} "), lit(f" {replacement} "))
    for pattern, replacement in _HOLDER_REPLACEMENTS.items():
        rewritten = regexp_replace(rewritten, pattern, replacement)
    keywords = lit(
        [*(phrase.split()[-1] for phrase in EQUIVALENT_SPELLINGS), "endorse", "liable"]
    )
    needs_rewrite = arrays_overlap(split("words", " "), keywords)
    canonical = trim(when(needs_rewrite, rewritten).otherwise(col("words")))
    return passages.withColumn("digest", sha2(canonical, 256)).drop("words")


def default_licences(spark: SparkSession) -> DataFrame:
    """Return common open licences and notices as ``licence_id`` with ``text`` or ``digest``."""
    records = [
        {"licence_id": licence_id, "text": text}
        for licence_id, text in iter_licence_texts()
    ]
    records += [
        {"licence_id": licence_id, "digest": digest}
        for licence_id, digest in iter_long_licence_digests()
    ]
    fields = "licence_id: STRING, text: STRING, digest: STRING"
    records_array = from_json(lit(json.dumps(records)), f"ARRAY<STRUCT<{fields}>>")
    return spark.range(1, numPartitions=1).select(inline(records_array))


def read_licences(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(licence_id, text)`` from text files, deriving each id from the file name."""
    licence_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(path, wholetext=True).select(
        licence_id.alias("licence_id"), col("value").alias("text")
    )


def compute_licence_digests(licences: DataFrame) -> DataFrame:
    """Return distinct ``(licence_id, digest)`` pairs from ``text`` and any precomputed ``digest``.

    Rows with a null id and texts with no words are dropped.
    """
    normalized = _normalize_texts(
        licences.select("licence_id", "text").dropna(), "licence_id"
    )
    full_texts = normalized.where("whole != ''").selectExpr(
        "licence_id", "' ' || whole || ' ' AS words"
    )
    digests = _hash_passages(full_texts)
    if "digest" in licences.columns:
        digests = digests.union(licences.select(*digests.columns).dropna())
    return digests.distinct()


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Match each ``text`` and its passages against the known ``licences``.

    Returns ``doc_id``, the text's ``canonical_digest``, the sorted ``licence_ids`` found, and the
    match type in ``matched``. The type is ``text`` if the full text matches, in which case only
    that licence is reported; ``passage`` if a line, a paragraph or a span between a common
    licence's boundary phrases matches; and ``none`` otherwise. "All rights reserved" is reported
    only if the text grants no rights.

    Null texts are treated as empty and match nothing, and long texts are not truncated. Rows are
    deduplicated on ``doc_id`` and ``text``, other columns are ignored, and empty input returns no
    rows. Only each document's full-text digest and its matches are shuffled, unless there are more
    than ``MAX_BROADCAST_DIGESTS`` known digests.
    """
    known_digests = written(compute_licence_digests(licences))
    texts = docs.select(document_key("text").alias("key"), col("text").cast("string"))
    passages = _hash_passages(_extract_passages(texts))
    if known_digests.count() <= MAX_BROADCAST_DIGESTS:
        joined = passages.join(broadcast(known_digests), "digest", "left")
    else:
        joined = lookup(
            written(passages), known_digests, "digest", "left", salt_by=["key"]
        )

    relevant_passages = joined.where("entire OR licence_id IS NOT NULL")
    doc_matches = relevant_passages.groupBy("key").agg(
        collect_set(when(col("entire"), col("digest"))).alias("own"),
        collect_set(when(col("entire"), col("licence_id"))).alias("as_text"),
        collect_set("licence_id").alias("anywhere"),
        bool_or("despite").alias("despite"),
    )
    grants_rights = col("despite") | (size("anywhere") > 1)
    granted_licences = when(grants_rights, array_remove("anywhere", RIGHTS_RESERVED))
    doc_matches = doc_matches.withColumn(
        "anywhere", granted_licences.otherwise(col("anywhere"))
    )
    return doc_matches.selectExpr(
        "key.doc_id",
        "own[0] AS canonical_digest",
        "sort_array(IF(size(as_text) > 0, as_text, anywhere)) AS licence_ids",
        "CASE WHEN size(as_text) > 0 THEN 'text' WHEN size(anywhere) > 0 THEN 'passage'"
        " ELSE 'none' END AS matched",
    )

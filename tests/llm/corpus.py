"""Small corpora and brute-force reference implementations. All texts and vectors are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"

SYLLABLES = {
    "aa": ["the", "ing", "wh", "st", "er", "ou", "nd", "ble"],
    "bb": ["eau", "é", "que", "ment", "oi", "ç", "elle", "aux"],
    "cc": ["sch", "ung", "ü", "keit", "ei", "pf", "tz", "lich"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "123 !?",
    "one",
    "Two WORDS",
    "İstanbul ΟΔΟΣ Straße ÀÉÎ café ́x ªµº. a b c d e\x1cf \x85g \x00",
    "it's  they're!! <|endoftext|> <|ENDOFTEXT|> x<|startoftext|>y 3.14, a.b.",
    "日本語のテキスト 🙂🙂",
]

# Column names the operators use internally, plus one that needs quoting.
_COLLIDING_COLUMNS = (
    "key _key _range _step _verdict size rank score rejected row pool seat bin offset length part"
    " start digest fingerprint root block copy label target weight ahead shard slot words a.b"
)


def generate_text(language: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("mine") for name in _COLLIDING_COLUMNS.split()})


def paragraphs(text: str | None) -> Counter[str]:
    lines = (line.strip(" \t\x0b\x0c") for line in re.split("[\r\n]", text or ""))
    return Counter(filter(None, lines))


def paragraph_similarity(left_text: str | None, right_text: str | None) -> float:
    left = paragraphs(left_text)
    right = paragraphs(right_text)
    return (left & right).total() / (left | right).total() if left or right else 1.0


def brute_force_top_k(
    rows: Iterable[tuple],
    is_query: Callable[[int], bool],
    k: int,
    preprocess: Callable = lambda x: x,
) -> list[tuple]:
    """Return each query's top-k ``(query_id, rank, vec_id, score)`` by scoring all other rows."""
    ids, vectors = zip(*sorted(rows))
    ids, matrix = np.array(ids), preprocess(np.array(vectors, np.float32).astype(float))
    results = []
    for query_id, vector in zip(ids.tolist(), matrix):
        if is_query(query_id):
            scores = np.cumsum(matrix * vector, axis=1)[:, -1]
            ranked = [
                i
                for i in np.argsort(-scores, kind="stable")[: k + 1]
                if ids[i] != query_id
            ]
            results += [
                (query_id, rank, ids[i], scores[i])
                for rank, i in enumerate(ranked[:k], 1)
            ]
    return results

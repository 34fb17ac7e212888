from __future__ import annotations

import zlib

import pytest

from gasledger.llm import language, queries, recipe
from tests.building import values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_text,
    with_clashing_columns,
)

LABELLED_DOCS = [
    (100 * lang_index + n, generate_text(lang, 150, n), lang)
    for lang_index, lang in enumerate(SYLLABLES)
    for n in range(20)
]


@pytest.fixture(scope="module")
def dictionaries(make):
    invalid_rows = [
        (900, None, "aa"),
        (901, "12 34", "zz"),
        (902, generate_text("aa", 9, 1), None),
    ]
    return language.fit_dictionaries(
        make.rows(DOCUMENT_SCHEMA, [*LABELLED_DOCS, *invalid_rows])
    )


def predict_languages(make, dictionaries, *texts):
    predictions_df = language.identify_languages(
        make.rows(DOCUMENT_SCHEMA, enumerate(texts)), dictionaries
    )
    return [
        row[1:]
        for row in values(predictions_df, "doc_id", "lang_pred", "rejected", "score")
    ]


def test_held_out_documents_are_identified_and_kept(
    spark, sample_dir, sample_documents
):
    predictions = values(queries.document_languages(spark, sample_dir))
    assert [row[:2] for row in predictions] == [
        (doc[0], zlib.crc32(str(doc[0]).encode()) % 5 == 0) for doc in sample_documents
    ]
    correct = [
        row[2] == doc[2] for row, doc in zip(predictions, sample_documents) if row[1]
    ]
    assert sum(correct) / len(correct) >= 0.98
    assert sum(row[4] for row in predictions) <= 0.01 * len(predictions)
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_long_text_is_not_truncated(make, dictionaries):
    text = f"{generate_text('aa', 3000, 50)} {generate_text('bb', 200_000, 51)}"
    assert predict_languages(make, dictionaries, text)[0][:2] == ("bb", False)


def test_prediction_ignores_case_and_punctuation(make, dictionaries):
    text = generate_text("cc", 30, 52)
    original, reformatted = predict_languages(
        make, dictionaries, text, text.upper().replace(" ", "!! ")
    )
    assert original == reformatted
    assert original[:2] == ("cc", False)


def test_unknown_language_ties_and_is_rejected(make, dictionaries):
    assert list(dictionaries) == ["aa", "bb", "cc"]
    assert predict_languages(make, dictionaries, "совсем другой язык") == [
        ("aa", True, 0.0)
    ]


def test_texts_without_letters_are_undetermined(make, dictionaries):
    assert set(predict_languages(make, dictionaries, None, "", " \n", "12 ½ 🙂")) == {
        ("und", True, 0.0)
    }


def test_supports_one_or_zero_languages(make):
    single_language = language.fit_dictionaries(
        make.rows(DOCUMENT_SCHEMA, LABELLED_DOCS[:20])
    )
    assert predict_languages(make, single_language, generate_text("aa", 40, 53))[0][
        :2
    ] == ("aa", False)
    assert predict_languages(make, {}, "words") == [("und", True, 0.0)]
    assert recipe.with_languages(make.rows(DOCUMENT_SCHEMA, [])).isEmpty()


def test_dictionaries_are_bounded_and_ignore_duplicates_and_partitioning(make):
    def fit(df):
        return language.fit_dictionaries(df, sample_texts=8, dictionary_bytes=300)

    baseline = fit(make.rows(DOCUMENT_SCHEMA, LABELLED_DOCS))
    assert baseline == fit(
        make.rows(DOCUMENT_SCHEMA, LABELLED_DOCS + LABELLED_DOCS[:1] * 50).repartition(
            5
        )
    )
    assert all(250 < len(content) <= 300 for content in baseline.values())
    with pytest.raises(ValueError, match="more than 2"):
        language.fit_dictionaries(
            make.rows(DOCUMENT_SCHEMA, LABELLED_DOCS), max_languages=2
        )


def test_held_out_labels_are_excluded_from_training(make):
    held_out_id = next(
        n for n in range(1000, 1100) if zlib.crc32(str(n).encode()) % 5 == 0
    )
    docs = make.rows(
        DOCUMENT_SCHEMA, [*LABELLED_DOCS, (held_out_id, "xyzzy plugh " * 20, "secret")]
    )
    assert ("secret",) not in values(recipe.with_languages(docs), "lang_pred")


def test_preserves_duplicate_rows_and_extra_columns(make, dictionaries):
    docs = with_clashing_columns(
        make.rows(DOCUMENT_SCHEMA, [(None, generate_text("bb", 30, 54))] * 2)
    )
    predictions_df = language.identify_languages(docs, dictionaries)
    assert (
        values(predictions_df, "lang_pred", "rejected", "_verdict")
        == [("bb", False, "mine")] * 2
    )


def test_predictions_match_brute_force_compression(make, dictionaries):
    texts = [
        f"{generate_text('aa', 40 - n, n)} {generate_text('bb', n, n)}"
        for n in range(41)
    ]
    texts += [generate_text("cc", num_words, num_words) for num_words in (1, 5, 300)]

    def compressed_size(content, dictionary):
        return len(
            language._create_compressor(dictionary).compress(
                content.encode() + bytes(32)
            )
        )

    for text, actual in zip(
        texts, predict_languages(make, dictionaries, *texts), strict=True
    ):
        normalized = f" {' '.join(text.lower().replace('.', '').split())} "
        sizes = {
            lang: compressed_size(normalized, dictionary) - compressed_size("", b"")
            for lang, dictionary in dictionaries.items()
        }
        smallest, second_smallest, *_ = sorted(sizes.values())
        margin = 1 - smallest / second_smallest
        assert actual == (
            min(sizes, key=sizes.get),
            margin < language.MIN_MARGIN,
            margin,
        )

"""Compression-based language identification.

Each text is compressed once per language, using a Zstandard raw-content dictionary of that
language's common words. The prediction is the language with the smallest compressed size, and it is
rejected if the margin over the runner-up is too small.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from gasledger.llm.frames import unique_column_name
from gasledger.llm.workers import iter_utf8_values
from gasledger.shipping import ship_library
from gasledger.workspace import written

UNDETERMINED = "und"
MIN_MARGIN = 0.02

# Compress in windows; otherwise a long text would mostly reference itself, not the dictionary.
_WINDOW_BYTES = 4096
_COMPRESSION_LEVEL = 6
# Zstandard stores a block uncompressed unless compression saves several bytes, which would make all
# languages tie on short texts. This padding guarantees the minimum saving.
_TAIL_PADDING = bytes(32)
_WORD_PATTERN = r"[\p{L}\p{M}]{1,64}"
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def fit_dictionaries(
    labelled_docs: DataFrame,
    sample_texts: int = 2000,
    dictionary_bytes: int = 2**16,
    max_languages: int = 512,
) -> dict[str, bytes]:
    """Train one compression dictionary per ``lang`` from ``text``, most frequent language first.

    Each language's texts are hashed into ``sample_texts`` buckets and one text is sampled per
    bucket, so duplicates count once. The dictionary holds the words with the highest document
    frequency in the sample, with the most frequent last, where back-references are cheapest. Rows
    with a null language or no letters are ignored. Raises ``ValueError`` if there are more than
    ``max_languages`` languages, which bounds the amount of data broadcast or collected.
    """
    texts = labelled_docs.select("lang", "text").where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    texts = texts.withColumn("draw", xxhash64("text"))
    buckets = written(
        texts.groupBy("lang", pmod("draw", lit(sample_texts)).alias("slot")).agg(
            F.min("draw").alias("draw"), count("*").alias("texts")
        )
    )
    language_counts = buckets.groupBy("lang").agg(F.sum("texts").alias("texts"))
    languages = language_counts.orderBy(desc("texts"), "lang").take(max_languages + 1)
    if len(languages) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    sample = texts.join(
        broadcast(buckets.select("lang", "draw")), ["lang", "draw"], "left_semi"
    )
    words = array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
    freq_window = Window.partitionBy("lang").orderBy(
        desc("count"), xxhash64("word"), "word"
    )
    vocabulary = (
        sample.distinct()
        .select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("filled", F.sum(octet_length("word") + 1).over(freq_window))
        .where(col("filled") < dictionary_bytes)
    )
    words_by_lang = defaultdict(list)
    for row in sorted(vocabulary.collect(), key=lambda row: -row.filled):
        words_by_lang[row.lang].append(row.word)
    return {
        row.lang: f" {' '.join(words_by_lang[row.lang])} ".encode() for row in languages
    }


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_WINDOW_BYTES,
        dict_size=max(len(dictionary), 2**16),
        min_match=4,
        write_content_size=0,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float) -> None:
        self.languages = list(dictionaries)
        self.min_margin = min_margin
        baseline = [b""] if len(dictionaries) < 2 else []
        self.compressors = [
            _create_compressor(content)
            for content in [*dictionaries.values(), *baseline]
        ]
        self.framing = len(_create_compressor(b"").compress(_TAIL_PADDING))

    def _sizes(self, text: str) -> list[int]:
        normalized = b" %b " % b" ".join(
            text.lower().encode().translate(_LETTERS_ONLY).split()
        )
        sizes = [0] * len(self.compressors)
        for start in range(0, len(normalized), _WINDOW_BYTES):
            window = normalized[start : start + _WINDOW_BYTES] + _TAIL_PADDING
            for i, compressor in enumerate(self.compressors):
                sizes[i] += max(len(compressor.compress(window)) - self.framing, 1)
        return sizes

    def verdict(self, text: str) -> tuple[str, float, bool]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        sizes = self._sizes(text)
        best_index = min(range(len(self.languages)), key=sizes.__getitem__)
        best_size = sizes.pop(best_index)
        margin = max(1 - best_size / min(sizes), 0.0)
        return self.languages[best_index], margin, margin < self.min_margin


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to each row, based only on its full ``text``.

    ``score`` is the margin: the fraction of bytes saved relative to the runner-up, from 0 to 1. A
    row scoring below ``min_margin`` is marked as rejected but keeps its prediction. Case, digits
    and punctuation are ignored. Ties go to the earlier dictionary, and a single language is
    compared against an empty-dictionary baseline. If a text is null or has no letters, or there are
    no dictionaries, the prediction is ``und`` with score 0 and is rejected.

    Requires no shuffle. Duplicate rows and other columns are preserved, but the three output
    columns overwrite any with the same name. Long texts are not truncated, and empty input returns
    no rows.
    """
    ship_library(docs.sparkSession)
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    @arrow_udf("lang_pred STRING, score DOUBLE, rejected BOOLEAN")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(broadcast_dictionaries.value, min_margin)
        for batch in batches:
            texts = (text.decode(errors="replace") for text in iter_utf8_values(batch))
            yield pa.array(
                [classifier.verdict(text) for text in texts], _PREDICTION_TYPE
            )

    pred_col = unique_column_name(docs, "_verdict")
    predictions = docs.withColumn(pred_col, classify(col("text").cast("string")))
    return predictions.withColumns(
        {name: col(pred_col)[name] for name in _PREDICTION_TYPE.names}
    ).drop(pred_col)

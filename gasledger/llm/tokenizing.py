"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from gasledger.llm.workers import iter_utf8_values
from gasledger.shipping import ship_library

MAX_REMEMBERED_WORDS = 2**20
TEXT_BYTES_AT_ONCE = 2**22

# With these normalizers and pre-tokenizers, each whitespace-delimited word is tokenized
# independently, and a sequence of letters is encoded separately from its trailing punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '!"#$%&()*+,./:;=?@'
_PLAIN_WORD = f"^[{_LATIN_LETTERS}]+[{_PUNCTUATION}]*$"
_WORDS_PER_CALL = 128
_EMPTY_IDS = pa.scalar(b"", pa.large_binary())


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _is_wordwise(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRETOKENIZERS
        and bool(definition["model"].get("end_of_word_suffix"))
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            for token in definition["added_tokens"]
        )
    )


class _TextEncoder:
    """Encodes each text in a single call, which works for any tokenizer.

    All encoders in this module return one binary value per text: its ids packed as 32-bit integers.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in iter_utf8_values(texts))
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        return pa.array(
            [array("i", enc.ids).tobytes() for enc in encodings], _EMPTY_IDS.type
        )


class _LatinWordEncoder:
    """Encodes Latin-letter words, which need only a character mapping before the model."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenizer = tokenizer.pre_tokenizer
        self.spelling = [
            (
                pre_tokenizer.pre_tokenize_str(normalize(char))[0][0]
                if char.isalpha()
                else char
            )
            for char in map(chr, range(256))
        ]
        self.tokenizer = Tokenizer(tokenizer.model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [idx for token, idx in vocabulary.items() if token.endswith(suffix)]
        ] = True

    def encode(self, words: pa.Array) -> pa.Array:
        ids = array("i")
        batch_offsets = [*range(0, len(words), _WORDS_PER_CALL), len(words)]
        for line in pc.binary_join(
            pa.ListArray.from_arrays(batch_offsets, words), " "
        ).to_pylist():
            ids.fromlist(
                self.tokenizer.encode_batch_fast([line.translate(self.spelling)])[0].ids
            )
        offsets = (
            np.flatnonzero(np.append(True, self.ends_word[np.asarray(ids)]))
            * ids.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(_EMPTY_IDS.type, len(words), buffers)


class _CachingEncoder:
    """Caches token ids by word and encodes only cache misses."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]) -> None:
        self.encode_new = encode
        self.words = pa.array([""])
        self.ids = pa.array([_EMPTY_IDS])

    def encode(self, words: pa.Array) -> pa.Array:
        if len(self.words) > MAX_REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so keep the older half and evict the rest.
            retained = slice(MAX_REMEMBERED_WORDS // 2)
            self.words, self.ids = self.words[retained], self.ids[retained]
        dict_array = words.dictionary_encode()
        dict_indices = pc.index_in(self.words, dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices.drop_null()] = pc.indices_nonzero(
            dict_indices.is_valid()
        )

        new_words = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        self.ids = pa.concat_arrays([self.ids, self.encode_new(new_words)])
        self.words = pa.concat_arrays([self.words, new_words])
        return self.ids.take(cache_indices[dict_array.indices])


class _WordEncoder:
    """Encodes each distinct word in a batch of texts once, which is several times faster."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.letters = _CachingEncoder(_LatinWordEncoder(tokenizer).encode)
        self.others = _CachingEncoder(_TextEncoder(tokenizer).encode)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode a plain word's letters and punctuation separately, and other words unsplit."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        plain = pc.if_else(is_plain, words, "")
        letter_ids = self.letters.encode(
            pc.ascii_lower(pc.ascii_rtrim(plain, _PUNCTUATION))
        )
        other_ids = self.others.encode(
            pc.if_else(is_plain, pc.utf8_ltrim(plain, _LATIN_LETTERS), words)
        )
        return pc.binary_join_element_wise(letter_ids, other_ids, _EMPTY_IDS)

    def encode(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        dict_array = words.flatten().dictionary_encode()
        ids = self._encode_words(dict_array.dictionary).take(dict_array.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), _EMPTY_IDS)


@lru_cache(maxsize=1)
def _create_encoder(definition: str) -> _TextEncoder | _WordEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (_WordEncoder if _is_wordwise(json.loads(definition)) else _TextEncoder)(
        tokenizer
    )


class SharedTokenizer:
    """A local tokenizer file, broadcast to the executors and loaded once per worker."""

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        ship_library(spark)
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._end = array("i", [end_id]).tobytes()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids followed by ``end_id``.

        Texts are not truncated and no other special tokens are added. Null is treated as empty.
        """
        encoder = _create_encoder(self._definition.value)
        batch_ids = (
            np.cumsum(pc.binary_length(texts).fill_null(0)) // TEXT_BYTES_AT_ONCE
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(texts)]
        ):
            for ids in encoder.encode(texts[start:end]):
                yield np.frombuffer(ids.as_py() + self._end, np.int32)
        # Workers are reused across tasks, so release scratch memory instead of holding it.
        pa.default_memory_pool().release_unused()


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of token ids serialized as little-endian 32-bit integers."""
    return zlib.crc32(ids.astype("<i4", copy=False))

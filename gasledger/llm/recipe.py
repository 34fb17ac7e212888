"""Production settings for the corpus operators, shared by the queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, equal_null, lit

from gasledger.llm import language, mixing, packing
from gasledger.llm.simhash import SimHash
from gasledger.llm.tokenizing import SharedTokenizer, resolve_tokenizer_path

TOKENIZER = "word_bpe_49k.json"
NEAR_DUPLICATES = SimHash(shingle_words=3, max_distance=3)

FOLDS = 5
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_PASSES = 2
SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
MIX_PACKING_SEARCH = packing.PackingSearchConfig(min_pools=MAX_PASSES)
MAX_UNSPLIT_GROUP_BYTES = 2**20


def held_out() -> Column:
    """Return whether a document is in the held-out fold; false for a null ``doc_id``."""
    return equal_null(crc32(col("doc_id").cast("string")) % FOLDS, lit(0))


def with_languages(docs: DataFrame) -> DataFrame:
    """Identify every document's language using dictionaries fitted on the training folds."""
    return language.identify_languages(
        docs, language.fit_dictionaries(docs.where(~held_out()))
    )


def plan_mix(docs: DataFrame) -> mixing.MixPlan:
    sizes = mixing.compute_document_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.mix_sources(sizes, weights, BUDGET_SHARE, MAX_PASSES)


def _load_tokenizer(docs: DataFrame, tokenizer_dir: str | None) -> SharedTokenizer:
    path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    return SharedTokenizer(docs.sparkSession, path, SEPARATOR_ID)


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    search: packing.PackingSearchConfig = packing.PackingSearchConfig(),
) -> DataFrame:
    return packing.pack_documents(
        docs, _load_tokenizer(docs, tokenizer_dir), SEQUENCE_TOKENS, search
    )


def build_training_sequences(
    docs: DataFrame, placements: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the token sequences of a packed mix, in the order scheduled by ``plan_mix``."""
    tokenizer = _load_tokenizer(docs, tokenizer_dir)
    sequences = packing.packed_sequences(docs, placements, tokenizer, SEQUENCE_TOKENS)
    sequence_order = plan_mix(docs).sequence_times(placements)
    return sequences.join(sequence_order, "sequence_id").orderBy(
        "mix_start", "piece", "sequence_id"
    )

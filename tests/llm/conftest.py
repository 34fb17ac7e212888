from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from gasledger.llm import recipe
from gasledger.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir) -> list[tuple]:
    return sorted(
        map(tuple, spark.read.parquet(f"{sample_dir}/documents.parquet").collect())
    )


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(recipe.TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_path) -> Callable[[str | None], list[int]]:
    """Encode a full text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def plan_of(capsys) -> Callable[[DataFrame], str]:
    def get_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def busiest_share(configure) -> Callable[[DataFrame], float]:
    """Measure the largest partition's fraction of rows, with broadcast joins and AQE disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")

    def measure_skew(df: DataFrame) -> float:
        counts = [
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        ]
        return max(counts) / sum(counts)

    return measure_skew

"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, get, lit, struct, when

from gasledger.functions.columns import fingerprint
from gasledger.operators.skew import repartition_documents


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning if it has too few files to use all cores."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return (
        repartition_documents(df)
        if len(df.inputFiles()) < spark.sparkContext.defaultParallelism
        else df
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def long_array(values: Iterable[int]) -> Column:
    """Build an ``ARRAY<BIGINT>`` literal in a single call, regardless of its length."""
    return expr(
        f"CAST(array({', '.join(f'{value}L' for value in values)}) AS ARRAY<BIGINT>)"
    )


def long_array_subquery(spark: SparkSession, values: Sequence[int]) -> Column:
    """Build an ``ARRAY<BIGINT>`` as a scalar subquery to avoid inlining it in the query plan."""
    json_df = spark.sql("VALUES (?) AS given (numbers)", [json.dumps([*values])])
    return json_df.select(from_json("numbers", "ARRAY<BIGINT>")).scalar()


def with_range_index(
    df: DataFrame, key: str, lower_bounds: Sequence[int], output_col: str
) -> DataFrame:
    """Add the index of the last of the ascending ``lower_bounds`` that is <= ``key``, or 0 if none."""
    bounds_array = long_array_subquery(df.sparkSession, lower_bounds)
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range((len(lower_bounds) - 1).bit_length())):
        probe_idx = col(output_col) + 2**power
        should_advance = get(bounds_array, probe_idx) <= col(key)
        df = df.withColumn(
            output_col, when(should_advance, probe_idx).otherwise(col(output_col))
        )
    return df


def document_key(*content_cols: str) -> Column:
    """Build a non-null composite key that distinguishes documents with null or duplicate IDs."""
    return struct(col("doc_id"), fingerprint(content_cols).alias("content"))


def select_documents_by_key(
    docs: DataFrame, selection: DataFrame, *content_cols: str
) -> DataFrame:
    """Return one row of ``docs`` per row of ``selection``, whose ``key`` is a ``document_key``.

    The other columns of ``selection`` are added, replacing any with the same name. Rows are
    deduplicated map-side, and the texts are shuffled only once.
    """
    key = unique_column_name(docs, "_key")
    selection = selection.withColumnRenamed("key", key)
    # Join key types must match, including nullability, or the join needs an extra shuffle.
    doc_key = document_key(*content_cols).cast(selection.schema[key].dataType)
    keyed_docs = docs.withColumn(key, doc_key).drop(*selection.drop(key).columns)
    return keyed_docs.dropDuplicates([key]).join(selection, key).drop(key)

"""Skew-aware joins and scans for data in which a few hot keys account for most rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)

from gasledger.functions.columns import join_null_safe
from gasledger.operators.repeats import KeyBitmap
from gasledger.workspace import default_setting, estimated_bytes

MAX_HOT_KEYS = 1000
HOT_KEY_SPLITS = 512
USES_PER_SPLIT = 2000

_KB = 2**10
_MB = 2**20
_FIELD_OVERHEAD_BYTES = 16

_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_TASK_BYTES = "16m"


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= _get_broadcast_threshold(df)


def _measure_bytes(df: DataFrame) -> int:
    overhead = _FIELD_OVERHEAD_BYTES * len(df.columns)
    size_sql = (
        f"coalesce(sum(octet_length(CAST(struct(*) AS STRING)) + {overhead}L), 0)"
    )
    return df.selectExpr(size_sql).first()[0]


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate ignores filters, so rows that seem too many are measured before giving up.
    """
    threshold = _get_broadcast_threshold(df)
    return threshold > 0 and (
        _estimate_fits_broadcast(df) or _measure_bytes(df) <= threshold
    )


def _repartitioned_join(
    left: DataFrame, right: DataFrame, key: list[str], how: str, tasks: int | None
) -> DataFrame:
    if tasks:
        left = left.repartition(tasks, *key)
        right = right.repartition(tasks, *key)
    return left.join(right, key, how)


def _salted_join(
    skewed: DataFrame,
    replicated: DataFrame,
    key: str,
    how: str,
    num_salts: Column,
    salt_by: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Join with ``num_salts`` salts per key on ``skewed``, replicating the other side per salt."""
    skewed = skewed.withColumn("_salt", pmod(F.hash(*salt_by), num_salts))
    replicated = replicated.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _repartitioned_join(skewed, replicated, [key, "_salt"], how, tasks).drop(
        "_salt"
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join a fact table that may be skewed on ``key`` to a dimension table.

    The dimension is broadcast if it fits. Otherwise a single pass finds the hot keys. Their fact
    rows are salted by ``salt_by`` (all columns by default), and only their dimension rows are
    replicated. Null keys never match and are always treated as hot. ``how`` must be an inner join
    or any kind of left join.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), key, how)

    is_hot = col(key).isin(facts.freqItems([key], 1 / MAX_HOT_KEYS).first()[0])
    num_salts = when(is_hot | isnull(key), HOT_KEY_SPLITS).otherwise(1)
    return _salted_join(facts, dimension, key, how, num_salts, salt_by or facts.columns)


def fan_out(
    figures: DataFrame,
    references: DataFrame,
    key: str = "pubob_id",
    tasks: int | None = None,
) -> DataFrame:
    """Join daily figures to the models, site lists or links that reference their item.

    Each reference repeats the item's daily rows, so a hot item overloads its task long before Spark
    detects skew in the input. Unless ``references`` can be broadcast, hot keys are salted in
    proportion to their reference count. ``tasks``, if given, sets the shuffle join's partition
    count, since Spark would size partitions by the join's input rather than its output.
    """
    if _estimate_fits_broadcast(references):
        return figures.join(references, key)
    counts = (
        references.groupBy(key).count().where(col("count") > USES_PER_SPLIT).dropna()
    )
    top_counts = counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    salts_by_key = {item: count // USES_PER_SPLIT + 1 for item, count in top_counts}
    if not salts_by_key:
        return _repartitioned_join(figures, references, [key], "inner", tasks)

    salt_map = map_from_arrays(lit([*salts_by_key]), lit([*salts_by_key.values()]))
    num_salts = when(col(key).isin(*salts_by_key), salt_map[col(key)]).otherwise(1)
    return _salted_join(
        references, figures, key, "inner", num_salts, references.columns, tasks
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *key: str) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` if the keys can be broadcast, else return it unfiltered."""
    keys_df = (
        keys_df.select(*key)
        if _estimate_fits_broadcast(keys_df)
        else keys_df.select(*key).distinct()
    )
    return (
        df.join(broadcast(keys_df), [*key], "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


def summarise_for_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate the rows whose ``key`` is in ``keys_df``. ``aggregate`` must group by that key.

    The input rows are never shuffled for the join. ``keys_df`` is broadcast if it fits. Otherwise
    it is joined after aggregation, and a large input is prefiltered with a bitmap of the keys.
    """
    keys_df = keys_df if _estimate_fits_broadcast(keys_df) else keys_df.distinct()
    if fits_broadcast(keys_df):
        return aggregate(df.join(broadcast(keys_df), key, "left_semi"))
    if df.select(key).dtypes == keys_df.select(key).dtypes and (
        bitmap := KeyBitmap.of(df, [key])
    ):
        df, _ = bitmap.sift(df, bitmap.mark(keys_df, bitmap.key_hash()))
    # Use an inner join because Spark would push a semi join down below the aggregate.
    return aggregate(df).join(keys_df.distinct(), key)


def join_daily(df: DataFrame, daily: DataFrame, how: str = "inner") -> DataFrame:
    """Broadcast join on ``gas_day``. ``daily`` has one row per day, so it is always small."""
    return df.join(broadcast(daily), "gas_day", how)


def join_summary(
    df: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``key`` so that adaptive query execution can split hot keys.

    Spark only splits a skewed join if both sides read directly from a shuffle, and it adds none for
    an aggregate already partitioned by the key. Null-safe join keys force that shuffle.
    """
    return join_null_safe(df, summary, key, how)


def _repartition_if_small(
    df: DataFrame, task_bytes: int, below_bytes: int
) -> DataFrame:
    size_bytes = estimated_bytes(df)
    tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // task_bytes
    )
    return df.repartition(tasks) if tasks > 1 and size_bytes < below_bytes else df


def repartition_documents(documents: DataFrame) -> DataFrame:
    """Repartition a small input of documents so they are parsed in parallel.

    Spark sizes partitions by compressed bytes, so a single task would parse a few megabytes of
    documents. Large inputs already split well and are not shuffled.
    """
    return _repartition_if_small(documents, task_bytes=48 * _KB, below_bytes=256 * _MB)


def repartition_for_write(df: DataFrame) -> DataFrame:
    """Repartition plain rows for a parallel write. The shuffle only pays off for small inputs."""
    return _repartition_if_small(df, task_bytes=512 * _KB, below_bytes=32 * _MB)


def rebalance_by(df: DataFrame, name: str) -> DataFrame:
    """Partition by column ``name``, splitting large partitions and coalescing small ones.

    Small tables are repartitioned explicitly, since Spark would coalesce them into a single task
    that then opens every file.
    """
    if estimated_bytes(df) < 256 * _MB:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, name)
    return df.hint("rebalance", name)


@contextmanager
def short_shuffles(spark: SparkSession, tasks: int | None) -> Iterator[None]:
    """Temporarily use at least ``tasks`` initial shuffle partitions and a small coalescing target.

    This also sizes the shuffle inside an aggregation, where ``repartition`` would prevent map-side
    partial aggregation of hot keys. If ``tasks`` is ``None``, Spark's settings are left unchanged.
    """
    if not tasks:
        yield
        return
    num_partitions = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    with (
        default_setting(spark, _PARTITIONS_SETTING, str(num_partitions)),
        default_setting(spark, _TASK_BYTES_SETTING, _TASK_BYTES),
    ):
        yield

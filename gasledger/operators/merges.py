"""Merge an incoming batch with stored rows by key, using null-safe key comparison.

Deduplication uses aggregation rather than a window, so duplicates of a hot key are combined before
the shuffle. Ties in the given order are broken by the remaining column values, which keeps results
deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from gasledger.functions.columns import exprs, join_null_safe

LINEAGE_COLUMNS = ("ingested_at", "updated_at")

_INCREASING_TYPES = ("bigint", "timestamp_ntz")


def conform_to_schema(
    rows: DataFrame, columns: Mapping[str, str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select and cast ``columns`` in order, null if missing, then append ``extra_columns``."""
    present = set(rows.columns)
    casts = (
        f"CAST({f'`{name}`' if name in present else 'NULL'} AS {dtype}) AS `{name}`"
        for name, dtype in columns.items()
    )
    return rows.selectExpr(
        *casts, *(f"`{name}`" for name in extra_columns if name not in columns)
    )


def with_lineage_timestamps(rows: DataFrame, now: datetime | Column) -> DataFrame:
    """Set both lineage timestamps to the write time."""
    return rows.withColumns(dict.fromkeys(LINEAGE_COLUMNS, lit(now)))


def collect_distinct_days(rows: DataFrame, name: str = "gas_day") -> list[date | None]:
    """Collect the distinct values of a date column; low cardinality keeps the result small."""
    return [day for (day,) in rows.select(name).distinct().collect()]


class BatchStats(NamedTuple):
    """A batch's row count, distinct days, and a Parquet pushdown filter covering all its keys."""

    rows: int
    days: list[date | None] | None
    covers: Column


def compute_batch_stats(
    batch: DataFrame, key: Sequence[str], day: str | None
) -> BatchStats:
    """Compute batch statistics in a single pass.

    Ids and timestamps mostly increase, so filtering on their minimums prunes most stored rows.
    """
    dtypes = {
        name: dtype
        for name, dtype in batch.dtypes
        if name in key and dtype in _INCREASING_TYPES
    }
    min_exprs = (f"min(struct(`{name}`)).`{name}`" for name in dtypes)
    stats = (
        batch.groupBy(day or lit(None)).agg(count("*"), *exprs(*min_exprs)).collect()
    )
    predicate = lit(bool(stats))
    for index, (name, dtype) in enumerate(dtypes.items(), 2):
        minimums = [row[index] for row in stats]
        if minimums and None not in minimums:
            predicate &= col(name) >= lit(str(min(minimums))).cast(dtype)
    days = [row[0] for row in stats] if day else None
    return BatchStats(sum(row[1] for row in stats), days, predicate)


def _one_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: str,
    aggs: Mapping[str, Column],
) -> DataFrame:
    names = rows.columns
    tiebreakers = [name for name in names if name not in (*key, *order, *aggs)]
    fields = ", ".join(f"`{name}`" for name in (*order, *tiebreakers))
    deduplicated = rows.groupBy(*key).agg(
        expr(f"{agg_func}(struct({fields})) AS _row"),
        *(value.alias(name) for name, value in aggs.items()),
    )
    projection = (
        name if name in key or name in aggs else f"_row.{name}" for name in names
    )
    return deduplicated.select(
        *projection, *(name for name in aggs if name not in names)
    )


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order``, nulls first, plus per-key aggregates ``aggs``."""
    return _one_per_key(rows, key, order, "min", aggs)


def keep_last(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus per-key aggregates ``aggs``."""
    return _one_per_key(rows, key, order, "max", aggs)


def _filter_by_key_presence(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Semi- or anti-join ``rows`` against the keys of ``other``.

    Packing the key in a struct makes the join null-safe and lets deduplication share its shuffle.
    """
    key_struct = struct(*key)
    other_keys = other.select(key_struct.alias("_held")).distinct()
    return rows.join(other_keys, key_struct == col("_held"), how)


def get_matched_rows(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in the batch."""
    return _filter_by_key_presence(stored, batch, key, "left_semi")


def get_new_rows(
    batch: DataFrame, stored: DataFrame, key: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Return the batch rows whose key is not already stored.

    If ``stored`` scans a table bucketed by the key into ``buckets`` buckets, only the batch is
    shuffled. Spark uses bucketing for windows but not for null-safe joins, so the batch is unioned
    with the stored keys and a window filters out the keys that already exist.
    """
    if not buckets:
        return _filter_by_key_presence(batch, stored, key, "left_anti")
    stored_keys = conform_to_schema(stored.select(*key), dict(batch.dtypes)).withColumn(
        "_held", lit(True)
    )
    combined = stored_keys.union(
        batch.withColumn("_held", lit(False)).repartition(buckets, *key)
    )
    is_stored = F.max("_held").over(Window.partitionBy(*key))
    return combined.withColumn("_held", is_stored).where("NOT _held").drop("_held")


def classify_changes(
    batch: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Mark each row of a batch as an ``insert``, an ``update`` or ``unchanged``.

    ``stored`` must have unique keys. Its ``compare_columns`` are added as the struct ``held``.
    """
    values = struct(*compare_columns)
    change_kind = (
        when(isnull("held"), "insert")
        .when(col("held") == values, "unchanged")
        .otherwise("update")
    )
    joined = join_null_safe(
        batch, stored.select(*key, values.alias("held")), key, "left"
    )
    return joined.withColumn("change_kind", change_kind)


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    arrival: Sequence[str] = (),
    version: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``batch`` into ``stored``, returning one row per key. Both need lineage timestamps.

    The last row to arrive replaces the stored row, except that ``ingested_at`` keeps the first
    row's value. With ``version`` columns, the highest version is kept regardless of arrival order
    and the lineage timestamps span all rows for the key, so batches can be reordered or replayed.

    The output also includes the number of batch rows for each key (``_incoming``) and whether the
    key was already stored (``_known``).
    """
    rows = batch.withColumn("_fresh", lit(True)).unionByName(
        stored.withColumn("_fresh", lit(False)), allowMissingColumns=True
    )
    if version:
        order = list(version)
        timestamps = {
            "ingested_at": F.min("ingested_at"),
            "updated_at": F.max("updated_at"),
        }
    else:
        order = ["_fresh", *arrival]
        timestamps = {
            "ingested_at": min_by("ingested_at", struct(*order, "ingested_at"))
        }
    metrics = {"_incoming": count_if("_fresh"), "_known": expr("any(NOT _fresh)")}
    return keep_last(rows, key, order, **timestamps, **metrics).select(
        *stored.columns, *metrics
    )

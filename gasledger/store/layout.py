"""Parquet layout of a table: partitioned by period and optionally bucketed by key.

Spark only supports bucketing through its catalog, so bucketed files are written and read through a
uniquely named external table. The table is dropped immediately, which leaves its files intact.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring, substring_index, when
from pyspark.sql.pandas.types import to_arrow_schema

from gasledger.folders import Folder
from gasledger.functions.days import GasDays
from gasledger.operators.merges import conform_to_schema
from gasledger.operators.skew import rebalance_by
from gasledger.store.specs import TableSpec, schema_of
from gasledger.workspace import default_setting

EMPTY_FILE = "empty.parquet"

_PERIOD_COLUMN = "stored_period"
_PERIOD_PREFIX_LENGTHS = {"month": len("yyyy-MM"), "day": len("yyyy-MM-dd")}
_UNDATED = "undated"
_SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_SCAN_BYTES = "32m"

# Always fail on a file that a writer has moved, regardless of the session configuration.
_READ_OPTIONS = {"recursiveFileLookup": "true", "ignoreMissingFiles": "false"}

# A task keeps one file open per period up to this limit, then falls back to sorting remaining rows.
# Each open file buffers up to one row group in memory.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = {"month": "16", "day": "32"}
_ROW_GROUP_BYTES = 16 * 2**20


def partition_filter(days: GasDays | None) -> Callable[[str], bool]:
    """Return a predicate for folder entries that may hold rows for ``days`` (any day if ``None``)."""
    if days is None:
        return lambda name: name != EMPTY_FILE
    partitions = {
        f"{_PERIOD_COLUMN}={day.isoformat()[:prefix_length] if day else _UNDATED}"
        for day in days
        for prefix_length in _PERIOD_PREFIX_LENGTHS.values()
    }
    return lambda name: (
        name in partitions if "=" in name else bool(days) and name != EMPTY_FILE
    )


def relative_file_path() -> Column:
    """Return the path of each row's source file, relative to the table folder."""
    path = col("_metadata.file_path")
    suffix = substring_index(path, "/", -2)
    return when(suffix.startswith(f"{_PERIOD_COLUMN}="), suffix).otherwise(
        col("_metadata.file_name")
    )


def scan(spark: SparkSession, spec: TableSpec, paths: Sequence[str]) -> DataFrame:
    if not paths:
        return conform_to_schema(
            spark.range(0).select().where("false"), spec.stored_columns
        )
    return (
        spark.read.schema(schema_of(spec.stored_columns))
        .options(**_READ_OPTIONS)
        .parquet(*paths)
    )


def small_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Use smaller input partitions, as sorting these rows takes about 10x their size on disk."""
    return default_setting(spark, _SCAN_BYTES_SETTING, _SCAN_BYTES)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"gasledger_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def scan_buckets(folder: Folder, spec: TableSpec, days: GasDays | None) -> DataFrame:
    """Read the rows for ``days`` as a table bucketed by key. Other days may be included."""
    entries = [*filter(partition_filter(days), folder.names())]
    if not entries:
        return scan(folder.spark, spec, [])
    location = folder.uri + (f"/{{{','.join(entries)}}}" if spec.period else "")
    options = ", ".join(
        f"{option} {value!r}" for option, value in _READ_OPTIONS.items()
    )
    with _temporary_table_name(folder.spark) as table_name:
        folder.spark.sql(
            f"CREATE TABLE {table_name} ({schema_of(spec.stored_columns)}) USING parquet"
            f" OPTIONS ({options}) LOCATION {unquote(location)!r}"
            f" CLUSTERED BY (`{'`, `'.join(spec.key)}`) INTO {spec.buckets} BUCKETS"
        )
        return folder.spark.table(table_name)


def write(
    rows: DataFrame, spec: TableSpec, folder: Folder, **counts: Column
) -> dict[str, int]:
    """Write the stored columns to a new folder and return the observed ``counts`` aggregates.

    Bucketing and daily partitions need a shuffle. Monthly partitions do not, as each task spans few
    months. Only bucketed writes are sorted; other rows are streamed to their partition's file, so
    tasks need not hold them in memory.
    """
    if spec.buckets:
        rows = rows.repartition(spec.buckets, *spec.key)
    elif spec.period == "day":
        rows = rebalance_by(rows, spec.day)
    # Observe metrics in the write stage so each task is counted once, even if a stage is retried.
    observation = Observation()
    rows = rows.observe(
        observation, *(metric.alias(name) for name, metric in counts.items())
    )
    rows = rows.select(*spec.stored_columns)
    use_concurrent_writers = spec.period and not spec.buckets
    writer = rows.write
    if spec.period:
        period = substring(
            col(spec.day).cast("string"), 1, _PERIOD_PREFIX_LENGTHS[spec.period]
        )
        rows = rows.withColumn(_PERIOD_COLUMN, coalesce(period, lit(_UNDATED)))
        rows = (
            rows
            if use_concurrent_writers
            else rows.sortWithinPartitions(_PERIOD_COLUMN, spec.day)
        )
        writer = rows.write.partitionBy(_PERIOD_COLUMN)
    writer = writer.option("compression", "zstd")
    if spec.buckets:
        writer = writer.bucketBy(spec.buckets, *spec.key).sortBy(
            spec.day or spec.key[0]
        )
        with _temporary_table_name(rows.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=unquote(folder.uri))
    elif use_concurrent_writers:
        with default_setting(
            rows.sparkSession, _OPEN_FILES_SETTING, _MAX_OPEN_FILES[spec.period]
        ):
            writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(folder.path)
    else:
        writer.parquet(folder.path)
    return {name: count or 0 for name, count in observation.get.items()}


def write_schema_file(spec: TableSpec, folder: Folder) -> None:
    """Write a zero-row file so that any Parquet reader can infer an empty table's schema."""
    buffer = io.BytesIO()
    pq.write_table(to_arrow_schema(spec.stored_schema).empty_table(), buffer)
    folder.write_bytes(EMPTY_FILE, buffer.getvalue())

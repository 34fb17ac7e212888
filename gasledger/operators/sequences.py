"""Ordered scans (row numbers, lag/lead, running aggregates) over groups of any size.

A standard window sorts each group in a single task. Here, oversized groups are range-partitioned
into slices. Each slice is scanned independently and aggregated to one row, and a second scan over
those summaries propagates values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from gasledger.functions.columns import ColumnOrName, column, join_null_safe
from gasledger.workspace import estimated_bytes, written

MAX_GROUP_ROWS_SETTING = "spark.gasledger.maxGroupRows"
MAX_GROUP_ROWS = 1_000_000

_MIN_BUCKETS = 16_384
_BUCKETS_PER_TASK = 4
_MIN_ROW_BYTES = 8


@dataclass(frozen=True)
class Scan:
    """A window computation on ``value`` over each row's preceding or following rows."""

    value: Column
    look: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_row(*columns: str) -> Scan:
    """Build a scan for the previous row's ``columns`` as a struct; null on a group's first row."""
    return Scan(struct(*columns), lambda v, w: lag(v).over(w), max_by, coalesce)


def next_row(*columns: str) -> Scan:
    """Build a scan for the next row's ``columns`` as a struct; null on a group's last row."""
    return Scan(struct(*columns), lambda v, w: lead(v).over(w), min_by, coalesce)


def max_before(value: ColumnOrName) -> Scan:
    """Build a scan for the maximum over the preceding rows; null on a group's first row."""
    return Scan(
        column(value),
        lambda v, w: F.max(v).over(_preceding_frame(w)),
        lambda v, _: F.max(v),
        greatest,
    )


def sum_before(value: ColumnOrName) -> Scan:
    """Build a scan for the sum over the preceding rows; 0 on a group's first row."""
    return Scan(
        column(value),
        lambda v, w: coalesce(F.sum(v).over(_preceding_frame(w)), lit(0)),
        lambda v, _: F.sum(v),
        add,
    )


def count_before() -> Scan:
    return sum_before(lit(1))


def _scan_whole_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[ColumnOrName],
    scans: Mapping[str, Scan],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order)
    return df.withColumns(
        {name: scan.look(scan.value, window) for name, scan in scans.items()}
    )


def _scan_slices(
    df: DataFrame,
    group_by: Sequence[str],
    slice_col: str,
    order: Sequence[ColumnOrName],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Add the scan columns slice by slice. ``slice_col`` must be non-decreasing along ``order``."""
    slice_key = [*group_by, slice_col]
    sort_key = struct(*order)
    summaries = df.groupBy(*slice_key).agg(
        *(
            scan.summarise(scan.value, sort_key).alias(name)
            for name, scan in scans.items()
        )
    )
    window = Window.partitionBy(*group_by).orderBy(slice_col)
    cross_slice = summaries.select(
        *slice_key,
        *(
            scan.look(col(name), window).alias(f"_outside_{name}")
            for name, scan in scans.items()
        ),
    )
    joined = join_null_safe(
        _scan_whole_groups(df, slice_key, order, scans), cross_slice, slice_key
    )
    merged_cols = (
        scan.merge(col(name), col(f"_outside_{name}")).alias(name)
        for name, scan in scans.items()
    )
    return joined.select(*df.columns, *merged_cols)


def _build_oversized_group_filter(sizes: DataFrame) -> Column | None:
    """Return a predicate matching every group too large for one task, or ``None`` if none is.

    Rows are counted by hash bucket, which keeps the shuffle minimal and the result bounded. There
    are several buckets per task, so a group that is not an outlier cannot overload a task.
    """
    conf = sizes.sparkSession.conf
    max_rows = int(conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS)))
    if estimated_bytes(sizes) <= max_rows * _MIN_ROW_BYTES:
        return None
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(_MIN_BUCKETS, _BUCKETS_PER_TASK * num_partitions)
    bucket = f"pmod(xxhash64({', '.join(sizes.columns)}), {num_buckets})"
    oversized = dict(
        sizes.groupBy(expr(bucket)).count().where(col("count") > max_rows).collect()
    )
    rows_per_bucket = sum(oversized.values()) / num_buckets
    hot_ids = [
        str(bucket_id)
        for bucket_id, count in oversized.items()
        if count > 2 * rows_per_bucket
    ]
    return expr(f"{bucket} IN ({', '.join(hot_ids)})") if hot_ids else None


def scan_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[ColumnOrName],
    scans: Mapping[str, Scan],
    sizes: DataFrame | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add one column per scan, evaluated over each group in ascending ``order``, nulls first.

    ``order`` must be unique within a group. ``sizes`` is a cheaper proxy for detecting oversized
    groups: it has a subset of the grouping columns and at least as many rows per group.
    ``prepare`` is a per-group transformation applied first, such as deduplication; for groups of
    normal size it reuses the scan's shuffle.
    """
    is_oversized = _build_oversized_group_filter(
        df.select(*group_by) if sizes is None else sizes
    )
    regular = df if is_oversized is None else df.where(~is_oversized)
    scanned = _scan_whole_groups(
        prepare(regular.repartition(*group_by)), group_by, order, scans
    )
    if is_oversized is None:
        return scanned

    # Range boundaries are sampled, so materialise the slices on disk before reading them twice.
    partitioned = prepare(df.where(is_oversized)).repartitionByRange(*group_by, *order)
    slices = written(partitioned.withColumn("_slice", spark_partition_id()))
    return scanned.unionByName(
        _scan_slices(slices, group_by, "_slice", order, scans).drop("_slice")
    )


def scan_all(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    scans: Mapping[str, Scan],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run ``scan_groups`` with all rows in a single group."""
    group_col = lit(0).alias("_all")
    sizes = (df if sizes is None else sizes).select(group_col)
    return scan_groups(df.select("*", group_col), ["_all"], order, scans, sizes).drop(
        "_all"
    )


def flag_last(
    df: DataFrame, group_by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a column that is true on each group's last row. ``order`` must be unique in a group.

    Oversized groups avoid a shuffle and sort: each row is compared with its group's max sort key.
    """
    is_oversized = _build_oversized_group_filter(df.select(*group_by))
    regular = df if is_oversized is None else df.where(~is_oversized)
    desc_window = Window.partitionBy(*group_by).orderBy(*map(desc, order))
    flagged = regular.withColumn(name, row_number().over(desc_window) == 1)
    if is_oversized is None:
        return flagged

    oversized = df.where(is_oversized)
    sort_key = struct(*order)
    # Materialise the max keys so Spark knows their real size when deciding whether to broadcast.
    max_keys = written(oversized.groupBy(*group_by).agg(F.max(sort_key).alias(name)))
    joined = join_null_safe(oversized, max_keys, group_by).withColumn(
        name, sort_key == col(name)
    )
    return flagged.unionByName(joined)

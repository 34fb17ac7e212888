"""Migrate a stored table and its rows to a new schema, key or layout."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from gasledger.operators import merges
from gasledger.operators.repeats import is_proven_unique, merge_duplicates
from gasledger.store import Store, TableSpec
from gasledger.store.specs import APPEND

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MigrationSummary:
    """The schema changes and row counts of a migration."""

    added: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()
    retyped: tuple[str, ...] = ()
    rows_kept: int = 0
    rows_merged_away: int = 0


def _preserves_key_uniqueness(old_spec: TableSpec, new_spec: TableSpec) -> bool:
    """Return whether uniqueness on the old key guarantees uniqueness on the new key."""
    return all(
        name in new_spec.key
        and new_spec.stored_types[name] == old_spec.stored_types.get(name)
        for name in old_spec.key
    )


def _one_per_key(df: DataFrame, old_spec: TableSpec, spec: TableSpec) -> DataFrame:
    """Deduplicate by key as if the rows had been written under the new spec."""
    arrival_columns = [name for name in spec.arrival if name in df.columns]
    df, row_count = merges.conform_to_schema(
        df, spec.stored_columns, arrival_columns
    ), count("*")
    # Rows stored without deduplication may have duplicates even on the old key, so check the data.
    if _preserves_key_uniqueness(old_spec, spec) and is_proven_unique(df, spec.key):
        return df.withColumn("_copies", lit(1))
    if spec.mode == APPEND:
        deduplicate = partial(
            merges.keep_first, order=arrival_columns or ["ingested_at"]
        )
    else:
        order_columns = spec.version or arrival_columns or ["updated_at"]
        deduplicate = partial(
            merges.keep_last, order=order_columns, ingested_at=F.min("ingested_at")
        )
    return merge_duplicates(
        df, spec.key, partial(deduplicate, key=spec.key, _copies=row_count), _copies=1
    )


def migrate_table(store: Store, spec: TableSpec) -> MigrationSummary:
    """Migrate the table named by ``spec`` to that spec. The old spec is read from the store.

    Added columns are null for existing rows, and retyped columns are cast. When rows collide on the
    new key, an append table keeps the first and an upsert table the last, ordered by the declared
    ``version`` or ``arrival`` and falling back to the lineage timestamps.

    The table is swapped atomically, so neither an interruption nor a concurrent read exposes a
    partial table. Jobs using the old spec are rejected afterwards. The migration is idempotent and
    creates the table if it does not exist.
    """
    table = store.table(spec)
    store.recover(spec)
    old_spec = table.declaration()
    if old_spec == spec.recorded():
        return MigrationSummary(rows_kept=table.stored().count())

    write_summary = table.redeclare(
        lambda df: _one_per_key(df, old_spec or spec, spec),
        duplicates_skipped=expr("sum(_copies - 1)"),
    )
    old_types = (old_spec or spec).stored_types
    new_types = spec.stored_types
    migration = MigrationSummary(
        added=tuple(name for name in new_types if name not in old_types),
        dropped=tuple(name for name in old_types if name not in new_types),
        retyped=tuple(
            name
            for name, dtype in new_types.items()
            if old_types.get(name, dtype) != dtype
        ),
        rows_kept=write_summary.written,
        rows_merged_away=write_summary.duplicates_skipped,
    )
    logger.info("%s: %s", spec.name, migration)
    return migration


def bucket_table(store: Store, spec: TableSpec, num_buckets: int | None) -> int:
    """Rewrite a table bucketed by its key, or unbucketed for ``None``, and return its row count.

    All rows are preserved. Later jobs maintain and use the bucketing automatically. Choose
    ``num_buckets`` so that one bucket of the periods a batch touches is a reasonable task size.
    """
    spec.check_fits(store.table(spec).declaration() or spec)
    return (
        store.table(replace(spec, buckets=num_buckets)).redeclare(lambda df: df).written
    )

"""Read, append, upsert and overwrite operations for tables defined by a ``TableSpec``.

A table is a plain directory of Parquet files that any Parquet reader can open. Writes are
copy-on-write: they find the files containing the affected rows and leave all other files untouched.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, count, expr, lit

from gasledger import staging
from gasledger.folders import Folder
from gasledger.functions.days import GasDays, is_in_days
from gasledger.operators import merges
from gasledger.operators.repeats import merge_duplicates
from gasledger.staging import Snapshot, StagedChange
from gasledger.store import layout
from gasledger.store.specs import APPEND, TableSpec

logger = logging.getLogger(__name__)

_REPLACE = "replace"
_SPEC_FILE = "_declaration.json"


@dataclass(frozen=True)
class WriteSummary:
    """Write metrics: rows written, updated and skipped, and the number of files replaced."""

    mode: str
    written: int = 0
    updated: int = 0
    duplicates_skipped: int = 0
    files_replaced: int | None = field(default=None, compare=False)
    read_back: Callable[[], DataFrame] | None = field(
        default=None, repr=False, compare=False
    )

    @property
    def rows(self) -> DataFrame:
        """The rows in the files created by this write."""
        return self.read_back()


@dataclass(frozen=True)
class Table:
    """A Parquet table that supports a single writer and any number of concurrent readers.

    Writes are atomic, and reads never modify files. A DataFrame stays valid across appends. After
    any other write it must be reloaded, and it fails if it needs a file that was replaced.
    """

    folder: Folder
    spec: TableSpec

    def exists(self) -> bool:
        return staging.read_consistently(
            self.folder, lambda snapshot: snapshot.home.exists()
        )

    def declaration(self) -> TableSpec | None:
        """Return the spec the table was written with, or ``None`` if the table does not exist.

        If there is no spec file, fall back to this table's spec with the data files' schema.
        """

        def resolve_spec(snapshot: Snapshot) -> TableSpec | None:
            if stored_spec := _recorded(snapshot):
                return stored_spec
            for path in snapshot.paths()[-1:]:
                dtypes = self.folder.spark.read.parquet(
                    path, recursiveFileLookup=True
                ).dtypes
                return self.spec.with_stored_columns(dict(dtypes))
            return None

        return staging.read_consistently(self.folder, resolve_spec)

    def stored(self, days: GasDays | None = None) -> DataFrame:
        """Read the rows as stored on disk, optionally filtered to ``days``."""
        df, _ = self._periods(days)
        return df if days is None else df.where(is_in_days(self.spec.day, days))

    def read(self, days: GasDays | None = None) -> DataFrame:
        """Read the table with all columns in its spec, including computed columns."""
        df = self.stored(days)
        if self.spec.compute:
            df = self.spec.compute(df)
        return df.select(*self.spec.all_columns)

    def keys(self) -> DataFrame:
        """Return the distinct natural keys, or no rows if the table does not exist.

        Bucketed tables avoid the shuffle.
        """
        return self._periods(None, by_key=True)[0].select(*self.spec.key).distinct()

    def unseen(
        self, batch: DataFrame, stats: merges.BatchStats | None = None
    ) -> DataFrame:
        """Return the batch rows whose key is not yet in the table.

        Only keys in the batch's partitions are read. If the table is bucketed, the batch is
        shuffled to match its buckets, so the stored keys need no shuffle.
        """
        key, day = self.spec.key, self.spec.day
        stats = stats or merges.compute_batch_stats(batch, key, day)
        target, buckets = self._periods(stats.days, by_key=True)
        target = target.where(
            stats.covers & is_in_days(day, stats.days) if day else stats.covers
        )
        return merges.get_new_rows(batch, target, key, buckets)

    def files(self) -> set[str]:
        """Return the data file paths, relative to the table root. Data files are immutable."""
        return staging.read_consistently(self.folder, Snapshot.files).keys() - {
            layout.EMPTY_FILE
        }

    def rows_of(self, files: Collection[str]) -> DataFrame:
        """Read the given data files, adding each row's source path as the ``file`` column."""

        def scan(snapshot: Snapshot) -> DataFrame:
            paths = snapshot.files() if snapshot.arriving else {}
            return self._scan(
                [paths.get(name, (snapshot.home / name).path) for name in files]
            )

        file_path = layout.relative_file_path() if files else lit(None).cast("string")
        return staging.read_consistently(self.folder, scan).withColumn(
            "file", file_path
        )

    def create(self) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        if not self.folder.exists():
            staging.finish_pending_commit(self.folder)
        if is_missing := not self.folder.exists():
            with staging.staged(self.folder) as change:
                _TableWrite(self, change).describe()
        return is_missing

    def write(
        self,
        batch: DataFrame,
        arrival: Sequence[str] = (),
        now: datetime | Column | None = None,
    ) -> WriteSummary:
        """Append or upsert the batch according to the spec's mode, creating the table if needed.

        ``arrival`` overrides the spec's columns for ordering rows within the batch. Lineage
        timestamps come from ``now`` if given, then from the batch, then from the current time.
        """
        arrival = arrival or self.spec.arrival
        with self._writing() as writer:
            merge = writer.append if self.spec.mode == APPEND else writer.upsert
            summary = merge(self._prepared(batch, now, arrival), arrival)
        logger.info("%s: %s", self.spec.name, summary)
        return summary

    def replace_days(
        self, df: DataFrame, days: GasDays | None = None, now: datetime | None = None
    ) -> WriteSummary:
        """Overwrite all rows for ``days``, which defaults to the days present in ``df``.

        Unlike an upsert, this deletes keys that are missing from the new data.
        """
        if self.spec.day is None:
            raise ValueError(f"{self.spec.name} has no day column")
        with self._writing() as writer:
            summary = writer.replace_days(self._prepared(df, now), days)
        logger.info("%s: %s rows in replaced days", self.spec.name, summary.written)
        return summary

    def replace_all(self, df: DataFrame, now: datetime | None = None) -> WriteSummary:
        """Overwrite the whole table with ``df``, without merging or deduplicating."""
        with self._writing() as writer:
            return writer.save(_REPLACE, self._prepared(df, now))

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        condition: Column | None = None,
    ) -> WriteSummary:
        """Apply ``transform`` to the stored rows and write them back.

        If ``condition`` is given, only files containing a matching row are rewritten, and
        ``transform`` receives every row in those files.
        """
        with self._writing() as writer:
            df, files = self.stored(), None
            if condition is not None and not writer.finds_no_rows():
                files = writer.files_with(
                    df.withColumn("_file", layout.relative_file_path()).where(condition)
                )
                df = writer.rows_in(files)
            return writer.save(_REPLACE, self._prepared(transform(df), None), files)

    def redeclare(
        self, migrate: Callable[[DataFrame], DataFrame], **counts: Column
    ) -> WriteSummary:
        """Rewrite the table under this spec, applying ``migrate`` to the previous spec's rows."""
        with layout.small_scan_partitions(self.folder.spark), staging.staged(
            self.folder
        ) as change:
            old_table = Table(self.folder, self.declaration() or self.spec)
            return _TableWrite(self, change).save(
                _REPLACE, migrate(old_table.stored()), **counts
            )

    def merge_files(self) -> WriteSummary:
        """Compact small files into fewer, evenly sized files."""
        rebalance_cols = [self.spec.day] if self.spec.day else []
        return self.rewrite(lambda df: df.hint("rebalance", *rebalance_cols))

    @contextmanager
    def _writing(self) -> Iterator[_TableWrite]:
        """Stage a write that keeps the existing layout, so jobs need not know about bucketing."""
        with layout.small_scan_partitions(self.folder.spark), staging.staged(
            self.folder
        ) as change:
            stored_spec = self.declaration() or self.spec
            self.spec.check_fits(stored_spec)
            spec = replace(
                self.spec, period=stored_spec.period, buckets=stored_spec.buckets
            )
            yield _TableWrite(Table(self.folder, spec), change)

    def _prepared(
        self,
        df: DataFrame,
        now: datetime | Column | None,
        extra_cols: Sequence[str] = (),
    ) -> DataFrame:
        if now is not None:
            df = merges.with_lineage_timestamps(df, now)
        elif not set(merges.LINEAGE_COLUMNS) <= set(df.columns):
            df = merges.with_lineage_timestamps(df, datetime.now(UTC))
        return merges.conform_to_schema(df, self.spec.stored_columns, extra_cols)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return layout.scan(self.folder.spark, self.spec, paths)

    def _periods(
        self, days: GasDays | None, by_key: bool = False
    ) -> tuple[DataFrame, int | None]:
        """Scan the partitions covering ``days``; the result may also include other days.

        Also return the bucket count, which is ``None`` unless ``by_key`` leads to a bucketed scan.
        """

        def scan(snapshot: Snapshot) -> tuple[DataFrame, int | None]:
            stored_spec = _recorded(snapshot) or replace(self.spec, buckets=None)
            scan_days = days if stored_spec.day == self.spec.day else None
            if (
                by_key
                and stored_spec.buckets
                and stored_spec.key == self.spec.key
                and not snapshot.arriving
            ):
                return (
                    layout.scan_buckets(snapshot.home, stored_spec, scan_days),
                    stored_spec.buckets,
                )
            return self._scan(snapshot.paths(layout.partition_filter(scan_days))), None

        return staging.read_consistently(self.folder, scan)


def _recorded(snapshot: Snapshot) -> TableSpec | None:
    spec_json = (snapshot.home / _SPEC_FILE).text()
    return None if spec_json is None else TableSpec.from_json(spec_json)


@dataclass(frozen=True)
class _TableWrite:
    """A single table write, whose files stay in a staging directory until it is committed."""

    table: Table
    draft: StagedChange

    def finds_no_rows(self) -> bool:
        return not any(map(layout.partition_filter(None), self.table.folder.names()))

    def files_with(self, df: DataFrame) -> list[str]:
        """Collect the distinct file paths. They fit on the driver, which already listed them."""
        return [file for (file,) in df.select("_file").distinct().collect()]

    def rows_in(self, files: Collection[str]) -> DataFrame:
        folder = self.table.folder
        return layout.scan(
            folder.spark, self.table.spec, [(folder / name).path for name in files]
        )

    def _located(self, days: GasDays | None) -> DataFrame | None:
        """Scan the partitions covering ``days``, adding ``_file``; return ``None`` if no files."""
        folder = self.table.folder
        paths = Snapshot(folder).paths(layout.partition_filter(days))
        df = layout.scan(folder.spark, self.table.spec, paths)
        return df.withColumn("_file", layout.relative_file_path()) if paths else None

    def _other_days(self, df: DataFrame, days: GasDays) -> DataFrame:
        return df.where(~is_in_days(self.table.spec.day, days).eqNullSafe(True))

    def append(self, batch: DataFrame, arrival: Sequence[str]) -> WriteSummary:
        spec = self.table.spec
        keep_first = partial(
            merges.keep_first, key=spec.key, order=arrival, _copies=count("*")
        )
        deduplicated = merge_duplicates(batch, spec.key, keep_first, _copies=1)
        if self.finds_no_rows():
            return self.save(
                APPEND, deduplicated, duplicates_skipped=expr("sum(_copies - 1)")
            )
        stats = merges.compute_batch_stats(batch, spec.key, spec.day)
        summary = self.save(
            APPEND, self.table.unseen(deduplicated, stats), displaced=()
        )
        return replace(summary, duplicates_skipped=stats.rows - summary.written)

    def upsert(self, batch: DataFrame, arrival: Sequence[str]) -> WriteSummary:
        """Merge the batch into the files that contain any of its keys.

        Rows for other days in those files bypass the merge and are written to separate files, so
        later batches for the same days do not rewrite them again.
        """
        spec, files, days = self.table.spec, [], None
        if not self.finds_no_rows():
            days = merges.collect_distinct_days(batch, spec.day) if spec.day else None
            if (target := self._located(days)) is not None:
                target = (
                    target if days is None else target.where(is_in_days(spec.day, days))
                )
                files = self.files_with(
                    merges.get_matched_rows(target, batch, spec.key)
                )
        affected = self.rows_in(files)
        split_by_day = files and spec.day and spec.period != "day"
        to_merge = (
            affected.where(is_in_days(spec.day, days)) if split_by_day else affected
        )
        merge = partial(
            merges.upsert, to_merge, key=spec.key, arrival=arrival, version=spec.version
        )
        if files:
            df = merge(batch)
        else:
            df = merge_duplicates(batch, spec.key, merge, _incoming=1, _known=False)
        if split_by_day:
            df = df.unionByName(
                self._other_days(affected, days), allowMissingColumns=True
            )
        return self.save(
            spec.mode,
            df,
            files,
            written=expr("sum(IF(_known, 0, _incoming))"),
            updated=expr("sum(IF(_known, _incoming, 0))"),
        )

    def replace_days(self, new_df: DataFrame, days: GasDays | None) -> WriteSummary:
        day, files = self.table.spec.day, {}
        df = new_df.withColumn("_fresh", lit(True))
        if days is not None:
            df = df.where(is_in_days(day, days))
        else:
            days = [] if self.finds_no_rows() else merges.collect_distinct_days(df, day)
        if (target := self._located(days)) is not None:
            in_days = is_in_days(day, days).eqNullSafe(True)
            file_flags = target.groupBy("_file").agg(
                bool_or(in_days).alias("hit"), bool_or(~in_days)
            )
            files = dict(file_flags.where("hit").drop("hit").collect())
        if mixed_files := [
            file for file, has_other_days in files.items() if has_other_days
        ]:
            retained = self._other_days(self.rows_in(mixed_files), days)
            df = df.unionByName(retained, allowMissingColumns=True)
        return self.save(_REPLACE, df, files, written=count("_fresh"))

    def save(
        self,
        mode: str,
        df: DataFrame,
        displaced: Collection[str] | None = None,
        **counts: Column,
    ) -> WriteSummary:
        """Stage ``df`` to replace the ``displaced`` files, or the whole table if that is ``None``.

        ``counts`` are aggregate expressions for the summary. By default all rows count as written.
        """
        table = self.table
        change = self.draft
        was_empty = self.finds_no_rows()
        counts = {"stored": count("*"), "written": count("*"), **counts}
        metrics = layout.write(df, table.spec, change.files, **counts)
        if not metrics.pop("stored"):
            change.files.remove()
        files = change.files.files()

        if was_empty:
            is_full_overwrite = (
                bool(files) or table.declaration() != table.spec.recorded()
            )
        else:
            is_full_overwrite = displaced is None or (
                not files and self._would_empty(displaced)
            )
        if is_full_overwrite:
            self.describe()
        else:
            change.displaced = [*(displaced or ())]
        num_replaced = None if displaced is None else len(displaced)
        return WriteSummary(
            mode,
            **metrics,
            files_replaced=num_replaced,
            read_back=partial(self.rows_in, files),
        )

    def _would_empty(self, displaced: Collection[str]) -> bool:
        return bool(displaced) and set(displaced) >= set(self.table.folder.files())

    def describe(self) -> None:
        """Write the spec file for a fully staged table, plus a schema file if it is empty."""
        self.draft.files.write_bytes(_SPEC_FILE, self.table.spec.to_json().encode())
        if not self.draft.files.names():
            layout.write_schema_file(self.table.spec, self.draft.files)

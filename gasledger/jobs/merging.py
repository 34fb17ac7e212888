"""Merge a store copy that has diverged on another machine into the main store.

The two stores mostly match, so each table is first aggregated into per-day digests, which avoids
shuffling its rows. Only days whose digests differ are compared key by key. For large tables, a
hash prefilter first excludes the keys of those days whose rows are identical on both sides.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, struct

from gasledger.functions.columns import fingerprint
from gasledger.functions.days import GasDays
from gasledger.functions.units import value_to_mcm
from gasledger.jobs.persist import rebuild_balance
from gasledger.operators.merges import LINEAGE_COLUMNS, collect_distinct_days
from gasledger.operators.models import DEFAULT_MODEL, select_models
from gasledger.operators.repeats import KeyBitmap
from gasledger.operators.revisions import with_mcm
from gasledger.store import Store, Table, TableSpec, layout, specs
from gasledger.workspace import run_concurrently, written

MERGED_TABLES = (specs.CATALOGUE, specs.GAS_LOG, specs.GENERATION)


@dataclass(frozen=True)
class MergeResult:
    """The copy's rows that were accepted or that conflict with the main store, by table name.

    Each row has an ``outcome`` (``added``, ``replaced`` or ``refused``) and a ``disagrees`` flag.
    """

    differences: dict[str, DataFrame]

    def taken(self, spec: TableSpec) -> DataFrame:
        return self.differences[spec.name].where("outcome != 'refused'")

    def report(self) -> DataFrame:
        """Count the added keys, replaced keys and shared keys with conflicting values per table."""
        counts = (
            diff_df.selectExpr(
                f"'{name}' AS table_name",
                "count_if(outcome = 'added') AS keys_added",
                "count_if(outcome = 'replaced') AS keys_replaced",
                "count_if(disagrees) AS keys_disagreeing",
            )
            for name, diff_df in self.differences.items()
        )
        return reduce(DataFrame.union, counts)


def _get_published_columns(spec: TableSpec) -> list[str]:
    """Return the columns supplied by the publisher, which should match across stores."""
    return [
        name for name in spec.recorded().columns if name not in (*spec.key, "value_mcm")
    ]


def _find_differing_days(main_table: Table, copy_table: Table) -> GasDays | None:
    spec = main_table.spec
    if spec.day is None:
        return None
    digest = bit_xor(
        fingerprint([*spec.key, *_get_published_columns(spec), *LINEAGE_COLUMNS])
    )
    by_day = (table.stored().groupBy(spec.day) for table in (main_table, copy_table))
    main_digests, copy_digests = (grouped.agg(count("*"), digest) for grouped in by_day)
    return collect_distinct_days(copy_digests.subtract(main_digests), spec.day)


def _find_unmatched_rows(
    main_df: DataFrame, copy_df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Prefilter both sides, keeping at least all rows of keys with a row on only one side."""
    if (bitmap := KeyBitmap.of(copy_df, spec.key)) is None:
        return main_df, copy_df
    row_hash = fingerprint(
        [*spec.key, *_get_published_columns(spec), *LINEAGE_COLUMNS, *spec.provenance]
    )
    main_hashes, copy_hashes = (
        df.select(bitmap.key_hash(), row_hash, lit(side))
        for side, df in enumerate((main_df, copy_df))
    )
    by_hash = (
        main_hashes.union(copy_hashes)
        .toDF("hash", "content", "side")
        .groupBy("hash", "content")
    )
    unmatched_df = by_hash.agg(expr("min(side) = max(side) AS alone")).where("alone")
    marked_keys = bitmap.mark(unmatched_df, col("hash"))
    return bitmap.sift(main_df, marked_keys)[0], bitmap.sift(copy_df, marked_keys)[0]


def _diff_tables(main: Store, copy: Store, spec: TableSpec) -> DataFrame:
    """Diff a table in one aggregation over both stores, which also deduplicates each by key."""
    main_table = main.table(spec)
    copy_table = copy.table(spec)
    days = _find_differing_days(main_table, copy_table)
    row = struct(*spec.provenance, *spec.recorded().all_columns)
    main_df, copy_df = _find_unmatched_rows(
        main_table.stored(days), copy_table.stored(days), spec
    )
    combined_df = main_df.select(*spec.key, row.alias("ours")).unionByName(
        copy_df.select(*spec.key, row.alias("theirs")), True
    )
    paired_df = combined_df.groupBy(*spec.key).agg(
        *(F.min(side).alias(side) for side in ("ours", "theirs"))
    )
    values_match = " AND ".join(
        f"ours.{name} <=> theirs.{name}" for name in _get_published_columns(spec)
    )
    is_newer = (
        "theirs.updated_at > ours.updated_at" if spec == specs.GENERATION else "false"
    )
    classified_df = paired_df.where("theirs IS NOT NULL").selectExpr(
        "theirs.*",
        f"IF(ours IS NULL, 'added', IF({is_newer}, 'replaced', 'refused')) AS outcome",
        f"ours IS NOT NULL AND NOT ({values_match}) AS disagrees",
    )
    return written(classified_df.where("outcome != 'refused' OR disagrees"))


def compare_stores(main: Store, copy: Store) -> MergeResult:
    """Dry-run a merge of the copy, without modifying either store."""
    if not copy.exists():
        raise FileNotFoundError(f"{copy.folder.path} is not a store")
    with layout.small_scan_partitions(main.spark):
        diffs = run_concurrently(
            *(partial(_diff_tables, main, copy, spec) for spec in MERGED_TABLES)
        )
    return MergeResult(
        {spec.name: diff_df for spec, diff_df in zip(MERGED_TABLES, diffs)}
    )


def merge_stores(
    main: Store, copy: Store, models: DataFrame, model: str = DEFAULT_MODEL
) -> MergeResult:
    """Insert missing items, revisions and readings from the copy, then rebuild the main balance.

    On a key conflict the main store's row is kept, unless the copy's row is a more recently written
    reading. Volumes always use the main store's conversion factor. The copy is never modified.
    The merge is idempotent, and rerunning it completes an interrupted merge.
    """
    members = select_models(models, model)
    gwh_per_mcm = main.settle().gwh_per_mcm
    result = compare_stores(main, copy)
    convert_to_mcm = partial(with_mcm, gwh_per_mcm=gwh_per_mcm)

    def merge_table(spec: TableSpec) -> None:
        table = main.table(spec)
        accepted_df = result.taken(spec)
        if spec == specs.GAS_LOG:
            table.rewrite(
                convert_to_mcm,
                ~col("value_mcm").eqNullSafe(value_to_mcm(gwh_per_mcm=gwh_per_mcm)),
            )
            accepted_df = convert_to_mcm(accepted_df)
        table.write(accepted_df)

    run_concurrently(*(partial(merge_table, spec) for spec in MERGED_TABLES))
    rebuild_balance(main, members)
    return result

"""Change detection: find the gas days whose stored results must be recomputed.

Log files are immutable, so each is scanned once and its per-day row counts and digests are saved in
a manifest table. A day's state is aggregated from the entries for the log's current files. It
depends only on row content: compaction and unit repair leave it unchanged, while any added, deleted
or modified revision changes it.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit

from gasledger.functions.columns import fingerprint
from gasledger.operators.revisions import REVISION_KEY, VALUE_COLUMNS, filter_dated_rows
from gasledger.store import Store, specs


class DayState(NamedTuple):
    log_rows: int
    log_digest: int


def get_log_day_states(store: Store) -> dict[date, DayState]:
    """Return the state of each gas day in the log, scanning only files added since the last call.

    Collecting is safe: there is one row per day, and no more file names than Spark lists for a scan.
    """
    log = store.table(specs.GAS_LOG)
    manifest = store.table(specs.LOG_FILES)
    store.recover(specs.LOG_FILES)
    current_files = log.files()
    tracked_files = {
        file for (file,) in manifest.stored().select("file").distinct().collect()
    }
    if current_files != tracked_files:
        digest = bit_xor(fingerprint([*REVISION_KEY, *VALUE_COLUMNS, "row_id"]))
        added = (
            log.rows_of(current_files - tracked_files)
            .groupBy("file", "gas_day")
            .agg(count("*"), digest)
        )
        removed = pa.table(
            {"file": pa.array(tracked_files - current_files, pa.string())}
        )
        retained = manifest.stored().join(
            store.spark.createDataFrame(removed), "file", "left_anti"
        )
        manifest.replace_all(
            retained.select(*specs.LOG_FILES.columns).union(added).hint("rebalance")
        )
    day_states = (
        filter_dated_rows(manifest.stored())
        .groupBy("gas_day")
        .agg(F.sum("log_rows"), bit_xor("log_digest"))
    )
    return {day: DayState(*state) for day, *state in day_states.collect()}


def build_day_state_rows(
    spark: SparkSession,
    states: dict[date, DayState],
    basis: str,
    **extra_columns: pa.Array,
) -> DataFrame:
    """Build one row per day with its state and ``basis``, to store alongside the derived results."""
    columns = {
        "gas_day": pa.array(states, pa.date32()),
        "log_rows": pa.array((state.log_rows for state in states.values()), pa.int64()),
        "log_digest": pa.array(
            (state.log_digest for state in states.values()), pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).withColumn(
        "basis", lit(basis)
    )


def compute_config_fingerprint(configuration: DataFrame, settings: object) -> str:
    """Return a fingerprint string of the distinct configuration rows and the settings."""
    digest = bit_xor(fingerprint(configuration.columns))
    return f"{configuration.distinct().select(digest).first()[0]} {settings}"

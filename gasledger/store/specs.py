"""Specs for all stored tables: schema, natural key and write mode."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gasledger.operators.generation import READING_KEY
from gasledger.operators.merges import LINEAGE_COLUMNS
from gasledger.operators.revisions import REVISION_KEY, mark_latest, with_day_bounds

APPEND = "append"
UPSERT = "upsert"

_parse_ddl = cache(StructType.fromDDL)


@dataclass(frozen=True)
class TableSpec:
    """The schema, layout and write behaviour of a stored table.

    Attributes:
        name: The table's folder in the store.
        columns: SQL type by column name, in order. ``ingested_at`` and ``updated_at`` are appended.
        key: The columns that identify a row, compared with null-safe equality.
        mode: ``append`` keeps the first row written for a key; ``upsert`` replaces it.
        day: A date column in the key. Writes read only the affected partitions.
        period: Partition granularity, ``day`` or ``month``. With daily partitions, a write never
            touches another day's files. Monthly ones avoid small files in append-heavy tables.
        provenance: Stored columns that identify a row's source, null for rows from other sources.
            They are excluded when the table is read or published.
        version: For upserts, columns whose highest value wins regardless of arrival order.
        computed: Declared columns that are not stored.
        compute: Adds the computed columns at read time.
        arrival: Columns that order rows with the same key, within a batch or a migration.
        buckets: Number of buckets per partition, hashed by key. With bucketing, an append avoids
            shuffling existing keys and runs one task per bucket.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    mode: str
    day: str | None = None
    period: str | None = None
    provenance: Mapping[str, str] = field(default_factory=dict)
    version: tuple[str, ...] = ()
    computed: tuple[str, ...] = ()
    compute: Callable[[DataFrame], DataFrame] | None = None
    arrival: tuple[str, ...] = ()
    buckets: int | None = None

    def __post_init__(self) -> None:
        if self.mode not in (APPEND, UPSERT):
            raise ValueError(f"{self.name}: unknown write mode {self.mode!r}")
        if not self.key or not {*self.key, *self.version} <= set(self.stored_columns):
            raise ValueError(f"{self.name}: the key and version must be stored columns")
        if self.day is not None and self.day not in self.key:
            raise ValueError(f"{self.name}: the day column must be part of the key")
        if self.period not in ((None, "day", "month") if self.day else (None,)):
            raise ValueError(
                f"{self.name}: a period is 'day' or 'month' and needs a day column"
            )
        if self.buckets is not None and self.buckets < 1:
            raise ValueError(f"{self.name}: there must be at least one bucket")

    @property
    def all_columns(self) -> dict[str, str]:
        return {**self.columns, **dict.fromkeys(LINEAGE_COLUMNS, "TIMESTAMP")}

    @property
    def stored_columns(self) -> dict[str, str]:
        columns = {**self.all_columns, **self.provenance}
        return {
            name: dtype for name, dtype in columns.items() if name not in self.computed
        }

    @property
    def stored_schema(self) -> StructType:
        return _parse_ddl(schema_of(self.stored_columns))

    @property
    def stored_types(self) -> dict[str, str]:
        """The stored columns' types, normalized to Spark's canonical type names."""
        return {
            col.name: col.dataType.simpleString().upper() for col in self.stored_schema
        }

    def recorded(self) -> TableSpec:
        """Return the spec as persisted with the table, without computed columns."""
        columns = {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in self.computed
        }
        return replace(self, columns=columns, computed=(), compute=None)

    def with_stored_columns(self, file_columns: Mapping[str, str]) -> TableSpec:
        """Return a spec for files with the given columns. Other stored columns read as null."""
        for name in set(self.key) - file_columns.keys():
            raise ValueError(f"{self.name} is stored without its key column {name}")
        return replace(
            self.recorded(),
            columns={**self.stored_columns, **file_columns},
            provenance={},
        )

    def check_fits(self, stored_spec: TableSpec) -> None:
        """Raise ``ValueError`` if the schema, key or day column differs from the stored spec."""
        declared_types = self.stored_types
        stored_types = stored_spec.stored_types
        mismatches = [
            f"{name} is stored as {stored_types.get(name, 'nothing')} but declared as"
            f" {declared_types.get(name, 'nothing')}"
            for name in declared_types | stored_types
            if declared_types.get(name) != stored_types.get(name)
        ]
        if (tuple(self.key), self.day) != (tuple(stored_spec.key), stored_spec.day):
            mismatches.append(
                f"its key columns are {stored_spec.key}, with the day {stored_spec.day}"
            )
        if mismatches:
            raise ValueError(
                f"{self.name} must be migrated first: {'; '.join(mismatches)}"
            )

    def to_json(self) -> str:
        fields = {
            name: value for name, value in asdict(self.recorded()).items() if value
        }
        return json.dumps(fields, indent=2)

    @staticmethod
    def from_json(text: str) -> TableSpec:
        fields = json.loads(text).items()
        return TableSpec(
            **{
                name: (*value,) if isinstance(value, list) else value
                for name, value in fields
            }
        )


def schema_of(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


CATALOGUE = TableSpec(
    "catalogue",
    {
        "pubob_id": "STRING",
        "key_name": "STRING",
        "category": "STRING",
        "native_unit": "STRING",
        "description": "STRING",
        "relevant": "BOOLEAN",
        "value_type": "STRING",
        "frequency": "STRING",
        "publication_time": "STRING",
    },
    key=("pubob_id",),
    mode=UPSERT,
)

GENERATION = TableSpec(
    "generation",
    {
        "settlement_date": "DATE",
        "settlement_period": "INT",
        "fuel_type": "STRING",
        "generation_mw": "DOUBLE",
        "start_time": "TIMESTAMP",
        "publish_time": "TIMESTAMP",
        "gas_day": "DATE",
    },
    key=READING_KEY,
    mode=UPSERT,
    day="settlement_date",
    period="day",
    provenance={"reading_id": "BIGINT"},
)

# The latest revision is determined at read time. A stored flag would force a rewrite of old files
# for every late-arriving revision, and would be stale between the append and that rewrite.
GAS_LOG = TableSpec(
    "gas_log",
    {
        "gas_day": "DATE",
        "pubob_id": "STRING",
        "value_raw": "DOUBLE",
        "unit_raw": "STRING",
        "value_mcm": "DOUBLE",
        "applicable_at": "TIMESTAMP_NTZ",
        "generated_time": "TIMESTAMP_NTZ",
        "quality_indicator": "STRING",
        "is_latest": "BOOLEAN",
        "gas_day_start_utc": "TIMESTAMP",
        "gas_day_end_utc": "TIMESTAMP",
    },
    key=REVISION_KEY,
    mode=APPEND,
    day="gas_day",
    period="month",
    provenance={"row_id": "BIGINT", "response_id": "BIGINT", "file_id": "BIGINT"},
    computed=("is_latest", "gas_day_start_utc", "gas_day_end_utc"),
    compute=lambda rows: with_day_bounds(mark_latest(rows)),
)

DAILY_BALANCE = TableSpec(
    "daily_balance",
    {
        "gas_day": "DATE",
        "total_supply_mcm": "DOUBLE",
        "total_demand_mcm": "DOUBLE",
        "balance_mcm": "DOUBLE",
        "status": "STRING",
        "complete": "BOOLEAN",
    },
    key=("gas_day",),
    mode=UPSERT,
    day="gas_day",
)

COMPONENT_BREAKDOWN = TableSpec(
    "component_breakdown",
    {
        "gas_day": "DATE",
        "component": "STRING",
        "side": "STRING",
        "volume_mcm": "DOUBLE",
    },
    key=("gas_day", "component"),
    mode=UPSERT,
    day="gas_day",
)

CORE_TABLES = (CATALOGUE, GENERATION, GAS_LOG, DAILY_BALANCE, COMPONENT_BREAKDOWN)

MODEL_BREAKDOWNS = TableSpec(
    "model_breakdowns",
    {"model_name": "STRING", **COMPONENT_BREAKDOWN.columns},
    key=("model_name", "gas_day", "component", "side"),
    mode=UPSERT,
    day="gas_day",
    period="day",
)

# Row count and digest per log file and gas day.
LOG_FILES = TableSpec(
    "log_files",
    {"file": "STRING", "gas_day": "DATE", "log_rows": "BIGINT", "log_digest": "BIGINT"},
    key=("file", "gas_day"),
    mode=APPEND,
)

# Tracks the inputs of each day's stored breakdown, and whether they produced any rows.
BALANCED_DAYS = TableSpec(
    "balanced_days",
    {
        "gas_day": "DATE",
        "log_rows": "BIGINT",
        "log_digest": "BIGINT",
        "basis": "STRING",
        "digest": "BIGINT",
        "produced": "BOOLEAN",
    },
    key=("gas_day",),
    mode=UPSERT,
)

# Current values for the report's sites, and the inputs each day's values were computed from.
SHOWN_FIGURES = TableSpec(
    "shown_figures",
    {
        "gas_day": "DATE",
        "pubob_id": "STRING",
        "value_mcm": "DOUBLE",
        "log_rows": "BIGINT",
        "log_digest": "BIGINT",
        "basis": "STRING",
    },
    key=("gas_day", "pubob_id"),
    mode=UPSERT,
    day="gas_day",
    period="month",
)

REJECTED_MODELS = TableSpec(
    "rejected_models",
    {"model_name": "STRING", "agg_mode": "STRING"},
    key=("model_name", "agg_mode"),
    mode=UPSERT,
)

LANDED_RESPONSES = TableSpec(
    "landed_responses",
    {
        "feed": "STRING",
        "pubob_id": "STRING",
        "date_from": "DATE",
        "date_to": "DATE",
        "query": "STRING",
        "time_limit": "INT",
        "covers_from": "DATE",
        "covers_to": "DATE",
        "attempts": "BIGINT",
        "response_id": "BIGINT",
        "fetched_at": "TIMESTAMP",
        "http_status": "INT",
        "error_text": "STRING",
        "body": "STRING",
    },
    key=("date_to", "date_from", "feed", "pubob_id", "response_id"),
    mode=APPEND,
    day="date_to",
    period="month",
)

FAILED_GAS_RESPONSES = TableSpec(
    "failed_gas_responses",
    {
        "response_id": "BIGINT",
        "pubob_id": "STRING",
        "outcome": "STRING",
        "http_status": "INT",
        "error_text": "STRING",
        "body": "STRING",
    },
    key=("response_id",),
    mode=APPEND,
)

FAILED_GENERATION_RESPONSES = TableSpec(
    "failed_generation_responses",
    {
        name: dtype
        for name, dtype in FAILED_GAS_RESPONSES.columns.items()
        if name != "pubob_id"
    },
    key=("response_id",),
    mode=APPEND,
)

REJECTED_ARCHIVE_FILES = TableSpec(
    "rejected_archive_files",
    {"file_id": "BIGINT", "file_name": "STRING", "missing_columns": "ARRAY<STRING>"},
    key=("file_id", "file_name"),
    mode=APPEND,
)

REJECTED_SHEET_LINES = TableSpec(
    "rejected_sheet_lines",
    {
        "sheet_row": "BIGINT",
        "description": "STRING",
        "category": "STRING",
        "native_unit": "STRING",
        "frequency": "STRING",
        "publication_time": "STRING",
        "relevant": "BOOLEAN",
        "curated_name": "STRING",
    },
    key=("sheet_row", "description"),
    mode=APPEND,
)

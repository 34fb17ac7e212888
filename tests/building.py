"""Builders for small test tables. Dates and times are ISO strings; omitted columns are null."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gasledger.sources.schemas import SCHEMAS

GAS_HEADER = "Applicable For,Applicable At,Generated Time,Value,Quality Indicator"

_CURRENT_SCHEMA = (
    "gas_day DATE, pubob_id STRING, value_raw DOUBLE, unit_raw STRING, value_mcm DOUBLE"
)
_DEFAULT_TIMESTAMPS = {"ingested_at": "2026-02-01", "updated_at": "2026-02-01"}
_RESPONSE_DEFAULTS = {"fetched_at": "2026-04-14 18:00", "http_status": 200}
_TABLE_DEFAULTS = {
    "gas_revisions": {
        "gas_day": "2026-01-05",
        "pubob_id": "A",
        "unit_raw": "mcm",
        **_DEFAULT_TIMESTAMPS,
    },
    "gas_catalogue": {
        "category": "Demand",
        "relevant": True,
        "native_unit": "mcm",
        **_DEFAULT_TIMESTAMPS,
    },
    "gas_responses": {
        "pubob_id": "A",
        "date_from": "2026-04-11",
        "date_to": "2026-04-14",
        **_RESPONSE_DEFAULTS,
    },
    "generation_responses": _RESPONSE_DEFAULTS,
    "generation_readings": {
        "settlement_date": "2026-01-05",
        "settlement_period": 20,
        "fuel_type": "CCGT",
        "fetched_at": "2026-02-01",
    },
    "archive_files": {"file_name": "old.csv"},
    "balance_models": {
        "model_name": "default",
        "side": "supply",
        "agg_mode": "sum",
        "tier": 0,
    },
    "site_lists": {"in_drilldown": True},
    "series_links": {"link_kind": "member"},
}
_TABLE_DEFAULTS["backfill_responses"] = _TABLE_DEFAULTS["gas_responses"]


class Stopped(Exception):
    """Raised to simulate a killed job."""


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday 5 January 2026."""
    return date(2026, 1, 5) + timedelta(offset)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def figure(item_id: str, offset: int, value: float | None, **overrides) -> dict:
    return {
        "pubob_id": item_id,
        "gas_day": day(offset),
        "value_raw": value,
        **overrides,
    }


def member(component: str, item_id: str, side: str = "supply", **overrides) -> dict:
    return {"component": component, "pubob_id": item_id, "side": side, **overrides}


def gas_body(*lines: str) -> str:
    return "\n".join([GAS_HEADER, *lines])


def generation_body(*overrides: dict) -> str:
    defaults = {
        "settlementDate": "2026-04-14",
        "settlementPeriod": 20,
        "fuelType": "CCGT",
        "generation": 100,
        "startTime": "2026-04-14T08:30:00Z",
        "publishTime": "2026-04-14T09:00:00Z",
    }
    return json.dumps([defaults | override for override in overrides])


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def disk_state(root: str | Path) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every file and directory under ``root``."""
    return {
        path: (path.stat().st_size, path.stat().st_mtime_ns)
        for path in Path(root).rglob("*")
    }


def _cast_value(value, dtype: pa.DataType):
    if isinstance(value, str) and pa.types.is_date(dtype):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(dtype):
        return utc_timestamp(value) if dtype.tz else datetime.fromisoformat(value)
    return value


def _to_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    columns = {
        f.name: [_cast_value(row.get(f.name), f.type) for row in records]
        for f in arrow_schema
    }
    return pa.table(columns, schema=arrow_schema)


def _fill_defaults(name: str, rows: Iterable[tuple | dict]) -> list[tuple | dict]:
    """Fill dict rows with the table's defaults, plus a sequential ID if it has an ID column."""
    id_column, id_type = SCHEMAS[name].split(",")[0].split()
    return [
        (
            row
            if isinstance(row, tuple)
            else ({id_column: row_id} if id_type == "BIGINT" else {})
            | _TABLE_DEFAULTS.get(name, {})
            | row
        )
        for row_id, row in enumerate(rows, 1)
    ]


class TableFactory:
    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def rows(self, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
        return self.spark.createDataFrame(
            _to_arrow_table(schema, rows), StructType.fromDDL(schema)
        )

    def table(self, name: str, rows: Iterable[tuple | dict]) -> DataFrame:
        return self.rows(SCHEMAS[name], _fill_defaults(name, rows))

    def folder(self, path: Path, **content: Iterable[tuple | dict]) -> str:
        """Write every input table to ``path`` as Parquet; tables not in ``content`` are empty."""
        for name, schema in SCHEMAS.items():
            rows = _fill_defaults(name, content.get(name, []))
            pq.write_table(_to_arrow_table(schema, rows), path / f"{name}.parquet")
        return str(path)

    def log(self, *rows: dict) -> DataFrame:
        return self.table("gas_revisions", rows)

    def models(self, *rows: dict) -> DataFrame:
        return self.table("balance_models", rows)

    def catalogue(self, *items: str | dict) -> DataFrame:
        rows = [{"pubob_id": item} if isinstance(item, str) else item for item in items]
        return self.table("gas_catalogue", rows)

    def current(self, series: dict[str, Iterable[float | None]]) -> DataFrame:
        """Build a DataFrame of current values in mcm, starting at day 0. ``None`` skips a day."""
        rows = [
            (day(offset), item_id, float(value), "mcm", float(value))
            for item_id, flows in series.items()
            for offset, value in enumerate(flows)
            if value is not None
        ]
        return self.rows(_CURRENT_SCHEMA, rows)

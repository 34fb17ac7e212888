"""Command-line interface: ``python -m gasledger <command> --store <folder>``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gasledger import staging
from gasledger.folders import Folder
from gasledger.inputs import Inputs
from gasledger.jobs import (
    imports,
    maintenance,
    persist,
    publish,
    refresh,
    scheduled,
    snapshots,
)
from gasledger.jobs.audit import audit_store
from gasledger.jobs.backfill import backfill
from gasledger.jobs.merging import compare_stores, merge_stores
from gasledger.jobs.migration import bucket_table, migrate_table
from gasledger.operators.balance import component_breakdown, daily_balance
from gasledger.operators.models import DEFAULT_MODEL, select_models
from gasledger.operators.revisions import get_current_figures
from gasledger.plans import discover_queries
from gasledger.session import build_session
from gasledger.settings import Settings
from gasledger.sources import archive, fetching
from gasledger.store import Store, TableSpec, specs
from gasledger.streaming import alerts, health, landing, polling, power
from gasledger.workspace import releasing_tables, written

TABLES = {
    spec.name: spec
    for spec in (
        *specs.CORE_TABLES,
        specs.FAILED_GAS_RESPONSES,
        specs.FAILED_GENERATION_RESPONSES,
        specs.REJECTED_MODELS,
        alerts.REVISION_ALERTS,
        health.FEED_HEALTH,
        power.GAS_POWER_DAYS,
    )
}

_OPTIONS = {
    "table": {"choices": TABLES, "metavar": "table", "help": "one of: %(choices)s"},
    "job": {"choices": landing.JOBS},
    "--every": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--save": {"help": "a new folder to write the result to, as Parquet"},
    "--dry-run": {"action": "store_true", "help": "only report what would change"},
    "--buckets": {"type": int, "help": "how many buckets (default: none)"},
    "--first-day": {
        "type": date.fromisoformat,
        "help": "a new stream's start (default: today)",
    },
    "path": {"help": "the file or folder to read"},
    "--out": {"required": True, "help": "the folder to publish in"},
    "--report-days": {
        "type": int,
        "help": "report on this many of the latest days (default: all)",
    },
    "--run-day": {
        "type": date.fromisoformat,
        "help": "the last day to ask for (default: today)",
    },
    "--days": {
        "type": int,
        "default": fetching.LOOKBACK_DAYS,
        "help": "days to look back",
    },
    "--replay": {
        "help": "answer from the responses in this folder instead of the live feeds"
    },
    "--config": {
        "help": "a folder with balance_models and site_lists (default: the store)"
    },
    "--model": {"default": DEFAULT_MODEL, "help": "the balance model to use"},
    "--since": {
        "type": date.fromisoformat,
        "help": "leave earlier gas days as they are",
    },
    "--fetch-tasks": {
        "type": int,
        "default": fetching.FETCH_TASKS,
        "help": "tasks that fetch",
    },
    "--flat-sites": {
        "action": "store_true",
        "help": "publish sites as a dataset of their own",
    },
    "--snapshot": {
        "help": "the folder of the CSV tables (default: exports in the store)"
    },
    "--gwh-per-mcm": {
        "type": float,
        "help": "the conversion factor (default: the store's)",
    },
    "--surplus-above": {
        "type": float,
        "help": "the surplus limit (default: the store's)",
    },
    "--deficit-below": {
        "type": float,
        "help": "the deficit limit (default: the store's)",
    },
}
_SOURCE_OPTIONS = ("--replay", "--fetch-tasks")
_FETCH_OPTIONS = ("--run-day", "--days", *_SOURCE_OPTIONS)
_CONVERSION_FACTOR_OPTION = "--gwh-per-mcm"
_MODEL_OPTIONS = (
    "--config",
    "--model",
    _CONVERSION_FACTOR_OPTION,
    "--surplus-above",
    "--deficit-below",
)
_REPORT_OPTIONS = ("--out", "--report-days", "--flat-sites")


def _settings(store: Store, options: Namespace) -> Settings:
    """Return the store's settings with any command-line overrides applied."""
    base_settings = store.settings() or Settings()
    overrides = {name: getattr(options, name, None) for name in asdict(base_settings)}
    return replace(
        base_settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _load_config(store: Store, options: Namespace) -> Inputs:
    return Inputs(store.spark, options.config or options.store)


def _create_source(spark: SparkSession, options: Namespace) -> fetching.Source:
    if options.replay:
        replay_inputs = Inputs(spark, options.replay)
        return fetching.ReplaySource(
            replay_inputs.gas_responses, replay_inputs.generation_responses
        )
    return fetching.HttpSource(tasks=options.fetch_tasks)


def _fetch_responses(store: Store, options: Namespace) -> dict[str, DataFrame]:
    run_day = options.run_day or date.today()
    requests = fetching.request_plan(
        store.table(specs.CATALOGUE).read(), run_day, options.days
    )
    refresh.land_responses(store, _create_source(store.spark, options), requests)
    return {
        "gas_responses": refresh.read_landed_responses(store, "gas", [run_day]),
        "generation_responses": refresh.read_landed_responses(
            store, "generation", [run_day]
        ),
    }


def _create_tables(store: Store, options: Namespace) -> object:
    """Create any missing tables."""
    return maintenance.create_missing_tables(store)


def _import_history(store: Store, options: Namespace) -> object:
    """Load gas_catalogue, gas_revisions and generation_readings from a folder of Parquet tables."""
    inputs = Inputs(store.spark, options.path)
    tables = inputs.catalogue, inputs.log, inputs.readings
    return imports.import_history(store, *tables, _settings(store, options))


def _import_items(store: Store, options: Namespace) -> object:
    """Load the item list from a folder with catalogue_sheet and value_type_rules."""
    inputs = Inputs(store.spark, options.path)
    return imports.import_item_list(store, inputs.sheet, inputs.value_type_rules)


def _import_csv(store: Store, options: Namespace) -> object:
    """Load CSV with a header row and the table's declared columns."""
    return imports.import_csv(store, TABLES[options.table], options.path)


def _import_archive(store: Store, options: Namespace) -> object:
    """Load a folder of archived CSV exports of the log, in any layout."""
    files = archive.read_files(store.spark, options.path)
    return imports.import_archive(store, files, _settings(store, options))


def _refresh(store: Store, options: Namespace) -> object:
    """Fetch both feeds and store the new records."""
    report = refresh.refresh(
        store, **_fetch_responses(store, options), settings=_settings(store, options)
    )
    return report.orderBy("scope", "outcome", "pubob_id")


def _backfill(store: Store, options: Namespace) -> object:
    """Backfill the days missing from the log."""
    source = fetching.HttpSource(tasks=options.fetch_tasks)
    if options.replay:
        source = fetching.HistorySource(
            Inputs(store.spark, options.replay).backfill_responses
        )
    return backfill(store, source, _settings(store, options))


def _stream(store: Store, options: Namespace) -> object:
    """Run a streaming job on the Parquet files that land in a folder, resuming where it stopped."""
    store.create_tables()
    folder = Folder(store.spark, options.path)
    config = _load_config(store, options)
    job_args = options.model, options.every, _settings(store, options)
    return landing.start_streaming_job(
        options.job, folder, store, config, *job_args
    ).awaitTermination()


def _poll(store: Store, options: Namespace) -> object:
    """Refresh once for each run day as a stream, catching up on days that were missed."""
    return polling.poll_feeds(
        store,
        options.first_day or options.run_day or date.today(),
        options.run_day,
        options.days,
        fetching.HttpSource(tasks=options.fetch_tasks),
        options.every,
        settings=_settings(store, options),
    ).awaitTermination()


def _show(store: Store, options: Namespace) -> object:
    """Show a table's most recently updated rows."""
    return (
        store.table(TABLES[options.table])
        .stored()
        .orderBy("updated_at", ascending=False)
    )


def _query(store: Store, options: Namespace) -> object:
    """Run a predefined query on the store, or on a folder of input tables."""
    result = discover_queries()[options.name](store.spark, options.store)
    return written(result, options.save) if options.save else result


def _balance(store: Store, options: Namespace) -> object:
    """Show the daily balance without storing it."""
    members = select_models(_load_config(store, options).models, options.model)
    log = store.table(specs.GAS_LOG).stored()
    settings = _settings(store, options)
    current = get_current_figures(log, members, gwh_per_mcm=settings.gwh_per_mcm)
    balance = daily_balance(component_breakdown(current, members), band=settings.band)
    return balance.orderBy("gas_day", ascending=False)


def _persist(store: Store, options: Namespace) -> object:
    """Store the balance and its breakdown, and publish both as CSV."""
    models = _load_config(store, options).models
    settings = _settings(store, options)
    persist.set_aside_rejected_models(store, models)
    persist.persist_balance(
        store, models, options.model, since=options.since, settings=settings
    )
    return "\n".join(snapshots.publish_snapshot(store, tables=snapshots.BALANCE_TABLES))


def _report(store: Store, options: Namespace) -> object:
    """Publish the persisted balance as JSON records."""
    report = publish.publish_report(
        store,
        options.out,
        _load_config(store, options).site_lists,
        flat_sites=options.flat_sites,
        last_days=options.report_days,
        settings=_settings(store, options),
    )
    return report.index.select("default_day", "latest_gas_day")


def _run(store: Store, options: Namespace) -> object:
    """Run the full pipeline: refresh, persist and report."""
    headlines = scheduled.run_scheduled_pipeline(
        store,
        options.out,
        **_fetch_responses(store, options),
        models=_load_config(store, options).models,
        site_lists=_load_config(store, options).site_lists,
        model=options.model,
        report_days=options.report_days,
        flat_sites=options.flat_sites,
        settings=_settings(store, options),
    )
    return headlines.orderBy("gas_day", ascending=False)


def _repair_units(store: Store, options: Namespace) -> object:
    """Recompute the converted value of every row of the log."""
    return maintenance.repair_units(store, _settings(store, options))


def _restate(store: Store, options: Namespace) -> object:
    """Restate the log, breakdown and balance with a new conversion factor or status thresholds."""
    models = _load_config(store, options).models
    return maintenance.restate(store, models, _settings(store, options), options.model)


def _export(store: Store, options: Namespace) -> object:
    """Publish a table as CSV with a header row."""
    return snapshots.publish_snapshot(store, options.snapshot, [TABLES[options.table]])[
        0
    ]


def _snapshot(store: Store, options: Namespace) -> object:
    """Publish all five core tables as CSV with header rows."""
    return "\n".join(snapshots.publish_snapshot(store, options.snapshot))


def _restore(store: Store, options: Namespace) -> object:
    """Overwrite the five core tables from a CSV snapshot, and show their control totals."""
    snapshots.restore_snapshot(store, options.path)
    return snapshots.control_totals(store).orderBy(
        "gas_day", "table_name", ascending=False
    )


def _compact_files(store: Store, options: Namespace) -> object:
    """Compact a table's files, and show the folder that holds the retired ones."""
    table = store.table(TABLES[options.table])
    table.merge_files()
    return staging.retired_folder(table.folder).path


def _audit(store: Store, options: Namespace) -> object:
    """Audit the store without modifying it, and publish every failed check."""
    audit = audit_store(
        store, _load_config(store, options).models, options.out, options.model
    )
    totals = audit.summary.groupBy("check_name").sum("checked", "failed")
    return totals.toDF("check_name", "checked", "failed").orderBy("check_name")


def _merge(store: Store, options: Namespace) -> object:
    """Merge a copy of the store into it, and rebuild the balance."""
    source_store = Store(store.spark, options.path)
    if options.dry_run:
        return compare_stores(store, source_store).report()
    return merge_stores(
        store, source_store, _load_config(store, options).models, options.model
    ).report()


def _migrate(store: Store, options: Namespace) -> object:
    """Migrate a table to the spec in a JSON file, such as an edited copy of its current spec."""
    if (spec_json := Folder(store.spark, options.path).text()) is None:
        raise FileNotFoundError(options.path)
    return migrate_table(store, TableSpec.from_json(spec_json))


def _bucket(store: Store, options: Namespace) -> object:
    """Bucket a table by its key so that appends do not shuffle it, and show its row count."""
    return bucket_table(store, TABLES[options.table], options.buckets)


def _recover(store: Store, options: Namespace) -> object:
    """Complete the pending writes of an interrupted job. No other job may be running."""
    return store.recover()


_COMMANDS: dict[str, tuple[Callable[[Store, Namespace], object], Sequence[str]]] = {
    "create-tables": (_create_tables, ()),
    "import-history": (_import_history, ("path", _CONVERSION_FACTOR_OPTION)),
    "import-items": (_import_items, ("path",)),
    "import-csv": (_import_csv, ("table", "path")),
    "import-archive": (_import_archive, ("path", _CONVERSION_FACTOR_OPTION)),
    "refresh": (_refresh, (*_FETCH_OPTIONS, _CONVERSION_FACTOR_OPTION)),
    "backfill": (_backfill, (*_SOURCE_OPTIONS, _CONVERSION_FACTOR_OPTION)),
    "stream": (_stream, ("job", "path", "--every", *_MODEL_OPTIONS)),
    "poll": (
        _poll,
        (
            "--first-day",
            "--run-day",
            "--days",
            "--fetch-tasks",
            "--every",
            _CONVERSION_FACTOR_OPTION,
        ),
    ),
    "show": (_show, ("table",)),
    "query": (_query, ("name", "--save")),
    "balance": (_balance, _MODEL_OPTIONS),
    "persist": (_persist, (*_MODEL_OPTIONS, "--since")),
    "report": (_report, (*_REPORT_OPTIONS, "--config", _CONVERSION_FACTOR_OPTION)),
    "run": (_run, (*_REPORT_OPTIONS, *_FETCH_OPTIONS, *_MODEL_OPTIONS)),
    "repair-units": (_repair_units, (_CONVERSION_FACTOR_OPTION,)),
    "restate": (_restate, _MODEL_OPTIONS),
    "export": (_export, ("table", "--snapshot")),
    "snapshot": (_snapshot, ("--snapshot",)),
    "restore": (_restore, ("path",)),
    "merge-files": (_compact_files, ("table",)),
    "audit": (_audit, ("--out", "--config", "--model")),
    "merge": (_merge, ("path", "--config", "--model", "--dry-run")),
    "migrate": (_migrate, ("path",)),
    "bucket": (_bucket, ("table", "--buckets")),
    "recover": (_recover, ()),
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="gasledger", description="Revision-aware gas balances on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, (action, option_names) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.add_argument("--store", required=True, help="the store's folder")
        command.add_argument(
            "--show", type=int, default=40, help="how many rows to print"
        )
        for option in option_names:
            command.add_argument(option, **_OPTIONS[option])
        command.set_defaults(action=action)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gasledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with releasing_tables():
        result = options.action(Store(spark, options.store), options)
        if isinstance(result, DataFrame):
            result.show(options.show, truncate=False)
        elif result is not None:
            print(result)

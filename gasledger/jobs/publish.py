"""Publish the report as JSON records, with each dataset at a stable path."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from gasledger.folders import Folder
from gasledger.functions.days import is_in_days
from gasledger.jobs.changes import (
    DayState,
    build_day_state_rows,
    compute_config_fingerprint,
    get_log_day_states,
)
from gasledger.operators import drilldown, report
from gasledger.operators.merges import collect_distinct_days
from gasledger.operators.revisions import get_current_figures
from gasledger.operators.skew import join_daily
from gasledger.settings import Settings
from gasledger.sources.exports import publish, write_json
from gasledger.store import Store, specs
from gasledger.workspace import cached, run_concurrently

_MEMBERS_SEPARATOR = " with "


@dataclass(frozen=True)
class PublishedReport:
    """The published datasets, read back from storage. ``sites`` is set only with ``flat_sites``."""

    days: DataFrame
    index: DataFrame
    sites: DataFrame | None = None

    def site_counts(self) -> DataFrame:
        if self.sites is not None:
            return (
                self.sites.groupBy("gas_day").count().toDF("gas_day", "drilldown_sites")
            )
        return self.days.selectExpr(
            "gas_day",
            "CAST(size(flatten(drilldown.sites)) AS BIGINT) AS drilldown_sites",
        )


def get_reported_items(site_lists: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the items whose figures the report needs, without deduplicating them."""
    sites = drilldown.get_drilldown_items(site_lists, catalogue)
    return sites.union(report.get_entry_sites(site_lists)).select("pubob_id")


def refresh_current_figures(
    store: Store,
    items: DataFrame,
    settings: Settings,
    day_states: dict[date, DayState],
    members: DataFrame | None = None,
) -> DataFrame:
    """Refresh and return the items' stored current figures, rereading only the changed days.

    ``day_states`` is the current result of ``get_log_day_states``. Figures for a model's
    ``members`` are computed in the same scan of the log. Days stored with members can also be
    reused by a call without members.
    """
    log_table = store.table(specs.GAS_LOG)
    figures_table = store.table(specs.SHOWN_FIGURES)
    states_df = (
        figures_table.stored().select("gas_day", *DayState._fields, "basis").distinct()
    )
    config_hash, stored_states = run_concurrently(
        lambda: compute_config_fingerprint(items, settings.gwh_per_mcm),
        lambda: set(states_df.collect()),
    )
    item_lists = [items]
    if members is None:
        stored_states = {
            (*state, stored_hash.partition(_MEMBERS_SEPARATOR)[0])
            for *state, stored_hash in stored_states
        }
    else:
        item_lists.append(members)
        config_hash += _MEMBERS_SEPARATOR + compute_config_fingerprint(
            members.select("pubob_id"), "members"
        )
    if changed_days := {
        day: state
        for day, state in day_states.items()
        if (day, *state, config_hash) not in stored_states
    }:
        updated_df = get_current_figures(
            log_table.stored(changed_days),
            *item_lists,
            gwh_per_mcm=settings.gwh_per_mcm,
        )
        figures_table.replace_days(
            join_daily(
                updated_df, build_day_state_rows(store.spark, changed_days, config_hash)
            ),
            changed_days,
        )
    return figures_table.stored()


def publish_report(
    store: Store,
    output_path: str,
    site_lists: DataFrame,
    *,
    figures: DataFrame | None = None,
    catalogue: DataFrame | None = None,
    flat_sites: bool = False,
    last_days: int | None = None,
    settings: Settings | None = None,
) -> PublishedReport:
    """Write one record per day of the persisted balance to ``days``, and one to ``index``.

    ``catalogue`` and ``figures`` (the current figures for ``get_reported_items``) default to those
    in the store. Each day's record nests all its sites. If there are too many for one record, set
    ``flat_sites`` to write them, ranked, to a separate ``sites`` dataset. ``last_days`` limits the
    report to that many of the most recent days.
    """
    balance_table = store.table(specs.DAILY_BALANCE)
    days = None
    if last_days is not None:
        days = sorted(collect_distinct_days(balance_table.read()), reverse=True)[
            :last_days
        ]
    if catalogue is None:
        catalogue = store.table(specs.CATALOGUE).read()
    balance = balance_table.read(days)
    breakdown = store.table(specs.COMPONENT_BREAKDOWN).read(days)
    if figures is None:
        items = get_reported_items(site_lists, catalogue)
        figures = refresh_current_figures(
            store, items, store.settle(settings), get_log_day_states(store)
        )
    if days is not None:
        figures = figures.where(is_in_days("gas_day", days))

    def publish_records(name: str, records: DataFrame) -> DataFrame:
        path = publish(records, Folder(store.spark, output_path) / name, write_json)
        return store.spark.read.schema(records.schema).json(path)

    with cached(figures.select("gas_day", "pubob_id", "value_mcm")) as volumes:
        entry_split = report.split_entry_total(breakdown, volumes, site_lists)
        datasets = {"days": report.build_day_records(balance, entry_split)}
        if flat_sites:
            sites = drilldown.rank_drilldown_sites(volumes, site_lists, catalogue)
            datasets["sites"] = join_daily(sites, balance, "left_semi")
        else:
            sites = drilldown.compute_site_volumes(volumes, site_lists, catalogue)
            datasets["days"] = report.with_nested_sites(datasets["days"], sites)
        datasets["index"] = report.build_report_index(balance)
        published_dfs = run_concurrently(
            *(partial(publish_records, *entry) for entry in datasets.items())
        )
    return PublishedReport(**dict(zip(datasets, published_dfs)))

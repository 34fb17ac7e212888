"""The scheduled pipeline, from landed responses to the published report."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame

from gasledger.jobs.changes import get_log_day_states
from gasledger.jobs.persist import catch_up_balance
from gasledger.jobs.publish import (
    refresh_current_figures,
    publish_report,
    get_reported_items,
)
from gasledger.jobs.refresh import refresh_gas_log, refresh_generation
from gasledger.jobs.snapshots import BALANCE_TABLES, publish_snapshot
from gasledger.operators.models import DEFAULT_MODEL, select_models
from gasledger.operators.report import build_headline_figures
from gasledger.settings import Settings
from gasledger.store import Store, specs
from gasledger.workspace import cached, releasing_tables, run_concurrently, written


def run_scheduled_pipeline(
    store: Store,
    output_path: str,
    *,
    gas_responses: DataFrame,
    generation_responses: DataFrame,
    models: DataFrame,
    site_lists: DataFrame,
    model: str = DEFAULT_MODEL,
    report_days: int | None = None,
    flat_sites: bool = False,
    now: datetime | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Refresh both feeds, persist the balance, publish the report, and return its headline figures.

    The stages are idempotent and exchange data only through stored tables, so an interrupted run
    is resumed by rerunning it. Later runs read only the days with new revisions, and the balance
    and the report share the current figures computed for those days.
    ``report_days`` limits the report to the most recent days.
    """
    settings = store.settle(settings)
    store.create_tables()
    catalogue = store.table(specs.CATALOGUE).read()
    run_concurrently(
        lambda: refresh_generation(store, generation_responses),
        lambda: refresh_gas_log(store, gas_responses, catalogue, settings),
    )
    with ExitStack() as cache_stack:
        with releasing_tables():
            # Materialise both lists: they are reused, and Spark then has accurate size statistics.
            day_states, items, members = run_concurrently(
                lambda: get_log_day_states(store),
                lambda: written(get_reported_items(site_lists, catalogue)),
                lambda: written(select_models(models, model)),
            )
            figures = refresh_current_figures(
                store, items, settings, day_states, members
            )
            volumes = figures.select("gas_day", "pubob_id", "value_mcm")
            if report_days is None:
                # A report on all days caches these same rows, so one read can serve both stages.
                cache_stack.enter_context(cached(volumes))
            catch_up_balance(store, members, model, now, settings, day_states, volumes)
        _, report = run_concurrently(
            lambda: publish_snapshot(store, tables=BALANCE_TABLES),
            lambda: publish_report(
                store,
                output_path,
                site_lists,
                figures=figures,
                flat_sites=flat_sites,
                last_days=report_days,
                settings=settings,
            ),
        )
    headlines = build_headline_figures(store.table(specs.DAILY_BALANCE).read())
    return headlines.join(report.site_counts(), "gas_day", "left").fillna(
        0, ["drilldown_sites"]
    )

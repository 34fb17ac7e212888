"""Compare every query that has an exact result with its reference SQL."""

from __future__ import annotations

import re
from importlib.resources import files

import pytest

from gasledger.operators.sequences import MAX_GROUP_ROWS_SETTING
from gasledger.plans import feeds, items, discover_queries, reports, sql
from gasledger.sources import csv_bodies
from tests import awkward
from tests.comparing import assert_matches_sql
from tests.failures import losing_shuffles

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in discover_queries().items()
    if files(sql).joinpath(f"{name}.sql").is_file()
]


@pytest.fixture(scope="module")
def awkward_dir(make, tmp_path_factory):
    return make.folder(tmp_path_factory.mktemp("awkward"), **awkward.build_tables())


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        query(spark, data_dir), sql.build_statement(query.__name__), data_dir
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, awkward_dir, configure, query
):
    """Disable broadcast joins, force slicing of the hot key and use a non-UTC session time zone."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(MAX_GROUP_ROWS_SETTING, "20")
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_matches_sql(
        query(spark, awkward_dir), sql.build_statement(query.__name__), awkward_dir
    )


@pytest.mark.parametrize(
    "query",
    [
        feeds.backfill_gas_log,
        feeds.feed_fanout_replay,
        feeds.gas_feed_scan,
        feeds.gas_response_validation,
        feeds.generation_feed_scan,
        feeds.generation_response_validation,
        feeds.refresh_both_feeds,
    ],
)
def test_matches_sql_on_edge_cases_with_chunked_bodies(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(csv_bodies, "LONG_BODY_BYTES", 60)
    monkeypatch.setattr(csv_bodies, "PIECE_RECORDS", 2)
    assert_matches_sql(
        query(spark, awkward_dir), sql.build_statement(query.__name__), awkward_dir
    )


@pytest.mark.parametrize(
    "query",
    [
        feeds.refresh_both_feeds,
        items.total_hierarchy_closure,
        reports.feeds_to_report,
    ],
)
def test_matches_sql_on_edge_cases_with_lost_shuffle_output(
    spark, awkward_dir, configure, query
):
    configure(MAX_GROUP_ROWS_SETTING, "20")
    with losing_shuffles(spark):
        assert_matches_sql(
            query(spark, awkward_dir), sql.build_statement(query.__name__), awkward_dir
        )

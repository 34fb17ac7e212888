from __future__ import annotations

from dataclasses import replace

import pytest

from gasledger.jobs.migration import MigrationSummary, migrate_table
from tests.building import day, values
from tests.test_store import NOTES, notes


@pytest.mark.parametrize(("mode", "kept"), [("append", 100), ("upsert", 101)])
def test_migration_shuffles_only_rows_that_collide_on_new_key(
    store, make, as_large, aggregated, mode, kept
):
    old_spec = replace(NOTES, mode=mode, arrival=("n",))
    rows = [(None, "a", 101), (None, "b", 100), *((day(n), "a", n) for n in range(20))]
    store.table(old_spec).replace_all(notes(make, *rows))
    new_spec = replace(old_spec, key=("day",))
    assert migrate_table(store, new_spec) == MigrationSummary(
        rows_kept=21, rows_merged_away=1
    )
    assert values(store.table(new_spec).read(), "n") == [
        (n,) for n in (*range(20), kept)
    ]
    assert aggregated == [2]


def test_rewrite_uses_small_input_partitions_unless_configured(spark, store, configure):
    conf_key = "spark.sql.files.maxPartitionBytes"
    observed_sizes = []

    def record_partition_size(df):
        observed_sizes.append(spark.conf.get(conf_key))
        return df

    store.table(NOTES).redeclare(record_partition_size)
    assert spark.conf.get(conf_key, None) is None
    configure(conf_key, "1g")
    store.table(NOTES).redeclare(record_partition_size)
    assert [*observed_sizes, spark.conf.get(conf_key)] == ["32m", "1g", "1g"]

"""Tests that large writes shuffle only potential duplicate keys, without changing the output."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import rand

from gasledger.operators.repeats import KeyBitmap
from tests.building import day, values
from tests.test_store import FIRST, NOTES, notes


@pytest.mark.parametrize("mode", ["append", "upsert"])
def test_only_duplicate_keys_are_shuffled(store, make, as_large, aggregated, mode):
    duplicates = [
        (None, None, 1),
        (None, None, 2),
        *[(day(0), "a", n) for n in (5, 3, 3)],
    ]
    batch = notes(make, *duplicates, *((day(n), f"{n}", n) for n in range(60)))
    baseline, prefiltered = (
        store.table(replace(NOTES, name=name, mode=mode)) for name in "ab"
    )
    summary = baseline.write(batch, ["turn"], FIRST)
    assert prefiltered.write(as_large(batch), ["turn"], FIRST) == summary
    assert values(prefiltered.read()) == values(baseline.read())
    assert aggregated == [65, 5]


def test_bitmap_hash_collisions_do_not_drop_rows(spark, as_large):
    df = as_large(spark.range(3000))
    bitmap = KeyBitmap(["id"], blocks=1)
    matched, unmatched = bitmap.sift(
        df, bitmap.mark(df.where("id < 500"), bitmap.key_hash())
    )
    matched = values(matched)
    unmatched = values(unmatched)
    assert len(matched) > 500 and min(unmatched) >= (500,)
    assert sorted(matched + unmatched) == values(df)


def test_bitmap_filter_is_skipped_for_nondeterministic_input(spark, as_large):
    df = as_large(spark.range(9))
    assert KeyBitmap.of(df, ["id"])
    assert not KeyBitmap.of(df.withColumn("id", rand()), ["id"])

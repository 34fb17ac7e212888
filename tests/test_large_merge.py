from __future__ import annotations

from gasledger.jobs import merging
from gasledger.store import Store, specs
from tests.building import figure, values


def test_keys_identical_in_both_stores_are_not_shuffled(
    spark, store, make, tmp_path, as_large
):
    common_rows = [figure(f"I{n}", 0, 1.0) for n in range(30)]
    replica = Store(spark, str(tmp_path / "copy"))
    spec = specs.GAS_LOG
    store.table(spec).replace_all(make.log(*common_rows, figure("A", 0, 1.0)))
    changed_rows = figure("A", 0, 2.0), figure("B", 0, None), figure("I0", 0, 9.0)
    replica.table(spec).replace_all(make.log(*common_rows, *changed_rows))

    unmatched = merging._find_unmatched_rows(
        store.table(spec).stored(), replica.table(spec).stored(), spec
    )
    assert [df.count() for df in unmatched] == [2, 4]
    diff_df = merging.compare_stores(store, replica).differences[spec.name]
    assert values(diff_df, "pubob_id", "outcome", "disagrees") == [
        ("A", "refused", True),
        ("B", "added", False),
    ]

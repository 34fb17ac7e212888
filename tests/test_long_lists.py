from __future__ import annotations

from gasledger.operators.revisions import get_current_figures
from tests.building import figure, values


def test_log_is_prefiltered_when_keys_cannot_be_broadcast(
    make, configure, as_large, aggregated
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    log_df = as_large(make.log(*(figure(f"I{n % 20}", 0, float(n)) for n in range(40))))
    current_df = get_current_figures(
        log_df, make.catalogue("I1", "I1", "I2", {"pubob_id": None})
    )
    assert values(current_df, "pubob_id", "value_mcm") == [("I1", 21.0), ("I2", 22.0)]
    assert aggregated == [4]

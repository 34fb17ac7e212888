from __future__ import annotations

from itertools import accumulate

from gasledger.llm.ordering import with_exclusive_prefix_sum
from tests.building import values


def test_prefix_sum_carries_across_batches_and_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = spark.range(500).selectExpr(
        "id * 7 % 500 AS turn", "nullif(id % 5, 0) AS _step"
    )
    result_df = with_exclusive_prefix_sum(df, ["turn"], "_step", "before")
    _, amounts, totals = zip(*values(result_df))
    assert list(totals) == list(
        accumulate((amount or 0 for amount in amounts[:-1]), initial=0)
    )
    assert len(result_df.inputFiles()) == 8

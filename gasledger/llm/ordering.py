"""Prefix sums over a global sort order, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from gasledger.functions.columns import ColumnOrName, column
from gasledger.llm.frames import unique_column_name, long_array
from gasledger.workspace import written


def with_exclusive_prefix_sum(
    df: DataFrame, order: Sequence[ColumnOrName], value: ColumnOrName, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of the integer ``value`` over all preceding rows in ``order``.

    Rows are range-partitioned and each partition is summed by its own task. The result is then
    materialised, so that executor loss cannot move a row to another partition, and one total per
    partition is collected. Spark samples ``df`` to find the range boundaries, so it should be cheap
    to compute twice. Null values count as 0, and ties are ordered arbitrarily.
    """
    value_col = unique_column_name(df, "_step")
    partition_col = unique_column_name(df, "_range")
    partitioned = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(value_col, coalesce(column(value).cast("long"), lit(0)))
        .withColumns({partition_col: spark_partition_id(), output_col: col(value_col)})
    )

    def compute_local_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            values = batch[value_col].to_numpy()
            output_idx = batch.schema.get_field_index(output_col)
            prefix_sums = pa.array(running_total + np.cumsum(values) - values)
            yield batch.set_column(
                output_idx, batch.schema.field(output_idx), prefix_sums
            )
            running_total += int(values.sum())

    local_sums = written(partitioned.mapInArrow(compute_local_sums, partitioned.schema))
    totals = dict(local_sums.groupBy(partition_col).agg(F.sum(value_col)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return local_sums.withColumn(
        output_col, col(output_col) + long_array(offsets)[col(partition_col)]
    ).drop(value_col, partition_col)

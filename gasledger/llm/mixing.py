"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled on every pass. A document's virtual finish time is
the cumulative word count of its queue, including the document itself, divided by the source's
target. Sorting by finish time interleaves the sources so that every prefix of the mix has the
target proportions. The mix is truncated at the budget.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gasledger.functions.columns import join_null_safe
from gasledger.llm.frames import select_documents_by_key, document_key
from gasledger.llm.ordering import with_exclusive_prefix_sum
from gasledger.operators.skew import fits_broadcast, lookup
from gasledger.workspace import written

_CONTENT_COLUMNS = ("source", "text")


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0))


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialise ``(key, source, size, rows)`` per document so mixing need not reread the text.

    ``size`` defaults to the word count, but can be another column, such as a token count. Rows with
    the same ``doc_id``, ``source`` and ``text`` count as one document; other columns are ignored.
    """
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    sized = docs.select(
        document_key(*_CONTENT_COLUMNS).alias("key"), "source", size.alias("size")
    )
    grouped = sized.groupBy("key", "source")
    return written(grouped.agg(F.max("size").alias("size"), count("*").alias("rows")))


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` by cycling ``pattern`` over the sources.

    Sources are ordered by code point, with nulls last.
    """
    sources = sizes.select("source").distinct()
    ranked = with_exclusive_prefix_sum(
        sources, [asc_nulls_last("source")], lit(1), "rank"
    )
    weight = lit([float(value) for value in pattern])[
        (col("rank") % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's ``max_passes``."""
    max_size = col("source_size") * float(max_passes)
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped = max_size <= col("weight") * scale
        capped_count, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, max_size).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(col("weight") * scale, max_size))
        scale = max(scale, (budget - capped_size) / uncapped_weight)
        prev_capped_count = capped_count


def _with_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join the source columns on a non-null key, using a lookup that handles skewed sources."""
    join_key = concat_ws("=", lit("source"), "source")
    lookup_df = sources.withColumn("label", join_key).drop("source")
    return lookup(
        df.withColumn("label", join_key), lookup_df, "label", salt_by=["key"]
    ).drop("label")


def _sampling_order(seed: int, pass_col: str = "pass_no") -> list[Column]:
    """Return the sort keys of a source's queue: pass number, seeded hash, then document key."""
    shuffle_key = xxhash64(lit(seed), pass_col, "key").alias("drawn")
    return [col(pass_col), shuffle_key, col("key")]


@dataclass(frozen=True)
class MixPlan:
    """The source targets and sampling schedule of a mix.

    ``sources`` has each ``source`` with its ``source_size``, ``weight`` and ``target``.
    ``schedule`` has a row for each time a document is sampled: its ``key``, ``source``, ``size``,
    zero-based ``pass_no``, ``finish_time``, and ``mix_start``, the total size of preceding rows.
    """

    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return ``size``, ``source_size``, ``target``, ``taken`` and ``source`` by ``doc_id``."""
        sampled_sizes = self.schedule.groupBy("key").agg(F.sum("size").alias("taken"))
        return _with_source(
            self.sizes.join(sampled_sizes, "key", "left"), self.sources
        ).selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self, docs: DataFrame, *schedule_cols: str) -> DataFrame:
        """Return each document once for every time it is sampled, with ``schedule_cols`` added.

        Schedule columns replace columns of the same name. Request ``mix_start`` and sort by it to
        get the training order. The text is shuffled once if schedule columns are requested, if
        there are duplicate rows, or if there are too many sources or empty documents to broadcast.
        """
        if not schedule_cols and self.sizes.where("rows > 1").isEmpty():
            last_sort_key = F.max(struct(*_sampling_order(self.seed))).alias("last")
            cutoffs = written(self.schedule.groupBy("source").agg(last_sort_key))
            empty_doc_keys = self.sizes.where("size = 0").select("key")
            if fits_broadcast(cutoffs) and fits_broadcast(empty_doc_keys):
                return self._up_to(docs, broadcast(cutoffs), broadcast(empty_doc_keys))
        return select_documents_by_key(
            docs, self.schedule.select("key", *schedule_cols), *_CONTENT_COLUMNS
        )

    def _up_to(
        self, docs: DataFrame, cutoffs: DataFrame, empty_doc_keys: DataFrame
    ) -> DataFrame:
        """Repeat each non-empty document once per pass, up to its source's cutoff.

        Queues are consumed in order, so the last sort key determines each document's sample count.
        """
        row = struct("*").alias("row")
        keyed = docs.select(document_key(*_CONTENT_COLUMNS).alias("key"), "source", row)
        joined = join_null_safe(
            keyed.join(empty_doc_keys, "key", "left_anti"), cutoffs, ["source"]
        )
        in_last_pass = struct(*_sampling_order(self.seed, "last.pass_no")) <= col(
            "last"
        )
        sample_count = col("last.pass_no") + in_last_pass.cast("int")
        return joined.select("row", explode(array_repeat(lit(0), sample_count))).select(
            "row.*"
        )

    def sequence_times(self, placements: DataFrame) -> DataFrame:
        """Return ``mix_start`` and ``piece`` for the first piece of each packed ``sequence_id``.

        The first piece is the longest, so sorting by these columns keeps every prefix of the
        sequences near the target proportions. Copies of a piece map to successive passes over its
        document.
        """
        pass_starts = self.schedule.groupBy("key.doc_id", "pass_no").agg(
            F.min("mix_start")
        )
        copy_window = Window.partitionBy("doc_id", "piece", "ids_crc32").orderBy(
            "sequence_id"
        )
        first_pieces = placements.withColumn(
            "pass_no", row_number().over(copy_window) - 1
        ).where("offset = 0")
        join_keys = ["doc_id", "pass_no"]
        joined = join_null_safe(
            first_pieces, pass_starts.toDF(*join_keys, "mix_start"), join_keys, "left"
        )
        return joined.select("sequence_id", "mix_start", "piece")


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_passes: int,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with a budget of ``budget_share`` times the total document size.

    ``sizes`` comes from ``compute_document_sizes``. ``weights`` has ``source`` and ``weight``. A
    null source is treated like any other, and sources without a positive weight are excluded.

    No document is sampled more than ``max_passes`` times, or repeated before its source completes
    the current pass. Documents are never split, however long, so each source ends within one
    document of its target, and the total never exceeds the budget. Documents of size 0 are skipped,
    ties in finish time are broken by source, and an empty table gives an empty mix.

    The same ``seed`` gives the same mix regardless of input partitioning. Large sources are
    distributed over as many tasks as their size requires.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = join_null_safe(totals, weights, ["source"], "left")
    sources = written(weighted.withColumn("weight", greatest("weight", lit(0.0))))
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = _with_targets(sources, budget, max_passes)

    # Concatenate the queues so that a single prefix sum covers all of them.
    num_passes = coalesce(ceil(try_divide("target", "source_size")), lit(0)).cast("int")
    queues = with_exclusive_prefix_sum(
        sources.withColumn("passes", num_passes).where("passes > 0"),
        ["source"],
        col("passes") * col("source_size"),
        "queue_start",
    )
    candidates = _with_source(sizes.where("size > 0"), queues).selectExpr(
        "key",
        "source",
        "size",
        "target",
        "queue_start",
        "explode(sequence(0, passes - 1)) pass_no",
    )
    sort_keys = ["queue_start", *_sampling_order(seed)]
    # Stop each queue at its target, so it cannot use the budget left over when another source's
    # last document does not fit.
    with_finish_times = (
        with_exclusive_prefix_sum(candidates, sort_keys, "size", "ahead")
        .where("ahead - queue_start < target")
        .withColumn("finish_time", expr("(ahead - queue_start + size) / target"))
        .drop("target", "queue_start")
    )
    interleaved = with_exclusive_prefix_sum(
        with_finish_times, ["finish_time", "ahead"], "size", "mix_start"
    )
    schedule = interleaved.where(col("mix_start") + col("size") <= budget).drop("ahead")
    return MixPlan(sizes, sources, schedule, seed)

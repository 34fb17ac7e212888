"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Spark sorts the rows, detects their faults and groups them into *parts* of bounded size. Python
receives one small symbol per row and returns edits, using the block tables of ``edit_tables``.
Spark then applies the edits, so no text leaves the JVM.

An ordinary conversation is a single part. A long one is range-partitioned into many parts, each
summarised as if it were a single block. Composing the summaries gives each part its entry state and
the vector for the rows after it. Each part is then repaired in its own task, with the same result
as repairing the whole conversation at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from gasledger.functions.columns import exprs, fingerprint, join_null_safe
from gasledger.llm import edit_tables
from gasledger.llm.edit_tables import (
    ROLE_INITIALS,
    MUST_DELETE,
    START,
    TRUNCATED,
    EditCosts,
    block_tables,
)
from gasledger.llm.ordering import with_exclusive_prefix_sum
from gasledger.operators.sequences import flag_last
from gasledger.operators.skew import lookup
from gasledger.shipping import ship_library
from gasledger.workspace import written

FAULTS = ("blank", "duplicate", "truncated")

_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_SORT_COLUMNS = ("turn", "role", "text")
_ROW_OVERHEAD_BYTES = 64
_SCRIPT_CACHE_SIZE = 256

_EDIT_TYPE = pa.struct({"edit": pa.string(), "row": pa.int32(), "role": pa.string()})
_EDIT_SCRIPT_TYPE = pa.struct(
    {"audit": pa.string(), "cost": pa.int64(), "kept": pa.list_(_EDIT_TYPE)}
)

_FAULT_EXPR = """
    CASE WHEN ending = '' THEN 'blank'
         WHEN NOT is_first THEN 'duplicate'
         WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"""
_SYMBOLS_EXPR = f"""
    transform(rows, r -> IF(
        r.fault IN ('blank', 'duplicate'),
        {MUST_DELETE},
        pmod(instr('{ROLE_INITIALS}', rpad(r.role, 1)) - 1, {TRUNCATED})
            + nvl2(r.fault, {TRUNCATED}, 0)))"""
# Pair each row with its predecessor. A part's first row is paired with the ``previous`` column.
_ADJACENT_TURNS_EXPR = """
    transform(rows, (r, at) -> struct(
        r.turn - IF(at = 0, previous.turn, rows[at - 1].turn) AS step,
        rpad(IF(at = 0, previous.role, rows[at - 1].role), 1) || rpad(r.role, 1) AS initials))"""
_REPAIRED_TURNS_EXPR = """
    transform(script.kept, k -> struct(
        rows[k.row].turn AS turn,
        coalesce(k.role, rows[k.row].role) AS role,
        coalesce(rows[k.row].text, '') AS text,
        k.edit AS edit))"""
_TRANSCRIPT_EXPR = "array_join(transform(turns, t -> t.role || ':' || t.text), '\\n')"


@dataclass(frozen=True)
class RepairConfig:
    """The edit costs, the rows per block of the lookup tables, and the part size in bytes.

    Only the costs affect the result.
    """

    costs: EditCosts = EditCosts()
    block_rows: int = 4
    part_bytes: int = 2**22


@dataclass(frozen=True)
class RepairResult:
    """Repaired parts, one row each, for ``ordinary`` conversations and ``long`` ones, if any."""

    ordinary: DataFrame
    long: DataFrame | None

    def turns(self) -> DataFrame:
        """Return the repaired turns. ``part`` and ``place`` give their order within a ``conv_id``.

        Each has its original ``turn`` (null if inserted), ``role``, ``text`` and ``edit`` letter.
        """
        parts = self.ordinary if self.long is None else self.ordinary.union(self.long)
        exploded_df = parts.selectExpr(
            "conv_id", "part", "posexplode(turns) AS (place, own)"
        )
        return exploded_df.select("conv_id", "part", "place", "own.*")

    def report(self) -> DataFrame:
        """Return the fault counts, repair cost and repaired transcript digest per ``conv_id``.

        ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count rows
        with that fault; and ``illegal`` counts invalid role transitions between adjacent turns.
        ``audit`` has one letter per edit, and ``repaired_sha256`` hashes the ``role:text`` lines.
        """
        digest = sha2(expr(_TRANSCRIPT_EXPR), 256).alias("repaired_sha256")
        report = self.ordinary.select("conv_id", *_COUNT_COLUMNS, "audit", digest)
        if self.long is None:
            return report
        long_totals = self.long.groupBy("conv_id").agg(
            *exprs(*(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS)),
            expr(
                "array_join(sort_array(collect_list(struct(part, audit))).audit, '') AS audit"
            ),
        )
        return report.union(
            join_null_safe(
                long_totals, _compute_streamed_digests(self.long), ["conv_id"]
            )
        )


def _compute_streamed_digests(parts: DataFrame) -> DataFrame:
    """Hash each conversation's parts sequentially, because SHA-256 cannot be parallelised."""
    transcripts = parts.select(
        "conv_id", "part", expr(_TRANSCRIPT_EXPR).cast("binary").alias("lines")
    )
    schema = transcripts.selectExpr("conv_id", "string(NULL) AS repaired_sha256").schema

    def hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["conv_id"], batch["lines"])
        )
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256()
            for index, chunk in enumerate(
                filter(None, (value.as_py() for _, value in conv_rows))
            ):
                hasher.update(b"\n" + chunk if index else chunk)
            yield pa.record_batch(
                [pa.repeat(conv_id, 1), [hasher.hexdigest()]], schema.names
            )

    sorted_df = transcripts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(hash_transcripts, schema)


def _collect_sorted_turns(turns: DataFrame) -> DataFrame:
    """Collect each part's sorted ``rows``. Among identical rows, the one to keep sorts first."""
    last_char = right(rtrim("text", lit(" \t\n\x0b\x0c\r")), lit(1))
    row = struct(
        *_SORT_COLUMNS,
        (~col("is_first")).alias("is_later"),
        expr(_FAULT_EXPR).alias("fault"),
    )
    by_part = turns.withColumn("ending", last_char).groupBy("conv_id", "part")
    return by_part.agg(sort_array(collect_list(row)).alias("rows"))


def _group_whole_conversations(turns: DataFrame) -> DataFrame:
    dedup_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    new_columns = {
        "is_first": row_number().over(dedup_window) == 1,
        "part": lit(0).cast("long"),
    }
    return _collect_sorted_turns(
        turns.repartition("conv_id").withColumns(new_columns)
    ).selectExpr(
        "*",
        f"{START} AS state",
        "int(NULL) AS vector_after",
        "CAST(NULL AS STRUCT<turn: BIGINT, role: STRING>) AS previous",
    )


def _split_conversations(turns: DataFrame, config: RepairConfig) -> DataFrame:
    # A unique row ID spreads even heavily duplicated rows across the range partitions.
    numbered_df = written(turns.withColumn("row_no", monotonically_increasing_id()))
    offsets_df = with_exclusive_prefix_sum(
        numbered_df,
        ["conv_id", *_SORT_COLUMNS, "row_no"],
        _estimate_row_bytes(),
        "ahead",
    )
    offsets_df = offsets_df.selectExpr(
        "*", "-ahead AS earliness", f"ahead DIV {config.part_bytes} part"
    )
    flagged_df = flag_last(
        offsets_df, ["conv_id", "role", "text"], ["earliness"], "is_first"
    )
    parts = written(_collect_sorted_turns(flagged_df))

    @arrow_udf("ARRAY<INT>")
    def summarise_parts(symbols: pa.Array) -> pa.Array:
        tables = block_tables(config.costs, config.block_rows)
        return pa.array(
            [tables.summary(part_symbols.as_py()) for part_symbols in symbols],
            pa.list_(pa.int32()),
        )

    def compute_part_boundaries(summaries: pa.Table) -> pa.Table:
        sorted_parts = summaries.sort_by("part").combine_chunks()
        flat_summaries = sorted_parts["summary"].chunk(0).flatten().to_numpy()
        boundaries = edit_tables.compute_run_boundaries(
            flat_summaries, len(sorted_parts)
        )
        states, vectors = (pa.array(values, pa.int32()) for values in boundaries)
        previous_turns = sorted_parts["last"].take(
            pa.array([None, *range(len(sorted_parts) - 1)], pa.int64())
        )
        return pa.table(
            [
                sorted_parts["conv_id"],
                sorted_parts["part"],
                states,
                vectors,
                previous_turns,
            ],
            schema.names,
        )

    summaries = parts.select(
        "conv_id",
        "part",
        summarise_parts(expr(_SYMBOLS_EXPR)).alias("summary"),
        expr(
            "struct(element_at(rows, -1).turn, rpad(element_at(rows, -1).role, 1) role) last"
        ),
    )
    schema = summaries.selectExpr(
        "conv_id",
        "part",
        "int(NULL) AS state",
        "int(NULL) AS vector_after",
        "last AS previous",
    ).schema.toNullable()
    boundaries_df = summaries.groupBy("conv_id").applyInArrow(
        compute_part_boundaries, schema
    )
    return join_null_safe(parts, boundaries_df, ["conv_id", "part"])


def _estimate_row_bytes() -> Column:
    return (
        octet_length("text").cast("long") + octet_length("role") + _ROW_OVERHEAD_BYTES
    )


def _repair_parts(parts: DataFrame, config: RepairConfig) -> DataFrame:
    @arrow_udf(from_arrow_type(_EDIT_SCRIPT_TYPE))
    def compute_edit_scripts(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        tables = block_tables(config.costs, config.block_rows)

        @lru_cache(_SCRIPT_CACHE_SIZE)
        def build_script(
            symbols: bytes, state: int, vector_after: int | None
        ) -> pa.Array:
            edits, cost = tables.script(symbols, state, vector_after)
            output_edits = [edit for edit in edits if edit.letter != "D"]
            return pa.array(
                [("".join(edit.letter for edit in edits), cost, output_edits)],
                _EDIT_SCRIPT_TYPE,
            )

        for symbols, *boundaries in batches:
            encoded_parts = (bytes(part_symbols.as_py()) for part_symbols in symbols)
            yield pa.concat_arrays(
                map(
                    build_script,
                    encoded_parts,
                    *(values.to_pylist() for values in boundaries),
                )
            )

    # Mark the UDF nondeterministic so Spark evaluates it once, however many result fields are used.
    edit_script = compute_edit_scripts.asNondeterministic()(
        expr(_SYMBOLS_EXPR), "state", "vector_after"
    )
    return parts.withColumns(
        {"script": edit_script, "pairs": expr(_ADJACENT_TURNS_EXPR)}
    ).selectExpr(
        "conv_id",
        "part",
        "aggregate(pairs, 0L, (total, p) -> total + greatest(p.step - 1, 0)) AS gaps",
        *(
            f"bigint(size(filter(rows.fault, f -> f = '{name}'))) AS {name}"
            for name in FAULTS
        ),
        "bigint(size(filter(pairs, p -> p.initials NOT IN ('su', 'ua', 'au')))) AS illegal",
        "script.cost",
        "script.audit",
        f"{_REPAIRED_TURNS_EXPR} AS turns",
    )


def repair_conversations(
    turns: DataFrame, config: RepairConfig = RepairConfig()
) -> RepairResult:
    """Repair each conversation in ``(conv_id, turn, role, text)`` with a minimum-cost edit script.

    A row is *blank* if it contains only ASCII whitespace; otherwise a *duplicate* if its role and
    text appeared earlier; otherwise *truncated* if it does not end in one of ``.!?``. The edits are
    keep (K), reassign the role to user or assistant (R), delete (D) and insert an empty row (I).
    Blank and duplicate rows must be deleted. Roles are matched by their first character. Cost ties
    go to the script whose letters sort first, and deleting every row is a valid repair.

    Rows are ordered by ``turn`` (nulls first), then by role and text. A null role or text is
    treated as empty, and rows with a null ID form one conversation. A repeated row is a duplicate.
    Texts and conversations may be of any length. Other columns are ignored, and empty input
    produces empty output.
    """
    ship_library(turns.sparkSession)
    normalised_df = turns.selectExpr(
        "conv_id",
        "bigint(turn) turn",
        "nvl(string(role), '') role",
        "nvl(string(text), '') text",
    ).withColumn("name", fingerprint(["conv_id"]))
    sizes = normalised_df.groupBy("name").agg(
        F.sum(_estimate_row_bytes()).alias("size")
    )
    long_keys = written(sizes.where(col("size") > config.part_bytes).select("name"))
    if long_keys.isEmpty():
        return RepairResult(
            _repair_parts(_group_whole_conversations(normalised_df), config), None
        )

    ordinary_df, long_df = (
        lookup(normalised_df, long_keys, "name", how)
        for how in ("left_anti", "left_semi")
    )
    return RepairResult(
        _repair_parts(_group_whole_conversations(ordinary_df), config),
        written(_repair_parts(_split_conversations(long_df, config), config)),
    )

"""Conversation repair tests. All turns are synthetic, and most are deliberately invalid."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from gasledger.llm import edit_tables, queries
from gasledger.llm.conversations import RepairConfig, repair_conversations
from gasledger.llm.edit_tables import EditCosts, block_tables
from gasledger.operators.sequences import MAX_GROUP_ROWS_SETTING
from tests.building import values
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.llm.dialogues import TURN_SCHEMA, repaired

ROLES = ("system", "user", "assistant", "tool")


def rows_of(symbols):
    templates = ("Whole {}.", "Cut {}", " ")
    return [
        (i, ROLES[symbol % 4], templates[symbol // 4].format(i))
        for i, symbol in enumerate(symbols)
    ]


def letters(edits):
    return "".join(edit.letter for edit in edits)


def assert_matches_brute_force(result, rows, costs=EditCosts()):
    rows_by_conv = defaultdict(list)
    actual_turns = defaultdict(list)
    for conv_id, *row in rows:
        rows_by_conv[conv_id].append(row)
    expected = {
        conv_id: repaired(conv_rows, costs)
        for conv_id, conv_rows in rows_by_conv.items()
    }
    report = values(result.report())
    assert len(report) == len(expected)
    assert {row[0]: row[1:] for row in report} == {
        conv_id: repair[0] for conv_id, repair in expected.items()
    }
    for conv_id, *_, role, text in values(
        result.turns(), "conv_id", "part", "place", "role", "text"
    ):
        actual_turns[conv_id].append((role, text))
    assert actual_turns == {
        conv_id: turns for conv_id, (_, turns) in expected.items() if turns
    }


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(4, 7, 2, 1)]
)
def test_edit_script_has_min_cost_with_lexicographic_tie_break(costs):
    rng = random.Random(1)
    sequences = [seq for length in range(4) for seq in product(range(9), repeat=length)]
    for symbols in sequences + [
        rng.choices(range(9), k=rng.randrange(30)) for _ in range(300)
    ]:
        expected = repaired(rows_of(symbols), costs)[0][5:7]
        for block_rows in (1, 2, 4):
            edits, cost = block_tables(costs, block_rows).script(symbols)
            assert (cost, letters(edits)) == expected


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(1, 1, 1, 0)])
def test_per_run_edit_scripts_concatenate_to_full_script(costs):
    rng = random.Random(2)
    tables = block_tables(costs, 4)
    for _ in range(200):
        runs = [
            rng.choices(range(9), k=rng.randint(1, 9)) for _ in range(rng.randint(1, 6))
        ]
        boundaries = edit_tables.compute_run_boundaries(
            np.concatenate([*map(tables.summary, runs)]), len(runs)
        )
        run_edits, run_costs = zip(*map(tables.script, runs, *boundaries))
        full_edits, full_cost = tables.script(sum(runs, []))
        assert ("".join(map(letters, run_edits)), sum(run_costs)) == (
            letters(full_edits),
            full_cost,
        )


def test_repair_matches_hand_computed_example(make):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (2, "user", "Hello?"),
        (3, "user", "Good day. "),
        (7, "user", " \n"),
        (8, "assistant", "And then"),
    ]
    result = repair_conversations(
        make.rows(TURN_SCHEMA, [(5, *row) for row in rows[::-1]])
    )
    assert values(result.report())[0][:-1] == (5, 3, 1, 1, 1, 3, 7, "KKDRDD")
    assert values(result.turns(), "turn", "role", "text", "edit") == [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Hello?", "K"),
        (3, "assistant", "Good day. ", "R"),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        RepairConfig(),
        RepairConfig(part_bytes=500),
        RepairConfig(EditCosts(3, 9, 1, 0), 3, part_bytes=200),
    ],
)
def test_edge_cases_match_brute_force_with_and_without_splitting(make, settings):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *(f"Line {i}!" for i in range(30))]
    roles = [*ROLES * 3, None, "", "agent"]
    rows = [
        (rng.choice([None, *range(60)]), rng.choice([None, *range(12)]), *message)
        for message in zip(rng.choices(roles, k=600), rng.choices(texts, k=600))
    ]
    rows += [*rows[:40], (70, None, None, None), (71, 0, "user", "é" * 3_000_000 + ".")]
    turns_df = with_clashing_columns(make.rows(TURN_SCHEMA, rows))
    assert_matches_brute_force(
        repair_conversations(turns_df, settings), rows, settings.costs
    )


def test_skewed_conversation_is_split_into_parts(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(MAX_GROUP_ROWS_SETTING, "100")
    turns_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 9) AS conv_id",
        "IF(id % 2 = 0, 0, id) AS turn",
        "IF(id % 4 = 1, 'assistant', 'user') AS role",
        "IF(id % 2 = 0, 'Again.', 'Line ' || id || IF(id % 11 = 0, '', '.')) AS text",
    )
    split_result = repair_conversations(turns_df, RepairConfig(part_bytes=20_000))
    assert split_result.long.selectExpr("max(length(audit))").first()[0] < 300
    assert values(split_result.report()) == values(
        repair_conversations(turns_df).report()
    )


def test_sample_repair_matches_brute_force_with_one_shuffle_and_one_udf(
    spark, sample_dir, plan_of
):
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    assert_matches_brute_force(repair_conversations(turns_df), values(turns_df))
    plan = plan_of(queries.conversation_repairs(spark, sample_dir))
    assert (plan.count("Exchange"), len(re.findall(r"scripts\(", plan))) == (1, 1)


def test_handles_empty_input_and_rejects_invalid_config(make):
    result = repair_conversations(make.rows(TURN_SCHEMA, []))
    assert result.report().isEmpty() and result.turns().isEmpty()
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
    with pytest.raises(ValueError, match="too large"):
        block_tables(EditCosts(), 8)

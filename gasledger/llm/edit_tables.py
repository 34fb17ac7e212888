"""Minimum-cost edits to match a conversation's roles to ``(s?(ua)+)?``, via Four-Russians lookup.

The pattern is a four-state automaton, and each row is encoded as one of nine symbols. A *cost
vector* holds the cost of the remaining conversation from each state. It is *normalised* by
subtracting its minimum. Only a few dozen normalised vectors exist, so the effect of every block of
symbols on every vector is precomputed. A conversation then needs one lookup per block.

The lookups run from the last block to the first. The traceback then runs forward, expanding each
block into per-row vectors. It visits edits in row order with the remaining cost of each choice
known, so picking the alphabetically first optimal opcode yields the lexicographically smallest
minimum-cost edit script, regardless of block boundaries.

See Masek and Paterson, "A Faster Algorithm Computing String Edit Distances" (1980).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np

# A row's symbol is the index of its role's initial here (3 for other roles), plus 4 if truncated.
ROLE_INITIALS = "sua"
TRUNCATED = 4
MUST_DELETE = 8
_PADDING = 9
_NUM_SYMBOLS = 10

START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_ACCEPTING_STATES = (START, _AFTER_ASSISTANT)

_TERMINAL_VECTOR_ID = 0
_MAX_TABLE_ENTRIES = 2**24

CostVector = tuple[int, ...]
_Choice = tuple[str, str | None, int]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus the penalty for retaining a truncated row. A keep itself costs 0."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert < 1:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class Edit(NamedTuple):
    """One edit operation: its opcode letter, the row it consumes, and the role it assigns."""

    letter: str
    row: int | None
    role: str | None


def _get_expected_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state it leads to."""
    return (
        ("assistant", _AFTER_ASSISTANT)
        if state == _AFTER_USER
        else ("user", _AFTER_USER)
    )


def _iter_transitions(
    state: int, symbol: int, costs: EditCosts
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(opcode, cost, next state)`` for each edit allowed at a row, in opcode order."""
    role, next_state = _get_expected_turn(state)
    yield "D", costs.delete, state
    yield "I", costs.insert, next_state
    if symbol != MUST_DELETE:
        is_truncated, role_idx = divmod(symbol, TRUNCATED)
        initial = ROLE_INITIALS[role_idx : role_idx + 1]
        penalty = is_truncated * costs.truncated
        if initial == role[0]:
            yield "K", penalty, next_state
        elif initial == "s" and state == START:
            yield "K", penalty, _AFTER_SYSTEM
        yield "R", costs.rerole + penalty, next_state


def _compute_costs_before(
    after: CostVector, symbol: int, costs: EditCosts
) -> CostVector:
    before = (float("inf"),) * len(_STATES)
    # An insertion does not consume the row, so each relaxation pass allows one more insertion.
    for _ in _STATES:
        before = tuple(
            min(
                cost + (before if op == "I" else after)[target]
                for op, cost, target in transitions
            )
            for transitions in (
                _iter_transitions(state, symbol, costs) for state in _STATES
            )
        )
    return before


def _iter_optimal_choices(
    state: int, symbol: int, before: CostVector, after: CostVector, costs: EditCosts
) -> Iterator[_Choice]:
    """Yield optimal edits until the row is consumed, breaking ties by opcode order."""
    for op, cost, target in _iter_transitions(state, symbol, costs):
        if cost + (before if op == "I" else after)[target] == before[state]:
            yield op, _get_expected_turn(state)[0] if op in "IR" else None, target
            if op == "I":
                yield from _iter_optimal_choices(target, symbol, before, after, costs)
            return


class _RowStep(NamedTuple):
    """The effect of one row on a cost vector, and the optimal edits from each entry state."""

    before: int
    cost: int
    choices: list[list[_Choice]]

    @property
    def exits(self) -> list[int]:
        return [
            path[-1][2] if path else state for state, path in enumerate(self.choices)
        ]


class BlockTables:
    """Lookup tables for every block and every normalised cost vector that can follow it.

    Vectors are referenced by ID. The tables store the vector before the block, the cost offset
    subtracted to normalise it, and the exit state of the lexicographically smallest optimal script.
    """

    def __init__(self, costs: EditCosts, block_rows: int) -> None:
        self._vectors: list[CostVector] = [(0, 2 * costs.insert, costs.insert, 0)]
        self._rows: list[list[_RowStep]] = []
        for vector in self._vectors:
            self._rows.append(
                [self._step(vector, symbol, costs) for symbol in range(_NUM_SYMBOLS)]
            )
            if len(self._vectors) * _NUM_SYMBOLS**block_rows > _MAX_TABLE_ENTRIES:
                raise ValueError(
                    "the tables would be too large; use shorter blocks or lower costs"
                )

        row_before = np.array(
            [[step.before for step in steps] for steps in self._rows], np.int32
        )
        row_cost = np.array(
            [[step.cost for step in steps] for steps in self._rows], np.int32
        )
        row_exits = np.array(
            [[step.exits for step in steps] for steps in self._rows], np.int8
        )
        before = row_before
        cost = row_cost
        exits = row_exits
        num_vectors = len(self._vectors)
        # The first symbol is the least significant digit of a block ID; blocks grow by prepending.
        for _ in range(block_rows - 1):
            exits = np.take_along_axis(exits[:, :, None], row_exits[before], axis=3)
            exits = exits.reshape(num_vectors, -1, len(_STATES))
            cost = (cost[:, :, None] + row_cost[before]).reshape(num_vectors, -1)
            before = row_before[before].reshape(num_vectors, -1)
        self._before = before
        self._cost = cost
        self._exits = exits
        self._block_rows = block_rows

    def _step(self, after: CostVector, symbol: int, costs: EditCosts) -> _RowStep:
        """Compute the step for one row, assigning the next ID to an unseen vector."""
        before, choices = after, [[] for _ in _STATES]
        if symbol != _PADDING:
            before = _compute_costs_before(after, symbol, costs)
            choices = [
                [*_iter_optimal_choices(state, symbol, before, after, costs)]
                for state in _STATES
            ]
        normalised = tuple(cost - min(before) for cost in before)
        if normalised not in self._vectors:
            self._vectors.append(normalised)
        return _RowStep(self._vectors.index(normalised), min(before), choices)

    def _blocks(self, symbols: Sequence[int]) -> tuple[list[list[int]], list[int]]:
        """Split symbols into blocks, padding the last, and return the blocks and their IDs."""
        padded = [*symbols, *[_PADDING] * (-len(symbols) % self._block_rows)]
        digits = np.array(padded, np.int64).reshape(-1, self._block_rows)
        return (
            digits.tolist(),
            (digits @ _NUM_SYMBOLS ** np.arange(self._block_rows)).tolist(),
        )

    def summary(self, symbols: Sequence[int]) -> np.ndarray:
        """Summarise a run of rows as a single block, for ``compute_run_boundaries``.

        There is one entry per possible following vector: the preceding vector, then the exit states.
        """
        all_ids = np.arange(len(self._vectors))
        vector_ids = all_ids
        exits = np.tile(_STATES, (len(all_ids), 1))
        for block_id in reversed(self._blocks(symbols)[1]):
            exits = exits[all_ids[:, None], self._exits[vector_ids, block_id]]
            vector_ids = self._before[vector_ids, block_id]
        return np.column_stack([vector_ids, exits]).astype(np.int32).ravel()

    def script(
        self,
        symbols: Sequence[int],
        state: int = START,
        vector_after: int | None = None,
    ) -> tuple[list[Edit], int]:
        """Return the edit script for a run of rows, and its cost.

        ``state`` is the entry state. ``vector_after`` is the ID of the cost vector for the
        remaining rows, or None if the run ends the conversation.
        """
        blocks, block_ids = self._blocks(symbols)
        vector_ids = [vector_after or _TERMINAL_VECTOR_ID]
        cost = 0
        for block_id in reversed(block_ids):
            cost += self._cost.item(vector_ids[-1], block_id)
            vector_ids.append(self._before.item(vector_ids[-1], block_id))
        cost += self._vectors[vector_ids.pop()][state]

        edits = []
        steps = chain.from_iterable(map(self._expanded, blocks, reversed(vector_ids)))
        for row, step in enumerate(steps):
            for op, role, next_state in step.choices[state]:
                edits.append(Edit(op, None if op == "I" else row, role))
                state = next_state
        while vector_after is None and state not in _ACCEPTING_STATES:
            role, state = _get_expected_turn(state)
            edits.append(Edit("I", None, role))
        return edits, cost - self._vectors[vector_after or _TERMINAL_VECTOR_ID][state]

    def _expanded(self, block: list[int], vector_id: int) -> list[_RowStep]:
        """Expand a block into per-row steps, working backward from the vector that follows it."""
        steps = []
        for symbol in reversed(block):
            steps.append(self._rows[vector_id][symbol])
            vector_id = steps[-1].before
        return steps[::-1]


def compute_run_boundaries(
    summaries: np.ndarray, num_runs: int
) -> tuple[list[int], list[int | None]]:
    """Compute each run's ``state`` and ``vector_after`` from a conversation's run summaries."""
    run_tables = summaries.reshape(num_runs, -1, 1 + len(_STATES))
    vector_ids = [_TERMINAL_VECTOR_ID]
    states = [START]
    for table in run_tables[:0:-1]:
        vector_ids.append(table.item(vector_ids[-1], 0))
    vector_ids.reverse()
    for table, vector_id in zip(run_tables[:-1], vector_ids):
        states.append(table.item(vector_id, 1 + states[-1]))
    return states, [*vector_ids[:-1], None]


@cache
def block_tables(costs: EditCosts, block_rows: int) -> BlockTables:
    """Return the lookup tables for these costs, cached per process."""
    return BlockTables(costs, block_rows)

"""Reference implementation that repairs a single conversation using uniform-cost search."""

from __future__ import annotations

import hashlib
import heapq
from itertools import pairwise

from gasledger.llm.edit_tables import EditCosts

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"

_ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _find_violations(rows: list[tuple]) -> list[str | None]:
    seen, violations = set(), []
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next((name for name, violated in checks.items() if violated), None)
        )
        seen.add((role, text))
    return violations


def _min_cost_edit_script(
    rows: list[tuple], violations: list[str | None], costs: EditCosts
) -> tuple:
    """Find the cheapest complete, valid edit script, breaking ties lexicographically."""
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, script, pos, last_role, turns = heapq.heappop(heap)
        if pos == len(rows) and last_role in ("", "a"):
            return cost, script, list(turns)
        if (pos, last_role, len(script)) in visited:
            continue
        visited.add((pos, last_role, len(script)))
        edits = [("I", costs.insert, role, "") for role in ("user", "assistant")]
        if pos < len(rows):
            heapq.heappush(
                heap, (cost + costs.delete, script + "D", pos + 1, last_role, turns)
            )
            if violations[pos] in (None, "truncated"):
                penalty, (_, original_role, text) = (
                    costs.truncated * bool(violations[pos]),
                    rows[pos],
                )
                edits += [
                    ("R", costs.rerole + penalty, role, text)
                    for role in ("user", "assistant")
                ]
                edits.append(("K", penalty, original_role, text))
        for op, edit_cost, role, text in edits:
            if role and role[0] in _ROLE_TRANSITIONS[last_role]:
                next_state = pos + (op != "I"), role[0], (*turns, (role, text))
                heapq.heappush(heap, (cost + edit_cost, script + op, *next_state))


def repaired(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[tuple, list[tuple]]:
    """Repair ``(turn, role, text)`` rows; return the report and resulting ``(role, text)`` turns."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, *row))
    violations = _find_violations(rows)
    turn_numbers = {turn for turn, *_ in rows} - {None}
    cost, script, repaired_turns = _min_cost_edit_script(rows, violations, costs)
    transcript = "\n".join(f"{role}:{text}" for role, text in repaired_turns)
    report = (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        script,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )
    return report, repaired_turns

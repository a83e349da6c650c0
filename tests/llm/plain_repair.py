"""Reference implementation of conversation repair, using uniform-cost search over full edit paths."""

import heapq
import re
from collections import defaultdict
from itertools import pairwise

from tests.llm.plain import sha256

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def classify_turn_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    faults = []
    for index, (role, text) in enumerate(turns):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {"blank": not last_char, "duplicate": (role, text) in turns[:index]}
        checks["truncated"] = last_char not in ".!?"
        faults.append(
            next((name for name, detected in checks.items() if detected), None)
        )
    return faults


def find_min_cost_repair(
    turns: list[tuple[str, str]],
) -> tuple[int, str, list[tuple[str, str]]]:
    """Return the cheapest repair's cost, edits and repaired turns, breaking ties by edit string."""
    faults = classify_turn_faults(turns)
    heap = [(0, "", 0, [])]
    visited = set()
    while True:
        cost, edits, index, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (index, role_initials[-1:]) in visited
        ):
            continue
        visited.add((index, role_initials[-1:]))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edits, repaired
        transitions = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            transitions.append((4, "D", 1, []))
        if index < len(turns) and faults[index] in (None, "truncated"):
            penalty, text = 3 * bool(faults[index]), turns[index][1]
            transitions.append((penalty, "K", 1, [turns[index]]))
            transitions += [
                (3 + penalty, "R", 1, [(role, text)]) for role in ("user", "assistant")
            ]
        for edit_cost, edit, n_consumed, new_turns in transitions:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edits + edit,
                    index + n_consumed,
                    repaired + new_turns,
                ),
            )


def group_turns_by_conversation(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    """Group rows by conversation ID into sorted ``(turn, role, text)`` tuples."""
    grouped = defaultdict(list)
    for conv_id, turn, *role_and_text in rows:
        grouped[conv_id].append(
            (turn, *(" " if value is None else value for value in role_and_text))
        )
    for turns in grouped.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    return grouped


def build_report_row(conv_id: int | None, sorted_rows: list[tuple]) -> tuple:
    turn_numbers = {row[0] for row in sorted_rows} - {None}
    turns = [row[1:] for row in sorted_rows]
    cost, edits, repaired = find_min_cost_repair(turns)
    role_pairs = [a[:1] + b[:1] for (a, _), (b, _) in pairwise(turns)]
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(classify_turn_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in role_pairs),
        cost,
        edits,
        sha256("\n".join(map(":".join, repaired))),
    )

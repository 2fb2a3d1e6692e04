"""Reference conversation repair using uniform-cost search over edit sequences, validated by a regular expression."""

import heapq
import re
from collections import defaultdict
from itertools import pairwise

ROLE_NAMES = {"u": "user", "a": "assistant"}


def find_first_violations(turns):
    for index, (role, text) in enumerate(turns):
        stripped = text.rstrip(" \t\n\x0b\f\r")
        if not stripped:
            yield "blank"
        elif (role, text) in turns[:index]:
            yield "duplicate"
        else:
            yield None if stripped[-1] in ".!?" else "truncated"


def find_min_cost_repair(turns):
    """Return the cost, audit string and repaired turns of the minimum-cost repair."""
    violations = list(find_first_violations(turns))
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, index, repaired = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", role_codes) or (index, role_codes) in visited:
            continue
        visited.add((index, role_codes))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, list(repaired)
        transitions = [(2, "I", 0, [(name, "")]) for name in ROLE_NAMES.values()]
        if index < len(turns):
            transitions.append((3, "D", 1, []))
            if violations[index] in (None, "truncated"):
                penalty = violations[index] == "truncated"
                transitions.append((penalty, "K", 1, [turns[index]]))
                transitions += [
                    (2 + penalty, "R", 1, [(name, turns[index][1])])
                    for name in ROLE_NAMES.values()
                ]
        for edit_cost, edit, n_consumed, new_turns in transitions:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    index + n_consumed,
                    (*repaired, *new_turns),
                ),
            )


def repairs(rows):
    """Map each conversation ID to its report row and repaired turns."""
    conversations, result = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            turn for has_number, turn, *_ in conv_rows if has_number
        }
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        counts = [
            list(find_first_violations(turns)).count(violation)
            for violation in ("blank", "duplicate", "truncated")
        ]
        n_invalid_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(turns)
        )
        cost, audit, repaired = find_min_cost_repair(turns)
        result[conv_id] = (
            n_gaps if n_gaps < 2**63 else None,
            *counts,
            n_invalid_transitions,
            cost,
            audit,
        ), repaired
    return result

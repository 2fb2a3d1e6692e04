"""The role grammar and a generalised LR (GLR) parser whose actions are weighted edits (after Tomita 1985).

    conversation -> empty | dialogue
    dialogue     -> exchange | s exchange | dialogue exchange
    exchange     -> u a

Every edit forks the parse. Stacks share common prefixes, and those with the same top state are merged, keeping the
minimum (cost, audit). In this grammar the top state alone determines what may follow, so merging preserves optimality.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial
from operator import itemgetter
from typing import Any, NamedTuple

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

# Turns are encoded as their role's initial, uppercased if truncated. These cover other roles and unusable turns.
OTHER_ROLE, UNUSABLE = "o", "-"

START, PROMPTED, ASKED, ANSWERED, OPENED, CONTINUED, COMPLETE = range(7)

# LR tables: _GOTO maps (state, symbol) to the next state; _REDUCE maps a state to its rule's (symbol, length).
_GOTO = {
    (START, "s"): PROMPTED,
    (START, "u"): ASKED,
    (START, "exchange"): OPENED,
    (START, "dialogue"): COMPLETE,
    (PROMPTED, "u"): ASKED,
    (PROMPTED, "exchange"): CONTINUED,
    (ASKED, "a"): ANSWERED,
    (COMPLETE, "u"): ASKED,
    (COMPLETE, "exchange"): CONTINUED,
}
_REDUCE = {
    ANSWERED: ("exchange", 2),
    OPENED: ("dialogue", 1),
    CONTINUED: ("dialogue", 2),
}
_ACCEPTING = (START, COMPLETE)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for a truncated turn that is not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost something, and no cost may be negative"
            )


class RepairPath(NamedTuple):
    """The minimum-cost repair of a segment between an entry state and an exit state.

    ``roles`` holds the role initial after each edit. ``rank`` orders paths with the same ``entry`` by audit string.
    """

    entry: int
    exit: int
    cost: int
    rank: int
    audit: str = ""
    roles: str = ""


class _Stack(NamedTuple):
    state: int
    below: "_Stack | None" = None


class _Transition(NamedTuple):
    """A transition to another stack. ``order`` sorts transitions from the same stack in audit string order."""

    stack: _Stack
    cost: int
    order: Any
    record: Any


class _ParseState:
    """A graph-structured stack. Stack tops are kept in audit order, so full audit strings are never compared."""

    def __init__(self, stack: _Stack):
        self.tops: list[tuple[_Stack, int]] = [(stack, 0)]
        self._links: list[list[tuple[int, Any]]] = []

    def advance(
        self, get_transitions: Callable[[_Stack], Iterable[_Transition]]
    ) -> None:
        candidates = (
            (cost + transition.cost, rank, transition.order, transition)
            for rank, (stack, cost) in enumerate(self.tops)
            for transition in get_transitions(stack)
        )
        best_by_state = {}
        for candidate in sorted(candidates, key=itemgetter(0, 1, 2)):
            best_by_state.setdefault(candidate[-1].stack.state, candidate)
        sorted_by_audit = sorted(best_by_state.values(), key=itemgetter(1, 2))
        self.tops = [
            (transition.stack, cost) for cost, _, _, transition in sorted_by_audit
        ]
        self._links.append(
            [(rank, transition.record) for _, rank, _, transition in sorted_by_audit]
        )

    def records(self, rank: int) -> list:
        """Backtrack from the stack top at ``rank`` and return its transition records in forward order."""
        backtrace = []
        for backpointers in reversed(self._links):
            rank, record = backpointers[rank]
            backtrace.append(record)
        return backtrace[::-1]


_INITIAL_STACK = _Stack(START)
_STACKS = {START: _INITIAL_STACK} | {
    state: _Stack(state, _INITIAL_STACK) for state in (PROMPTED, ASKED, COMPLETE)
}


class SegmentParser:
    """Parses segments of turns with fixed edit costs, caching each stack's transitions."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._moves_over = cache(partial(_moves_over, costs))

    def passages(self, letters: str, is_first: bool, is_last: bool) -> list[RepairPath]:
        """Return the best repair of a non-empty segment for each reachable pair of entry and exit states."""
        paths = []
        for entry in [START] if is_first else _STACKS:
            parse_state = _ParseState(_STACKS[entry])
            for letter in letters:
                parse_state.advance(partial(self._moves_over, letter))
            if is_last:
                parse_state.advance(self._closing_moves)
            for rank, (stack, cost) in enumerate(parse_state.tops):
                audit, roles = map(
                    "".join, zip(*parse_state.records(rank), strict=True)
                )
                paths.append(RepairPath(entry, stack.state, cost, rank, audit, roles))
        return paths

    def _closing_moves(self, stack: _Stack) -> Iterator[_Transition]:
        return (
            t
            for t in _generate_insertions(stack, self._costs)
            if t.stack.state in _ACCEPTING
        )


def best_route(stretches: Iterable[Iterable[Mapping[str, int]]]) -> list[int]:
    """Return each consecutive segment's path index in the best overall repair. Audit strings are not needed."""
    parse_state = _ParseState(_INITIAL_STACK)
    for paths in stretches:
        transitions = {entry: [] for entry in _STACKS}
        for index, path in enumerate(paths):
            transitions[path["entry"]].append(
                _Transition(_STACKS[path["exit"]], path["cost"], path["rank"], index)
            )
        parse_state.advance(
            lambda stack, transitions=transitions: transitions[stack.state]
        )
    total_costs = [cost for _, cost in parse_state.tops]
    return parse_state.records(total_costs.index(min(total_costs)))


def _shift_reduce(stack: _Stack, symbol: str) -> _Stack | None:
    """Shift a symbol and reduce as far as possible. Return ``None`` if the grammar does not allow the symbol here."""
    state = _GOTO.get((stack.state, symbol))
    if state not in _REDUCE:
        return None if state is None else _Stack(state, stack)
    nonterminal, rule_length = _REDUCE[state]
    for _ in range(rule_length - 1):
        stack = stack.below
    return _shift_reduce(stack, nonterminal)


def _generate_insertions(stack: _Stack, costs: EditCosts) -> Iterator[_Transition]:
    """Yield transitions that insert zero or more turns, stopping when the top state repeats."""
    roles, seen = "", set()
    while stack.state not in seen:
        seen.add(stack.state)
        audit = INSERT * len(roles)
        yield _Transition(stack, costs.insert * len(roles), audit, (audit, roles))
        roles += next(role for role in "ua" if (stack.state, role) in _GOTO)
        stack = _shift_reduce(stack, roles[-1])


def _moves_over(
    costs: EditCosts, letter: str, stack: _Stack
) -> tuple[_Transition, ...]:
    """Return all transitions that consume one turn, including any insertions before it."""
    penalty = costs.truncated * letter.isupper()
    shift_edits = [
        (KEEP, letter.lower(), penalty),
        *((REROLE, role, costs.rerole + penalty) for role in "ua"),
    ]
    transitions = []
    for base_stack, base_cost, _, (audit, roles) in _generate_insertions(stack, costs):
        transitions.append(
            _Transition(
                base_stack,
                base_cost + costs.delete,
                audit + DELETE,
                (audit + DELETE, roles + UNUSABLE),
            )
        )
        for edit, role, cost in () if letter == UNUSABLE else shift_edits:
            if next_stack := _shift_reduce(base_stack, role):
                transitions.append(
                    _Transition(
                        next_stack,
                        base_cost + cost,
                        audit + edit,
                        (audit + edit, roles + role),
                    )
                )
    return tuple(transitions)

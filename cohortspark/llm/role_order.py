"""Minimum-cost repair of a conversation's role order, using divide and conquer (Hirschberg, 1975).

A well-formed conversation is empty, or an optional system turn followed by pairs of user and assistant turns. This is
modelled as a four-state machine. Each row is a step: a list of state transitions, each with a cost and a label.
A final step returns to `OPENING`, so a repair is a path from `OPENING` to `OPENING`.

A row's label is its insertions followed by its own edit. Labels are prefix-free, so the lexicographically smallest edit
script is the smallest label sequence. Consecutive steps compose into a single step, which lets Spark process a long
conversation in chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import pairwise, product
from typing import NamedTuple

OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# The next state for each (state, role initial), and the role to insert or reassign when a turn is out of order.
_TRANSITIONS = {
    (OPENING, "s"): AFTER_SYSTEM,
    (OPENING, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_EXPECTED_ROLE = {
    OPENING: "user",
    AFTER_SYSTEM: "user",
    AFTER_USER: "assistant",
    AFTER_ASSISTANT: "user",
}

# A row's kind is a two-character code: its role initial (or `OTHER_ROLE`), then its condition.
INITIALS, OTHER_ROLE = "sua", "?"
SOUND, CUT_SHORT, WORTHLESS = _CONDITIONS = "+~-"
END = "."

DELETE, INSERT, KEEP, REROLE = "DIKR"

# Two insertions are enough to complete a user/assistant pair from any state.
_MAX_INSERTIONS = 2


class Transition(NamedTuple):
    source: int
    target: int
    cost: int
    label: str | int


Step = Sequence[Transition]


def _state_after_expected_role(state: int) -> int:
    return _TRANSITIONS[state, _EXPECTED_ROLE[state][0]]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free, but a `truncated` row incurs a penalty unless deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "No cost may be negative, and inserting must cost something"
            )

    def _own_edits(self, kind: str, state: int) -> list[tuple[str, int, int]]:
        """Return the opcode, next state and cost of each edit allowed on a row."""
        if kind == END:
            return [("", OPENING, 0)] if state in (OPENING, AFTER_ASSISTANT) else []
        (initial, condition), edits = kind, [(DELETE, state, self.delete)]
        if condition != WORTHLESS:
            penalty = self.truncated * (condition == CUT_SHORT)
            edits.append(
                (REROLE, _state_after_expected_role(state), self.rerole + penalty)
            )
            if (state, initial) in _TRANSITIONS:
                edits.append((KEEP, _TRANSITIONS[state, initial], penalty))
        return edits

    def steps(self) -> dict[str, Step]:
        """Return the best transition between each pair of states, keyed by row kind."""
        steps = {}
        for kind in [*map("".join, product(INITIALS + OTHER_ROLE, _CONDITIONS)), END]:
            transitions = []
            for source in STATES:
                state = source
                for n_insertions in range(_MAX_INSERTIONS + 1):
                    for opcode, target, cost in self._own_edits(kind, state):
                        transitions.append(
                            Transition(
                                source,
                                target,
                                n_insertions * self.insert + cost,
                                n_insertions * INSERT + opcode,
                            )
                        )
                    state = _state_after_expected_role(state)
            steps[kind] = list(
                {
                    transition[:2]: transition
                    for transition in sorted(transitions, reverse=True)
                }.values()
            )
        return steps


def _forward_pass(
    steps: Sequence[Step], start_state: int
) -> dict[int, tuple[int, int]]:
    """Return each reachable state's minimum cost and the rank of the smallest edit script with that cost."""
    reachable = {start_state: (0, 0)}
    for transitions in steps:
        best = {}
        for source, target, cost, label in transitions:
            if source in reachable:
                candidate = (reachable[source][0] + cost, reachable[source][1], label)
                best[target] = min(candidate, best.get(target, candidate))
        ranked_states = sorted(best, key=lambda state: best[state][1:])
        reachable = {
            state: (best[state][0], rank) for rank, state in enumerate(ranked_states)
        }
    return reachable


def _backward_pass(steps: Sequence[Step], end_state: int) -> dict[int, int]:
    """Return the minimum cost to `end_state` from each state that can reach it."""
    costs = {end_state: 0}
    for transitions in reversed(steps):
        candidates = [
            (cost + costs[target], source)
            for source, target, cost, _ in transitions
            if target in costs
        ]
        costs = {source: cost for cost, source in sorted(candidates, reverse=True)}
    return costs


def find_best_state_path(
    steps: Sequence[Step], start_state: int, end_state: int
) -> list[int]:
    """Return the states on the minimum-cost path, including both ends. Ties are broken by the smallest edit script.

    Only two vectors of four costs are held at a time. They meet at the midpoint, and each half is solved recursively.
    """
    if len(steps) == 1:
        return [start_state, end_state]
    left = steps[: len(steps) // 2]
    right = steps[len(steps) // 2 :]
    forward = _forward_pass(left, start_state)
    backward = _backward_pass(right, end_state)
    mid_state = min(
        forward.keys() & backward.keys(),
        key=lambda state: (forward[state][0] + backward[state], forward[state][1]),
    )
    return (
        find_best_state_path(left, start_state, mid_state)
        + find_best_state_path(right, mid_state, end_state)[1:]
    )


def compose_steps(steps: Sequence[Step]) -> Step:
    """Collapse the best paths through `steps` into single transitions, labelled by edit script rank."""
    return [
        Transition(source, target, *cost_and_rank)
        for source in STATES
        for target, cost_and_rank in _forward_pass(steps, source).items()
    ]


def compute_edit_script(
    steps: Sequence[Step], start_state: int, end_state: int
) -> tuple[int, list[tuple[str, int | None, str | None]]]:
    """Return the best path's cost and its edits as (opcode, row index, new role), with None where not applicable."""
    total_cost, edits = 0, []
    for row_idx, (transitions, endpoints) in enumerate(
        zip(
            steps,
            pairwise(find_best_state_path(steps, start_state, end_state)),
            strict=True,
        )
    ):
        state, _, cost, opcodes = next(
            transition for transition in transitions if transition[:2] == endpoints
        )
        total_cost += cost
        for opcode in opcodes:
            new_role = _EXPECTED_ROLE[state] if opcode in (INSERT, REROLE) else None
            edits.append((opcode, None if opcode == INSERT else row_idx, new_role))
            state = _state_after_expected_role(state)
    return total_cost, edits

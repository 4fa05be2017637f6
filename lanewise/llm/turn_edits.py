"""Viterbi recurrence for conversation repair over one chunk of messages.

A state is the role of the last repaired message. Each message is encoded as one byte, its *kind*, which packs its role
and three flags. A cost vector holds the minimum cost of repairing the rest of the conversation from each state. Vectors
are normalized by subtracting their minimum, so those that differ only by a constant compare equal.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

ROLES = (None, "system", "user", "assistant")
NO_ROLE, SYSTEM, USER, ASSISTANT = STATES = range(len(ROLES))
TRUNCATED, MUST_GO, CLOSING = 4, 8, 16


@dataclass(frozen=True)
class EditCosts:
    """Integer cost of each edit. ``truncated`` is an extra penalty for retaining a truncated message."""

    keep: int = 0
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class Edit(NamedTuple):
    initial: str
    state: int
    cost: int


class Trellis:
    """Runs Viterbi passes over message chunks. There are few distinct steps, so they are memoized."""

    def __init__(self, costs: EditCosts):
        self._costs, self._steps = costs, {}

    def costs_before(self, chunk: dict, costs_after: list[int]) -> list[int]:
        """Run the backward pass. On a rerun, stop early once the cost vector matches that of the previous run."""
        costs = tuple(costs_after)
        previous_costs = chunk["result"] and tuple(chunk["given"])
        for kind in reversed(chunk["kinds"]):
            if costs == previous_costs:
                return chunk["result"]
            costs = self._step(costs, kind)[0]
            previous_costs = previous_costs and self._step(previous_costs, kind)[0]
        return list(costs)

    def state_after(self, chunk: dict, state: int) -> int:
        """Return the final state after running :meth:`trace` on a chunk."""
        *_, last_edits = self.trace(chunk, state)
        return _next_state(last_edits, chunk["kinds"][-1])

    def trace(self, chunk: dict, state: int) -> Iterator[tuple[Edit, ...]]:
        """Yield each message's edits along the minimum-cost path, breaking ties lexicographically by ``initial``."""
        costs = tuple(chunk["costs_after"])
        backpointers = []
        for kind in reversed(chunk["kinds"]):
            costs, edits_by_state = self._step(costs, kind)
            backpointers.append(edits_by_state)
        for kind, edits_by_state in zip(chunk["kinds"], reversed(backpointers)):
            yield edits_by_state[state]
            state = _next_state(edits_by_state[state], kind)

    def _step(
        self, costs_after: tuple[int, ...], kind: int
    ) -> tuple[tuple[int, ...], tuple[tuple[Edit, ...], ...]]:
        """Return the cost vector before a message and the optimal edits for each state."""
        if (costs_after, kind) not in self._steps:

            def total_cost(edits: tuple[Edit, ...]) -> int:
                return (
                    sum(edit.cost for edit in edits)
                    + costs_after[_next_state(edits, kind)]
                )

            best_by_state = (
                min((total_cost(edits), edits) for edits in self._ways(state, kind))
                for state in STATES
            )
            total_costs, edits_by_state = zip(*best_by_state)
            self._steps[costs_after, kind] = (
                tuple(cost - min(total_costs) for cost in total_costs),
                edits_by_state,
            )
        return self._steps[costs_after, kind]

    def _ways(self, state: int, kind: int) -> Iterator[tuple[Edit, ...]]:
        """Yield the candidate edit sequences for a message.

        Two insertions before a message are never optimal. After the final message, insertions complete the exchange.
        """
        for insertions in ((), (self._insertion(state),)):
            for edit in self._own_edits(
                insertions[0].state if insertions else state, kind
            ):
                edits = (*insertions, edit)
                while kind & CLOSING and edits[-1].state in (SYSTEM, USER):
                    edits += (self._insertion(edits[-1].state),)
                yield edits

    def _own_edits(self, state: int, kind: int) -> Iterator[Edit]:
        yield Edit("D", state, self._costs.delete)
        if not kind & MUST_GO:
            role = kind % len(ROLES)
            truncation_penalty = self._costs.truncated if kind & TRUNCATED else 0
            if role == _expected_role(state) or (state, role) == (NO_ROLE, SYSTEM):
                yield Edit("K", role, self._costs.keep + truncation_penalty)
            yield Edit(
                "R", _expected_role(state), self._costs.rerole + truncation_penalty
            )

    def _insertion(self, state: int) -> Edit:
        return Edit("I", _expected_role(state), self._costs.insert)


def _expected_role(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _next_state(edits: tuple[Edit, ...], kind: int) -> int:
    return NO_ROLE if kind & CLOSING else edits[-1].state

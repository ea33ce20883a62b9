"""Find the minimum-cost edits that make conversation roles alternate, using bidirectional Dijkstra.

A well-formed conversation is either empty or an optional system message followed by user/assistant
pairs. A lattice node is the number of rows consumed and the state of that grammar; an edge is an
edit. A path's *audit* is the string of its edit initials, and cost ties are broken by the
lexicographically smallest audit. Of two equal-cost paths between the same nodes, neither is a
prefix of the other, so the best path to a node remains the best however it is extended.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import product
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}

# Row fault codes. Blank and duplicate rows must be deleted; retaining a truncated row costs extra.
SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
TRUNCATION_COST = 1

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
END = len(STATES)

# Maps (state, role initial) to the next state.
_NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

# The number of messages needed to complete a conversation whose rows end in each state.
_MISSING_MESSAGE_COUNTS = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}


class Repair(NamedTuple):
    """A path through the lattice, ordered by cost and then audit. Smaller is better."""

    cost: float
    audit: str


NO_REPAIR = Repair(math.inf, "")


class Transition(NamedTuple):
    """The cost of consuming a sequence of rows from an entry state to an exit state."""

    entry: int
    exit: int
    cost: int


def find_min_cost_repair(
    initials: str, faults: str, entry: int = START, exit: int = END
) -> Repair:
    """Return the best repair for rows with these role initials and faults, or ``NO_REPAIR``.

    Nothing is inserted after the last row unless it ends the conversation.
    """
    return _Lattice(initials, faults).search(entry, exit)


def crossings(initials: str, faults: str) -> list[Transition]:
    """Return the minimum-cost transition for each feasible pair of states, sorted by audit."""
    lattice = _Lattice(initials, faults)
    repairs = {
        state_pair: lattice.search(*state_pair)
        for state_pair in product(STATES, STATES)
    }
    feasible_pairs = (
        state_pair for state_pair, repair in repairs.items() if repair != NO_REPAIR
    )
    sorted_pairs = sorted(
        feasible_pairs, key=lambda state_pair: repairs[state_pair].audit
    )
    return [
        Transition(*state_pair, repairs[state_pair].cost) for state_pair in sorted_pairs
    ]


def select_transitions(parts: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Select one of each consecutive part's ``crossings`` to form the best overall repair.

    The last transition's exit state is set to ``END``.
    """
    suffix_costs = [
        {
            state: EDIT_COSTS[INSERT] * missing
            for state, missing in _MISSING_MESSAGE_COUNTS.items()
        }
    ]
    for transitions in reversed(parts[1:]):
        totals = [(t.entry, t.cost + suffix_costs[-1][t.exit]) for t in transitions]
        suffix_costs.append(
            {
                state: min(cost for entry, cost in totals if entry == state)
                for state in STATES
            }
        )
    selected, state = [], START
    for transitions, remaining_costs in zip(parts, reversed(suffix_costs)):
        candidates = (t for t in transitions if t.entry == state)
        selected.append(min(candidates, key=lambda t: t.cost + remaining_costs[t.exit]))
        state = selected[-1].exit
    return [*selected[:-1], selected[-1]._replace(exit=END)]


def replay_audit(
    audit: str, initials: str, state: int
) -> list[tuple[int | None, str | None]]:
    """Apply an audit and return ``(row, role)`` for each resulting message.

    The row is ``None`` for inserted messages, and the role is ``None`` for unchanged ones.
    """
    messages, row = [], 0
    for edit in audit:
        if edit == KEEP:
            messages.append((row, None))
            state = _NEXT_STATE[state, initials[row]]
        elif edit != DELETE:
            messages.append((row if edit == REROLE else None, _expected_role(state)))
            state = _NEXT_STATE[state, _expected_role(state)[0]]
        row += edit != INSERT
    return messages


class _Lattice:
    """The edit graph for a sequence of rows, stored as outgoing and incoming adjacency lists."""

    def __init__(self, initials: str, faults: str):
        self._rows = len(faults)
        self._leaving = defaultdict(list)
        self._arriving = defaultdict(list)
        for source, target, cost, audit in _edges(initials, faults):
            self._leaving[source].append((target, cost, audit))
            self._arriving[target].append((source, cost, audit))

    def search(self, entry: int, exit: int) -> Repair:
        """Return the best path from ``entry`` before the first row to ``exit`` after the last."""
        active = _DijkstraSearch(_node_id(0, entry), self._leaving, 1)
        opposite = _DijkstraSearch(_node_id(self._rows, exit), self._arriving, -1)
        # Continue while the radii sum to the best cost, so that all tied paths are considered.
        best = NO_REPAIR
        while (
            active.heap
            and opposite.heap
            and active.radius + opposite.radius <= best.cost
        ):
            best = min([best, *active.settle_nearest(opposite.settled)])
            active, opposite = opposite, active
        return best


class _DijkstraSearch:
    """The forward or backward half of a bidirectional Dijkstra search.

    Zero-cost edges lead to higher node ids. Visiting equidistant nodes in that order (reversed for
    the backward search) ensures that all paths to a node are compared before it is settled.
    """

    def __init__(self, origin: int, edges: Mapping[int, list[tuple]], direction: int):
        self._edges, self._direction = edges, direction
        self._paths: dict[int, tuple[int, str]] = {origin: (0, "")}
        self.settled: dict[int, tuple[int, str]] = {}
        self.heap = [(0, direction * origin)]

    @property
    def radius(self) -> int:
        """The smallest cost in the heap. Every node with a lower cost is settled."""
        return self.heap[0][0]

    def settle_nearest(
        self, opposite_settled: Mapping[int, tuple[int, str]]
    ) -> list[Repair]:
        """Settle one node and return the full paths via its neighbours in ``opposite_settled``."""
        heap = self.heap
        direction = self._direction
        candidates = []
        node = direction * heappop(heap)[1]
        cost, audit = self.settled[node] = self._paths[node]
        for neighbour, edge_cost, edit in self._edges[node]:
            path = cost + edge_cost, audit + edit if direction > 0 else edit + audit
            if path < self._paths.get(neighbour, NO_REPAIR):
                self._paths[neighbour] = path
                heappush(heap, (path[0], direction * neighbour))
            if remainder := opposite_settled.get(neighbour):
                candidates.append(
                    Repair(
                        path[0] + remainder[0],
                        "".join((path[1], remainder[1])[::direction]),
                    )
                )
        while heap and direction * heap[0][1] in self.settled:
            heappop(heap)
        return candidates


def _edges(initials: str, faults: str) -> Iterator[tuple[int, int, int, str]]:
    for (row, fault), state in product(enumerate(faults), STATES):
        source = _node_id(row, state)
        expected_state = _NEXT_STATE[state, _expected_role(state)[0]]
        yield source, _node_id(row, expected_state), EDIT_COSTS[INSERT], INSERT
        yield source, _node_id(row + 1, state), EDIT_COSTS[DELETE], DELETE
        if fault not in (BLANK, DUPLICATE):
            penalty = TRUNCATION_COST * (fault == TRUNCATED)
            yield source, _node_id(row + 1, expected_state), EDIT_COSTS[
                REROLE
            ] + penalty, REROLE
            if (next_state := _NEXT_STATE.get((state, initials[row]))) is not None:
                yield source, _node_id(row + 1, next_state), EDIT_COSTS[
                    KEEP
                ] + penalty, KEEP
    for state, missing in _MISSING_MESSAGE_COUNTS.items():
        final_inserts = EDIT_COSTS[INSERT] * missing, INSERT * missing
        yield _node_id(len(faults), state), _node_id(len(faults), END), *final_inserts


def _node_id(row: int, state: int) -> int:
    return row * (END + 1) + state


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"

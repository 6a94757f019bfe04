"""Shortest paths through a layered lattice using the auction algorithm (Bertsekas, 1991).

A node's price never exceeds an outgoing arc's cost plus the price at that arc's head. A path is extended
from the origin along tight arcs, where the two are equal. If its last node has no tight arc, that node's
price is raised to its best bid and the path is contracted. Once the path reaches the destination, the
prices solve the dual problem, so all shortest paths consist of tight arcs and the preferred one can be traced.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf
from typing import NamedTuple


class Arc(NamedTuple):
    """A weighted transition from a state before a layer to a state after it."""

    source: int
    target: int
    cost: int


# The arcs of one layer. Ties between arcs with the same source go to the earlier arc.
Layer = Sequence[Arc]


class AuctionSolver:
    """Shortest-path solver for a single destination. Node prices are reused across origins."""

    def __init__(self, layers: Sequence[Layer], num_states: int, destination: int):
        # Initial prices are lower bounds: the sum of each remaining layer's cheapest arc, or infinity for dead ends.
        self.prices: list[list[float]] = [
            [0 if state == destination else inf for state in range(num_states)]
        ]
        self._arcs: list[list[list[Arc]]] = []
        lower_bound = 0
        for layer in reversed(layers):
            feasible_arcs = [arc for arc in layer if self.prices[0][arc.target] < inf]
            lower_bound += min((arc.cost for arc in feasible_arcs), default=0)
            self._arcs.insert(
                0,
                [
                    [arc for arc in feasible_arcs if arc.source == state]
                    for state in range(num_states)
                ],
            )
            self.prices.insert(
                0, [lower_bound if arcs else inf for arcs in self._arcs[0]]
            )

    def cheapest_path(self, origin: int) -> list[Arc] | None:
        """Return the shortest path, breaking ties by arc order layer by layer, or None if there is no path."""
        self._bid(origin)
        if self.prices[0][origin] == inf:
            return None
        path, state = [], origin
        for arcs, prices, next_prices in zip(self._arcs, self.prices, self.prices[1:]):
            path.append(
                next(
                    arc
                    for arc in arcs[state]
                    if arc.cost + next_prices[arc.target] == prices[state]
                )
            )
            state = path[-1].target
        return path

    def _bid(self, origin: int) -> None:
        """Run the auction, always extending by the first tight arc so that tracing the path never hits a dead end."""
        path = [origin]
        while len(path) <= len(self._arcs) and self.prices[0][origin] < inf:
            depth, state = len(path) - 1, path[-1]
            next_prices = self.prices[depth + 1]
            best_bid = inf
            best_target = state
            for _, target, cost in self._arcs[depth][state]:
                if cost + next_prices[target] < best_bid:
                    best_bid = cost + next_prices[target]
                    best_target = target
            if self.prices[depth][state] == best_bid:
                path.append(best_target)
            else:
                self.prices[depth][state] = best_bid
                if depth:
                    path.pop()


def merge_lattice_layers(layers: Sequence[Layer], num_states: int) -> list[Arc]:
    """Collapse several layers into one, with an arc for each shortest path through them, in tie-break order."""
    paths = []
    for destination in {arc.target for arc in layers[-1]}:
        solver = AuctionSolver(layers, num_states, destination)
        paths += filter(None, map(solver.cheapest_path, range(num_states)))
    paths.sort(key=lambda path: [layer.index(arc) for layer, arc in zip(layers, path)])
    return [
        Arc(path[0].source, path[-1].target, sum(arc.cost for arc in path))
        for path in paths
    ]

"""Min-cost flow allocation of words from overlapping pools to source quotas, minimizing repetition.

The network has one node per membership pattern and one per source, never one per document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from sidewise.llm.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
)

Source = str | None
MembershipPattern = tuple[Source, ...]


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Split a total by weight, redistributing any excess over a cap among the other sources."""
    shares = dict.fromkeys(caps, 0.0)
    weighted_sources = [source for source in caps if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / weights[source]
    ):
        shares[source] = float(
            min(caps[source], total * weights[source] / remaining_weight)
        )
        total -= shares[source]
        remaining_weight -= weights[source]
    return shares


def solve_word_allocation(
    sizes: Mapping[MembershipPattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps_per_epoch: int,
) -> dict[MembershipPattern, dict[Source, int]]:
    """Compute a min-cost max-flow from membership patterns to their sources.

    A pattern supplies at most ``max_epochs`` times its size. Each additional ``1 / steps_per_epoch`` of
    its size costs more per word than the previous one, so the cost is convex and piecewise linear: no
    word is repeated while unused words could meet the demand, and repetition is spread evenly.

    Uses successive shortest paths. Only the first arc of a path has a cost, so augmenting along all
    shortest paths amounts to a max-flow from the supply of the cheapest step. Arcs with zero flow
    are omitted from the result.
    """
    source_index = {source: i for i, source in enumerate(quotas)}
    arc_sources = np.array(
        [source_index[source] for pattern in sizes for source in pattern], np.intp
    )
    network = _FlowNetwork(
        lengths_to_offsets(np.array([*map(len, sizes)], np.intp)),
        arc_sources,
        [*quotas.values()],
    )
    word_counts = np.array([*sizes.values()], np.int64)
    allocated = np.zeros(len(sizes), np.int64)
    for step in range(1, max_epochs * steps_per_epoch + 1):
        capacity = word_counts * step // steps_per_epoch
        allocated = capacity - network.absorb(capacity - allocated)

    flows: dict[MembershipPattern, dict[Source, int]] = {
        pattern: {} for pattern in sizes
    }
    patterns = list(sizes)
    sources = list(quotas)
    used_arcs = np.flatnonzero(network.flow)
    for pattern_id, source_id, amount in zip(
        *(
            column[used_arcs].tolist()
            for column in (network.giver, arc_sources, network.flow)
        )
    ):
        flows[patterns[pattern_id]][sources[source_id]] = amount
    return flows


class _FlowNetwork:
    """Array-backed bipartite network from patterns to their sources. ``offsets`` delimits each pattern's arcs.

    A source with unmet demand either draws on the unused supply of its patterns or reroutes their flow from
    another source, whose demand grows by the same amount. Unmet demand is thus pushed from source to source
    towards unused supply, as in push-relabel, and all arcs of a source are updated in one vectorized step.
    """

    def __init__(
        self, offsets: np.ndarray, arc_sources: np.ndarray, quotas: Sequence[int]
    ):
        self.giver = offsets_to_segment_ids(offsets)
        self.flow = np.zeros(len(arc_sources), np.int64)
        self._borders = offsets
        self._taker = arc_sources
        self._wanted = np.array(quotas, np.int64)
        self._arcs_of = np.split(
            np.argsort(arc_sources, stable=True),
            np.cumsum(np.bincount(arc_sources, minlength=len(quotas))),
        )

    def absorb(self, supply: np.ndarray) -> np.ndarray:
        """Route as much of each pattern's ``supply`` as possible and return the remainder."""
        while True:
            layers, distance, parent_arc = self._search(supply)
            if not layers:
                return supply
            for depth, layer in reversed(list(enumerate(layers))):
                for source in layer[self._wanted[layer] > 0]:
                    arcs = self._arcs_of[source][
                        distance[self.giver[self._arcs_of[source]]] == depth
                    ]
                    available, indices = (
                        (self.flow, parent_arc[self.giver[arcs]])
                        if depth
                        else (supply, self.giver[arcs])
                    )
                    pushed = np.diff(
                        np.minimum(
                            lengths_to_offsets(available[indices]), self._wanted[source]
                        )
                    )
                    available[indices] -= pushed
                    self.flow[arcs] += pushed
                    self._wanted[source] -= pushed.sum()
                    if depth:
                        np.add.at(self._wanted, self._taker[indices], pushed)

    def _search(
        self, supply: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Group sources into BFS layers by distance from unused supply, up to the last layer with unmet demand, if any.

        Also returns each pattern's distance and its parent arc, which carries flow to a source one layer
        closer. The search stops early if a source with unmet demand can draw on unused supply directly.
        """
        distance, parent_arc = np.full((2, len(supply)), -1)
        unvisited = np.ones(len(self._wanted), bool)
        patterns = np.flatnonzero(supply)
        layers = []
        while len(patterns):
            distance[patterns] = len(layers)
            arcs = ranges(
                self._borders[patterns],
                self._borders[patterns + 1] - self._borders[patterns],
            )
            layer = np.flatnonzero(
                unvisited
                & (np.bincount(self._taker[arcs], minlength=len(unvisited)) > 0)
            )
            unvisited[layer] = False
            layers.append(layer)
            if not len(layer) or self._wanted[layers[0]].any():
                break
            arcs = np.concatenate([self._arcs_of[source] for source in layer])
            arcs = arcs[(self.flow[arcs] > 0) & (distance[self.giver[arcs]] < 0)]
            patterns, first_indices = np.unique(self.giver[arcs], return_index=True)
            parent_arc[patterns] = arcs[first_indices]
        while layers and not self._wanted[layers[-1]].any():
            layers.pop()
        return layers, distance, parent_arc

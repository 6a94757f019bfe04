"""Connected components for a graph that fits in a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def components(group: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Find the connected components of an edge list with columns ``a``, ``b`` and ``odd``.

    Each node is split into an even and an odd copy, and odd edges connect copies of opposite parity.
    A node's two copies are then connected if and only if its component contains an odd cycle.
    """
    nodes, endpoints = np.unique(
        [group["a"].to_numpy(), group["b"].to_numpy()], return_inverse=True
    )
    src, dst = 2 * endpoints.reshape(2, -1)
    dst = dst + group["odd"].to_numpy(zero_copy_only=False)
    src = np.concatenate([src, src ^ 1])
    dst = np.concatenate([dst, dst ^ 1])

    # Union-find: link each root to its smallest adjacent root, then fully compress the paths.
    root = np.arange(2 * len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    component_idx = root[::2] // 2
    return {
        "node": nodes,
        "component": nodes[component_idx],
        "nodes": np.bincount(component_idx)[component_idx],
        "odd_cycle": root[::2] == root[1::2],
    }

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sidewise.operators.components import connected_components
from sidewise.operators.in_task import graphs
from tests.support import make_df, collect_sorted_rows


def reference_components(edges):
    """Find connected components by breadth-first search, tracking path parity to detect odd cycles."""
    adjacency, labels = defaultdict(list), {}
    for a, b, odd in edges:
        adjacency[a].append((b, odd))
        adjacency[b].append((a, odd))
    for root in sorted(adjacency):
        if root in labels:
            continue
        parity, queue, has_odd_cycle = {root: False}, [root], False
        for node in queue:
            for neighbor, odd in adjacency[node]:
                if neighbor not in parity:
                    parity[neighbor] = parity[node] ^ odd
                    queue.append(neighbor)
                has_odd_cycle |= parity[neighbor] != parity[node] ^ odd
        labels |= {node: (node, root, len(parity), has_odd_cycle) for node in parity}
    return sorted(labels.values())


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-10, 10), st.integers(-10, 10), st.booleans()), min_size=1
    )
)
def test_in_task_components_match_reference(edges):
    labels = graphs.components(
        pa.record_batch(list(map(list, zip(*edges))), names=["a", "b", "odd"])
    )
    assert list(zip(*labels.values())) == reference_components(edges)


@pytest.mark.parametrize("limit", [10_000, 25], ids=["in tasks", "by contraction"])
def test_labels_long_cycles_stars_and_self_loops(spark, group_limit, limit):
    def make_cycle(nodes):
        nodes = random.Random(4).sample(nodes, len(nodes))
        return [(a, b, True) for a, b in zip(nodes, nodes[1:] + nodes[:1])]

    large_graph = (
        make_cycle(range(100))
        + make_cycle(range(100, 201))
        + [(-1, leaf, True) for leaf in range(300, 360)]
    )
    large_graph += [(node, node, node % 2 == 0) for node in range(400, 480)]
    edges_by_graph = {1: large_graph, 2: make_cycle(range(3))}
    rows = [
        (graph_id, *edge)
        for graph_id in edges_by_graph
        for edge in edges_by_graph[graph_id]
    ]
    edges_df = make_df(spark, "graph int, a long, b long, odd boolean", rows)
    with group_limit(limit):
        labels = collect_sorted_rows(connected_components(edges_df, ["graph"]))
    assert labels == [
        (graph_id, *row)
        for graph_id in edges_by_graph
        for row in reference_components(edges_by_graph[graph_id])
    ]

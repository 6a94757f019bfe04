"""Connected components, for many small graphs at once or for graphs of any size.

A graph that fits in one task is labeled locally. Larger graphs are reduced by randomized contraction
(Bögeholz, Brand and Todor, 2020) until they fit. Each round removes a constant fraction of the nodes
regardless of topology, so even a long chain needs only a logarithmic number of rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from sidewise.operators.in_task import graphs
from sidewise.operators.in_task.groups import map_groups
from sidewise.operators.scratch import materialize
from sidewise.operators.skew import dispatch_by_group_size, lookup_join


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the connected components of each group's undirected graph.

    ``edges`` has ``keys``, the node IDs ``a`` and ``b``, and the parity flag ``odd``, all non-null. Use a
    self-loop to include an isolated node. The result has ``keys``, ``node``, ``component`` (the smallest
    node ID in the component), ``nodes`` (the component size), and ``odd_cycle`` (whether any cycle in
    the component has an odd number of odd edges).
    """
    if not keys:
        return _components_distributed(
            edges.withColumn("_graph", lit(0)), ["_graph"]
        ).drop("_graph")
    return dispatch_by_group_size(
        edges,
        keys,
        partial(_components_local, keys=keys),
        partial(_components_distributed, keys=keys),
    )


def _components_local(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    output_schema = "node long, component long, nodes long, odd_cycle boolean"
    return map_groups(
        edges.select(*keys, "a", "b", "odd"), keys, graphs.components, output_schema
    )


def _components_distributed(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    roots_df = _find_roots(edges, keys, depth=0)
    component_stats_df = roots_df.groupBy(*keys, "root").agg(
        F.min("node").alias("component"),
        count("*").alias("nodes"),
        bool_or("odd_seen").alias("odd_cycle"),
    )
    return lookup_join(roots_df, component_stats_df, [*keys, "root"]).select(
        *keys, "node", "component", "nodes", "odd_cycle"
    )


def _find_roots(edges: DataFrame, keys: Sequence[str], depth: int) -> DataFrame:
    """Assign one ``root`` to all nodes of a component, and flag at least one node if it has an odd cycle."""

    def find_roots_locally(small_df: DataFrame) -> DataFrame:
        return _components_local(small_df, keys).selectExpr(
            *keys, "node", "component AS root", "odd_cycle AS odd_seen"
        )

    leaders_df = materialize(_choose_leaders(edges, keys, depth))
    contracted_df = materialize(_contract(edges, leaders_df, keys))
    leader_roots_df = dispatch_by_group_size(
        contracted_df.filter("a != b"),
        keys,
        find_roots_locally,
        partial(_find_roots, keys=keys, depth=depth + 1),
    )
    odd_loops_df = contracted_df.filter("a = b").selectExpr(
        *keys, "a AS leader", "odd AS odd_loop"
    )
    return materialize(
        leaders_df.join(
            leader_roots_df.withColumnRenamed("node", "leader"),
            [*keys, "leader"],
            "left",
        )
        .hint("rebalance")
        .join(odd_loops_df, [*keys, "leader"], "left")
        .selectExpr(
            *keys,
            "node",
            "coalesce(root, leader) AS root",
            "coalesce(odd_loop, odd_seen, false) AS odd_seen",
        )
    )


def _choose_leaders(edges: DataFrame, keys: Sequence[str], depth: int) -> DataFrame:
    """Choose each node's leader: the node with the lowest hash among itself and its neighbors."""
    adjacency_df = edges.selectExpr(
        *keys, "stack(2, a, b, b, a) AS (node, other)", "odd"
    )
    node_hash, neighbor_hash = (
        xxhash64(lit(depth), endpoint) for endpoint in ("node", "other")
    )
    is_neighbor_lower = neighbor_hash < node_hash
    min_hash = least(node_hash, neighbor_hash)
    return adjacency_df.groupBy(*keys, "node").agg(
        min_by(
            when(is_neighbor_lower, col("other")).otherwise(col("node")), min_hash
        ).alias("leader"),
        min_by(is_neighbor_lower & col("odd"), min_hash).alias("odd_step"),
    )


def _contract(
    edges: DataFrame, leaders_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct edges between leaders, XORing each edge's parity with that of the hops to both leaders."""
    for endpoint in ("a", "b"):
        edges = (
            edges.join(
                leaders_df.withColumnRenamed("node", endpoint), [*keys, endpoint]
            )
            .withColumns(
                {endpoint: col("leader"), "odd": col("odd") != col("odd_step")}
            )
            .select(*keys, "a", "b", "odd")
        )
    return (
        edges.filter("a != b OR odd")
        .selectExpr(*keys, "least(a, b) AS a", "greatest(a, b) AS b", "odd")
        .distinct()
    )

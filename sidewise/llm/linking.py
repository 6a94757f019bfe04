"""Candidate tiling and connected-component helpers shared by both near-duplicate search methods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, pmod, xxhash64

from sidewise.operators.components import connected_components
from sidewise.operators.scratch import materialize


def random_tile(group_col: str, num_tiles: Column) -> Column:
    """Hash-partition the rows of a group into ``num_tiles`` tiles, numbered from 0."""
    return pmod(xxhash64(group_col, "id"), num_tiles).cast("int")


def find_connected_components(links: DataFrame) -> DataFrame:
    """Label each ``id`` with its ``component``: the smallest ID reachable over the ``id``-``root`` edges.

    An ID missing from the result is its own component. The edges form star graphs, so most nodes are leaves
    that inherit the label of their single, smaller neighbour. Only the remaining nodes need a full search.
    """
    edges = links.filter("id != root").selectExpr(
        "greatest(id, root) AS id", "least(id, root) AS root"
    )
    symmetric_edges = edges.selectExpr("stack(2, id, root, root, id) AS (id, other)")
    neighbours = symmetric_edges.groupBy("id").agg(
        F.min("other").alias("root"), F.max("other").alias("highest")
    )
    leaves = materialize(
        neighbours.filter("root = highest AND root < id").selectExpr(
            "id", "root AS component"
        )
    )
    core_components = find_contracted_components(
        materialize(edges.join(leaves, "id", "left_anti"))
    )
    return materialize(
        relabel_components(leaves, core_components).union(core_components)
    )


def find_contracted_components(links: DataFrame) -> DataFrame:
    """Like ``find_connected_components``, for an already contracted graph. Uses union-find if it fits in one task."""
    edges = links.selectExpr("0 AS graph", "id AS a", "root AS b", "false AS odd")
    return materialize(
        connected_components(edges, ["graph"]).selectExpr("node AS id", "component")
    )


def relabel_components(df: DataFrame, component_mapping: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with its label in ``component_mapping``, leaving unmapped values unchanged."""
    joined = df.join(
        component_mapping.selectExpr("id AS component", "component AS merged"),
        "component",
        "left",
    )
    return joined.withColumn("component", coalesce("merged", "component")).select(
        *df.columns
    )

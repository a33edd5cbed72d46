"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coverline.functions.sql import aggregate
from coverline.operators.relational import lookup_join
from coverline.workspace import stored


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    The number of iterations is logarithmic in the component size. No step collects a node's neighbours, so skewed
    graphs where one node has most of the edges are supported.
    """
    directed = input_edges.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    edges = stored(directed.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _get_min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["node"], {"lowest": "min(root)"})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        aggregate(endpoints, ["node"], {"open": "bool_or(points) AND count(*) > 1"})
        .filter("open")
        .count()
        == 0
    )

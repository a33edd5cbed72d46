"""Find links between nodes with a set-similarity join, split into tiles of bounded size.

Each node has a total shingle count (``n_shingles``), its shared ``shingles`` in ascending frequency order, the
``cells`` (buckets) of its rarest shingles, a blocking key that its near duplicates tend to share (``home``), and the
``weight`` of the documents it represents. Linked nodes share a cell. Large cells are split into blocks, and each task
compares one pair of blocks, called a *tile*.

The number of tiles for a group of near duplicates would grow quadratically with its size. To avoid this, nodes already
known to be connected are first assigned to one group (``camp``) in linear time and are never compared with each other.

A link is counted in the cell of the pair's rarest common shingle, so only a node's shingles from that position onward
can contribute to the overlap. This bounds the size of its matches in the cell. A node is pruned from the cell if all
candidates exceed that bound. Nodes that can only match smaller nodes cannot link with each other, so they also share
a group. This pruning happens before nodes are assigned to tiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coverline.functions.sql import aggregate, with_columns
from coverline.llm.components import connected_components
from coverline.llm.divide_skip import search_tile
from coverline.operators.relational import (
    broadcast_if_small,
    lookup_join,
    get_shuffle_partitions,
    with_group_aggregates,
)
from coverline.workspace import stored

# Estimated cost of processing a node, measured in shingles.
_NODE_COST = "size(shingles) + 100"

# Sentinel group ID for nodes that can only link with smaller nodes. It never collides with a node ID.
_DEMANDING = -1

# The blocks to compare each block against. Blocks from ``n_open`` onward hold a single group, so they need not be
# compared with each other.
_ALL_BLOCKS = "sequence(0, IF(block < n_open, n_open + n_closed, n_open) - 1)"
_NEIGHBOURING_BLOCKS = (
    "array_distinct(array(pmod(block - 1, n_open), block, pmod(block + 1, n_open)))"
)


def find_all_links(nodes: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Return each linked ``node`` with its component's smallest node (``root``) and its weighted degree (``n_links``).

    Nodes are grouped into cliques, whose internal links are counted without pairwise comparison.
    """
    cliques = _find_cliques(nodes, percent, block_shingles)
    placed = _assign_to_cells(nodes, percent, cliques)
    links = cliques.unionByName(
        _search_tiles(placed, _cells(placed, block_shingles), _ALL_BLOCKS, percent)
    )
    return _aggregate_by_node(links, connected_components(links, "node", "root"))


def find_spanning_links(
    nodes: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Return the same nodes and roots as :func:`find_all_links`, counting only the links needed in ``n_links``.

    The first pass compares each block with its two neighbors and groups nodes by the resulting connected components.
    A second pass finds all links between different groups in cells with more than three blocks.
    """
    placed = _assign_to_cells(nodes, percent)
    cells = stored(_cells(placed, block_shingles))
    links = _search_tiles(placed, cells, _NEIGHBOURING_BLOCKS, percent)
    roots = connected_components(links, "node", "root")
    large_cells = cells.filter("n_open > 3").select("cell")
    if large_cells.isEmpty():
        return _aggregate_by_node(links, roots)
    placed = _assign_to_cells(nodes, percent, roots).join(
        broadcast_if_small(large_cells), "cell", "left_semi"
    )
    cross_group_links = _search_tiles(
        placed, _cells(placed, block_shingles), _ALL_BLOCKS, percent
    )
    roots = connected_components(
        roots.unionByName(cross_group_links.drop("n_links")), "node", "root"
    )
    return _aggregate_by_node(links.unionByName(cross_group_links), roots)


def _find_cliques(nodes: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Return ``node``, ``root`` and ``n_links`` for groups in which every pair of nodes is guaranteed to link.

    For a ``home`` that exceeds one block, the *core* is the set of shingles present in a majority of its nodes. Two
    nodes containing ``a`` and ``b`` of the ``c`` core shingles share at least ``a + b - c``, so they link if each
    contributes its half of the required overlap.
    """
    home_stats = aggregate(
        nodes, ["home"], {"n_nodes": "count(*)", "load": f"sum({_NODE_COST})"}
    )
    hot_keys = stored(
        home_stats.filter(f"n_nodes > 2 AND load > {block_shingles}").drop("load")
    )
    if hot_keys.isEmpty():
        return nodes.selectExpr("node", "node AS root", "weight AS n_links").filter(
            "false"
        )
    members = nodes.join(broadcast_if_small(hot_keys), "home")
    postings = members.selectExpr(
        "home",
        "n_nodes",
        "node",
        "n_shingles",
        "weight",
        "explode(shingles) AS shingle",
    )
    majority_flags = aggregate(
        postings, ["home", "shingle"], {"usual": "2 * count(*) > max(n_nodes)"}
    )
    core_shingles = stored(majority_flags.filter("usual").drop("usual"))
    core_postings = postings.join(
        broadcast_if_small(core_shingles), ["home", "shingle"], "left_semi"
    )
    overlap_counts = aggregate(
        core_postings, ["home", "node", "n_shingles", "weight"], {"n_held": "count(*)"}
    )
    overlap_stats = lookup_join(
        overlap_counts,
        aggregate(core_shingles, ["home"], {"n_core": "count(*)"}),
        ["home"],
    )
    clique_members = stored(
        overlap_stats.filter(
            f"{100 + percent} * (2 * n_held - n_core) >= {2 * percent} * n_shingles"
        )
    )
    cliques = with_group_aggregates(
        clique_members, ["home"], {"root": "min(node)", "total": "sum(weight)"}
    )
    return stored(
        cliques.selectExpr("node", "root", "total - weight AS n_links").filter(
            "n_links > 0"
        )
    )


def _assign_to_cells(
    nodes: DataFrame, percent: int, roots: DataFrame | None = None
) -> DataFrame:
    """Return one row per node and cell, with the node's maximum match size (``largest``) and group (``camp``).

    Without ``roots``, each node forms its own group.
    """
    group_expr = "node"
    if roots is not None:
        nodes = nodes.join(
            broadcast_if_small(roots.select("node", "root")), "node", "left"
        )
        group_expr = f"nvl(root, IF(largest < n_shingles, {_DEMANDING}, node))"
    suffix_len = "(size(shingles) - array_position(cells, cell) + 1)"
    exploded_df = nodes.selectExpr("*", "explode(array_distinct(cells)) AS cell")
    bounded_df = with_columns(
        exploded_df,
        {"largest": f"{100 + percent} * {suffix_len} DIV {percent} - n_shingles"},
    )
    return bounded_df.selectExpr(
        "node",
        "n_shingles",
        "weight",
        "shingles",
        "cells",
        "cell",
        "largest",
        f"{group_expr} AS camp",
    )


def _cells(placed: DataFrame, block_shingles: int) -> DataFrame:
    """Compute block counts for cells where nodes from multiple groups could link with the ``smallest`` node.

    If the largest group exceeds one block, it becomes the ``closed_camp`` and gets ``n_closed`` dedicated blocks. All
    other nodes are hash-partitioned into ``n_open`` blocks.
    """

    def build_block_count(n_nodes: str, load: str) -> str:
        return f"int(least({n_nodes}, ceil(({load}) / {block_shingles})))"

    node_loads = placed.selectExpr(
        "cell", "camp", "n_shingles", "largest", f"{_NODE_COST} AS load"
    )
    candidates = with_group_aggregates(
        node_loads, ["cell"], {"smallest": "min(n_shingles)"}
    ).filter("smallest <= largest")
    group_stats = aggregate(
        candidates,
        ["cell", "smallest", "camp"],
        {"n_nodes": "count(*)", "load": "sum(load)"},
    )
    agg_exprs = {
        "n_camps": "count(*)",
        "all_nodes": "sum(n_nodes)",
        "all_load": "sum(load)",
        "closed": f"max(struct(load, n_nodes, camp)) FILTER (WHERE n_nodes > 1 AND load > {block_shingles})",
    }
    cells = aggregate(group_stats, ["cell", "smallest"], agg_exprs).filter(
        "n_camps > 1"
    )
    closed_nodes = "nvl(closed.n_nodes, 0)"
    closed_load = "nvl(closed.load, 0)"
    return cells.selectExpr(
        "cell",
        "smallest",
        "closed.camp AS closed_camp",
        f"{build_block_count(closed_nodes, closed_load)} AS n_closed",
        f"{build_block_count(f'all_nodes - {closed_nodes}', f'all_load - {closed_load}')} AS n_open",
    )


def _tiles(placed: DataFrame, cells: DataFrame, met_blocks: str) -> DataFrame:
    """Replicate each candidate node in a cell once for every block that its own block is compared against."""
    block_expr = "IF(camp = closed_camp, n_open + pmod(xxhash64(node), n_closed), pmod(xxhash64(node), n_open))"
    candidates = lookup_join(placed, cells, ["cell"]).filter("smallest <= largest")
    replicated_df = with_columns(candidates, {"block": block_expr}).selectExpr(
        "*", f"explode({met_blocks}) AS other"
    )
    tiles = with_columns(
        replicated_df, {"low": "least(block, other)", "high": "greatest(block, other)"}
    )
    return tiles.drop(
        "smallest", "largest", "closed_camp", "n_closed", "n_open", "other"
    )


def _search_tiles(
    placed: DataFrame, cells: DataFrame, met_blocks: str, percent: int
) -> DataFrame:
    """Search all tiles for links. Each tile returns one row per node rather than one per matching pair."""
    tiles = _tiles(placed, cells, met_blocks)
    grouped = tiles.repartition(
        get_shuffle_partitions(placed), "cell", "low", "high"
    ).groupBy("cell", "low", "high")
    schema = "node bigint, root bigint, n_links bigint"
    return stored(grouped.applyInArrow(lambda tile: search_tile(tile, percent), schema))


def _aggregate_by_node(links: DataFrame, roots: DataFrame) -> DataFrame:
    degrees = aggregate(links, ["node"], {"n_links": "sum(n_links)"})
    return degrees.join(roots, "node", "left").selectExpr(
        "node", "nvl(root, node) AS root", "n_links"
    )

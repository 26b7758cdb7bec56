"""Connected components by iterative graph contraction.

Each iteration merges every node into its minimum neighbor and rewrites the edges between the merged nodes.
Randomizing the node order per iteration removes a constant fraction of the nodes in expectation, so even
a long chain converges in O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each iteration is materialized to truncate the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import join_lookup
from tallyhouse.storage.scratch import materialize, create_scratch_folder, scratch_scope


def with_component(
    nodes: DataFrame, links: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add a component ID that two nodes share if and only if they are transitively connected by shared links.

    Args:
        nodes: One row per value of ``id_col``.
        links: Columns ``id_col`` and ``link``. Nodes with the same link are connected; null links are ignored.
        output_col: Column for the component ID, which is the ID of one of the component's nodes.
    """
    output_dir = create_scratch_folder(nodes.sparkSession)
    with scratch_scope(nodes.sparkSession):
        roots = materialize(
            _find_component_roots(
                _build_star_edges(links.select(col(id_col).alias("node"), "link"))
            ),
            output_dir,
        )
    return _replace_with_leader(
        nodes.withColumn(output_col, col(id_col)), output_col, roots
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node that has an edge to the root of its component."""
    edges = materialize(edges)
    leader_mappings = [materialize(_select_leaders(edges, seed=0))]
    while not (
        edges := materialize(_contract_edges(edges, leader_mappings[-1]))
    ).isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(edges, seed=len(leader_mappings)))
        )
    roots = leader_mappings.pop()
    while leader_mappings:
        roots = _replace_with_leader(leader_mappings.pop(), "leader", roots)
    return roots


def _build_star_edges(links: DataFrame) -> DataFrame:
    """Connect each link's nodes to its minimum node, producing n - 1 edges instead of O(n^2) pairs."""
    links = links.filter(col("link").isNotNull())
    hubs = (
        links.groupBy("link")
        .agg(F.min("node").alias("a"), count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    return (
        join_lookup(links, hubs, "link", "inner")
        .select("a", col("node").alias("b"))
        .filter("a <> b")
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the minimum of the node and its neighbors in the order given by ``seed``."""

    def sort_key(node_col: str) -> Column:
        # The first iteration uses the natural order, so every star contracts into its hub in one step.
        return struct(
            (xxhash64(lit(seed), node_col) if seed else lit(0)).alias("draw"),
            col(node_col).alias("id"),
        )

    min_endpoint = least(sort_key("a"), sort_key("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("lower")
    )
    return endpoints.groupBy("node").agg(F.min("lower")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    contracted = _replace_with_leader(
        _replace_with_leader(edges, "a", leaders), "b", leaders
    ).filter("a <> b")
    return contracted.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _replace_with_leader(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace the node in ``node_col`` with its leader, if it has one."""
    replacements = leaders.filter("node <> leader").select(
        col("node").alias(node_col), col("leader").alias("_leader")
    )
    return (
        join_lookup(df, replacements, node_col)
        .withColumn(node_col, coalesce("_leader", node_col))
        .drop("_leader")
    )

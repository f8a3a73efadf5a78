"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps need only each node's smallest neighbour. It is computed as an aggregate and joined back to the edges, so no
task ever holds a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.tables import (
    Checkpoint,
    join_group_aggregates,
    aggregate_groups,
    store,
)
from wickline.sources.scratch import materialize


def _neighbourhoods(edges: DataFrame) -> Checkpoint:
    return store(aggregate_groups(edges, "node", F.min("neighbour").alias("smallest")))


def _large_star(edges_to_larger: DataFrame, neighbourhoods: Checkpoint) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and all its neighbours."""
    edges = join_group_aggregates(edges_to_larger, neighbourhoods, "node")
    return edges.selectExpr("neighbour as node", "least(node, smallest) as neighbour")


def _small_star(edges_to_smaller: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of these."""
    edges = join_group_aggregates(
        edges_to_smaller, _neighbourhoods(edges_to_smaller), "node"
    )
    return edges.selectExpr(
        "if(neighbour = smallest, node, neighbour) as node", "smallest as neighbour"
    ).distinct()


def connected_components(edges: DataFrame) -> Checkpoint:
    """Label each `node` with its `component`, the smallest node reachable from it. That root node itself is omitted.

    `edges` has two integer columns. Direction, duplicates, self-loops and edges with a null endpoint are ignored.
    """
    pairs = edges.toDF("one", "other").filter("one != other")
    edges_to_smaller = materialize(
        pairs.selectExpr(
            "greatest(one, other) as node", "least(one, other) as neighbour"
        )
    )
    while True:
        edges_to_larger = edges_to_smaller.selectExpr(
            "neighbour as node", "node as neighbour"
        )
        neighbourhoods = _neighbourhoods(edges_to_smaller.union(edges_to_larger))
        # Converged once the graph is a forest of stars: a node with a smaller neighbour has no other neighbours.
        if neighbourhoods.rows.filter("smallest < node and size > 1").isEmpty():
            return Checkpoint(
                edges_to_smaller.toDF("node", "component"), edges_to_smaller.count()
            )
        edges_to_smaller = materialize(
            _small_star(_large_star(edges_to_larger, neighbourhoods))
        )

"""Connected components, computed locally within a task or over a DataFrame of edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.operators.execution import checkpoint_with_metric
from hearsift.operators.forests import resolve_roots
from hearsift.operators.joins import salted_join


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with an edge from its smallest node to every other node."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[parent[non_roots]], nodes[non_roots]


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component`: the smallest node reachable from each `node` via `edges` (left, right).

    Each iteration hooks every node to its smallest neighbor and contracts the resulting trees. Two
    iterations at least halve a component; a star converges in one. Neighbors are only aggregated or
    joined with salting, so nodes may have arbitrarily high degree.
    """
    edges, num_edges = checkpoint_with_metric(
        edges.select("left", "right"), F.count("*")
    )
    max_tree_size, root_mappings = num_edges + 1, []
    while num_edges:
        endpoints = edges.withColumn("node", F.explode(F.array("left", "right")))
        parents = endpoints.groupBy("node").agg(
            F.min(F.least("left", "right")).alias("root")
        )
        roots = resolve_roots(parents, "node", "root")
        root_mappings.append(roots)
        contracted = edges.withColumn("edge", F.xxhash64("left", "right"))
        for endpoint in ("left", "right"):
            contracted = _relabel_with_roots(
                contracted, endpoint, roots, "edge", num_edges
            )
        cross_tree_edges = (
            contracted.drop("edge").where(F.col("left") != F.col("right")).distinct()
        )
        edges, num_edges = checkpoint_with_metric(cross_tree_edges, F.count("*"))

    nodes = nodes.withColumn("component", F.col("node"))
    if not root_mappings:
        return nodes
    # Compose the mappings in reverse order, since later iterations have far fewer nodes.
    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        roots = _relabel_with_roots(mapping, "root", roots, "node", max_tree_size)
    return _relabel_with_roots(nodes, "component", roots, "node", most_per_node=1)


def _relabel_with_roots(
    df: DataFrame, column: str, roots: DataFrame, spread_by: str, most_per_node: int
) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmatched nodes unchanged."""
    joined = salted_join(
        df, roots.toDF(column, "_root"), column, spread_by, "left", most_per_node
    )
    return joined.withColumn(column, F.coalesce("_root", column)).select(df.columns)

"""Find the root of each node in a forest stored as parent pointers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.operators.execution import checkpoint_with_metric
from hearsift.operators.joins import salted_join

# Each iteration doubles the distance covered, so only a cycle can reach this limit.
_MAX_ITERATIONS = 64


def resolve_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Replace `parent_col` with the root of each node's tree. A root is its own parent.

    Uses pointer jumping: each iteration points unresolved nodes at their grandparent, so a chain of
    length n takes about log2(n) iterations. Resolved nodes appear only on the lookup side of the
    join. The join handles skew, so a parent may have any number of children.
    """
    is_unresolved = ~F.col("_at_root")
    state, unresolved_count = checkpoint_with_metric(
        nodes.withColumn("_at_root", F.col(node_col) == F.col(parent_col)),
        F.count_if(is_unresolved),
    )
    for _ in range(_MAX_ITERATIONS):
        if not unresolved_count:
            return state.drop("_at_root")
        parent_lookup = state.select(node_col, parent_col, "_at_root").toDF(
            parent_col, "_next", "_next_is_root"
        )
        updated_nodes = (
            salted_join(
                state.where(is_unresolved),
                parent_lookup,
                parent_col,
                node_col,
                most_per_key=unresolved_count,
            )
            .withColumns(
                {parent_col: F.col("_next"), "_at_root": F.col("_next_is_root")}
            )
            .select(state.columns)
        )
        state, unresolved_count = checkpoint_with_metric(
            state.where(~is_unresolved).union(updated_nodes), F.count_if(is_unresolved)
        )
    raise ValueError(f"the pointers in {parent_col} form a cycle")

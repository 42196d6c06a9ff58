"""Resolve root nodes in parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.storage.scratch import checkpoint


def resolve_roots(edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node's ``root`` ancestor and its ``depth`` below that root.

    A node is a root if its parent is null, itself, or not a known node. Both columns are null for
    nodes that lead to a cycle. Uses pointer jumping: each iteration points unresolved nodes at
    their ancestor's ancestor, so the iteration count is logarithmic in the longest chain.
    """
    nodes = edges.select(F.col(node_col).alias(parent_col), F.lit(True).alias("_known"))
    is_root = F.col("_known").isNull() | (F.col(parent_col) == F.col(node_col))
    state = checkpoint(
        edges.join(nodes, parent_col, "left").select(
            node_col,
            F.when(is_root, F.col(node_col))
            .otherwise(F.col(parent_col))
            .alias("ancestor"),
            F.when(is_root, 0).otherwise(1).cast("long").alias("depth"),
            is_root.alias("settled"),
        )
    )

    # Each iteration resolves a node on every unfinished chain. If none resolves, the rest cycle.
    prev_unresolved = None
    n_unresolved = _count_unresolved(state)
    while n_unresolved and n_unresolved != prev_unresolved:
        state = checkpoint(_jump_pointers(state, node_col))
        prev_unresolved = n_unresolved
        n_unresolved = _count_unresolved(state)

    is_resolved = F.col("settled")
    return state.select(
        node_col,
        F.when(is_resolved, F.col("ancestor")).alias("root"),
        F.when(is_resolved, F.col("depth").cast("int")).alias("depth"),
    )


def _jump_pointers(state: DataFrame, node_col: str) -> DataFrame:
    ancestors = state.select(
        F.col(node_col).alias("ancestor"),
        F.struct("ancestor", "depth", "settled").alias("next"),
    )
    updated = (
        state.where(~F.col("settled"))
        .join(ancestors, "ancestor")
        .select(
            node_col,
            "next.ancestor",
            (F.col("depth") + F.col("next.depth")).alias("depth"),
            "next.settled",
        )
    )
    return state.where("settled").unionByName(updated).hint("rebalance")


def _count_unresolved(state: DataFrame) -> int:
    return state.where(~F.col("settled")).count()

"""Compute node depths in reference graphs in O(log depth) iterations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, lit, struct, when

from evenkeel.functions.expressions import is_true
from evenkeel.operators.frames import union_all
from evenkeel.operators.lookup import Lookup
from evenkeel.session import materialize

# An extra hop through a broadcast table is much cheaper than an extra iteration.
_SMALL_GRAPH_HOPS = 7
_POINTER_COLUMNS = ("root", "depth", "done")


def compute_chain_depths(edges_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ``depth`` and ``root`` of every ``node``, given at most one ``parent`` per node.

    A node is a root if its parent is null, itself or not a node in its group. Depth and root are null
    for nodes in a cycle and their descendants.

    Uses pointer jumping: each iteration replaces a node's ancestor pointer with that ancestor's own
    pointer, at least doubling the distance covered. Nodes that have reached their root are not rewritten.
    Once an iteration resolves no nodes, all remaining nodes must lead to a cycle.
    """
    node_lookup = Lookup.of(
        edges_df.select(
            *group_cols, col("node").alias("parent"), lit(True).alias("is_node")
        )
    )
    has_parent = is_true(col("is_node") & (col("parent") != col("node")))
    pointers_df = node_lookup.join_to(
        edges_df.select(*group_cols, "node", "parent"), [*group_cols, "parent"], "left"
    ).select(
        *group_cols,
        "node",
        when(has_parent, col("parent")).otherwise(col("node")).alias("root"),
        has_parent.cast("bigint").alias("depth"),
        (~has_parent).alias("done"),
    )
    resolved_dfs, total_size = [], 0
    while True:
        pointer_lookup = Lookup.of(pointers_df)
        resolved_dfs.append(pointer_lookup.rows.filter("done"))
        pointers_df = pointer_lookup.rows.filter(~col("done"))
        total_size = total_size + pointer_lookup.size
        if not pointer_lookup.rows.agg(bool_or("done") & ~bool_and("done")).first()[0]:
            return union_all(
                [*resolved_dfs, pointers_df.select(*group_cols, "node")]
            ).drop("done")
        all_pointers_df = union_all([*resolved_dfs, pointers_df]).select(
            *group_cols, "node", struct(*_POINTER_COLUMNS).alias("next")
        )
        ancestor_lookup = Lookup(
            all_pointers_df.withColumnRenamed("node", "root"), total_size
        )
        for _ in range(_SMALL_GRAPH_HOPS if ancestor_lookup.is_small else 1):
            depth = (col("depth") + col("next.depth")).alias("depth")
            joined_df = ancestor_lookup.join_to(
                pointers_df, [*group_cols, "root"], "left"
            )
            pointers_df = joined_df.select(
                *group_cols, "node", "next.root", depth, "next.done"
            )


def compute_longest_paths(edges_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ``depth`` of the longest path to a root for every ``node`` with an edge to a ``parent``.

    Depth is null for nodes in a cycle and their descendants. Each node selects one parent and switches
    whenever ``compute_chain_depths`` finds a deeper one. Depths only increase, so the loop terminates.
    """
    edges_df = materialize(edges_df.select(*group_cols, "node", "parent"))
    parents_df = edges_df.select(*group_cols, col("parent").alias("node"))
    selected_edges_df = (
        union_all([edges_df, parents_df])
        .groupBy(*group_cols, "node")
        .agg(F.max("parent").alias("parent"))
    )
    while True:
        depths_df = materialize(
            compute_chain_depths(selected_edges_df, group_cols).drop("root")
        )
        path_length = coalesce(col("depth").cast("double"), lit(float("inf")))
        parent_lookup = Lookup.of(
            depths_df.select(
                *group_cols,
                col("node").alias("parent"),
                (path_length + 1).alias("reach"),
            )
        )
        deepest_parent = F.max(struct("reach", "parent")).alias("best")
        deepest_parents_df = (
            parent_lookup.join_to(edges_df, [*group_cols, "parent"])
            .groupBy(*group_cols, "node")
            .agg(deepest_parent)
        )
        has_longer_path = is_true(col("best.reach") > path_length)
        parent = when(has_longer_path, col("best.parent")).otherwise(col("parent"))
        joined_df = selected_edges_df.join(depths_df, [*group_cols, "node"]).join(
            deepest_parents_df, [*group_cols, "node"], "left"
        )
        updated_df = materialize(
            joined_df.select(
                *group_cols,
                "node",
                "depth",
                parent.alias("parent"),
                has_longer_path.alias("new"),
            )
        )
        if updated_df.filter("new").isEmpty():
            return updated_df.filter(col("parent").isNotNull()).select(
                *group_cols, "node", "depth"
            )
        selected_edges_df = updated_df.select(*group_cols, "node", "parent")

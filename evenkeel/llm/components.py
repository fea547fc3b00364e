"""Connected components of a graph stored as a DataFrame of edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from evenkeel.llm.tasks import Columns, map_partitions
from evenkeel.operators.lookup import Lookup
from evenkeel.session import materialize

# Graphs with at most this many distinct edges are processed in a single task to avoid repeated shuffles.
MAX_SINGLE_TASK_EDGES = 10_000


def connected_components(
    input_edges: DataFrame, max_single_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest node, which is itself omitted.

    ``input_edges`` has two node columns. In each iteration a node takes its smallest neighbor as its parent;
    the edge to the parent is redirected to the grandparent, and every other edge to the parents of its
    endpoints (Liu and Tarjan, 2019). This converges to star graphs in a logarithmic number of iterations.
    To limit skew, high-degree nodes only go through partial aggregations and salted joins.
    """
    edges = _canonicalize_edges(
        input_edges.toDF("one", "other").withColumn("moved", lit(True))
    )
    if edges.count() <= max_single_task_edges:
        node_type = edges.schema["low"].dataType.simpleString()
        return materialize(
            map_partitions(
                edges.repartition(1),
                _merge_edges,
                f"node {node_type}, component {node_type}",
            ),
            "roots",
        )
    while not edges.filter("moved").isEmpty():
        parents = Lookup.of(edges.groupBy("high").agg(F.min("low").alias("above_high")))
        grandparents = Lookup(parents.rows.toDF("low", "above_low"), parents.size)
        joined = parents.join_to(grandparents.join_to(edges, ["low"], "left"), ["high"])
        is_parent_edge = col("low") == col("above_high")
        updated_edges = joined.select(
            when(is_parent_edge, col("high")).otherwise(col("above_high")).alias("one"),
            coalesce("above_low", "low").alias("other"),
            (~is_parent_edge | col("above_low").isNotNull()).alias("moved"),
        )
        edges = _canonicalize_edges(updated_edges)
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def rank_nodes(nodes: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct nodes and each input node's zero-based dense rank. Nodes may be structs."""
    values = [
        tuple(node.values()) if isinstance(node, dict) else node
        for node in nodes.to_pylist()
    ]
    rank_by_value = {value: rank for rank, value in enumerate(sorted(set(values)))}
    ranks = np.array([rank_by_value[value] for value in values], np.int64)
    return nodes.take(np.unique(ranks, return_index=True)[1]), ranks


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("one", "other").alias("high"), least("one", "other").alias(
        "low"
    )
    return materialize(
        edges.filter("one != other")
        .groupBy(*endpoints)
        .agg(bool_or("moved").alias("moved")),
        "edges",
    )


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if batches := list(batches):
        nodes, endpoints = rank_nodes(
            pa.concat_arrays(
                [batch[name] for name in ("high", "low") for batch in batches]
            )
        )
        roots, (src, dst) = np.arange(len(nodes)), endpoints.reshape(2, -1)
        while (roots[src] != roots[dst]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[src], roots[dst]),
                np.minimum(roots[src], roots[dst]),
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield nodes.take(non_roots), nodes.take(roots[non_roots])

"""Load levels: a topological order for loading tables, or one table's rows, without violating foreign keys."""

from collections.abc import Sequence
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, get, when, zeroifnull

from evenkeel.functions.expressions import column
from evenkeel.operators.graph import compute_chain_depths, compute_longest_paths
from evenkeel.operators.lookup import Lookup
from evenkeel.plans.copies import DESTINATION
from evenkeel.session import materialize

MAX_REFERENCES_PER_TASK = 100_000

_DATABASE_KEY = ["db_name"]


def compute_table_load_levels(
    catalog_df: DataFrame, max_references_per_task: int = MAX_REFERENCES_PER_TASK
) -> DataFrame:
    """Return every destination table with its ``parent_count`` and ``load_level``.

    A table's level is one more than the highest level of the other tables it references, or null if it
    is in or downstream of a cycle. References are counted per database first: databases within the limit
    are topologically sorted in a single task, and larger ones with distributed joins.
    """
    columns_df = catalog_df.filter(col("side") == DESTINATION).select(
        "db_name",
        array("schema_name", "table_name").alias("node"),
        when(col("ref_table").isNotNull(), array("ref_schema", "ref_table")).alias(
            "parent"
        ),
    )
    table_lookup = Lookup.of(
        columns_df.select("db_name", col("node").alias("parent")).distinct()
    )
    references_df = columns_df.filter(col("parent") != col("node")).distinct()
    edges_df = materialize(
        table_lookup.join_to(references_df, ["db_name", "parent"]).select(
            *columns_df.columns
        )
    )

    oversized_dbs = Lookup.of(
        edges_df.groupBy("db_name")
        .count()
        .filter(col("count") > max_references_per_task)
    )
    if oversized_dbs.rows.isEmpty():
        depths_df = _compute_depths_per_database(edges_df)
    else:
        counted_edges_df = oversized_dbs.join_to(edges_df, _DATABASE_KEY, "left")
        small_graphs_df = counted_edges_df.filter("count IS NULL")
        large_graphs_df = counted_edges_df.filter("count IS NOT NULL")
        depths_df = _compute_depths_per_database(small_graphs_df).unionByName(
            compute_longest_paths(large_graphs_df, _DATABASE_KEY)
        )

    node_key = ["db_name", "node"]
    parent_counts_df = edges_df.groupBy(*node_key).agg(
        count("*").cast("int").alias("parent_count")
    )
    level = when(col("parent_count").isNull(), 0).otherwise(col("depth")).cast("int")
    joined_df = (
        table_lookup.rows.toDF(*node_key)
        .join(parent_counts_df, node_key, "left")
        .join(depths_df, node_key, "left")
    )
    return joined_df.select(
        "db_name",
        get("node", 0).alias("schema_name"),
        get("node", 1).alias("table_name"),
        zeroifnull("parent_count").alias("parent_count"),
        level.alias("load_level"),
    )


def compute_row_load_levels(
    df: DataFrame, group_cols: Sequence[str], key_col: str, parent_col: str
) -> DataFrame:
    """Return the ``load_level`` and the ``root_id`` (root ancestor) of every row of a self-referencing table."""
    edges_df = df.select(
        *group_cols, column(key_col).alias("node"), column(parent_col).alias("parent")
    )
    level = col("depth").cast("int").alias("load_level")
    return compute_chain_depths(edges_df, group_cols).select(
        *group_cols, col("node").alias(key_col), level, col("root").alias("root_id")
    )


def _compute_depths_per_database(edges_df: DataFrame) -> DataFrame:
    # A nested function is serialized by value, so executors do not need the package installed.
    def compute_depths(edges: pa.Table) -> pa.Table:
        sorter = TopologicalSorter()
        for edge in edges.to_pylist():
            sorter.add(tuple(edge["node"]), tuple(edge["parent"]))
        with suppress(CycleError):
            sorter.prepare()
        db_name = edges["db_name"][0].as_py()
        depth_rows = []
        for depth, ready_nodes in enumerate(iter(sorter.get_ready, ())):
            depth_rows += (
                {"db_name": db_name, "node": node, "depth": depth}
                for node in ready_nodes
            )
            sorter.done(*ready_nodes)
        return pa.Table.from_pylist(
            depth_rows, edges.schema.remove(2).append(pa.field("depth", pa.int64()))
        )

    grouped_by_db = edges_df.select("db_name", "node", "parent").groupBy("db_name")
    return grouped_by_db.applyInArrow(
        compute_depths, "db_name string, node array<string>, depth bigint"
    )

"""Mapping validation against the destination catalog, and table write order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    forall,
    inline,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from evenkeel.functions.expressions import first_match, let, named_struct
from evenkeel.functions.text import table_label
from evenkeel.plans.feeds import FeedPlan


def check_mappings(plan: FeedPlan) -> DataFrame:
    """Return one row per mapping and listed table, with its ``problem``, if any, and its write order.

    The problems are ``missing_table``, ``cycle`` (in or downstream of a foreign key cycle) and
    ``no_primary_key``. Upserts run parents first, with ties broken by listed order (``upsert_rank``);
    deletes run in reverse (``delete_rank``). Both ranks are null for a mapping with a missing table or a cycle.
    Self-references and references to unlisted tables are ignored. No table is modified.
    """
    definitions_df = (
        plan.listed_columns()
        .groupBy("db_name", "table_label")
        .agg(
            bool_or(col("pk_position").isNotNull()).alias("has_key"),
            collect_set(table_label("ref_schema", "ref_table")).alias("parents"),
        )
    )
    table_struct = struct(
        "list_position",
        "table_label",
        "has_key",
        coalesce("parents", array()).alias("parents"),
    )
    per_mapping_df = (
        plan.listed.join(definitions_df, ["db_name", "table_label"], "left")
        .groupBy("mapping_id")
        .agg(sort_array(collect_list(table_struct)).alias("tables"))
        .withColumn("taken", _topological_sort(col("tables")))
    )
    all_tables_exist = forall("tables", lambda table: table["has_key"].isNotNull())
    is_ordered = (all_tables_exist & (size("taken") == size("tables"))).alias(
        "is_ordered"
    )
    rank = array_position("taken", col("table_label")).cast("int")
    problem = first_match(
        (col("has_key").isNull(), "missing_table"),
        (rank == 0, "cycle"),
        (~col("has_key"), "no_primary_key"),
    )
    return per_mapping_df.select(
        "mapping_id", "taken", is_ordered, inline("tables")
    ).select(
        "mapping_id",
        "table_label",
        "list_position",
        problem.alias("problem"),
        when(col("is_ordered"), rank).alias("upsert_rank"),
        when(col("is_ordered"), size("taken") + 1 - rank).alias("delete_rank"),
    )


def _topological_sort(tables: Column) -> Column:
    """Sort table labels with Kahn's algorithm, always emitting the first table with no pending parents."""

    def make_node(label: Column, parents: Column) -> Column:
        return named_struct(label=label, parents=parents)

    def emit_labels(state: Column, labels: Column) -> Column:
        remaining_nodes = F.filter(
            state["waiting"], lambda node: ~array_contains(labels, node["label"])
        )
        return named_struct(
            taken=concat(state["taken"], labels),
            waiting=transform(
                remaining_nodes,
                lambda node: make_node(
                    node["label"], array_except(node["parents"], labels)
                ),
            ),
        )

    def emit_next(state: Column, _: Column) -> Column:
        ready_nodes = F.filter(
            state["waiting"], lambda node: size(node["parents"]) == 0
        )
        return let(
            F.slice(ready_nodes["label"], 1, 1),
            lambda labels: emit_labels(state, labels),
        )

    def init_node(table: Column) -> Column:
        listed_parents = array_intersect(table["parents"], tables["table_label"])
        return make_node(
            table["table_label"], array_remove(listed_parents, table["table_label"])
        )

    initial_state = named_struct(
        taken=array(), waiting=transform(tables, init_node)
    ).cast(
        "struct<taken:array<string>,waiting:array<struct<label:string,parents:array<string>>>>"
    )
    return aggregate(tables, initial_state, emit_next)["taken"]

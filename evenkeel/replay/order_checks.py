"""Check whether a feed can be applied directly to constrained tables without foreign key violations.

Each child upsert is matched to its parent's latest preceding event. This as-of join is implemented by
sorting parent and child events into one timeline per parent key. Timelines are split into ranges to
handle skew, so a parent with frequent updates or many children is still distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from evenkeel.feed.changes import ARRIVAL_ORDER, TABLE_KEY
from evenkeel.feed.messages import UPSERT
from evenkeel.functions.expressions import first_match, is_true, named_struct
from evenkeel.operators.frames import union_all
from evenkeel.operators.lookup import Lookup
from evenkeel.operators.running import add_preceding_max
from evenkeel.plans.feeds import FeedPlan
from evenkeel.plans.tables import ForeignKey
from evenkeel.replay.events import ORDERING_COLUMNS
from evenkeel.session import materialize

_PARENT_KEY = ["mapping_id", "parent_label", "parent_id"]


def find_arrival_violations(
    events: DataFrame, plan: FeedPlan, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return the upserts whose parent row is missing when they are applied in arrival order.

    The ``reason`` is ``deleted``, ``not_yet`` (the parent is upserted later) or ``never``.
    """
    timeline_df = _build_timeline(events, plan, foreign_keys, ["arrival"])
    upserted_parents_df = (
        timeline_df.filter(~col("is_child") & col("is_upsert"))
        .select(*_PARENT_KEY)
        .distinct()
    )
    violations_df = Lookup.of(
        upserted_parents_df.withColumn("comes", lit(True))
    ).join_to(_add_parent_state(timeline_df).filter("is_absent"), _PARENT_KEY, "left")
    reason = first_match(
        (col("parent").isNotNull(), "deleted"), (col("comes"), "not_yet")
    ).otherwise("never")
    return violations_df.select(
        *ARRIVAL_ORDER, *TABLE_KEY, "parent_id", reason.alias("reason")
    )


def compare_orderings(
    events: DataFrame, plan: FeedPlan, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count failing upserts in each ordering, and those batch order fixes (``cured``), per mapping and child table."""
    checks_df = _add_parent_state(
        _build_timeline(events, plan, foreign_keys, list(ORDERING_COLUMNS))
    )
    violation_flags = (
        bool_or(col("is_absent") & (col("order") == ordering)).alias(ordering)
        for ordering in ORDERING_COLUMNS
    )
    # Every upsert already has an arrival-order row, so passing batch-order rows can be filtered out.
    return (
        checks_df.filter((col("order") == "arrival") | col("is_absent"))
        .groupBy(*TABLE_KEY, *ARRIVAL_ORDER)
        .agg(*violation_flags)
        .groupBy(*TABLE_KEY)
        .agg(
            count("*").alias("upserts"),
            *(
                count_if(ordering).alias(f"{ordering}_violations")
                for ordering in ORDERING_COLUMNS
            ),
            count_if(col("arrival") & ~col("batch")).alias("cured"),
            F.min(when(col("batch"), col("request_seq"))).alias("first_failing_seq"),
        )
    )


def _build_timeline(
    events: DataFrame,
    plan: FeedPlan,
    foreign_keys: Sequence[ForeignKey],
    orderings: Sequence[str],
) -> DataFrame:
    """Explode each event into one row per ordering and role: as a parent, and as a child for each foreign key."""
    is_upsert = col("op") == UPSERT
    roles = [
        _role_struct(label, _referenced_key_value(plan, label), is_child=False)
        for label in dict.fromkeys(fk.parent for fk in foreign_keys)
    ]
    roles += [
        _role_struct(
            fk.parent,
            when(is_upsert, _column_value(plan, fk.child, fk.column)),
            is_child=True,
        )
        for fk in foreign_keys
    ]
    position_cols = [ORDERING_COLUMNS[ordering] for ordering in orderings]
    exploded_df = events.select(
        *TABLE_KEY,
        *ARRIVAL_ORDER,
        *position_cols,
        is_upsert.alias("is_upsert"),
        inline(array(*roles)),
    )
    materialized_df = materialize(exploded_df.dropna(subset="parent_id"))
    timeline_dfs = (
        materialized_df.withColumns(
            {"order": lit(ordering), "position": col(ORDERING_COLUMNS[ordering])}
        )
        for ordering in orderings
    )
    return union_all(timeline_dfs).drop(*position_cols)


def _role_struct(parent_label: str, parent_id: Column, is_child: bool) -> Column:
    return named_struct(
        parent_label=lit(parent_label), parent_id=parent_id, is_child=lit(is_child)
    )


def _column_value(plan: FeedPlan, label: str, column_name: str) -> Column:
    """Return the column's value for events of the given table, or null for events of other tables."""
    tables = (
        table for table in plan.tables_labelled(label) if column_name in table.cells
    )
    return first_match(
        *((plan.is_of(table), table.cells[column_name].value()) for table in tables)
    )


def _referenced_key_value(plan: FeedPlan, label: str) -> Column:
    """Return the value that foreign keys reference: the first key column in each destination's table definition."""
    tables = (table for table in plan.require_tables(label) if table.key)
    return first_match(
        *((plan.is_of(table), table.cells[table.key[0]].value()) for table in tables)
    )


def _add_parent_state(timeline_df: DataFrame) -> DataFrame:
    """Return child rows with the latest preceding ``parent`` event and an ``is_absent`` flag for missing parents."""
    order_cols = ["request_seq", "position"]
    parent_event = when(~col("is_child"), struct(*order_cols, "is_upsert"))
    # Most timelines share a key prefix. A leading hash avoids comparing those strings when partitioning and sorting.
    hashed_df = timeline_df.withColumn("_lead", F.hash("order", *_PARENT_KEY))
    children_df = add_preceding_max(
        hashed_df,
        ["_lead", "order", *_PARENT_KEY],
        order_cols,
        {"parent": parent_event},
    ).filter("is_child")
    return children_df.drop("_lead").withColumn(
        "is_absent", ~is_true(col("parent.is_upsert"))
    )

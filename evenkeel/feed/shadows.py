"""Shadow tables: the latest state of each listed table, derived solely from the change feed.

A shadow table has the destination's columns, types and not-null constraints but no foreign keys, unique
constraints or generated expressions, so changes can be applied in any order. Each stored row records the
arrival position of its event, and deleted keys leave a tombstone. A late or duplicate request
therefore neither overwrites newer rows nor restores deleted ones.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from evenkeel.feed.changes import (
    ARRIVAL_ORDER,
    EVENT_POS_COLUMN,
    ROW_KEY,
    REQUEST_SEQ_COLUMN,
    TABLE_KEY,
    prepare_merge_rows,
    get_keyed_row_changes,
    get_table_changes,
    to_typed_rows,
)
from evenkeel.feed.messages import UPSERT
from evenkeel.functions.expressions import first_match, in_range, is_in, quoted
from evenkeel.operators.frames import union_all
from evenkeel.operators.keyed import (
    DELETED,
    latest_per_key,
    latest_per_long_key,
    semi_join_keys,
)
from evenkeel.plans.feeds import FeedPlan
from evenkeel.plans.tables import FeedTable
from evenkeel.session import materialize
from evenkeel.sources.store import Commit, Snapshot, TableStore

# The active rows of each table, including mapping_id. A table missing from the dict has no rows.
Shadows = dict[FeedTable, DataFrame]

_LAYOUTS_KEY = "shadow_layouts"


def get_shadow_table_name(table: FeedTable) -> str:
    """Return the name of the shadow table in the store."""
    return f"shadow/{table.name}"


def get_shadow_key_columns(table: FeedTable) -> list[str]:
    """Return the columns that identify a stored row. Without a primary key, each event is a separate row."""
    return (
        [*table.key, "mapping_id"]
        if table.key
        else [REQUEST_SEQ_COLUMN, EVENT_POS_COLUMN]
    )


def create_shadows(commit: Commit, plan: FeedPlan) -> None:
    """Create an empty shadow table for each listed table in the destination, unless one already exists.

    A changed definition is rejected until ``redefine_shadows`` has run. Otherwise its shadow table would
    start empty, and the next reconcile pass would delete every row in the destination.
    """
    for (_, table), mapping_ids in _find_changed_layouts(commit.base, plan).items():
        raise ValueError(
            f"columns or key of {table.label} in {mapping_ids[0]} differ from its stored shadow"
        )
    _record_layouts(commit, plan)


def redefine_shadows(store: TableStore, plan: FeedPlan) -> Snapshot:
    """Migrate shadow tables whose definition has changed, preserving all rows and tombstones.

    Columns may be reordered, dropped or made nullable. Any other schema change is rejected, because
    the stored rows would no longer match the result of replaying the feed.
    """
    commit = store.begin("redefine")
    changed_layouts = _find_changed_layouts(commit.base, plan)
    base = commit.base
    _record_layouts(commit, plan)
    for (old_name, table), mapping_ids in changed_layouts.items():
        old_schema = StructType.fromJson(base.tables[old_name].schema)
        compatible_fields = [*old_schema, *old_schema.toNullable()]
        if base.tables[old_name].key != get_shadow_key_columns(table) or any(
            spec.field not in compatible_fields for spec in table.columns
        ):
            raise ValueError(
                f"{table.label} in {mapping_ids[0]} has changed too much: load its feed anew"
            )
        to_migrate_df = base.latest(old_name).filter(is_in("mapping_id", mapping_ids))
        commit.append(
            get_shadow_table_name(table),
            to_migrate_df.select(*map(quoted, _build_shadow_schema(table).names)),
        )
    for old_name in {old_name for old_name, _ in changed_layouts}:
        migrated_ids = [
            mapping_id
            for (name, _), mapping_ids in changed_layouts.items()
            if name == old_name
            for mapping_id in mapping_ids
        ]
        commit.replace(
            old_name, base.latest(old_name).filter(~is_in("mapping_id", migrated_ids))
        )
    return commit.publish()


def _find_changed_layouts(
    snapshot: Snapshot, plan: FeedPlan
) -> dict[tuple[str, FeedTable], list[str]]:
    """Return the mappings whose stored layout differs from the plan, keyed by (old table name, new definition)."""
    layouts = snapshot.notes.get(_LAYOUTS_KEY, {})
    changed_layouts = defaultdict(list)
    for table in plan.tables:
        for mapping_id in table.constraints:
            if (
                stored_name := layouts.get(f"{mapping_id}/{table.label}", table.name)
            ) != table.name:
                changed_layouts[f"shadow/{stored_name}", table].append(mapping_id)
    return changed_layouts


def _record_layouts(commit: Commit, plan: FeedPlan) -> None:
    for table in plan.tables:
        commit.create(
            get_shadow_table_name(table),
            _build_shadow_schema(table),
            get_shadow_key_columns(table),
            (REQUEST_SEQ_COLUMN, EVENT_POS_COLUMN),
        )
    layouts = {
        f"{mapping_id}/{table.label}": table.name
        for table in plan.tables
        for mapping_id in table.constraints
    }
    commit.note(_LAYOUTS_KEY, commit.base.notes.get(_LAYOUTS_KEY, {}) | layouts)


def _build_shadow_schema(table: FeedTable) -> StructType:
    metadata_schema = StructType.fromDDL(
        f"mapping_id string, {REQUEST_SEQ_COLUMN} bigint, {EVENT_POS_COLUMN} int, {DELETED} boolean"
    )
    return StructType([*metadata_schema, *(spec.field for spec in table.columns)])


def read_shadows(snapshot: Snapshot, tables: Iterable[FeedTable]) -> Shadows:
    """Read the shadow table of each given table, skipping those without data."""
    return {
        table: snapshot.read(get_shadow_table_name(table))
        for table in tables
        if snapshot.has_data(get_shadow_table_name(table))
    }


def read_shadow(snapshot: Snapshot, plan: FeedPlan, label: str) -> DataFrame:
    """Read one table's shadow rows across all mappings that list it."""
    return union_all(
        snapshot.read(get_shadow_table_name(table))
        for table in plan.require_tables(label)
    )


def get_changed_keys(
    old_snapshot: Snapshot, new_snapshot: Snapshot, plan: FeedPlan
) -> dict[FeedTable, DataFrame]:
    """Return the keys that may have changed between two snapshots, per table. Unchanged tables are omitted."""
    return {
        table: new_snapshot.written_since(
            old_snapshot, get_shadow_table_name(table)
        ).select(*map(quoted, get_shadow_key_columns(table)))
        for table in plan.tables
        if new_snapshot.tables.get(get_shadow_table_name(table))
        != old_snapshot.tables.get(get_shadow_table_name(table))
    }


def materialize_latest_changes(validated_df: DataFrame) -> DataFrame:
    """Materialize the latest accepted change per key in scratch storage, using one shuffle for all tables."""
    changes_df = get_keyed_row_changes(validated_df).select(
        *ROW_KEY, *ARRIVAL_ORDER, "op", "cells"
    )
    return materialize(
        latest_per_long_key(changes_df, "table_no", [*TABLE_KEY, "key"], ARRIVAL_ORDER)
    )


def build_shadows_from_changes(latest_changes_df: DataFrame, plan: FeedPlan) -> Shadows:
    """Build keyed shadow tables from ``materialize_latest_changes`` output, for reports that need no store."""
    upserts_df = latest_changes_df.filter(col("op") == UPSERT)
    non_empty_tables = (
        plan.tables[table_no]
        for table_no in sorted(upserts_df.agg(collect_set("table_no")).first()[0])
    )
    return {
        table: to_typed_rows(upserts_df, plan, table, "mapping_id")
        for table in non_empty_tables
    }


class ShadowTimeline:
    """Point-in-time views of one table's shadow rows, built in a single pass over a captured feed.

    ``cutoffs`` are ascending arrival times; the last may be None, meaning the end of the feed. Only the
    latest change per key before each cutoff is kept, so a hot key is deduplicated only once.
    """

    def __init__(
        self,
        requests_df: DataFrame,
        plan: FeedPlan,
        label: str,
        cutoffs: Sequence[datetime | None],
    ):
        received_at = col("received_at")
        cutoff_index = first_match(
            *(
                (in_range(received_at, None, cutoff), index)
                for index, cutoff in enumerate(cutoffs)
            )
        )
        changes_df = get_table_changes(requests_df, plan, label).withColumn(
            "_step", cutoff_index
        )
        self._changes = {}
        for table in plan.require_tables(label):
            rows_df = prepare_merge_rows(changes_df, plan, table, "db_name", "_step")
            self._changes[table] = materialize(
                latest_per_key(
                    rows_df,
                    [*get_shadow_key_columns(table), "_step"],
                    (REQUEST_SEQ_COLUMN, EVENT_POS_COLUMN),
                )
            )

    def at(self, cutoff_index: int, keys: DataFrame | None = None) -> DataFrame:
        """Return the rows, including db_name, as of a zero-based cutoff index, optionally filtered to ``keys``."""
        table_dfs = []
        for table, changes_df in self._changes.items():
            rows_df = changes_df.filter(col("_step") <= cutoff_index)
            latest_df = latest_per_key(
                rows_df if keys is None else semi_join_keys(rows_df, keys),
                get_shadow_key_columns(table),
                (REQUEST_SEQ_COLUMN, EVENT_POS_COLUMN),
            )
            table_dfs.append(
                latest_df.filter(~col(DELETED)).drop(
                    "mapping_id", "_step", REQUEST_SEQ_COLUMN, EVENT_POS_COLUMN, DELETED
                )
            )
        return union_all(table_dfs)

"""Repair destination tables from a row diff, updating only mismatched values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from evenkeel.functions.expressions import (
    all_of,
    column,
    is_true,
    named_struct,
    translate,
)
from evenkeel.operators.diff import (
    DELETE,
    EXTRANEOUS,
    INSERT,
    MATCHING,
    MISMATCHING,
    MISSING,
    UPDATE,
    differences,
)
from evenkeel.operators.frames import union_all
from evenkeel.operators.keyed import DELETED, apply_changes, semi_join_keys
from evenkeel.plans.copies import DESTINATION, SOURCE, CopiedTable
from evenkeel.sources.store import Snapshot, TableStore

ACTIONS = {MISSING: INSERT, MISMATCHING: UPDATE, EXTRANEOUS: DELETE}

_VERSION = "_version"


def plan_repair(table: CopiedTable) -> DataFrame:
    """Build a repair plan with one ``action`` per differing key and the ``changed_columns`` for updates.

    ``new_values`` holds the source values converted to the destination types. Generated columns are excluded.
    """
    rules = table.comparisons(with_generated=False)
    return differences(table.pairs(with_generated=False)).select(
        lit(table.label).alias("table_label"),
        *map(column, table.row_key),
        translate(col("kind"), ACTIONS).alias("action"),
        col("mismatching_columns").alias("changed_columns"),
        named_struct(
            **{name: rule.convert(col(SOURCE)[name]) for name, rule in rules.items()}
        ).alias("new_values"),
    )


def apply_repair(table: CopiedTable, plan: DataFrame) -> DataFrame:
    """Return the destination with a repair plan applied, preserving its columns and types.

    The operation is idempotent. Inserted rows have nulls in columns excluded from the comparison,
    and generated columns are recomputed.
    """
    destination = table.read(DESTINATION)
    steps = plan.select(struct("*").alias("_step"))
    step = col("_step")
    action = col("_step.action")
    compared_cols = plan.schema["new_values"].dataType.names

    def resolve_value(name: str) -> Column:
        if name in table.row_key:
            return coalesce(column(name), step[name])
        if name not in compared_cols:
            return column(name)
        use_new_value = (action == INSERT) | array_contains(
            step["changed_columns"], name
        )
        return when(use_new_value, step["new_values"][name]).otherwise(column(name))

    # The plan is usually small. Unlike a full join, a left join can broadcast it and avoid shuffling the table.
    existing = destination.join(
        steps, all_of(column(name) == step[name] for name in table.row_key), "left"
    )
    merged = union_all(
        [existing.filter(~is_true(action != UPDATE)), steps.filter(action == INSERT)]
    )
    repaired = merged.select(
        *(
            resolve_value(field.name).cast(field.dataType).alias(field.name)
            for field in destination.schema
        )
    )
    generated_cols = {
        name: expr(sql).cast(destination.schema[name].dataType)
        for name, sql in table.generated.items()
    }
    return repaired.withColumns(generated_cols)


def repair_stored_tables(
    store: TableStore, tables: Sequence[CopiedTable], paths: Mapping[str, str]
) -> DataFrame:
    """Plan and apply repairs to the stored copy of each table, then verify the result.

    The base files at ``paths`` are never modified: only changed rows are written, as upserts to a change
    table. Plans and changes are each committed atomically, so an interrupted repair is safe to rerun.
    Returns the action counts, ``rows_after`` and ``differences_after`` for each database and table.
    """
    commit = store.begin("adopt")
    for table in tables:
        commit.adopt(
            _stored_table_name("rows", table),
            paths[table.label],
            table.read(DESTINATION).schema,
        )
    base_snapshot = commit.publish()

    commit = base_snapshot.begin("plan repair")
    for table in tables:
        commit.replace(
            _stored_table_name("plan", table),
            plan_repair(_stored(table, base_snapshot)),
        )
    plan_snapshot = commit.publish()

    commit = plan_snapshot.begin("repair")
    for table in tables:
        changes = _changes(
            _stored(table, plan_snapshot),
            plan_snapshot.read(_stored_table_name("plan", table)),
        )
        versioned_changes = changes.withColumn(_VERSION, lit(plan_snapshot.version))
        commit.upsert(
            _stored_table_name("changes", table),
            versioned_changes,
            table.row_key,
            [_VERSION],
        )
    return _build_repair_report(commit.publish(), tables)


def read_repaired_table(snapshot: Snapshot, table: CopiedTable) -> DataFrame:
    """Read the stored copy of a table with all repairs in the snapshot applied."""
    base_df = snapshot.read(_stored_table_name("rows", table))
    changes_table = _stored_table_name("changes", table)
    if not snapshot.has_data(changes_table):
        return base_df
    return apply_changes(
        base_df, snapshot.latest(changes_table).drop(_VERSION), table.row_key
    )


def _stored_table_name(category: str, table: CopiedTable) -> str:
    return f"repair/{category}/{table.label}"


def _stored(table: CopiedTable, snapshot: Snapshot) -> CopiedTable:
    return table.with_destination(read_repaired_table(snapshot, table))


def _changes(table: CopiedTable, plan: DataFrame) -> DataFrame:
    """Return the full repaired row or a tombstone for each key in the plan."""
    key_cols = [column(name) for name in table.row_key]
    filtered_table = table.with_destination(
        semi_join_keys(table.read(DESTINATION), plan.select(*key_cols))
    )
    tombstones = plan.filter(col("action") == DELETE).select(
        *key_cols, lit(True).alias(DELETED)
    )
    return union_all(
        [apply_repair(filtered_table, plan).withColumn(DELETED, lit(False)), tombstones]
    )


def _build_repair_report(
    snapshot: Snapshot, tables: Sequence[CopiedTable]
) -> DataFrame:
    report_inputs = []
    for table in tables:
        repaired_pairs = _stored(table, snapshot).pairs(with_generated=False)
        report_inputs.append(
            repaired_pairs.select(
                "db_name", lit(table.label).alias("table_label"), "kind"
            )
        )
        plan = snapshot.read(_stored_table_name("plan", table))
        report_inputs.append(
            plan.select("db_name", "table_label", "action", "changed_columns")
        )
    action, kind = col("action"), col("kind")
    return (
        union_all(report_inputs)
        .groupBy("db_name", "table_label")
        .agg(
            count_if(action == INSERT).alias("inserted"),
            count_if(action == UPDATE).alias("updated"),
            zeroifnull(F.sum(array_size("changed_columns"))).alias("cells_updated"),
            count_if(action == DELETE).alias("deleted"),
            count_if(kind != MISSING).alias("rows_after"),
            count_if(kind != MATCHING).alias("differences_after"),
        )
    )

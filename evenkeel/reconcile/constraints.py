"""Validate shadow tables against the destination's constraints before writing."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    inline,
    lit,
    pmod,
    shiftright,
    sort_array,
    when,
)

from evenkeel.feed.shadows import Shadows
from evenkeel.functions.expressions import column, is_in, is_true, literal, named_struct
from evenkeel.functions.values import key_text, value_text
from evenkeel.operators.frames import create_empty_df, union_all
from evenkeel.operators.keyed import semi_join_keys
from evenkeel.operators.lookup import Lookup
from evenkeel.plans.feeds import FeedPlan
from evenkeel.plans.tables import FeedTable, ForeignKey

KEY_LIST_CHUNKS = 256

_COLUMN_KEY = ["mapping_id", "table_label", "column_name"]
_VALUE_KEY = ["value_text", *_COLUMN_KEY]
_PARENT_KEY = ["value_text", "parent_label", "mapping_id"]
_DELETED_PARENT_KEY = ["db_name", "parent_label", "parent_id"]
_CHECKED_VALUES_SCHEMA = "mapping_id string, table_label string, key_text string, column_name string, parent_label string, value_text string"


class _ConstraintCheck(NamedTuple):
    """A unique or foreign key check on one column, and the mappings it applies to."""

    column_name: str
    mapping_ids: list[str]
    parent_label: str | None = None


class RecentChanges(NamedTuple):
    """Mappings whose shadows previously passed validation, and the keys changed in each table since then.

    Any new violation must involve a changed key, so only the affected values are shuffled.
    """

    mapping_ids: Collection[str]
    keys: Mapping[FeedTable, DataFrame]

    def rows_of(self, shadows: Shadows) -> Shadows:
        return {
            table: semi_join_keys(shadows[table], keys)
            for table, keys in self.keys.items()
            if table in shadows
        }

    def narrow(
        self, values: DataFrame, candidates: DataFrame, on: list[str]
    ) -> DataFrame:
        """Filter previously validated mappings to the candidate values, keeping all values of other mappings."""
        is_validated = is_in("mapping_id", self.mapping_ids)
        return values.filter(~is_validated).unionByName(
            values.filter(is_validated).join(candidates, on, "left_semi")
        )


def find_duplicate_values(
    shadows: Shadows, plan: FeedPlan, recent: RecentChanges | None = None
) -> DataFrame:
    """Return the duplicate values in unique columns, with their ``row_count``."""
    values = _select_unique_column_values(shadows, plan)
    if recent:
        values = recent.narrow(
            values,
            _select_unique_column_values(recent.rows_of(shadows), plan),
            _VALUE_KEY,
        )
    return (
        values.groupBy(*_VALUE_KEY)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def find_unique_violations(shadows: Shadows, plan: FeedPlan) -> DataFrame:
    """Return the result of ``find_duplicate_values`` with the sorted ``row_keys`` of the violating rows.

    Keys are collected only for duplicate values, in sorted chunks that are then merged.
    """
    duplicate_rows = Lookup.of(find_duplicate_values(shadows, plan)).join_to(
        _select_unique_column_values(shadows, plan), _VALUE_KEY
    )
    chunk_id = pmod(F.hash("key_text"), lit(KEY_LIST_CHUNKS))
    chunks = duplicate_rows.groupBy(*_VALUE_KEY, "row_count", chunk_id).agg(
        sort_array(collect_list("key_text")).alias("keys")
    )
    return chunks.groupBy(*_COLUMN_KEY, "value_text", "row_count").agg(
        sort_array(flatten(collect_list("keys"))).alias("row_keys")
    )


def find_missing_parents(
    shadows: Shadows, plan: FeedPlan, recent: RecentChanges | None = None
) -> DataFrame:
    """Return each foreign key value missing from the parent's shadow table, once per referencing column.

    Foreign keys are matched to parent keys in a single aggregation, so a parent with many children
    shuffles only one row per task.
    """
    parent_labels = {
        parent
        for table in plan.tables
        for _, parent in table.mappings_by(lambda constraints: constraints.references)
    }

    def select_parent_keys(tables: Mapping[FeedTable, DataFrame]) -> DataFrame:
        key_dfs = (
            df.select(key_text(df, table.key), lit(table.label), "mapping_id").toDF(
                *_PARENT_KEY
            )
            for table, df in tables.items()
            if table.label in parent_labels and len(table.key) == 1
        )
        return union_all(
            [
                create_empty_df(plan.spark, _CHECKED_VALUES_SCHEMA).select(
                    *_PARENT_KEY
                ),
                *key_dfs,
            ]
        )

    fk_values, parent_keys = _select_foreign_key_values(
        shadows, plan
    ), select_parent_keys(shadows)
    if recent:
        candidates = (
            _select_foreign_key_values(recent.rows_of(shadows), plan)
            .select(*_PARENT_KEY)
            .union(select_parent_keys(recent.keys))
        )
        fk_values, parent_keys = (
            recent.narrow(values, candidates, _PARENT_KEY)
            for values in (fk_values, parent_keys)
        )
    return _find_unmatched_references(fk_values, parent_keys, plan)


def find_orphans(shadows: Shadows, plan: FeedPlan) -> DataFrame:
    """Return the shadow rows whose foreign key to a listed table has no matching parent row."""
    return Lookup.of(find_missing_parents(shadows, plan).select(*_VALUE_KEY)).join_to(
        _select_foreign_key_values(shadows, plan), _VALUE_KEY
    )


def compute_delete_effects(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    foreign_keys: Sequence[ForeignKey],
    delete_conditions: Mapping[str, Column],
) -> DataFrame:
    """Compute the ON DELETE effect on rows that directly reference a deleted row.

    ``delete_conditions`` holds a predicate per table. The ``effect`` is ``cascade``, ``set_null`` or, for
    ``restrict`` and ``no_action``, ``block``. Rows that match a delete condition themselves are excluded.
    """

    def is_deleted(label: str) -> Column:
        return (
            is_true(delete_conditions[label])
            if label in delete_conditions
            else lit(False)
        )

    deleted_parents = union_all(
        tables[label]
        .filter(is_deleted(label))
        .select("db_name", lit(label), keys[label][0])
        .toDF(*_DELETED_PARENT_KEY)
        for label in sorted({fk.parent for fk in foreign_keys})
    )
    children = union_all(
        tables[fk.child]
        .filter(~is_deleted(fk.child))
        .select(
            "db_name",
            lit(fk.child).alias("table_label"),
            key_text(tables[fk.child], keys[fk.child]).alias("key_text"),
            lit(
                fk.on_delete if fk.on_delete in ("cascade", "set_null") else "block"
            ).alias("effect"),
            lit(fk.parent).alias("parent_label"),
            column(fk.column).alias("parent_id"),
        )
        for fk in foreign_keys
    )
    return (
        Lookup.of(deleted_parents)
        .join_to(children, _DELETED_PARENT_KEY)
        .select("db_name", "table_label", "key_text", "effect", "parent_id")
    )


def _find_unmatched_references(
    fk_values: DataFrame, parent_keys: DataFrame, plan: FeedPlan
) -> DataFrame:
    """Return the distinct references with no parent, tracking each value's referencing columns in a bitmask."""
    table_references = (
        (table, table.mappings_by(lambda constraints: constraints.references))
        for table in plan.tables
    )
    fk_columns = sorted(
        {
            (table.label, name)
            for table, references in table_references
            for name, _ in references
        }
    )
    bit_indexes = defaultdict(dict)
    for index, (label, name) in enumerate(fk_columns):
        bit_indexes[label][name] = index
    bit_index = literal(bit_indexes, "map<string,map<string,int>>")[col("table_label")][
        col("column_name")
    ]
    bitmask_exprs = (
        f"bit_or(if(place div 64 = {word_index}, shiftleft(1L, place % 64), 0L))"
        for word_index in range(len(fk_columns) // 64 + 1)
    )
    unmatched = (
        union_all(
            [fk_values.select(*_PARENT_KEY, bit_index.alias("place")), parent_keys]
        )
        .groupBy(*_PARENT_KEY)
        .agg(
            bool_or(col("place").isNull()).alias("is_present"),
            array(*map(expr, bitmask_exprs)).alias("words"),
        )
        .filter("NOT is_present")
    )

    def is_bit_set(_: Column, index: Column) -> Column:
        return bit_get(get("words", shiftright(index, 6)), index % 64) == 1

    column_structs = [
        {"table_label": label, "column_name": name} for label, name in fk_columns
    ]
    referencing_columns = F.filter(
        literal(column_structs, "array<struct<table_label:string,column_name:string>>"),
        is_bit_set,
    )
    return unmatched.select(*_PARENT_KEY, inline(referencing_columns)).select(
        *_PARENT_KEY, "table_label", "column_name"
    )


def _select_unique_column_values(shadows: Shadows, plan: FeedPlan) -> DataFrame:
    def get_checks(table: FeedTable) -> Iterator[_ConstraintCheck]:
        for name, mapping_ids in table.mappings_by(
            lambda constraints: constraints.unique
        ).items():
            yield _ConstraintCheck(name, mapping_ids)

    return _select_checked_values(shadows, plan, get_checks)


def _select_foreign_key_values(shadows: Shadows, plan: FeedPlan) -> DataFrame:
    def get_checks(table: FeedTable) -> Iterator[_ConstraintCheck]:
        for (name, parent), mapping_ids in table.mappings_by(
            lambda constraints: constraints.references
        ).items():
            if mappings_with_parent := [
                mapping_id
                for mapping_id in mapping_ids
                if parent in plan.mappings[mapping_id].table_labels
            ]:
                yield _ConstraintCheck(name, mappings_with_parent, parent)

    return _select_checked_values(shadows, plan, get_checks)


def _select_checked_values(
    shadows: Shadows,
    plan: FeedPlan,
    get_checks: Callable[[FeedTable], Iterator[_ConstraintCheck]],
) -> DataFrame:
    """Unpivot the checked columns to one row per non-null value, scanning each keyed table once."""
    value_dfs = [create_empty_df(plan.spark, _CHECKED_VALUES_SCHEMA)]
    for table, df in shadows.items():
        value_structs = [
            named_struct(
                column_name=lit(name),
                parent_label=lit(parent).cast("string"),
                value_text=when(
                    table.among(mapping_ids),
                    value_text(column(name), df.schema[name].dataType),
                ),
            )
            for name, mapping_ids, parent in get_checks(table)
        ]
        if value_structs and table.key:
            id_columns = (
                lit(table.label).alias("table_label"),
                key_text(df, table.key).alias("key_text"),
            )
            value_dfs.append(
                df.select("mapping_id", *id_columns, inline(array(*value_structs)))
            )
    return union_all(value_dfs).filter(col("value_text").isNotNull())

"""Decode event values and validate them against their table schemas.

Table definitions are passed as data, so a single query plan decodes the events of all tables.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    col,
    concat,
    flatten,
    get,
    least,
    lit,
    map_from_arrays,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    StructField,
    StructType,
    TimestampType,
)

from evenkeel.feed.messages import DELETE, UPSERT, Fields, Step
from evenkeel.functions.expressions import (
    all_of,
    first_match,
    let,
    literal,
    named_struct,
)
from evenkeel.functions.values import SqlType, value_text
from evenkeel.functions.variants import as_json, as_object, restore_numbers
from evenkeel.plans.feeds import FeedPlan
from evenkeel.plans.tables import Cell, FeedTable, cells_field

_COLUMN_SPECS_TYPE = "array<array<struct<column_name:string,required:boolean>>>"
_DEFINITIONS_TYPE = (
    f"array<struct<key_columns:array<string>,wanted:map<string,{_COLUMN_SPECS_TYPE}>>>"
)


def column_types(plan: FeedPlan) -> tuple[SqlType, ...]:
    """Return the distinct column types of the configured tables. Each type has its own array in ``cells``."""
    return tuple(
        sorted(
            {spec.type for table in plan.tables for spec in table.columns}
            or {SqlType("text")}
        )
    )


def cells_type(types: Sequence[SqlType]) -> StructType:
    return StructType(
        [
            StructField(cells_field(sql_type), ArrayType(sql_type.spark_type))
            for sql_type in types
        ]
    )


def definitions(plan: FeedPlan) -> Column:
    """Return an array literal with the metadata that ``build_decoding_steps`` needs for each of ``plan.tables``."""
    types = column_types(plan)
    table_definitions = [
        {
            "key_columns": table.key,
            "wanted": {
                op: [_get_column_specs(table, sql_type, op) for sql_type in types]
                for op in (UPSERT, DELETE)
            },
        }
        for table in plan.tables
    ]
    return literal(table_definitions, _DEFINITIONS_TYPE)


def build_decoding_steps(types: Sequence[SqlType]) -> list[Step]:
    """Build the ``transform_events`` steps that decode an event using its table's schema.

    The steps read the request's ``table_nos`` and ``definitions``. They produce ``table_no`` (the index in
    ``plan.tables``), the table's ``key_columns``, ``cells`` (the typed values, key only for deletes) and
    ``value_error`` (the most severe of the event's ``violations``). All are null if the table is not configured.
    """

    def decode_cells(event: Fields) -> Fields:
        return {
            "cells": named_struct(
                **{
                    cells_field(sql_type): _values(event, type_index, sql_type)
                    for type_index, sql_type in enumerate(types)
                }
            )
        }

    def get_value_error(event: Fields) -> Fields:
        # bad_value sorts before null_value, which matches their precedence within an event.
        most_severe_error = least(
            lit(None).cast("string"), *map(array_min, _validate_cells(event, types))
        )
        is_keyless_delete = (event["op"] == DELETE) & (
            array_size(event["key_columns"]) == 0
        )
        return {
            "value_error": when(is_keyless_delete, "keyless_delete").otherwise(
                most_severe_error
            )
        }

    return [_table, _lookup_definition, decode_cells, get_value_error]


def violations(event: Fields, types: Sequence[SqlType]) -> Column:
    """Return a decoded event's per-column violations of the shadow table schema, or null if there are none."""
    error = event["value_error"]
    column_results = zip_with(
        flatten(event["wanted"])["column_name"],
        concat(*_validate_cells(event, types)),
        _build_violation,
    )
    return first_match(
        (error == "keyless_delete", array(_build_violation(lit(""), error))),
        (
            error.isNotNull(),
            F.filter(
                column_results, lambda violation: violation["problem"].isNotNull()
            ),
        ),
    )


def key_members(event: Fields, key_columns: Column) -> Column:
    """Return the event's raw key as a map from column name to value."""
    key_length_matches = array_size(event["positional_key"]) == array_size(key_columns)
    positional_key_map = map_from_arrays(key_columns, event["positional_key"])
    return when(key_length_matches, positional_key_map).otherwise(
        as_object(event["sent_key"], "string")
    )


def build_table_metadata_columns(plan: FeedPlan) -> Fields:
    """Build ``key_columns``, ``table_columns`` and ``key`` for decoded events that have been exploded into rows.

    ``key`` holds the key values as strings if the event identifies a row.
    """

    def lookup_by_table(names_by_table: list[Sequence[str]]) -> Column:
        return get(literal(names_by_table, "array<array<string>>"), col("table_no"))

    return {
        "key_columns": lookup_by_table([table.key for table in plan.tables]),
        "table_columns": lookup_by_table([table.column_names for table in plan.tables]),
        "key": _key(
            tuple(
                tuple(table.cells[name] for name in table.key) for table in plan.tables
            )
        ),
    }


def _get_column_specs(
    table: FeedTable, sql_type: SqlType, op: str
) -> list[dict[str, object]]:
    """Return specs for the columns of ``sql_type`` that ``op`` reads, in cell order."""
    specs = table.columns_by_type.get(sql_type, ())
    if op == DELETE:
        return [
            {"column_name": spec.name, "required": False}
            for spec in specs
            if spec.name in table.key
        ]
    return [{"column_name": spec.name, "required": spec.not_null} for spec in specs]


def _table(event: Fields) -> Fields:
    return {
        "table_no": when(
            event["op"].isNotNull(), col("table_nos")[event["address"]["table_label"]]
        )
    }


def _lookup_definition(event: Fields) -> Fields:
    op = event["op"]
    definition = get("definitions", event["table_no"])
    raw_values = when(op == UPSERT, event["row"]).otherwise(
        key_members(event, definition["key_columns"])
    )
    return {
        "key_columns": definition["key_columns"],
        "wanted": definition["wanted"][op],
        "members": raw_values,
    }


def _build_violation(column_name: Column, problem: Column) -> Column:
    return named_struct(column_name=column_name, problem=problem)


def _extract_column_text(event: Fields, spec: Column, sql_type: SqlType) -> Column:
    """Extract a column's raw text from an event. String values keep their quotes only in JSON columns."""
    if sql_type.is_json:
        return as_json(as_object(event["sent_after"])[spec["column_name"]])
    return event["members"][spec["column_name"]]


def _values(event: Fields, type_index: int, sql_type: SqlType) -> Column:
    # A value that needs restore_numbers is not a valid integer or timestamp in any notation.
    skip_number_restore = sql_type.is_json or isinstance(
        sql_type.spark_type, (IntegralType, TimestampType)
    )

    def decode_value(spec: Column) -> Column:
        raw_text = _extract_column_text(event, spec, sql_type)
        return let(
            raw_text if skip_number_restore else let(raw_text, restore_numbers),
            sql_type.read,
        )

    return transform(get(event["wanted"], type_index), decode_value)


def _validate_cells(event: Fields, types: Sequence[SqlType]) -> list[Column]:
    """Return one array per type with each cell's error code, or null where the cell is valid."""

    def validate_cells_of_type(type_index: int, sql_type: SqlType) -> Column:
        def validate_cell(value: Column, cell_index: Column) -> Column:
            spec = get(get(event["wanted"], type_index), cell_index)
            has_raw_value = _extract_column_text(event, spec, sql_type).isNotNull()
            return when(
                value.isNull(),
                first_match(
                    (has_raw_value, "bad_value"), (spec["required"], "null_value")
                ),
            )

        return transform(event["cells"][cells_field(sql_type)], validate_cell)

    return [
        validate_cells_of_type(type_index, sql_type)
        for type_index, sql_type in enumerate(types)
    ]


@lru_cache(maxsize=8)
def _key(keys: tuple[tuple[Cell, ...], ...]) -> Column:
    """Return the key values as strings, given each table's key cells. Identical key layouts share a CASE branch."""
    branches = []
    for key_cells in dict.fromkeys(filter(None, keys)):
        matches_table = col("table_no").isin(
            [table_no for table_no, key in enumerate(keys) if key == key_cells]
        )
        values = [cell.value() for cell in key_cells]
        identifies_row = (col("op") == UPSERT) | all_of(
            value.isNotNull() for value in values
        )
        key_strings = array(
            *(
                value_text(value, cell.type.spark_type)
                for value, cell in zip(values, key_cells)
            )
        )
        branches.append((matches_table & identifies_row, key_strings))
    return first_match(*branches).cast("array<string>")

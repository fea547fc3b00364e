"""Fast path that decodes regular row batches directly into typed values.

A batch is regular if it is valid, all its events give the same plain table name in the same field, and Spark's
JSON reader preserves its values: integers are sent as numbers, and no column holds a fraction, object or array.
A single typed parse then replaces variant parsing, per-field string extraction and the search for the first error.

The fast path never rejects a request. If anything is ambiguous, the entire request falls back to ``messages`` and
``decoding``, which produce the same events for a regular batch and handle all other formats and all errors.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    expr,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring_index,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from evenkeel.feed.messages import (
    DELETE,
    DELETE_OP,
    NAME_FIELDS,
    UPSERT,
    UPSERT_OPS,
    Fields,
    Step,
    bind,
)
from evenkeel.functions import variants
from evenkeel.functions.expressions import (
    all_of,
    first_match,
    is_true,
    let,
    named_struct,
)
from evenkeel.functions.text import full_match
from evenkeel.functions.values import SqlType
from evenkeel.plans.tables import ColumnSpec, FeedTable, cells_field

# Each typed column grows the query plan and every parsed row. Tables over this limit use the general decoder.
MAX_TYPED_COLUMNS = 256

_NAME_FIELDS_DDL = ",".join(f"{name}:string" for name in NAME_FIELDS)
_ENTRY_SCHEMA = (
    f"source struct<{_NAME_FIELDS_DDL}>, topic string, op string, key variant"
)
_TIMESTAMPED_ENTRY_SCHEMA = f"source struct<{_NAME_FIELDS_DDL},ts_hlc:variant>, topic string, op string, updated variant, key variant"
_TEXT_TYPES = ("text", "varchar")

# An identifier that needs no trimming or unquoting and can only have been parsed from a JSON string.
_PLAIN_NAME_PATTERN = r"(?!(?:true|false|Infinity)\b)[\p{L}_][\p{L}\p{N}_$-]*+"


class TableLayout(NamedTuple):
    """A listed table's index in the plan, label, columns in cell order, and primary key."""

    table_no: int
    label: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]


def get_fast_path_layouts(tables: Sequence[FeedTable]) -> tuple[TableLayout, ...]:
    """Return the layouts of tables eligible for the fast path, in descending order of mapping count."""
    layouts, column_names = [], []
    for table_no, table in sorted(
        enumerate(tables), key=lambda item: -len(item[1].constraints)
    ):
        combined_names = [*column_names, *table.column_names]
        is_flat = not any(
            spec.type.is_json or spec.type.element for spec in table.columns
        )
        # Spark cannot distinguish field names that differ only in case.
        is_unambiguous = all(map(str.isascii, combined_names)) and len(
            {name.lower() for name in combined_names}
        ) == len(set(combined_names))
        if is_flat and is_unambiguous and len(combined_names) <= MAX_TYPED_COLUMNS:
            columns = tuple(
                spec for specs in table.columns_by_type.values() for spec in specs
            )
            layouts.append(TableLayout(table_no, table.label, columns, table.key))
            column_names = combined_names
    return tuple(layouts)


def decode_fast_path_events(
    layouts: Sequence[TableLayout],
    types: Sequence[SqlType],
    outcome: Step,
    read_stamps: bool = True,
) -> Column:
    """Decode a regular batch into one struct of ``outcome`` fields per event; return null for other requests.

    Reads the request's ``body``, ``db_name`` and ``table_nos``. ``outcome`` receives ``event_pos``, ``op``,
    ``stamp``, ``table_no``, ``table_label`` and ``cells``, as the steps of ``build_decoding_steps`` produce them.
    Validation does not depend on ``stamp``, so it is neither parsed nor included if ``read_stamps`` is false.
    """
    row_schema = _build_row_schema(layouts)
    entry_schema = StructType.fromDDL(
        _TIMESTAMPED_ENTRY_SCHEMA if read_stamps else _ENTRY_SCHEMA
    ).add("after", row_schema)
    body_schema = StructType.fromDDL("resolved variant, length bigint").add(
        "payload", ArrayType(entry_schema)
    )

    def build_result(entry: Column, event: Fields) -> Column:
        if read_stamps:
            source = entry["source"]
            event = event | {
                "stamp": when(source.isNotNull(), source["ts_hlc"]).otherwise(
                    entry["updated"]
                )
            }
        return named_struct(**outcome(event))

    def route_batch(batch: Fields) -> Column:
        table_name = batch["name"]
        entries = batch["entries"]

        def decode_for_table(table_no: Column) -> Column:
            branches = (
                (
                    table_no == layout.table_no,
                    _decode_entries(entries, layout, row_schema, types, build_result),
                )
                for layout in layouts
            )
            return first_match(*branches)

        def require_all_decoded(events: Column) -> Column:
            return when(forall(events, lambda event: event.isNotNull()), events)

        matches_database = full_match(
            table_name, r"\.".join([_PLAIN_NAME_PATTERN] * 3)
        ) & (substring_index(table_name, ".", 1) == col("db_name"))
        events = let(
            col("table_nos")[substring_index(table_name, ".", -2)], decode_for_table
        )
        return when(
            matches_database & _deletes_are_unambiguous(entries),
            let(events, require_all_decoded),
        )

    def decode_body(body: Column) -> Column:
        entries = body["payload"]
        is_batch = body["resolved"].isNull() & (body["length"] == array_size(entries))
        return when(
            is_batch,
            bind(
                {"entries": entries},
                {"name": _get_common_table_name(entries)},
                route_batch,
            ),
        )

    return let(variants.parse_typed(col("body"), body_schema), decode_body)


def _build_row_schema(layouts: Sequence[TableLayout]) -> StructType:
    """Merge all columns by name, typed as long if the column is an integer in every table, otherwise as string."""
    specs = [spec for layout in layouts for spec in layout.columns]
    string_columns = {spec.name for spec in specs if not spec.type.is_integer}
    column_names = dict.fromkeys(spec.name for spec in specs)
    return StructType(
        [
            StructField(name, StringType() if name in string_columns else LongType())
            for name in column_names
        ]
    )


def _get_common_table_name(entries: Column) -> Column:
    """Return the ``database.schema.table`` shared by all sources or by all topics in a batch, or null."""

    def get_common_value(values: Column) -> Column:
        first = get(values, 0)
        return when(array_size(array_remove(values, first)) == 0, first)

    def get_name_from_sources(sources: Column) -> Column:
        database, schema, table = (
            get_common_value(sources[name]) for name in NAME_FIELDS
        )
        return concat(database, lit("."), schema, lit("."), table)

    # A JSON null source parses the same as a missing one, but is an error.
    name_from_topics = when(
        ~variants.may_contain_word(col("body"), "source"),
        get_common_value(entries["topic"]),
    )
    return coalesce(let(entries["source"], get_name_from_sources), name_from_topics)


def _deletes_are_unambiguous(entries: Column) -> Column:
    """Check implicit deletes: without an op, a null ``after`` is a delete only if sent as an explicit JSON null."""
    has_implicit_delete = exists(
        entries, lambda entry: entry["op"].isNull() & entry["after"].isNull()
    )
    raw_entries = from_json("body", f"payload array<{variants.fields_type('after')}>")[
        "payload"
    ]
    return ~has_implicit_delete | forall(
        raw_entries, lambda entry: entry["after"].isNotNull()
    )


def _decode_entries(
    entries: Column,
    layout: TableLayout,
    row_schema: StructType,
    types: Sequence[SqlType],
    build_result: Callable[[Column, Fields], Column],
) -> Column:
    """Apply ``build_result`` to each entry of a table and its decoded event; entries that may be invalid are null."""
    table_fields = {"table_no": lit(layout.table_no), "table_label": lit(layout.label)}

    def decode_entry(entry: Column, event_pos: Column) -> Column:
        op, key, row = (entry[name] for name in ("op", "key", "after"))

        def build_event(operation: str, values: Fields) -> Column:
            event_fields = {
                "event_pos": event_pos,
                "op": lit(operation),
                "cells": _cells(layout, types, values),
            }
            return build_result(entry, table_fields | event_fields)

        is_upsert = row.isNotNull() & (op.isNull() | op.isin(*UPSERT_OPS))
        decoded = when(
            is_upsert,
            _decode_upsert_row(
                row, layout, row_schema, lambda values: build_event(UPSERT, values)
            ),
        )
        if layout.key:
            is_delete = op.isNull() | (op == DELETE_OP)
            decoded = decoded.when(
                is_delete,
                _decode_delete_key(
                    key, layout, lambda values: build_event(DELETE, values)
                ),
            )
        is_positional = array_size(try_variant_get(key, "$", "array<variant>")) == len(
            layout.key
        )
        return when(variants.is_object(key) | is_positional, decoded)

    return transform(entries, decode_entry)


def _decode_upsert_row(
    row: Column,
    layout: TableLayout,
    row_schema: StructType,
    build_result: Callable[[Fields], Column],
) -> Column:
    """Apply ``build_result`` to an upsert's column values; return null if any value fails validation."""
    raw_values = {spec.name: row[spec.name] for spec in layout.columns}
    checks = [
        raw_values[spec.name].isNotNull() for spec in layout.columns if spec.not_null
    ]
    converted = {}
    for spec in layout.columns:
        value = raw_values[spec.name]
        target_type = spec.type.spark_type
        is_string = row_schema[spec.name].dataType == StringType()
        if is_string and target_type != TimestampType():
            checks.append(~is_true(variants.may_be_reformatted(value)))
        if is_string and spec.type.name not in _TEXT_TYPES:
            converted[spec.name] = spec.type.read(value)
        elif not is_string and target_type != LongType():
            converted[spec.name] = value.try_cast(target_type)

    def build_if_valid(values: Fields) -> Column:
        cast_checks = (
            values[name].isNotNull() | raw_values[name].isNull() for name in converted
        )
        return when(all_of(cast_checks), build_result(values))

    return when(
        all_of(checks),
        (
            bind(raw_values, converted, build_if_valid)
            if converted
            else build_result(raw_values)
        ),
    )


def _decode_delete_key(
    key: Column, layout: TableLayout, build_result: Callable[[Fields], Column]
) -> Column:
    """Apply ``build_result`` to a delete's key values; return null if any is missing or invalid."""

    def to_lossless_string(raw_value: Column) -> Column:
        return when(
            schema_of_variant(raw_value).isin("BIGINT", "STRING"),
            raw_value.try_cast("string"),
        )

    def parse_key_value(spec: ColumnSpec) -> Column:
        by_position = try_variant_get(
            key, f"$[{layout.key.index(spec.name)}]", "variant"
        )
        return let(
            let(
                coalesce(variants.as_object(key)[spec.name], by_position),
                to_lossless_string,
            ),
            spec.type.read,
        )

    def build_if_valid(values: Fields) -> Column:
        return when(
            all_of(value.isNotNull() for value in values.values()), build_result(values)
        )

    return bind(
        {},
        {
            spec.name: parse_key_value(spec)
            for spec in layout.columns
            if spec.name in layout.key
        },
        build_if_valid,
    )


def _cells(layout: TableLayout, types: Sequence[SqlType], values: Fields) -> Column:
    def build_typed_array(sql_type: SqlType) -> Column:
        cells = [
            values[spec.name]
            for spec in layout.columns
            if spec.type == sql_type and spec.name in values
        ]
        return (
            array(*cells)
            if cells
            else expr(f"CAST(array() AS array<{sql_type.spark_type.simpleString()}>)")
        )

    return named_struct(
        **{cells_field(sql_type): build_typed_array(sql_type) for sql_type in types}
    )

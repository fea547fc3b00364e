"""Generate SQL repair statements for destination databases without connecting to them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    col,
    concat_ws,
    format_string,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from evenkeel.functions.clock import format_time_of_day
from evenkeel.functions.expressions import column, first_match, named_struct, translate
from evenkeel.functions.values import key_text, sql_literal, sql_name
from evenkeel.operators.diff import DELETE, INSERT, UPDATE, differences
from evenkeel.operators.frames import create_empty_df, union_all
from evenkeel.operators.lookup import adaptive_join
from evenkeel.operators.running import add_row_numbers
from evenkeel.plans.copies import SOURCE, CopiedTable
from evenkeel.session import materialize, run_concurrently
from evenkeel.verify.catalog import TABLE_NAME, compare_catalog_schemas
from evenkeel.verify.repair import ACTIONS
from evenkeel.verify.scope import Scope

_STATEMENT_SCHEMA = (
    "db_name string, table_label string, key_text string, action string, set_columns array<string>, "
    "sql_text string, phase int"
)


def build_repair_statements(
    catalog: DataFrame, tables: Sequence[CopiedTable]
) -> DataFrame:
    """Build one statement per differing row, with its ``action``, ``set_columns``, ``step_no`` and ``sql_text``.

    ``tables`` must be in dependency order, parents first. Within each database, inserts and updates run in
    that order, followed by deletes in reverse table order. Each table's statements are sorted by ascending
    key. Generated destination columns are never set, and rows that differ only in those columns are skipped.
    """
    schema_comparison = compare_catalog_schemas(catalog)

    def build_for_table(index: int, table: CopiedTable) -> DataFrame | None:
        scope = Scope.of(table, schema_comparison)
        if scope is None:
            return None
        phase = when(col("action") == DELETE, 2 * len(tables) - index).otherwise(index)
        statements = _build_table_statements(
            scope.with_usable_keys()[0]
        ).withColumnRenamed("key", f"key_{index}")
        return materialize(statements.withColumn("phase", phase), "statements")

    statement_dfs = run_concurrently(
        catalog.sparkSession,
        [partial(build_for_table, *entry) for entry in enumerate(tables)],
    )
    statement_dfs = {
        f"key_{index}": df for index, df in enumerate(statement_dfs) if df is not None
    }
    statements = union_all(
        [
            create_empty_df(catalog.sparkSession, _STATEMENT_SCHEMA),
            *statement_dfs.values(),
        ]
    )
    numbered = add_row_numbers(
        statements, ["db_name"], ["phase", *statement_dfs], "step_no"
    )
    return numbered.select(
        "db_name",
        "table_label",
        "key_text",
        "action",
        "set_columns",
        "step_no",
        "sql_text",
    )


def _build_table_statements(scope: Scope) -> DataFrame:
    table = scope.table
    diffs = differences(scope.pairs())
    rules = table.comparisons()
    source_schema = diffs.schema[SOURCE].dataType
    values = {name: column(name) for name in table.key}
    for field in source_schema:
        value = rules[field.name].convert(col(SOURCE)[field.name])
        is_time = (
            table.types
            and table.types[field.name][1] == "time"
            and isinstance(field.dataType, IntegralType)
        )
        values[field.name] = format_time_of_day(value) if is_time else value
    repair_plan = diffs.select(
        "db_name",
        struct(*map(column, table.key)).alias("key"),
        key_text(diffs, table.key).alias("key_text"),
        translate(col("kind"), ACTIONS).alias("action"),
        "mismatching_columns",
        named_struct(**values).alias("values"),
    )
    cells = (
        named_struct(
            name=lit(name),
            sql=lit(sql_name(name)),
            value=sql_literal(col("values")[name], field.dataType),
        )
        for name, field in zip(values, repair_plan.schema["values"].dataType)
    )
    table_metadata = scope.databases.select(
        "db_name", "destination_name", "compared_columns", "generated_columns"
    )
    affected_cols = when(col("action") == INSERT, col("compared_columns")).otherwise(
        col("mismatching_columns")
    )
    set_columns = sort_array(array_except(affected_cols, "generated_columns"))
    return (
        adaptive_join(repair_plan, table_metadata, ["db_name"])
        .withColumns({"cells": array(*cells), "set_columns": set_columns})
        .filter((col("action") != UPDATE) | (size("set_columns") > 0))
        .withColumns(
            {"table_label": lit(table.label), "sql_text": _render_sql(len(table.key))}
        )
        .select(
            "db_name",
            "table_label",
            "key_text",
            "action",
            "set_columns",
            "sql_text",
            "key",
        )
    )


def _render_sql(num_key_cols: int) -> Column:
    def render_clause(cells: Column, separator: str) -> Column:
        return array_join(
            transform(cells, lambda cell: concat_ws(" = ", cell["sql"], cell["value"])),
            separator,
        )

    name_parts = (
        replace(col("destination_name")[part], lit('"'), lit('""'))
        for part in TABLE_NAME[1:]
    )
    target = format_string('"%s"."%s"', *name_parts)
    where_clause = render_clause(F.slice("cells", 1, num_key_cols), " AND ")
    set_cells = F.filter(
        "cells", lambda cell: array_contains("set_columns", cell["name"])
    )
    names, values = (array_join(set_cells[field], ", ") for field in ("sql", "value"))
    set_clause = render_clause(set_cells, ", ")
    return first_match(
        (
            col("action") == INSERT,
            format_string("INSERT INTO %s (%s) VALUES (%s);", target, names, values),
        ),
        (
            col("action") == UPDATE,
            format_string(
                "UPDATE %s SET %s WHERE %s;", target, set_clause, where_clause
            ),
        ),
    ).otherwise(format_string("DELETE FROM %s WHERE %s;", target, where_clause))

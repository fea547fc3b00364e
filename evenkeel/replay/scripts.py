"""Generate SQL scripts that apply a captured feed to a database, one transaction per script."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    lit,
    lpad,
    row_number,
    when,
)

from evenkeel.feed.changes import ARRIVAL_ORDER, ROW_KEY, TABLE_KEY
from evenkeel.feed.messages import UPSERT
from evenkeel.functions.expressions import first_match, literal, named_struct
from evenkeel.functions.values import serialize_key, sql_literal, sql_name
from evenkeel.operators.keyed import latest_per_key
from evenkeel.operators.running import add_row_numbers
from evenkeel.plans.feeds import FeedPlan
from evenkeel.plans.tables import FeedTable
from evenkeel.replay.events import table_rank
from evenkeel.session import materialize
from evenkeel.sources.database import qualify_table_name

STATEMENTS_PER_FILE = 50_000

_COMPACT_STATEMENT = "draft"


class _StatementTemplate(NamedTuple):
    """SQL template for one operation on one table. Only the ``arguments`` vary between events."""

    opening: str
    arguments: Column
    closing: str


def build_replay_steps(
    events: DataFrame, plan: FeedPlan, labels: Sequence[str]
) -> DataFrame:
    """Return each event's ``sql_text`` and its per-mapping step numbers, ``arrival_step`` and ``batch_step``."""
    templates = _build_templates(plan, labels)
    return (
        _build_compact_steps(events, templates)
        .withColumn("sql_text", _render_statement(templates))
        .drop(_COMPACT_STATEMENT)
    )


def write_replay(
    events: DataFrame, plan: FeedPlan, labels: Sequence[str], path: str
) -> DataFrame:
    """Write gzip-compressed scripts for both orderings and return the same rows as ``build_replay_steps``.

    Most of a statement's text is identical for all rows of a table. That text is only added at write
    time, so it is never shuffled, sorted or materialized to scratch space.
    """
    templates = _build_templates(plan, labels)
    steps_df = materialize(_build_compact_steps(events, templates))
    sql_text = _render_statement(templates)
    write_scripts(
        steps_df,
        {"arrival": "arrival_step", "batch": "batch_step"},
        path,
        text=sql_text,
        compression="gzip",
    )
    return steps_df.withColumn("sql_text", sql_text).drop(_COMPACT_STATEMENT)


def build_load_steps(
    events: DataFrame, plan: FeedPlan, labels: Sequence[str]
) -> DataFrame:
    """Return ``sql_text`` for the latest row of each non-deleted key, with ``step_no`` assigned in table and key order."""
    latest_df = latest_per_key(
        events.select(*ROW_KEY, *ARRIVAL_ORDER, "op", "cells"), ROW_KEY, ARRIVAL_ORDER
    ).filter(col("op") == UPSERT)
    sort_keys = {"table_rank": table_rank(labels), **_typed_sort_keys(plan, labels)}
    numbered_df = add_row_numbers(
        materialize(latest_df.withColumns(sort_keys)),
        ["mapping_id"],
        list(sort_keys),
        "step_no",
    )
    templates = _build_templates(plan, labels)
    key_text = serialize_key(col("key")).alias("key_text")
    sql_text = _render_statement(templates).alias("sql_text")
    return numbered_df.withColumn(
        _COMPACT_STATEMENT, _encode_statement(templates)
    ).select(*TABLE_KEY, key_text, "step_no", *ARRIVAL_ORDER, sql_text)


def write_scripts(
    steps_df: DataFrame,
    orders: Mapping[str, str],
    path: str,
    owner: str = "mapping_id",
    text: Column | str = "sql_text",
    compression: str | None = None,
) -> None:
    """Write one script per ``owner`` value and ordering; ``orders`` maps each ordering to its step number column.

    Each script is the partition directory ``order=O/<owner>=X`` under ``path``. Read in path order,
    its files run from BEGIN to COMMIT. Files are written in parallel regardless of script length.
    """
    step_structs = (
        named_struct(order=lit(ordering), step=col(step_col))
        for ordering, step_col in orders.items()
    )
    statements_df = steps_df.select("*", inline(array(*step_structs)))
    txn_boundaries = array(
        named_struct(step=lit(0).cast("bigint"), bracket=lit("BEGIN;")),
        named_struct(step=F.max("step") + 1, bracket=lit("COMMIT;")),
    )
    txn_boundaries_df = statements_df.groupBy("order", owner).agg(
        txn_boundaries.alias("ends")
    )
    lines_df = statements_df.unionByName(
        txn_boundaries_df.select("order", owner, inline("ends")),
        allowMissingColumns=True,
    )
    partition_cols = ("order", owner, "part")
    part_number = lpad(expr(f"step div {STATEMENTS_PER_FILE}").cast("string"), 10, "0")
    sorted_df = (
        lines_df.withColumn("part", part_number)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "step")
    )
    rendered_df = sorted_df.select(
        *partition_cols, coalesce("bracket", text).alias("line")
    )
    rendered_df.write.partitionBy(*partition_cols).text(path, compression=compression)


def _build_compact_steps(
    events: DataFrame, templates: Sequence[tuple[Column, _StatementTemplate]]
) -> DataFrame:
    metadata_cols = (*ARRIVAL_ORDER, *TABLE_KEY, "op", "key_text")
    request_window = Window.partitionBy("request_seq")
    encoded_df = events.withColumns(
        {
            "key_text": serialize_key(col("key")),
            _COMPACT_STATEMENT: _encode_statement(templates),
        }
    )
    batch_rank, arrival_rank = (
        row_number().over(request_window.orderBy(name))
        for name in ("batch_pos", "arrival_pos")
    )
    materialized_df = materialize(
        encoded_df.select(
            *metadata_cols,
            _COMPACT_STATEMENT,
            (batch_rank - arrival_rank).alias("moved_by"),
        )
    )
    numbered_df = add_row_numbers(
        materialized_df, ["mapping_id"], ARRIVAL_ORDER, "arrival_step"
    )
    batch_step = (col("arrival_step") + col("moved_by")).alias("batch_step")
    return numbered_df.select(
        *metadata_cols, "arrival_step", batch_step, _COMPACT_STATEMENT
    )


def _build_templates(
    plan: FeedPlan, labels: Sequence[str]
) -> list[tuple[Column, _StatementTemplate]]:
    """Build (event predicate, template) pairs for PostgreSQL full-row upserts and deletes by key."""
    templates = []
    for table in plan.tables_labelled(*labels):
        matches_table = plan.is_of(table)
        templates.append(
            (matches_table & (col("op") != UPSERT), _build_delete_template(table))
        )
        for generated, mapping_ids in table.mappings_by(
            lambda rules: [tuple(dict(rules.generated))]
        ).items():
            templates.append(
                (
                    matches_table & table.among(mapping_ids),
                    _build_upsert_template(table, generated),
                )
            )
    return templates


def _encode_statement(templates: Sequence[tuple[Column, _StatementTemplate]]) -> Column:
    """Encode an event's statement as a compact struct of template index and arguments."""
    template_index = first_match(
        *((predicate, index) for index, (predicate, _) in enumerate(templates))
    )
    arguments = first_match(
        *((predicate, template.arguments) for predicate, template in templates)
    )
    return named_struct(
        form_no=template_index.cast("int"), arguments=arguments.cast("string")
    )


def _render_statement(templates: Sequence[tuple[Column, _StatementTemplate]]) -> Column:
    """Render the full SQL statement from its compact encoding."""
    encoded = col(_COMPACT_STATEMENT)
    template_parts = [
        {"opening": template.opening, "closing": template.closing}
        for _, template in templates
    ]
    matched_template = get(
        literal(template_parts, "array<struct<opening:string,closing:string>>"),
        encoded["form_no"],
    )
    return concat(
        matched_template["opening"], encoded["arguments"], matched_template["closing"]
    )


def _build_upsert_template(
    table: FeedTable, generated: Sequence[str]
) -> _StatementTemplate:
    """Build the upsert template. Generated columns use DEFAULT because the database rejects explicit values for them."""
    values = (
        lit("DEFAULT") if name in generated else _column_literal(table, name)
        for name in table.column_names
    )
    update_cols = [
        sql_name(name)
        for name in table.column_names
        if name not in (*table.key, *generated)
    ]
    on_conflict = (
        "UPDATE SET " + ", ".join(f"{name} = EXCLUDED.{name}" for name in update_cols)
        if update_cols
        else "NOTHING"
    )
    return _StatementTemplate(
        f"INSERT INTO {qualify_table_name(table.label)} ({', '.join(map(sql_name, table.column_names))}) VALUES (",
        concat_ws(", ", *values),
        f") ON CONFLICT ({', '.join(map(sql_name, table.key))}) DO {on_conflict};",
    )


def _build_delete_template(table: FeedTable) -> _StatementTemplate:
    conditions = (
        concat(lit(f"{sql_name(name)} = "), _column_literal(table, name))
        for name in table.key
    )
    return _StatementTemplate(
        f"DELETE FROM {qualify_table_name(table.label)} WHERE ",
        concat_ws(" AND ", *conditions),
        ";",
    )


def _column_literal(table: FeedTable, name: str) -> Column:
    cell = table.cells[name]
    return sql_literal(cell.value(), cell.type.spark_type)


def _typed_sort_keys(plan: FeedPlan, labels: Sequence[str]) -> dict[str, Column]:
    """Return typed key columns for sorting each table's rows, so that numeric keys sort numerically."""
    key_exprs = (
        when(plan.is_of(table), table.cells[name].value())
        for table in plan.tables_labelled(*labels)
        for name in table.key
    )
    return {f"key_{index}": key_expr for index, key_expr in enumerate(key_exprs)}

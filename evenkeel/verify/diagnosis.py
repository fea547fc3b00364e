"""Root cause analysis of row differences across the source, shadow and destination tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from evenkeel.feed.changes import (
    ARRIVAL_ORDER,
    ROW_KEY,
    REQUEST_SEQ_COLUMN,
    prepare_merge_rows,
    get_keyed_row_changes,
)
from evenkeel.feed.control import ControlRecords
from evenkeel.functions.expressions import column, first_match, is_true
from evenkeel.functions.values import key_text
from evenkeel.operators.diff import differences
from evenkeel.operators.frames import create_empty_df, union_all
from evenkeel.operators.keyed import DELETED, latest_per_key
from evenkeel.plans.copies import SOURCE, CopiedTable
from evenkeel.plans.feeds import FeedPlan
from evenkeel.session import materialize, run_concurrently
from evenkeel.verify.catalog import compare_catalog_schemas
from evenkeel.verify.scope import Scope

MATCH = "match"

_DIAGNOSIS_SCHEMA = (
    "mapping_id string, table_label string, key_text string, destination_kind string, shadow_kind string, "
    "cause string, last_seq bigint"
)


def diagnose(
    validated_events: DataFrame,
    control: ControlRecords,
    plan: FeedPlan,
    tables: Sequence[CopiedTable],
) -> DataFrame:
    """Return one row per key where the destination or shadow differs from the source.

    Only verifiable tables listed in the plan are compared, and generated columns are ignored.

    ``cause`` is ``feed`` if the shadow differs, since reconciliation would then leave or make the row incorrect.
    Otherwise it is ``lag`` if the key has an event pending reconciliation, or ``destination`` (the row was
    modified directly in the destination) if not. ``last_seq`` is the request sequence number of the key's latest event.
    """
    changes = plan.join_per_mapping(
        get_keyed_row_changes(validated_events), control.cursors()
    )
    changes = changes.filter(col("table_label").isin([table.label for table in tables]))
    is_pending = (~is_true(col("commit_time") <= col("cursor"))).alias("is_pending")
    changes = changes.select(
        *ROW_KEY, *ARRIVAL_ORDER, "db_name", "op", "cells", is_pending
    )
    latest_changes, schema_comparison = run_concurrently(
        plan.spark,
        [
            lambda: materialize(
                latest_per_key(
                    changes, ROW_KEY, ARRIVAL_ORDER, _pending=bool_or("is_pending")
                )
            ),
            lambda: compare_catalog_schemas(plan.mapped_catalog(), plan.lists_table()),
        ],
    )
    scopes = run_concurrently(
        plan.spark,
        [
            partial(Scope.of, table.without_generated(), schema_comparison)
            for table in tables
        ],
    )
    diagnoses = (
        _diagnose_table(scope.with_usable_keys()[0], latest_changes, plan)
        for scope in scopes
        if scope
    )
    return union_all([create_empty_df(plan.spark, _DIAGNOSIS_SCHEMA), *diagnoses])


def _diagnose_table(
    scope: Scope, latest_changes: DataFrame, plan: FeedPlan
) -> DataFrame:
    table = scope.table
    source = scope.table.read(SOURCE)
    empty_dfs = source.limit(0), create_empty_df(
        plan.spark, f"{REQUEST_SEQ_COLUMN} bigint, {DELETED} boolean, _pending boolean"
    )
    merge_dfs = (
        prepare_merge_rows(latest_changes, plan, feed_table, "db_name", "_pending")
        for feed_table in plan.tables_labelled(table.label)
    )
    latest_rows = union_all([*empty_dfs, *merge_dfs])
    key_cols = [column(name) for name in table.row_key]
    comparisons = {
        "destination_kind": scope.pairs(),
        "shadow_kind": scope.pairs(source, latest_rows.filter(~col(DELETED))),
    }
    destination_diffs, shadow_diffs = (
        differences(pairs).select(*key_cols, col("kind").alias(name))
        for name, pairs in comparisons.items()
    )
    diffs = destination_diffs.join(shadow_diffs, table.row_key, "full").fillna(
        MATCH, list(comparisons)
    )
    diffs = diffs.join(
        latest_rows.select(*key_cols, REQUEST_SEQ_COLUMN, "_pending"),
        table.row_key,
        "left",
    )
    cause = first_match(
        (col("shadow_kind") != MATCH, "feed"), (col("_pending"), "lag")
    ).otherwise("destination")
    return plan.with_feed(diffs, "db_name", "mapping_id").select(
        "mapping_id",
        lit(table.label).alias("table_label"),
        key_text(diffs, table.key).alias("key_text"),
        *comparisons,
        cause.alias("cause"),
        col(REQUEST_SEQ_COLUMN).alias("last_seq"),
    )

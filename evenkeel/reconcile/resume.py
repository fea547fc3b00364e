"""Resume applying changes to a destination from its stored cursor, bypassing the shadow tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    greatest,
    lit,
    struct,
    when,
)

from evenkeel.feed.admission import validate_events
from evenkeel.feed.changes import (
    CHANGE_COLUMNS,
    EVENT_POS_COLUMN,
    REQUEST_SEQ_COLUMN,
    TABLE_KEY,
    prepare_merge_rows,
    prefilter_requests,
)
from evenkeel.feed.control import STREAMS_CONTROL_TABLE, ControlRecords
from evenkeel.feed.shadows import get_shadow_key_columns
from evenkeel.functions.clock import format_clock, parse_clock
from evenkeel.functions.expressions import any_of, column, is_in, is_true
from evenkeel.operators.diff import DELETE
from evenkeel.operators.keyed import DELETED, latest_per_key
from evenkeel.plans.feeds import FeedPlan
from evenkeel.plans.tables import FeedTable
from evenkeel.reconcile.destination import stamp, with_generated, write_changes
from evenkeel.reconcile.passes import PASS_NO
from evenkeel.session import cached
from evenkeel.sources.store import Snapshot, TableStore

TABLE_CURSORS = "control/resumed"


def resume_feed(
    store: TableStore, plan: FeedPlan, requests: DataFrame, labels: Collection[str]
) -> Snapshot:
    """Merge the changes after each mapping's reconciled watermark into the keyed tables named in ``labels``.

    Events without a commit time are always applied. Constraints are not checked. Each table's cursor advances
    to the highest watermark in the requests in the same commit as the rows, so it is never ahead of the data.
    The mapping's cursor advances only to the minimum cursor of all its listed tables.
    Merged rows store their arrival position, which makes reruns idempotent.
    """
    commit = store.begin("resume")
    control = ControlRecords.from_snapshot(commit.base)
    validated_events = validate_events(
        prefilter_requests(requests, *labels, watermarks=True), plan
    )
    is_in_scope = col("accepted") & (
        col("event_pos").isNull() | col("table_label").isin(*labels)
    )
    accepted_events = plan.join_per_mapping(
        validated_events.filter(is_in_scope), control.cursors()
    )
    pending_events = accepted_events.filter(
        ~is_true(col("commit_time") <= col("cursor"))
    )
    with cached(pending_events.select(*CHANGE_COLUMNS, "watermark")) as changes:
        row_version = stamp(
            commit.base.notes.get(PASS_NO, 0),
            col(REQUEST_SEQ_COLUMN),
            col(EVENT_POS_COLUMN),
        )
        for table_no in (
            changes.filter(col("key").isNotNull())
            .agg(collect_set("table_no"))
            .first()[0]
        ):
            table = plan.tables[table_no]
            write_changes(
                commit,
                plan,
                table,
                _get_latest_actions(changes, plan, table),
                row_version,
                lit(None),
            )

        cursors = _compute_table_cursors(commit.base, plan, changes, labels)
        commit.replace(TABLE_CURSORS, cursors)
        min_cursor = when(bool_and(col("cursor").isNotNull()), F.min("cursor"))
        mapping_watermarks = cursors.groupBy("mapping_id").agg(
            F.max("cursor").alias("received"), min_cursor.alias("reconciled")
        )
        watermark_updates = {
            f"{name}_watermark": format_clock(
                greatest(parse_clock(col(f"{name}_watermark")), col(name))
            )
            for name in ("received", "reconciled")
        }
        streams = plan.join_per_mapping(
            control.streams, mapping_watermarks
        ).withColumns(watermark_updates)
        commit.replace(STREAMS_CONTROL_TABLE, streams.select(*control.streams.columns))
        return commit.publish()


def _compute_table_cursors(
    snapshot: Snapshot, plan: FeedPlan, changes: DataFrame, labels: Collection[str]
) -> DataFrame:
    """Return the resume cursor per mapping and listed table after these changes, or null if it has none yet."""
    is_resumed = any_of(
        (col("table_label") == table.label) & is_in("mapping_id", table.constraints)
        for table in plan.tables_labelled(*labels)
        if table.key
    )
    max_watermarks = plan.join_per_mapping(
        plan.listed,
        changes.groupBy("mapping_id").agg(F.max("watermark").alias("cursor")),
    )
    cursors = max_watermarks.select(
        *TABLE_KEY, when(is_resumed, col("cursor")).alias("cursor")
    )
    if not snapshot.has_data(TABLE_CURSORS):
        return cursors
    previous_cursors = snapshot.read(TABLE_CURSORS).withColumnRenamed(
        "cursor", "earlier"
    )
    return cursors.join(previous_cursors, list(TABLE_KEY), "left").select(
        *TABLE_KEY, greatest("cursor", "earlier").alias("cursor")
    )


def _get_latest_actions(
    changes: DataFrame, plan: FeedPlan, table: FeedTable
) -> DataFrame:
    latest_changes = latest_per_key(
        prepare_merge_rows(changes, plan, table),
        get_shadow_key_columns(table),
        (REQUEST_SEQ_COLUMN, EVENT_POS_COLUMN),
    )
    return with_generated(latest_changes, table).select(
        "mapping_id",
        REQUEST_SEQ_COLUMN,
        EVENT_POS_COLUMN,
        when(col(DELETED), DELETE).otherwise("upsert").alias("action"),
        lit(None).cast("array<string>").alias("changed_columns"),
        struct(*map(column, table.column_names)).alias("row"),
    )

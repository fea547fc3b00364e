"""Reconciliation passes that atomically sync each mapping's destination tables with its shadow tables."""

import time
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from evenkeel.feed.control import STREAMS_CONTROL_TABLE, ControlRecords
from evenkeel.feed.shadows import get_changed_keys, read_shadows
from evenkeel.functions.expressions import literal
from evenkeel.operators.diff import DELETE, INSERT, UPDATE
from evenkeel.operators.frames import union_all
from evenkeel.operators.isolation import isolate_failures
from evenkeel.plans.feeds import FeedPlan
from evenkeel.plans.tables import FeedTable
from evenkeel.reconcile.actions import list_actions, planned_actions
from evenkeel.reconcile.constraints import RecentChanges
from evenkeel.reconcile.destination import (
    destination_sizes,
    published_actions,
    read_destination,
    read_destinations,
    stamp,
    write_changes,
)
from evenkeel.reconcile.verdicts import (
    Verdicts,
    update_control_after_pass,
    evaluate_mappings,
    get_passing_mappings,
    unchecked_verdicts,
    verdicts_to_df,
    with_errors,
)
from evenkeel.session import JOB_FAILURES, get_error_message
from evenkeel.sources.store import Snapshot, TableStore

# Snapshot metadata keys: the last pass number, its status per mapping, and the shadow version
# that each mapping's destination was last reconciled to.
PASS_NO = "reconcile_pass_no"
_LAST_PASS = "reconcile_last_pass"
_RECONCILED_VERSIONS = "reconciled_versions"


@dataclass(frozen=True)
class PassResult:
    """The result of a completed pass, with the snapshots it read and published."""

    plan: FeedPlan
    before: Snapshot
    after: Snapshot
    verdicts: Verdicts

    def destination(self, label: str) -> DataFrame:
        """Read a destination table exactly as stored after the pass."""
        return read_destination(self.after, self.plan, label)

    def actions(self) -> DataFrame:
        """Return the published inserts, updates and deletes."""
        return list_actions(
            published_actions(self.before, self.after, self.plan), self.plan
        )

    def report(self) -> DataFrame:
        """Report status, inserted, updated, deleted and rows_after for each mapping and listed table."""
        table_key = ["mapping_id", "table_label"]
        counters = {"inserted": INSERT, "updated": UPDATE, "deleted": DELETE}
        action_counts = (
            self.actions()
            .groupBy(*table_key)
            .agg(
                *(
                    count_if(col("action") == action).alias(name)
                    for name, action in counters.items()
                )
            )
        )
        row_counts = destination_sizes(
            read_destinations(self.after, self.plan), self.plan, "rows_after"
        )
        report = verdicts_to_df(self.verdicts, self.plan).drop("new_error")
        return (
            report.join(action_counts, table_key, "left")
            .join(row_counts, table_key, "left")
            .fillna(0, [*counters, "rows_after"])
        )


def run_pass(
    store: TableStore,
    plan: FeedPlan,
    incremental: bool = False,
    verdicts: Verdicts | None = None,
) -> PassResult:
    """Run one pass over all mappings of a bootstrapped store.

    Shadows and received watermarks are read from the same snapshot, so the reconciled watermark never
    advances past the applied changes. Tables and control records are published in one commit.

    A full pass compares every row, so it also reverts manual edits. An ``incremental`` pass validates
    and compares only the changes ingested since a mapping's last successful pass, if it has had one.
    Passing ``verdicts`` skips the constraint checks. If computing the changes fails, the failing mappings
    are isolated and marked with the error, and the others are published.
    """
    snapshot = store.snapshot()
    shadows = read_shadows(snapshot, plan.tables)
    destination = read_destinations(snapshot, plan)
    base_versions = snapshot.notes.get(_RECONCILED_VERSIONS, {}) if incremental else {}
    recent = (
        RecentChanges(
            base_versions.keys(),
            get_changed_keys(
                store.snapshot(min(base_versions.values())), snapshot, plan
            ),
        )
        if base_versions
        else None
    )
    if verdicts is None:
        verdicts = evaluate_mappings(shadows, plan, recent)

    def plan_table_actions(
        mapping_ids: Collection[str],
    ) -> list[tuple[FeedTable, DataFrame]]:
        table_actions = [
            *planned_actions(
                shadows, destination, plan, set(mapping_ids) - base_versions.keys()
            ).items()
        ]
        if recent:
            table_actions += planned_actions(
                shadows,
                destination,
                plan,
                base_versions.keys() & set(mapping_ids),
                recent.keys,
            ).items()
        return table_actions

    def dry_run(mapping_ids: Collection[str]) -> None:
        for _, df in plan_table_actions(mapping_ids):
            df.write.format("noop").mode("append").save()

    try:
        return _publish_pass(
            snapshot, plan, verdicts, plan_table_actions(get_passing_mappings(verdicts))
        )
    except JOB_FAILURES as exc:
        verdicts = with_errors(
            verdicts, isolate_failures(get_passing_mappings(verdicts), dry_run, exc)[1]
        )
    return _publish_pass(
        snapshot, plan, verdicts, plan_table_actions(get_passing_mappings(verdicts))
    )


def _publish_pass(
    snapshot: Snapshot,
    plan: FeedPlan,
    verdicts: Verdicts,
    table_actions: list[tuple[FeedTable, DataFrame]],
) -> PassResult:
    commit = snapshot.begin("reconcile")
    pass_no = snapshot.notes.get(PASS_NO, 0) + 1
    for table, df in table_actions:
        write_changes(
            commit, plan, table, df, stamp(pass_no), _apply_step_number(table, verdicts)
        )
    update_control_after_pass(
        ControlRecords.from_snapshot(snapshot), verdicts, plan
    ).write(commit)
    reconciled_versions = dict.fromkeys(
        get_passing_mappings(verdicts), snapshot.version
    )
    commit.note(PASS_NO, pass_no)
    commit.note(
        _RECONCILED_VERSIONS,
        snapshot.notes.get(_RECONCILED_VERSIONS, {}) | reconciled_versions,
    )
    commit.note(
        _LAST_PASS,
        {mapping_id: verdict.status for mapping_id, verdict in verdicts.items()},
    )
    return PassResult(plan, snapshot, commit.publish(), verdicts)


def run_passes(
    store: TableStore,
    plan: FeedPlan,
    last_pass: int,
    before_pass: Callable[[int], object] = lambda pass_no: None,
    interval_seconds: float = 0,
    incremental: bool = False,
) -> None:
    """Run one pass per interval up to ``last_pass``, resuming after the store's last recorded pass.

    ``before_pass`` may ingest new data; a stream can also ingest concurrently. A pass that takes
    longer than the interval delays the next, so passes never overlap or queue up. Failures of a single
    mapping or of a whole pass are recorded and retried at the next interval.
    """
    next_run_time = time.monotonic()
    for pass_no in range(store.snapshot().notes.get(PASS_NO, 0) + 1, last_pass + 1):
        time.sleep(max(0.0, next_run_time - time.monotonic()))
        next_run_time = time.monotonic() + interval_seconds
        before_pass(pass_no)
        try:
            run_pass(store, plan, incremental)
        except JOB_FAILURES as exc:
            failed_verdicts = with_errors(
                unchecked_verdicts(plan),
                dict.fromkeys(plan.mappings, get_error_message(exc)),
            )
            _publish_pass(store.snapshot(), plan, failed_verdicts, [])
        store.compact()


def get_pass_history(store: TableStore, plan: FeedPlan, label: str) -> DataFrame:
    """Return each mapping's status, reconciled watermark and row count for the given table after every pass."""
    pass_dfs, pass_no = [], 0
    for version in range(1, store.snapshot().version + 1):
        snapshot = store.snapshot(version)
        if snapshot.notes.get(PASS_NO, 0) > pass_no:
            pass_no = snapshot.notes[PASS_NO]
            status = literal(snapshot.notes[_LAST_PASS], "map<string,string>")[
                col("mapping_id")
            ]
            streams = snapshot.read(STREAMS_CONTROL_TABLE).select(
                "mapping_id", "reconciled_watermark", status.alias("status")
            )
            row_counts = destination_sizes(
                {label: read_destination(snapshot, plan, label)}, plan, "rows_after"
            )
            pass_dfs.append(
                plan.join_per_mapping(streams, row_counts).withColumn(
                    "pass_no", lit(pass_no)
                )
            )
    history = (
        union_all(pass_dfs).filter(col("status").isNotNull()).fillna(0, "rows_after")
    )
    return history.select(
        "mapping_id", "pass_no", "status", "rows_after", "reconciled_watermark"
    )


def _apply_step_number(table: FeedTable, verdicts: Verdicts) -> Column:
    """Return each action's step number: all upserts in parent-first order, then deletes in child-first order."""
    steps = {}
    for mapping_id in table.constraints:
        table_order = verdicts[mapping_id].order
        position = table_order.index(table.label)
        steps[mapping_id] = {
            "upsert": position + 1,
            "delete": 2 * len(table_order) - position,
        }
    step = literal(steps, "map<string,struct<upsert:int,delete:int>>")[
        col("mapping_id")
    ]
    return when(col("action") == DELETE, step["delete"]).otherwise(step["upsert"])

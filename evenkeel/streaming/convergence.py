"""Continuously track the keys on which a shadow table differs from a static source snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from evenkeel.feed.changes import (
    EVENT_POS_COLUMN,
    REQUEST_SEQ_COLUMN,
    get_latest_changes_by_primary_key,
)
from evenkeel.functions.equality import EXACT
from evenkeel.functions.expressions import column, is_in, is_true
from evenkeel.operators.diff import MATCHING, MISSING, diff_rows
from evenkeel.operators.frames import union_all
from evenkeel.operators.keyed import DELETED, lookup_by_keys
from evenkeel.plans.copies import SOURCE, CopiedTable
from evenkeel.plans.feeds import FeedPlan
from evenkeel.session import materialize, scratch_scope
from evenkeel.sources.store import Commit, TableStore
from evenkeel.streaming.jobs import StreamJob


class ConvergenceStream(StreamJob):
    """Maintains a shadow table and its open findings. Initially, every source row is reported as missing.

    Each batch compares only the keys it changes. Because the source is static, a finding depends
    only on the latest event for its key. Findings are versioned by that event's arrival position,
    so a late-arriving batch cannot overwrite a newer result.
    """

    def __init__(self, store: TableStore, plan: FeedPlan, table: CopiedTable):
        super().__init__(store, plan)
        self.name = f"convergence-{table.label}"
        self.label = table.label
        self.sources = self._sources_by_key(table)
        self.comparisons = dict.fromkeys(table.key, EXACT) | table.comparisons(
            with_generated=False
        )
        commit = store.begin(self.name)
        initial_values = {
            REQUEST_SEQ_COLUMN: lit(None).cast("bigint"),
            EVENT_POS_COLUMN: lit(None).cast("int"),
            "kind": lit(MISSING),
        }
        for key, source_df in self.sources.items():
            if self._stored("findings", key) not in commit.base.tables:
                self._add_findings(commit, key, source_df.withColumns(initial_values))
        commit.publish()

    def apply(self, commit: Commit, requests: DataFrame) -> None:
        with scratch_scope(self.store.spark):
            for key, changes in get_latest_changes_by_primary_key(
                requests, self.plan, self.label
            ).items():
                row_key, changes = [*key, "db_name"], materialize(changes)
                changed_keys = changes.select(
                    *map(column, row_key), REQUEST_SEQ_COLUMN, EVENT_POS_COLUMN
                )
                source_df = lookup_by_keys(
                    self.sources[key],
                    changed_keys.drop(REQUEST_SEQ_COLUMN, EVENT_POS_COLUMN),
                )
                rules = {
                    name: rule
                    for name, rule in self.comparisons.items()
                    if name not in key
                }
                diff_df = diff_rows(
                    source_df, changes.filter(~col(DELETED)), row_key, rules
                )
                self._add_findings(
                    commit, key, changed_keys.join(diff_df, row_key, "left")
                )
                commit.upsert(
                    self._stored("shadow", key),
                    changes,
                    row_key,
                    (REQUEST_SEQ_COLUMN, EVENT_POS_COLUMN),
                )
            commit.publish()

    def open_findings(self) -> DataFrame:
        """Return the keys that currently differ, with their ``kind`` and ``last_seq`` (null if a key has no events)."""
        snapshot = self.store.snapshot()
        findings = union_all(
            snapshot.read(self._stored("findings", key)) for key in self.sources
        )
        key_columns = dict.fromkeys(name for key in self.sources for name in key)
        return findings.select(
            "db_name",
            *map(column, key_columns),
            "kind",
            col(REQUEST_SEQ_COLUMN).alias("last_seq"),
        )

    def _sources_by_key(self, table: CopiedTable) -> dict[tuple[str, ...], DataFrame]:
        """Split source rows by each database's destination primary key, or the table's key if it has no feed."""
        source_df, sources = table.read(SOURCE), {}
        default_key_df = source_df
        for key, definitions in self.plan.tables_by_key(table.label).items():
            if key != tuple(table.key):
                db_names = (
                    self.plan.mappings[mapping_id].db_name
                    for definition in definitions
                    for mapping_id in definition.constraints
                )
                uses_key = is_in("db_name", db_names)
                sources[key], default_key_df = source_df.filter(
                    uses_key
                ), default_key_df.filter(~uses_key)
        return {tuple(table.key): default_key_df} | sources

    def _stored(self, table_kind: str, key: tuple[str, ...]) -> str:
        return f"{self.name}/{table_kind}/{','.join(key)}"

    def _add_findings(
        self, commit: Commit, key: tuple[str, ...], diff_df: DataFrame
    ) -> None:
        row_key = [*key, "db_name"]
        is_resolved = ~is_true(col("kind") != MATCHING)
        findings = diff_df.select(
            *map(column, row_key),
            REQUEST_SEQ_COLUMN,
            EVENT_POS_COLUMN,
            "kind",
            is_resolved.alias(DELETED),
        )
        commit.upsert(
            self._stored("findings", key),
            findings,
            row_key,
            (REQUEST_SEQ_COLUMN, EVENT_POS_COLUMN),
        )

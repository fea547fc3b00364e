"""Publish a change feed of the latest row per key for incremental consumers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from evenkeel.feed.changes import (
    EVENT_POS_COLUMN,
    REQUEST_SEQ_COLUMN,
    get_latest_changes_by_primary_key,
)
from evenkeel.functions.expressions import column
from evenkeel.operators.frames import union_all
from evenkeel.operators.keyed import DELETED, filter_newer_changes
from evenkeel.plans.feeds import FeedPlan
from evenkeel.session import materialize, scratch_scope
from evenkeel.sources.store import Commit, TableStore
from evenkeel.streaming.jobs import StreamJob

_BATCH_NO = "_batch_no"


class LatestRowStream(StreamJob):
    """After each batch, emits one record for every key of a table whose latest event has changed.

    Each batch appends one segment to the output table, with deletes written as tombstones. Only changes
    newer than the stored row are emitted, so the output doubles as the job's state and the two cannot
    diverge. Consumers read it incrementally with ``emitted_since``. Destinations that define a different
    primary key for the table get a separate output table.
    """

    def __init__(self, store: TableStore, plan: FeedPlan, label: str):
        super().__init__(store, plan)
        self.name = f"latest_rows-{label}"
        self.label = label

    def apply(self, commit: Commit, requests: DataFrame) -> None:
        batch_no = commit.base.notes.get(self.name, 0) + 1
        commit.note(self.name, batch_no)
        with scratch_scope(self.store.spark):
            for primary_key, changes in get_latest_changes_by_primary_key(
                requests, self.plan, self.label
            ).items():
                output_table, row_key = self._output(primary_key), [
                    *primary_key,
                    "mapping_id",
                ]
                if commit.base.has_data(output_table):
                    changes = materialize(changes)
                    existing_df = commit.base.latest(
                        output_table, keys=changes.select(*map(column, row_key))
                    )
                    changes = filter_newer_changes(
                        changes,
                        existing_df,
                        row_key,
                        (REQUEST_SEQ_COLUMN, EVENT_POS_COLUMN),
                    )
                commit.upsert(
                    output_table,
                    changes.withColumn(_BATCH_NO, lit(batch_no)),
                    row_key,
                    (REQUEST_SEQ_COLUMN, EVENT_POS_COLUMN),
                )
            commit.publish()

    def emitted_since(self, version: int = 0) -> DataFrame:
        """Return the latest record per key emitted after the given store version."""
        start_snapshot = self.store.snapshot(version)
        end_snapshot = self.store.snapshot()
        output_tables = map(self._output, self.plan.tables_by_key(self.label))
        records = union_all(
            end_snapshot.written_since(start_snapshot, output_table)
            for output_table in output_tables
        )
        records = records.filter(
            col(_BATCH_NO) > start_snapshot.notes.get(self.name, 0)
        ).drop(_BATCH_NO)
        return records.withColumnsRenamed(
            {
                REQUEST_SEQ_COLUMN: "request_seq",
                EVENT_POS_COLUMN: "event_pos",
                DELETED: "is_deleted",
            }
        )

    def _output(self, primary_key: tuple[str, ...]) -> str:
        return f"{self.name}/{','.join(primary_key)}"

"""Control tables that track received and reconciled watermarks per feed and reconciliation status per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, inline, lit, split, when

from evenkeel.feed.shadows import create_shadows
from evenkeel.functions.clock import format_clock, parse_clock
from evenkeel.functions.expressions import is_true
from evenkeel.operators.keyed import latest_per_key
from evenkeel.plans.feeds import FeedPlan
from evenkeel.sources.store import Commit, Snapshot, TableStore

STREAMS_CONTROL_TABLE = "control/streams"
TABLES_CONTROL_TABLE = "control/tables"

# Ingestion only appends to this table, avoiding write conflicts with reconciliation on the other two.
RECEIVED_WATERMARKS_TABLE = "control/received"

INITIAL_STATUS = "bootstrap_pending"

_TABLE_KEY = ["mapping_id", "table_label"]


@dataclass(frozen=True)
class ControlRecords:
    """Stream and table control records. Watermarks remain strings, exactly as stored.

    ``streams``: mapping_id, source_database, received_watermark, reconciled_watermark, stream_status.
    ``tables``: mapping_id, table_label, shadow_name, last_success_at, last_success_watermark, last_error.
    """

    streams: DataFrame
    tables: DataFrame

    @classmethod
    def from_mappings(cls, mappings_df: DataFrame) -> "ControlRecords":
        """Load the control records that a previous run saved in the mappings table."""
        streams_df = mappings_df.select("mapping_id", "stream_state.*")
        tables_df = mappings_df.select("mapping_id", inline("table_states"))
        return cls(streams_df, tables_df.filter(col("table_label").isNotNull()))

    @classmethod
    def from_snapshot(cls, snapshot: Snapshot) -> "ControlRecords":
        """Load the control records from a snapshot of a bootstrapped store."""
        streams_df = snapshot.read(STREAMS_CONTROL_TABLE)
        if snapshot.has_data(RECEIVED_WATERMARKS_TABLE):
            stored = col("received_watermark")
            latest = col("watermark")
            is_stored_current = latest.isNull() | is_true(parse_clock(stored) >= latest)
            streams_df = (
                streams_df.join(
                    snapshot.read(RECEIVED_WATERMARKS_TABLE), "mapping_id", "left"
                )
                .withColumn(
                    "received_watermark",
                    when(is_stored_current, stored).otherwise(format_clock(latest)),
                )
                .drop("watermark")
            )
        return cls(streams_df, snapshot.read(TABLES_CONTROL_TABLE))

    def write(self, commit: Commit) -> None:
        commit.replace(STREAMS_CONTROL_TABLE, self.streams)
        commit.replace(TABLES_CONTROL_TABLE, self.tables)

    def cursors(self) -> DataFrame:
        """Return each mapping's reconciled watermark, parsed into the clock column ``cursor``."""
        return self.streams.select(
            "mapping_id", parse_clock(col("reconciled_watermark")).alias("cursor")
        )

    def of_listed_tables(self, plan: FeedPlan) -> DataFrame:
        """Return one row per mapping and configured table, left-joined to its stream and table records."""
        return plan.listed.join(self.streams, "mapping_id", "left").join(
            self.tables, _TABLE_KEY, "left"
        )


def bootstrap(
    store: TableStore, plan: FeedPlan, import_progress: bool = True
) -> Snapshot:
    """Initialize a new store for the plan, or prepare an existing store for a restart.

    Creates missing shadow tables and control records, and updates names to match the configuration.
    Progress already in the store is preserved. Where there is none, it is imported from the mappings
    table if ``import_progress`` is set. Records of tables that are no longer configured are retained.
    """
    snapshot = store.snapshot()
    imported_state = {
        name: when(lit(import_progress), col(name))
        for name in ("stream_state", "table_states")
    }
    records = ControlRecords.from_mappings(
        plan.mapping_rows.withColumns(imported_state)
    )
    if STREAMS_CONTROL_TABLE in snapshot.tables:
        stored = ControlRecords.from_snapshot(snapshot)
        records = ControlRecords(
            _merge_by_priority(stored.streams, records.streams, ["mapping_id"]),
            _merge_by_priority(stored.tables, records.tables, _TABLE_KEY),
        )
    streams_df = records.streams.withColumns(
        {
            "source_database": coalesce(
                plan.database_of(col("mapping_id")), col("source_database")
            ),
            "stream_status": coalesce(col("stream_status"), lit(INITIAL_STATUS)),
        }
    )
    configured_name = concat_ws(
        "__", col("mapping_id"), split("table_label", r"\.", 2)
    ).alias("configured_name")
    tables_df = (
        records.tables.join(
            plan.listed.select(*_TABLE_KEY, configured_name), _TABLE_KEY, "full"
        )
        .withColumn("shadow_name", coalesce("configured_name", "shadow_name"))
        .drop("configured_name")
    )
    commit = snapshot.begin("bootstrap")
    create_shadows(commit, plan)
    ControlRecords(streams_df, tables_df).write(commit)
    return commit.publish()


def record_watermarks(commit: Commit, max_watermarks_df: DataFrame) -> None:
    """Upsert received watermarks, which never decrease. Expects at most one ``watermark`` per mapping."""
    commit.upsert(
        RECEIVED_WATERMARKS_TABLE,
        max_watermarks_df.select("mapping_id", "watermark"),
        key=["mapping_id"],
        order=["watermark"],
    )


def _merge_by_priority(
    preferred_df: DataFrame, fallback_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    combined_df = preferred_df.withColumn("_priority", lit(1)).unionByName(
        fallback_df.withColumn("_priority", lit(0))
    )
    return latest_per_key(combined_df, key_columns, ["_priority"]).drop("_priority")

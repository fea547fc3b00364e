"""Predefined jobs that run on the captured change feed in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from evenkeel.feed import capture, changes, inspection, watermarks, workload
from evenkeel.feed.admission import validate_events, get_watermark_messages
from evenkeel.feed.changes import ARRIVAL_ORDER, EVENT_POS_COLUMN, REQUEST_SEQ_COLUMN
from evenkeel.feed.control import ControlRecords, bootstrap, record_watermarks
from evenkeel.feed.ingest import (
    REJECTION_COLUMNS,
    ingest,
    ingest_files,
    build_quarantine_records,
    get_rejections,
)
from evenkeel.feed.redelivery import audit_redelivery, find_lost_changes
from evenkeel.feed.shadows import read_shadow
from evenkeel.functions.clock import format_clock, parse_clock
from evenkeel.operators.frames import union_all
from evenkeel.operators.lookup import Lookup
from evenkeel.session import materialize, new_scratch_path, write_table
from evenkeel.sources.dataset import (
    AUDIT_TRAIL,
    HOURLY_CUTOFFS,
    ORDER_COLUMNS,
    ORDERS,
    Dataset,
)
from evenkeel.sources.export import write_records
from evenkeel.sources.landing import split_by_arrival
from evenkeel.sources.store import TableStore


def load_validated_feed(
    dataset: Dataset, as_sent: bool = False, keep_values: bool = True, **options: bool
) -> DataFrame:
    """Load all events in a dataset with the validation results of their requests."""
    return validate_events(
        dataset.requests(),
        dataset.plan,
        as_sent=as_sent,
        keep_values=keep_values,
        **options
    )


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify requests as watermark messages, row batches or malformed bodies."""
    return inspection.request_kinds(Dataset(spark, data_dir).requests())


def parse_row_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode row batches into events and parse each event's table and operation."""
    return inspection.extract_event_headers(Dataset(spark, data_dir).requests())


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each well-formed row batch to one table in its mapping, or report the routing error."""
    return inspection.resolve_batch_routes(
        load_validated_feed(Dataset(spark, data_dir))
    )


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all shadow table schema violations: type mismatches, nulls in required columns and keyless deletes."""
    return inspection.find_invalid_values(load_validated_feed(Dataset(spark, data_dir)))


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected requests, each with the error returned to its producer."""
    dataset = Dataset(spark, data_dir)
    quarantine_df = materialize(
        build_quarantine_records(
            dataset.requests(), Lookup.of(get_rejections(load_validated_feed(dataset)))
        ),
        "quarantine",
    )
    return quarantine_df.select("request_seq", *REJECTION_COLUMNS)


def normalize_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize named and positional keys, and flag mismatches between key and row values."""
    return inspection.compare_key_values(
        load_validated_feed(Dataset(spark, data_dir), as_sent=True)
    )


def decode_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode JSON order events into a typed change history, partitioned by mapping."""
    dataset = Dataset(spark, data_dir)
    history_df = changes.get_change_history(dataset.requests(), dataset.plan, ORDERS)
    stored_df = write_table(
        history_df, new_scratch_path(spark, "history"), "mapping_id"
    )
    return stored_df.select(
        *ARRIVAL_ORDER, "mapping_id", "op", "commit_time", "id", *ORDER_COLUMNS
    )


def unknown_payload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: fields that ingestion silently drops and columns that producers omit."""
    return inspection.detect_schema_drift(
        load_validated_feed(Dataset(spark, data_dir), as_sent=True)
    )


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by database, kind and outcome, with the latest request time for each group."""
    return inspection.count_request_outcomes(
        load_validated_feed(Dataset(spark, data_dir))
    )


def collapse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the latest change per key, producing the change set for a merge."""
    return changes.get_latest_changes_with_counts(
        load_validated_feed(Dataset(spark, data_dir))
    )


def collapse_by_commit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each order by commit time, so stale redeliveries cannot overwrite it."""
    dataset = Dataset(spark, data_dir)
    state_df = changes.get_state_by_commit_time(
        dataset.requests(), dataset.plan, ORDERS
    )
    return state_df.select(
        "mapping_id",
        "id",
        "status",
        "paid_at",
        "total_cents",
        "commit_time",
        "differs_from_shadow",
    )


def ingest_to_shadow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed requests into all configured shadow tables and return the orders shadow table."""
    dataset = Dataset(spark, data_dir)
    snapshot = ingest_files(
        TableStore.in_scratch(spark), dataset.plan, dataset.path("feed_requests")
    )
    return read_shadow(snapshot, dataset.plan, ORDERS).select(
        "mapping_id", "id", *ORDER_COLUMNS
    )


def append_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the audit trail, which has no primary key: inserts are appended and deletes are rejected."""
    dataset = Dataset(spark, data_dir)
    requests_df = changes.prefilter_requests(dataset.requests(), AUDIT_TRAIL)
    snapshot = ingest(
        TableStore.in_scratch(spark).begin("ingest"),
        dataset.plan,
        requests_df,
        [AUDIT_TRAIL],
    )
    audit_df = read_shadow(snapshot, dataset.plan, AUDIT_TRAIL).withColumnsRenamed(
        dict(zip((REQUEST_SEQ_COLUMN, EVENT_POS_COLUMN), ARRIVAL_ORDER))
    )
    return audit_df.select(
        *ARRIVAL_ORDER, "mapping_id", "event_type", "details", "logged_at"
    )


def shadow_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the feed in hourly batches, then use time travel to compute order totals for each version."""
    dataset = Dataset(spark, data_dir)
    store = TableStore.in_scratch(spark)
    versions = [
        ingest(store.begin("ingest"), dataset.plan, batch_df).version
        for batch_df in split_by_arrival(dataset.requests(), HOURLY_CUTOFFS)
    ]
    orders_df = union_all(
        read_shadow(store.snapshot(version), dataset.plan, ORDERS).withColumn(
            "version_no", lit(version_no)
        )
        for version_no, version in enumerate(versions, start=1)
    )
    return orders_df.groupBy("version_no", "mapping_id", "status").agg(
        count("*").alias("row_count"), F.sum("total_cents").alias("total_cents")
    )


def bootstrap_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create missing shadow tables and control records, preserving progress from previous runs."""
    plan = Dataset(spark, data_dir).plan
    records = ControlRecords.from_snapshot(
        bootstrap(TableStore.in_scratch(spark), plan)
    )
    return records.of_listed_tables(plan).select(
        "mapping_id",
        "table_label",
        "source_database",
        "shadow_name",
        "stream_status",
        "received_watermark",
        "reconciled_watermark",
        "last_success_at",
        "last_success_watermark",
        "last_error",
    )


def received_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each mapping's maximum watermark and summarize watermark progress."""
    dataset = Dataset(spark, data_dir)
    messages_df = materialize(get_watermark_messages(dataset.requests(), dataset.plan))
    commit = bootstrap(TableStore.in_scratch(spark), dataset.plan).begin("watermarks")
    record_watermarks(
        commit,
        messages_df.groupBy("mapping_id").agg(F.max("watermark").alias("watermark")),
    )
    streams_df = ControlRecords.from_snapshot(commit.publish()).streams
    received_watermark = format_clock(parse_clock(col("received_watermark"))).alias(
        "received_watermark"
    )
    return watermarks.summarize_watermark_progress(messages_df, dataset.plan).join(
        streams_df.select("mapping_id", received_watermark), "mapping_id"
    )


def initial_scan_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each feed's initial scan completed and how many changes arrived before and after."""
    dataset = Dataset(spark, data_dir)
    return watermarks.summarize_scan_completion(
        load_validated_feed(dataset, keep_values=False, per_request=True), dataset.plan
    )


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes that arrived after a watermark had already covered their commit time."""
    return watermarks.find_late_events(load_validated_feed(Dataset(spark, data_dir)))


def capture_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the captured feed by path (requests, headers, entries, kinds, topics) and write the result as JSON."""
    profile_df = capture.profile_capture(Dataset(spark, data_dir).requests())
    return write_records(profile_df, new_scratch_path(spark, "profile"))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit at-least-once delivery: attempts per message, duplicates and successful retries."""
    return capture.audit_deliveries(Dataset(spark, data_dir).requests())


def replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for each table whether redeliveries were idempotent or left stale rows."""
    dataset = Dataset(spark, data_dir)
    return audit_redelivery(
        load_validated_feed(dataset),
        dataset.plan,
        ControlRecords.from_mappings(dataset.plan.mapping_rows),
    )


def unrecovered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose latest change was quarantined and never redelivered."""
    return find_lost_changes(load_validated_feed(Dataset(spark, data_dir)))


def delivery_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate commit-to-arrival latency percentiles for live changes, per feed and table."""
    dataset = Dataset(spark, data_dir)
    return workload.compute_delivery_lag(
        load_validated_feed(dataset, keep_values=False), dataset.plan
    )


def feed_churn_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct rows changed per table and hour, for sizing reconciliation runs."""
    return workload.compute_churn(load_validated_feed(Dataset(spark, data_dir)))


def hot_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least one percent of their feed's changes."""
    dataset = Dataset(spark, data_dir)
    return workload.find_hot_keys(
        load_validated_feed(dataset), dataset.plan
    ).withColumnRenamed("events", "estimated_events")
